"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tapemill import registry
from tapemill.sources.tables import Table

QUERIES = registry.get_all_queries()
AREAS = ["ingest", "staging", "marts", "quality", "monitoring", "analytics"]
NUMPY_TILES = {"correlated_peers", "comovement_groups"}


@pytest.fixture
def plan(spark, datasets, capsys, monkeypatch):
    """Return a function that captures a query's checkpoint and write plans, then its result plan."""
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    original_filed = Table.filed

    def explain(name: str, mode: str = "simple") -> str:
        def explain_and_checkpoint(df):
            df.explain(mode)
            return original_checkpoint(df)

        def explain_before_write(table, df, *args):
            df.explain(mode)
            return original_filed(table, df, *args)

        monkeypatch.setattr(Table, "filed", explain_before_write)
        monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
        QUERIES[name](spark, datasets["given"]).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [name for area in AREAS for name in registry.get_area_queries(area)]
)
def test_no_nested_loop_joins_or_scalar_python_udfs(plan, name):
    physical_plan = plan(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", physical_plan
    )
    assert ("InPandas" in physical_plan) == (name in NUMPY_TILES)


@pytest.mark.parametrize(
    "name", ["market_summary_latest", "running_vwap", "resample_bars"]
)
def test_partial_deduplication_runs_before_both_shuffles(plan, name):
    nodes = re.findall(r"Exchange|WindowGroupLimit .* Partial", plan(name))
    assert [node.split()[0] for node in nodes] == [
        "Exchange",
        "Exchange",
        "WindowGroupLimit",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stage_intraday_bars",
        "stage_company_overview",
        "route_payloads",
        "interval_consistency",
        "build_market_summary",
    ],
)
def test_each_document_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


def test_landed_document_is_parsed_once_for_classification_and_once_for_bars(plan):
    assert plan("landing_to_market_summary").count("from_json(") == 2


def test_initial_load_aggregates_bars_without_rereading_them(plan):
    schemas = re.findall(
        "ReadSchema: .*", plan("landing_to_market_summary", "formatted")
    )
    assert schemas and not any("ts:timestamp_ntz" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name", ["classify_responses", "resolve_attempts", "route_payloads"]
)
def test_response_bodies_are_never_shuffled(plan, name):
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan(name, "formatted"))
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("reconcile_log_with_bronze", "raw_data"),
        ("retry_backoff_audit", "body"),
        ("failure_streaks", "error_text"),
        ("volume_profile", "price"),
    ],
)
def test_unused_columns_are_pruned(plan, name, unread):
    schemas = re.findall("ReadSchema: .*", plan(name, "formatted"))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "name", ["success_rate", "data_freshness", "reconcile_log_with_bronze"]
)
def test_time_filters_are_pushed_down_to_every_scan(plan, name):
    pushed_filters = re.findall("PushedFilters: .*", plan(name, "formatted"))
    assert pushed_filters and all(
        "OrEqual(ingested_at" in filters for filters in pushed_filters
    )
