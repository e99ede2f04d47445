"""Test the catalog tables and dashboard that a warehouse publishes to other sessions."""

from contextlib import suppress
from itertools import count
from unittest.mock import patch

import pytest

from tapemill.plans import catalog, dashboard
from tapemill.sources import layout
from tapemill.sources.tables import TableSpec
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.crashes import SimulatedCrash, run_with_crashes
from tests.rows import (
    MARKET_OPEN,
    START,
    at,
    market_time,
    document,
    entry,
    make_dataframe,
    result,
    series,
)


def polls(spark, *raw_ids: int):
    rows = [document(n, series({str(market_time(n)): entry()})) for n in raw_ids]
    return make_dataframe(spark, "raw_intraday", rows)


def test_warehouses_are_isolated_and_view_reflects_bronze_updates(spark, tmp_path):
    east = catalog.publish_warehouse(
        spark, "east", str(tmp_path / "east"), polls(spark, 1)
    )
    west = catalog.publish_warehouse(
        spark, "west", str(tmp_path / "west"), polls(spark, 7, 8, 9)
    )
    catalog.import_intraday(east, polls(spark, 1, 2))
    reader = spark.newSession()
    day = MARKET_OPEN.date()
    assert_rows_equal(
        catalog.publication_lag(reader, east), [("AAA", day, 2, START, 1, "stale")]
    )
    assert_rows_equal(
        catalog.publication_lag(reader, west), [("AAA", day, 3, START, 3, "current")]
    )
    table_types = {
        table.name: table.tableType
        for table in reader.catalog.listTables("east_transformed")
    }
    assert table_types == {"stg_intraday": "VIEW", "fct_market_summary": "EXTERNAL"}


@pytest.mark.parametrize("rebuilt", [True, False])
def test_publish_is_atomic_despite_crash_after_any_statement(spark, warehouse, rebuilt):
    def write_version(version: int) -> None:
        df = spark.range(2).selectExpr(
            "date_from_unix_date(int(id)) AS day", f"{version} AS mark"
        )
        warehouse.table(spec).replace(df)

    def run_sql_until_crash(statement: str):
        if next(statement_counter) == crash_after:
            raise SimulatedCrash(statement)
        return original_sql(statement)

    spec = TableSpec(
        "ops", "marks", "day date, mark int", ("day",), "day", rebuilt=rebuilt
    )
    write_version(1)
    warehouse.publish(spec)
    write_version(2)
    original_sql, snapshots = spark.sql, []
    for crash_after in range(5):
        statement_counter = count()
        with suppress(SimulatedCrash), patch.object(spark, "sql", run_sql_until_crash):
            warehouse.publish(spec)
        snapshots.append(
            to_sorted_rows(spark.table(warehouse.catalog_name(spec)).select("mark"))
        )
    old, new = [(1,), (1,)], [(2,), (2,)]
    assert (snapshots[0], snapshots[-1]) == (old, new) and all(
        rows in (old, new) for rows in snapshots
    )


def test_dashboard_reflects_late_and_deleted_rows_despite_crashes(spark, warehouse):
    seconds_per_day = 86_400
    rows = [
        result(1, -3 * seconds_per_day),
        result(2, 0),
        result(3, 600, False, symbol="B"),
    ]
    dashboard.import_log(warehouse, make_dataframe(spark, "ingestion_log", rows))
    assert run_with_crashes(dashboard.refresh_dashboard, warehouse) == 3

    late_row = result(4, 1, symbol="C", requested_at=at(-2))
    dashboard.import_log(
        warehouse, make_dataframe(spark, "ingestion_log", [late_row, rows[0]])
    )
    warehouse.table(layout.INGESTION_LOG).withdraw(
        make_dataframe(spark, "ingestion_log", [rows[1]])
    )
    expected = [
        (at(-3 * seconds_per_day), 1, 1, 0, 1, 0, 0),
        (at(300), 3, 1, 0, 1, 0, 1),
    ]
    assert_rows_equal(
        dashboard.refresh_dashboard(warehouse), [*expected, (at(600), 3, 1, 1, 0, 1, 2)]
    )
    freshness_df, success_df, recent_df = map(
        spark.table, map(warehouse.catalog_name, dashboard.PANELS)
    )
    expected_freshness = [
        ("AAA", 3 * seconds_per_day + 600, "red"),
        ("B", None, "red"),
        ("C", 599, "yellow"),
    ]
    assert_rows_equal(
        freshness_df.select("symbol", "stale_seconds", "freshness"), expected_freshness
    )
    assert_rows_equal(success_df.filter("is_total"), [("all", True, 1, 1, 0.5)])
    assert_rows_equal(
        recent_df.select("recency", "request_id"), [(1, 3), (2, 4), (3, 1)]
    )

    versions_before = [warehouse.table(spec).version for spec in layout.ALL_TABLES]
    dashboard.refresh_dashboard(warehouse)
    assert [
        warehouse.table(spec).version for spec in layout.ALL_TABLES
    ] == versions_before
