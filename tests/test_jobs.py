"""Test batch job output, idempotency and crash recovery."""

import json
from functools import partial

import pytest

from tapemill.ingest.results import build_results_from_responses
from tapemill.operators.constraints import DataQualityError
from tapemill.plans import (
    archive,
    bronze,
    catalog,
    incremental,
    ingest,
    models,
    profiles,
    schedule,
)
from tapemill.plans.recording import record_results
from tapemill.quality.payloads import build_inventory
from tapemill.sources import layout
from tapemill.sources.dataset import read_bronze, read_table, table_path
from tapemill.sources.landing import LandingZone, land_responses
from tapemill.staging.intraday import stage_bars, find_parse_errors
from tests.compare import (
    assert_matches_reference,
    assert_rows_equal,
    to_sorted_rows,
    run_reference_sql,
)
from tests.crashes import SimulatedCrash, crash_after_first_commit, run_with_crashes
from tests.rows import (
    THROTTLE_BODY,
    at,
    market_time,
    document,
    entry,
    make_dataframe,
    make_probe,
    make_request,
    make_response,
    series,
    write_dataset,
)


def get_landing_zones(data_dir: str, *table_names: str) -> list[LandingZone]:
    return [LandingZone(table_path(data_dir, name)) for name in table_names]


def test_ingest_stores_documents_exactly_once_despite_crashes(warehouse, datasets):
    data_dir = datasets["awkward"]
    zones = get_landing_zones(data_dir, "ingest_requests", "provider_responses")
    job = partial(ingest.ingest_requests, *zones)
    expected = run_reference_sql("call_results", data_dir)
    assert run_with_crashes(job, warehouse) == 7
    assert_rows_equal(job(warehouse).select(expected.column_names), expected)

    final_attempts = run_reference_sql("deciding_attempts", data_dir).select(
        ["request_id", "pos", "body"]
    )
    bodies = {row[:2]: row[2] for row in to_sorted_rows(final_attempts)}
    loaded_rows = [row for row in to_sorted_rows(expected) if row[5]]
    stored_df = bronze.read_stored_documents(warehouse).select(
        "request_id", "pos", "symbol", "raw_data"
    )
    assert_rows_equal(stored_df, [(*row[:3], bodies[row[:2]]) for row in loaded_rows])
    bronze.require_unique_ids(warehouse)
    overlength_rows = [row for row in to_sorted_rows(expected) if row[4] and not row[5]]
    rejected_documents_df = (
        warehouse.table(layout.REJECTED_DOCUMENTS).read().select(stored_df.columns)
    )
    assert_rows_equal(
        rejected_documents_df, [(*row[:3], bodies[row[:2]]) for row in overlength_rows]
    )

    columns = ["request_id", "reject_reason"]
    validation_rows = to_sorted_rows(
        run_reference_sql("validate_requests", data_dir).select(columns)
    )
    rejected_requests_df = (
        warehouse.table(layout.REJECTED_REQUESTS).read().select(columns)
    )
    assert_rows_equal(rejected_requests_df, [row for row in validation_rows if row[1]])


def test_later_batch_recovers_failed_call_but_never_overwrites_document(
    warehouse, tmp_path
):
    batches = [
        ([], None),
        ([make_response(1, 2, "2")], 2),
        ([make_response(1, 1, "1")], 2),
    ]
    for responses, expected_attempt in batches:
        tables = {
            "ingest_requests": [make_request(1, ["AAA"])],
            "provider_responses": responses,
        }
        log_df = ingest.ingest_requests(
            *get_landing_zones(write_dataset(tmp_path, **tables), *tables), warehouse
        )
        assert_rows_equal(
            log_df.select("success", "attempt"), [(bool(responses), expected_attempt)]
        )
    assert_rows_equal(
        bronze.read_stored_documents(warehouse).select("id", "raw_data"), [(1, "2")]
    )


def test_interrupted_load_completes_after_intervening_loads(spark, warehouse):
    def load_response(request_id: int) -> None:
        responses_df = make_dataframe(
            spark, "provider_responses", [make_response(request_id)]
        )
        record_results(
            warehouse, build_results_from_responses(responses_df), responses_df
        )

    with pytest.raises(SimulatedCrash), crash_after_first_commit():
        load_response(1)
    for request_id in (2, 1, 3):
        load_response(request_id)
    stored_df = bronze.read_stored_documents(warehouse).select("id", "request_id")
    assert_rows_equal(stored_df, [(1, 1), (2, 2), (3, 3)])
    log_table = warehouse.table(layout.INGESTION_LOG)
    assert_rows_equal(log_table.read().select("request_id"), [(1,), (2,), (3,)])
    assert list(log_table.version.progress.values()) == [3]


def test_load_preserves_existing_rows_and_ids_despite_crashes(
    spark, warehouse, datasets
):
    data_dir = datasets["awkward"]
    existing_df = read_bronze(spark, data_dir)
    assert (
        run_with_crashes(
            partial(bronze.import_documents, documents=existing_df), warehouse
        )
        == 2
    )
    load_job = partial(
        ingest.load_responses, *get_landing_zones(data_dir, "provider_responses")
    )
    assert run_with_crashes(load_job, warehouse) == 5
    stored_df = bronze.read_stored_documents(warehouse)
    assert_rows_equal(
        stored_df.filter("request_id IS NULL").select(existing_df.columns), existing_df
    )
    assert_matches_reference(build_inventory(stored_df), "load_bronze_tables", data_dir)
    catalog_df = spark.table(warehouse.catalog_name(layout.RAW_INTRADAY))
    assert catalog_df.count() == stored_df.filter("table_name = 'raw_intraday'").count()


def test_load_fails_on_duplicate_ids(spark, warehouse, tmp_path):
    data_dir = write_dataset(tmp_path, raw_overview=[document(1, {}), document(1, [])])
    bronze.import_documents(warehouse, read_bronze(spark, data_dir))
    with pytest.raises(DataQualityError, match="raw_overview"):
        ingest.load_responses(
            *get_landing_zones(data_dir, "provider_responses"), warehouse
        )


def test_import_fails_after_load(spark, warehouse, tmp_path):
    tables = {
        "provider_responses": [make_response(1)],
        "raw_intraday": [document(1, {})],
    }
    data_dir = write_dataset(tmp_path, **tables)
    ingest.load_responses(*get_landing_zones(data_dir, "provider_responses"), warehouse)
    with pytest.raises(ValueError, match="raw_intraday"):
        bronze.import_documents(warehouse, read_bronze(spark, data_dir))


def test_scheduled_runs_load_only_attempted_requests_exactly_once(warehouse, tmp_path):
    requests = [
        make_request(n, ["AAA", "BAD"], run_id=1, submitted_at=at(n)) for n in range(4)
    ]
    requests += [
        make_request(n, ["BTC"], run_id=1, data_type="crypto") for n in (10, 11)
    ]
    requests += [make_request(20, ["AAA"], run_id=2)]
    responses = [make_response(n) for n in (0, 1, 2, 3, 10, 11, 20)]
    responses.append(make_response(2, body=THROTTLE_BODY, pos=1))
    tables = {"ingest_requests": requests, "provider_responses": responses}

    def run_schedule(probes: list[dict]):
        data_dir = write_dataset(tmp_path, **tables, health_probes=probes)
        report_df = schedule.carry_out_runs(
            *get_landing_zones(data_dir, *tables, "health_probes"), warehouse
        )
        documents = bronze.read_stored_documents(warehouse).collect()
        return report_df, sorted(row.request_id for row in documents)

    report_df, loaded_ids = run_schedule([make_probe(1, run_id=1, http_status=500)])
    assert_rows_equal(
        report_df, [(1, "degraded", 2, 1, 4, True), (2, "missing", 0, 0, 0, True)]
    )
    assert loaded_ids == [0, 1, 2, 10]
    assert_rows_equal(
        warehouse.table(layout.RECOVERY_SYMBOLS).read(), [(1, "intraday", "BAD")]
    )

    report_df, loaded_ids = run_schedule(
        [make_probe(1, run_id=1, http_status=500), make_probe(2, run_id=2)]
    )
    assert_rows_equal(
        report_df, [(1, "degraded", 2, 1, 4, True), (2, "healthy", 1, 0, 1, False)]
    )
    assert loaded_ids == [0, 1, 2, 10, 20]
    assert warehouse.table(layout.INGESTION_LOG).read().count() == 8


def test_models_are_published_and_overwritten_on_rebuild(spark, warehouse, datasets):
    data_dir = datasets["awkward"]
    bronze.import_documents(warehouse, read_bronze(spark, data_dir))
    models.build_models(warehouse)
    models.build_models(warehouse, store_staging=True)
    with pytest.raises(DataQualityError):
        models.build_models(warehouse, strict=True)

    def read_published(spec):
        return spark.table(warehouse.catalog_name(spec)).drop("load", "period")

    assert_matches_reference(
        read_published(layout.MARKET_SUMMARY), "build_market_summary", data_dir
    )
    assert_matches_reference(
        read_published(layout.STAGED_BARS), "stage_intraday_bars", data_dir
    )
    view_df = spark.newSession().table(models.staging_view_name(warehouse))
    assert_matches_reference(view_df, "stage_intraday_bars", data_dir)
    entries = to_sorted_rows(
        run_reference_sql("flatten_series", data_dir).select(
            ["raw_id", "entry_key", "ts"]
        )
    )
    expected_rejects = [
        (raw_id, key, "ts", "not_null") for raw_id, key, ts in entries if ts is None
    ]
    assert_rows_equal(warehouse.table(layout.REJECTED_ENTRIES).read(), expected_rejects)


def test_landing_to_summary_recovers_from_crash_at_each_stage(
    spark, warehouse, datasets, tmp_path
):
    data_dir = datasets["awkward"]
    land_responses(read_table(spark, data_dir, "provider_responses"), str(tmp_path))
    job = partial(models.landing_to_summary, str(tmp_path))
    assert run_with_crashes(job, warehouse) == 6
    assert_matches_reference(job(warehouse), "landing_to_market_summary", data_dir)
    quarantine_df = warehouse.table(layout.INTRADAY_QUARANTINE).read()
    assert 0 < quarantine_df.count() == quarantine_df.distinct().count()


def test_incremental_load_updates_only_affected_days(spark, warehouse, tmp_path):
    batches = [
        {str(market_time(0, day)): entry() for day in (0, 1)},
        {str(market_time(0, 1)): entry("12")},
    ]
    for i, entries in enumerate(batches):
        response = make_response(
            i, body=json.dumps(series(entries)), finished_at=at(300 * i)
        )
        land_responses(
            make_dataframe(spark, "provider_responses", [response]), str(tmp_path)
        )
        summary_df = models.landing_to_summary(str(tmp_path), warehouse)
    assert_rows_equal(
        summary_df.select("close_price", "record_count"), [(10, 1), (12, 1)]
    )
    rewritten_df = (
        warehouse.table(layout.BARS).read_since(1).select("ts", "close_price")
    )
    assert_rows_equal(rewritten_df, [(market_time(0, 1), 12)])


def test_bars_are_deduplicated_before_checkpointing(spark, warehouse, monkeypatch):
    def record_checkpoint(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    checkpoints = []
    payload = series(
        {str(market_time(0)): entry(), str(market_time(1)): entry(volume=None)}
    )
    documents_df = make_dataframe(
        spark, "raw_intraday", [document(raw_id, payload) for raw_id in range(10)]
    )
    catalog.import_intraday(warehouse, documents_df)
    original_checkpoint = type(documents_df).checkpoint
    monkeypatch.setattr(type(documents_df), "checkpoint", record_checkpoint)
    models.update_bars(warehouse)
    bars_df, days_df = checkpoints
    assert (bars_df.count(), days_df.count()) == (2, 1)


def test_initial_and_incremental_loads_write_one_bar_file_per_day(
    uncoalesced, warehouse
):
    payload = series(
        {
            str(market_time(minute, day)): entry()
            for day in (0, 1)
            for minute in range(20)
        }
    )
    for load_number in (1, 2):
        documents_df = make_dataframe(
            uncoalesced, "raw_intraday", [document(load_number, payload)]
        )
        catalog.import_intraday(warehouse, documents_df)
        models.update_bars(warehouse)
        assert len(warehouse.table(layout.BARS).read().inputFiles()) == 2 * load_number


def test_invalid_entries_are_all_quarantined_and_still_included_in_deduplication(
    spark, warehouse
):
    # The unparseable timestamps and values are synthetic.
    first_ts = str(market_time(0))
    second_ts = str(market_time(1))
    older = document(
        1, series({first_ts: entry(volume="x"), second_ts: entry(), "noon": entry()})
    )
    newer = document(
        2, series({first_ts: entry("11"), second_ts: entry("12", volume="y")})
    )
    empty_documents = [
        document(3, series({})),
        document(4, ""),
        document(5, "", raw_data=None),
    ]
    documents_df = make_dataframe(
        spark, "raw_intraday", [older, older, newer, *empty_documents]
    )
    catalog.import_intraday(warehouse, documents_df)
    models.update_bars(warehouse)
    quarantine_df = warehouse.table(layout.INTRADAY_QUARANTINE).read()
    assert_rows_equal(quarantine_df, find_parse_errors(documents_df))
    assert_rows_equal(
        quarantine_df.select("offending_text"),
        [("x",), ("x",), ("noon",), ("noon",), ("y",)],
    )
    bars_df = warehouse.table(layout.BARS).read().select("ts", "close_price", "volume")
    assert_rows_equal(bars_df, [(market_time(0), 11, 100), (market_time(1), 12, None)])
    summary_df = warehouse.table(layout.CURRENT_SUMMARY).read()
    assert_rows_equal(
        summary_df.select("close_price", "total_volume", "record_count"), [(12, 100, 2)]
    )


def test_bars_with_null_symbol_are_stored_but_not_summarized(spark, warehouse):
    null_symbol_document = document(
        1, series({str(market_time(0)): entry()}), symbol=None
    )
    catalog.import_intraday(
        warehouse, make_dataframe(spark, "raw_intraday", [null_symbol_document])
    )
    with pytest.raises(DataQualityError, match="daily summary"):
        models.update_bars(warehouse)
    assert_rows_equal(
        warehouse.table(layout.BARS).read().select("symbol", "ts"),
        [(None, market_time(0))],
    )
    assert not warehouse.table(layout.CURRENT_SUMMARY).periods


def test_merge_bars_is_idempotent(spark, warehouse, datasets):
    data_dir = datasets["awkward"]
    bars_table = warehouse.table(layout.BARS)
    updates_df = stage_bars(read_table(spark, data_dir, "raw_intraday"))
    incremental.initialize_bars(bars_table, read_table(spark, data_dir, "staged_bars"))
    incremental.merge_bars(bars_table, updates_df)
    merged_version = bars_table.version
    incremental.merge_bars(bars_table, updates_df)
    assert bars_table.version == merged_version
    assert_matches_reference(
        bars_table.read().drop("start_figures"), "merge_staged_bars", data_dir
    )


def test_upsert_profiles_handles_out_of_order_and_replayed_batches(
    spark, warehouse, datasets
):
    documents_df = read_table(spark, datasets["awkward"], "raw_overview")
    for batch_filter in ("id >= 150", "id < 150", "id < 150"):
        profiles_df = profiles.upsert_profiles(
            warehouse, documents_df.filter(batch_filter)
        )
    assert_matches_reference(
        profiles_df, "upsert_company_profiles", datasets["awkward"]
    )


def test_archived_documents_match_originals(spark, datasets, tmp_path):
    documents_df = read_bronze(spark, datasets["awkward"])
    path = str(tmp_path / "archive")
    archive.write_archive(documents_df, path)
    archived_df = archive.read_archive(spark, path).select(
        "table_name", "id", "raw_data"
    )
    assert set(to_sorted_rows(archived_df)) < set(
        to_sorted_rows(documents_df.select(archived_df.columns))
    )
    assert (tmp_path / "archive" / "table_name=raw_overview").is_dir()
