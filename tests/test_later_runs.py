"""Test that incremental runs lose no input and scale with changed data rather than table size."""

import json
import os
from functools import partial

import pytest

from tapemill import feeds
from tapemill.ingest.results import build_results_from_responses
from tapemill.operators import joins
from tapemill.plans import bronze, incremental, ingest, models, schedule
from tapemill.sources import layout, tables
from tapemill.sources.landing import LandingZone, land_responses
from tapemill.streaming import prices
from tapemill.streaming.ingest import start_ingest
from tests.compare import assert_rows_equal
from tests.crashes import SimulatedCrash, crash_after_first_commit, run_with_crashes
from tests.metrics import measure_shuffle_rows
from tests.rows import (
    MARKET_OPEN,
    THROTTLE_BODY,
    at,
    bar,
    market_time,
    document,
    entry,
    make_dataframe,
    write_landing_files,
    make_probe,
    make_request,
    make_response,
    series,
)


def corrupt_landed_files(landing_dir) -> None:
    """Corrupt landing files, preserving size and timestamps, so that any reread is detectable."""
    for file in (
        path for path in landing_dir.rglob("*") if path.suffix in (".parquet", ".json")
    ):
        file_stat = file.stat()
        file.write_bytes(b"?" * file_stat.st_size)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def get_table_versions(warehouse) -> list:
    return [warehouse.table(spec).version for spec in layout.ALL_TABLES]


def stored(warehouse):
    return bronze.read_stored_documents(warehouse).select("request_id", "raw_data")


def test_ingest_reads_each_file_once_regardless_of_arrival_order(warehouse, tmp_path):
    batches = [
        (
            [make_request(1, ["AAA"]), make_request(2, ["AAA"])],
            [make_response(1, 1, "1"), make_response(3, 1, "3")],
        ),
        ([make_request(3, ["AAA"])], [make_response(2, 2, "2")]),
    ]
    for requests, responses in batches:
        zones = write_landing_files(
            tmp_path / "a b", ingest_requests=requests, provider_responses=responses
        )
        log_df = ingest.ingest_requests(*zones, warehouse)
        corrupt_landed_files(tmp_path)
    assert_rows_equal(
        log_df.select("request_id", "success"), [(1, True), (2, True), (3, True)]
    )
    assert_rows_equal(stored(warehouse), [(1, "1"), (2, "2"), (3, "3")])
    versions_before_rerun = get_table_versions(warehouse)
    ingest.ingest_requests(*zones, warehouse)
    assert get_table_versions(warehouse) == versions_before_rerun


def test_load_and_summary_jobs_read_each_file_once(spark, warehouse, tmp_path):
    for i in (0, 1):
        (zone,) = write_landing_files(
            tmp_path, provider_responses=[make_response(i, data_type="overview")]
        )
        ingest.load_responses(zone, warehouse)
        response = make_response(
            10 + i, body=json.dumps(series({str(market_time(i)): entry()}))
        )
        land_responses(
            make_dataframe(spark, "provider_responses", [response]),
            str(tmp_path / "lines"),
        )
        summary_df = models.landing_to_summary(str(tmp_path / "lines"), warehouse)
        corrupt_landed_files(tmp_path)
    assert_rows_equal(
        stored(warehouse).select("request_id"), [(0,), (1,), (10,), (11,)]
    )
    assert_rows_equal(summary_df.select("record_count"), [(2,)])
    assert not warehouse.table(layout.CORRUPT_RECORDS).periods


def test_scheduled_run_split_across_batches_matches_single_batch_result(
    warehouse, tmp_path
):
    def run_schedule(requests=(), responses=(), probes=(), inject_crashes=False):
        inputs = {"ingest_requests": requests, "provider_responses": responses}
        job = partial(
            schedule.carry_out_runs,
            *write_landing_files(tmp_path, **inputs, health_probes=probes),
        )
        run_with_crashes(job, warehouse) if inject_crashes else job(warehouse)
        corrupt_landed_files(tmp_path)
        return warehouse.table(layout.SCHEDULED_RUNS).read()

    first_try, retry = (
        make_request(n, ["AAA"], run_id=1, submitted_at=at(120 * n)) for n in (1, 2)
    )
    report_df = run_schedule(
        [first_try],
        [make_response(1, 1, THROTTLE_BODY), make_response(3)],
        [make_probe(1, run_id=1)],
    )
    assert_rows_equal(report_df, [(1, "healthy", 1, 1, 1, True)])
    assert_rows_equal(
        warehouse.table(layout.RECOVERY_SYMBOLS).read(), [(1, "intraday", "AAA")]
    )

    crypto_request = make_request(3, ["BTC"], run_id=1, data_type="crypto")
    assert_rows_equal(
        run_schedule([retry, crypto_request], [make_response(2)]),
        [(1, "healthy", 2, 0, 3, False)],
    )
    assert_rows_equal(stored(warehouse), [(2, "{}"), (3, "{}")])
    assert_rows_equal(warehouse.table(layout.RECOVERY_SYMBOLS).read(), [])

    report_df = run_schedule(responses=[make_response(1, 2, "1")], inject_crashes=True)
    assert_rows_equal(report_df, [(1, "healthy", 2, 0, 2, False)])
    assert_rows_equal(stored(warehouse), [(1, "1"), (3, "{}")])
    log_df = warehouse.table(layout.INGESTION_LOG).read()
    assert_rows_equal(log_df.select("request_id", "attempt"), [(1, 2), (3, 1)])


def test_refresh_includes_tied_and_late_bars_and_updates_only_affected_days(
    warehouse, tmp_path
):
    (zone,) = write_landing_files(
        tmp_path, staged_bars=[bar(market_time(0)), bar(market_time(0, days=1))]
    )
    incremental.initialize_summary(zone, warehouse)
    late_fields = {"raw_id": 3, "ingested_at": at(-86_400)}
    new_bars = [
        bar(market_time(1), raw_id=2),
        bar(market_time(2), **late_fields),
        bar(market_time(0), symbol="B", **late_fields),
    ]
    for _ in range(2):
        summary_df = incremental.refresh_summary(
            *write_landing_files(tmp_path, staged_bars=new_bars), warehouse
        )
    columns = ["symbol", "record_count", "refreshed"]
    expected_changes = [("AAA", 3, True), ("B", 1, True)]
    assert_rows_equal(
        summary_df.select(columns), [*expected_changes, ("AAA", 1, False)]
    )
    table = warehouse.table(layout.REFRESHED_SUMMARY)
    assert table.version.number == 2
    assert_rows_equal(table.read_since(1).select(columns), expected_changes)


def test_merge_action_is_relative_to_initial_snapshot_not_previous_merge(
    spark, warehouse
):
    def make_batch(raw_id: int, *closes):
        rows = [
            bar(market_time(minute), close, raw_id=raw_id)
            for minute, close in enumerate(closes)
        ]
        return make_dataframe(spark, "staged_bars", rows)

    bars_table = warehouse.table(layout.BARS)
    incremental.initialize_bars(bars_table, make_batch(1, 10, None, 10))
    incremental.merge_bars(bars_table, make_batch(2, 11, 11, 10, 10))
    incremental.merge_bars(bars_table, make_batch(3, 11, None, 12, 12))
    expected = [(11, "revised"), (None, "unchanged"), (12, "revised"), (12, "inserted")]
    assert_rows_equal(bars_table.read().select("close_price", "merge_action"), expected)


@pytest.mark.parametrize("backfilled", [False, True])
def test_merge_on_read_shuffles_only_overlapping_symbol_days(
    spark, warehouse, backfilled
):
    base_bars = [
        bar(market_time(minute), symbol=symbol)
        for symbol in "ABCDE"
        for minute in range(20)
    ]
    batches = [base_bars, [bar(market_time(20), symbol="B")]]
    bars_table = warehouse.table(layout.BARS)
    for batch in reversed(batches) if backfilled else batches:
        incremental.merge_bars(bars_table, make_dataframe(spark, "staged_bars", batch))
    assert bars_table.read().count() == 101
    assert max(measure_shuffle_rows(bars_table.read())) == 21


def test_batch_above_broadcast_threshold_shuffles_only_affected_symbol_days(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    base_bars = [
        bar(market_time(minute), symbol=symbol)
        for symbol in "ABCDE"
        for minute in range(20)
    ]
    bars_table = warehouse.table(layout.BARS)
    incremental.initialize_bars(
        bars_table, make_dataframe(spark, "staged_bars", base_bars)
    )
    matched_df = bars_table.matching(
        make_dataframe(spark, "staged_bars", [bar(market_time(3), symbol="B")])
    )
    assert_rows_equal(matched_df.select("symbol", "ts"), [("B", market_time(3))])
    assert max(measure_shuffle_rows(matched_df)) == 20


@pytest.mark.parametrize("slots", [1, 2**20])
def test_merged_bars_with_null_or_duplicate_keys_are_deduplicated(
    spark, warehouse, monkeypatch, slots
):
    def make_batch(raw_id: int, *keys: tuple):
        rows = [bar(ts, raw_id, symbol=symbol, raw_id=raw_id) for symbol, ts in keys]
        return make_dataframe(spark, "staged_bars", rows * 2)

    monkeypatch.setattr(tables, "CLUSTER_SLOTS", slots)
    first = ("A", market_time(0))
    second = ("A", market_time(1))
    other_symbol = ("B", market_time(0))
    null_symbol = (None, market_time(0))
    null_ts = ("A", None)
    all_null = (None, None)
    bars_table = warehouse.table(layout.BARS)
    incremental.initialize_bars(
        bars_table,
        make_batch(1, first, second, other_symbol, null_symbol, null_ts, all_null),
    )
    for updates_df in (
        make_batch(2, first, null_symbol, null_ts),
        make_batch(3),
        make_batch(4, first),
    ):
        incremental.merge_bars(bars_table, updates_df)
    expected = [(*key, 1, "unchanged") for key in (second, other_symbol, all_null)]
    expected += [
        (*first, 4, "revised"),
        (*null_symbol, 2, "inserted"),
        (*null_ts, 2, "inserted"),
    ]
    assert_rows_equal(
        bars_table.read().select("symbol", "ts", "raw_id", "merge_action"), expected
    )


def test_one_new_bar_writes_one_bar_and_one_summary_row(spark, warehouse):
    base_bars = [
        bar(market_time(minute), symbol=symbol)
        for symbol in "ABC"
        for minute in range(3)
    ]
    for batch in (base_bars, [bar(market_time(3), symbol="B")]):
        prices.apply_bars(warehouse, make_dataframe(spark, "staged_bars", batch))
    for spec in (layout.BARS, layout.CURRENT_SUMMARY):
        assert_rows_equal(
            warehouse.table(spec).changed_since(1).select("symbol"), [("B",)]
        )
    warehouse.publish(layout.CURRENT_SUMMARY)
    published_df = spark.table(warehouse.catalog_name(layout.CURRENT_SUMMARY))
    assert_rows_equal(
        published_df.select("symbol", "record_count"), [("A", 3), ("B", 4), ("C", 3)]
    )


def test_crypto_upsert_is_idempotent(spark, warehouse):
    daily_series = {
        str(MARKET_OPEN.date()): dict.fromkeys(feeds.CRYPTO_KEYS.values(), "1")
    }
    documents_df = make_dataframe(
        spark,
        "raw_crypto_daily",
        [document(1, {feeds.CRYPTO_SERIES_KEY: daily_series})],
    )
    for _ in range(2):
        incremental.upsert_coin_days(warehouse, documents_df)
    assert warehouse.table(layout.CRYPTO_DAILY).version.number == 1


def test_files_scanned_per_batch_do_not_grow_with_history(
    spark, warehouse, monkeypatch
):
    def make_calls(*request_ids: int):
        return spark.createDataFrame(
            [(n, 0) for n in request_ids], "request_id long, pos int"
        )

    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PERIOD", 3)
    table = warehouse.table(layout.ANSWERED_CALLS)
    first_new_id = 50 * tables.IDS_PER_RANGE
    table.append(make_calls(*range(0, first_new_id, tables.IDS_PER_RANGE)))
    for request_id in range(first_new_id, first_new_id + 5):
        table.append(make_calls(request_id))
    assert len(table.read().inputFiles()) == 51
    assert len(table.candidates(make_calls(0, first_new_id + 4)).inputFiles()) == 2
    assert_rows_equal(
        table.matching(make_calls(0, first_new_id + 4, first_new_id + 5)),
        [(0, 0), (first_new_id + 4, 0)],
    )


def test_bronze_compacts_past_week_without_restaging_it(spark, warehouse, monkeypatch):
    def load_response(request_id: int, week: int) -> tables.Table:
        response = make_response(request_id, finished_at=at(7 * 86_400 * week))
        responses_df = make_dataframe(spark, "provider_responses", [response])
        bronze.append_documents(
            warehouse, build_results_from_responses(responses_df), responses_df
        )
        return warehouse.table(layout.RAW_INTRADAY)

    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PERIOD", 2)
    load_response(1, week=0)
    raw_table = load_response(2, week=0)
    _, progress = bronze.read_unstaged_documents(raw_table, {})
    assert len(raw_table.version.folders) == 2

    # If a crash interrupts compaction, the next load completes it.
    with pytest.raises(SimulatedCrash), crash_after_first_commit():
        load_response(3, week=1)
    raw_table = load_response(4, week=1)
    assert (len(raw_table.version.folders), len(raw_table.periods)) == (3, 2)
    assert_rows_equal(raw_table.read().select("request_id"), [(1,), (2,), (3,), (4,)])
    assert_rows_equal(
        bronze.read_unstaged_documents(raw_table, progress)[0].select("request_id"),
        [(3,), (4,)],
    )


def test_stream_quarantines_truncated_lines_and_continues(warehouse, tmp_path):
    # Synthetic, intentionally truncated record with a dummy access key.
    truncated_line = (
        '{"request_id": 9, "error_text": "?apikey=made-up", "data_type": "overv'
    )
    for i in (1, 2):
        valid_line = json.dumps(make_response(i), default=lambda ts: ts.isoformat())
        (tmp_path / f"{i}.json").write_text(
            f"{truncated_line}\n{valid_line}\n" if i == 1 else valid_line
        )
        start_ingest(LandingZone(str(tmp_path), "json"), warehouse).awaitTermination()
    assert_rows_equal(stored(warehouse), [(1, "{}"), (2, "{}")])
    ingest.load_responses(LandingZone(str(tmp_path), "json"), warehouse)
    ((file, line),) = warehouse.table(layout.CORRUPT_RECORDS).read().collect()
    assert file.endswith("1.json") and line == truncated_line.replace("made-up", "***")
