"""Check that streaming jobs produce the same tables regardless of arrival order or replays."""

import json
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.plans.bronze import require_unique_ids, read_stored_documents
from tapemill.plans.incremental import upsert_coin_days
from tapemill.plans.models import update_models
from tapemill.sources import layout
from tapemill.sources.dataset import read_table
from tapemill.sources.landing import LandingZone, land_responses
from tapemill.streaming import (
    breakouts,
    deadlines,
    ingest,
    prices,
    queries,
    staleness,
    success,
)
from tests.compare import (
    assert_matches_reference,
    assert_rows_equal,
    to_sorted_rows,
    run_reference_sql,
)
from tests.crashes import run_with_crashes
from tests.rows import (
    make_arrow_table,
    at,
    market_time,
    document,
    entry,
    make_dataframe,
    make_response,
    result,
    series,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def awkward(datasets):
    return datasets["awkward"]


def make_out_of_order_batches(spark, data_dir: str, table_name: str) -> list:
    """Split a table by row hash into three out-of-order batches, then replay the first."""
    df = read_table(spark, data_dir, table_name)
    return [
        df.filter(F.pmod(F.xxhash64(*df.columns), 3) == bucket)
        for bucket in (0, 1, 2, 0)
    ]


def test_ingest_matches_reference_sql(spark, warehouse, awkward):
    for batch_df in make_out_of_order_batches(spark, awkward, "provider_responses"):
        ingest.apply_responses(warehouse, batch_df)
    expected_log = run_reference_sql("stream_ingest", awkward)
    assert_rows_equal(
        warehouse.table(layout.INGESTION_LOG).read().select(expected_log.column_names),
        expected_log,
    )
    documents_df = read_stored_documents(warehouse).select(
        "request_id", "pos", "table_name", "ingested_at"
    )
    assert_rows_equal(
        documents_df,
        run_reference_sql("route_payloads", awkward).drop_columns(
            ["attempt", "symbol"]
        ),
    )
    require_unique_ids(warehouse)


def test_earlier_attempt_replaces_stored_document_despite_crashes(spark, warehouse):
    ingest.apply_responses(
        warehouse,
        make_dataframe(spark, "provider_responses", [make_response(1, 3, "3")]),
    )
    earlier_attempt_df = make_dataframe(
        spark, "provider_responses", [make_response(1, 2, "2")]
    )
    assert (
        run_with_crashes(
            partial(ingest.apply_responses, responses=earlier_attempt_df), warehouse
        )
        == 2
    )
    assert_rows_equal(read_stored_documents(warehouse).select("raw_data"), [("2",)])
    assert_rows_equal(
        warehouse.table(layout.INGESTION_LOG).read().select("attempt"), [(2,)]
    )


def test_running_ingest_picks_up_new_json_lines_files(spark, warehouse, tmp_path):
    land_responses(
        make_dataframe(spark, "provider_responses", [make_response(1, body="{")]),
        str(tmp_path),
    )
    query = ingest.start_ingest(
        LandingZone(str(tmp_path), "json"), warehouse, every="1 second"
    )
    try:
        query.processAllAvailable()
        land_responses(
            make_dataframe(spark, "provider_responses", [make_response(1, 2)]),
            str(tmp_path),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    log_df = warehouse.table(layout.INGESTION_LOG).read()
    assert_rows_equal(log_df.select("attempt", "success"), [(2, True)])


def make_responses_for_all_feeds(request_id: int, value: int) -> list[dict]:
    """Build one response per feed, finishing at second ``request_id``, with ``value`` for prices and metrics."""
    crypto_entry = dict.fromkeys(feeds.CRYPTO_KEYS.values(), value)
    payloads = {
        "intraday": series(
            {
                str(market_time(0)): entry(value),
                str(market_time(request_id)): entry(value),
            }
        ),
        "crypto": {feeds.CRYPTO_SERIES_KEY: {"2026-03-16": crypto_entry}},
        "overview": {"Symbol": "AAA", "EPS": value},
    }
    return [
        make_response(
            request_id,
            body=json.dumps(payload),
            pos=pos,
            data_type=data_type,
            finished_at=at(request_id),
        )
        for pos, (data_type, payload) in enumerate(payloads.items())
    ]


def assert_models(warehouse, expected_value: int, expected_bar_count: int) -> None:
    summary_df = warehouse.table(layout.CURRENT_SUMMARY).read()
    assert_rows_equal(
        summary_df.select("open_price", "record_count"),
        [(expected_value, expected_bar_count)],
    )
    assert_rows_equal(
        warehouse.table(layout.CRYPTO_DAILY).read().select("close_usd"),
        [(expected_value,)],
    )
    assert_rows_equal(
        warehouse.table(layout.COMPANY_PROFILES).read().select("eps"),
        [(expected_value,)],
    )


def test_ingest_propagates_revised_and_late_data_to_models(warehouse, tmp_path):
    for request_id, value, expected_value, expected_bar_count in [
        (2, 20, 20, 2),
        (3, 30, 30, 3),
        (1, 10, 30, 4),
    ]:
        responses = make_arrow_table(
            "provider_responses", make_responses_for_all_feeds(request_id, value)
        )
        pq.write_table(responses, tmp_path / f"{request_id}.parquet")
        ingest.start_ingest(
            LandingZone(str(tmp_path)), warehouse, with_models=True
        ).awaitTermination()
        assert_models(warehouse, expected_value, expected_bar_count)


def test_update_models_recovers_from_crashes_and_is_idempotent(spark, warehouse):
    responses_df = make_dataframe(
        spark, "provider_responses", make_responses_for_all_feeds(1, 10)
    )
    ingest.apply_responses(warehouse, responses_df)
    assert run_with_crashes(update_models, warehouse) == 4
    assert_models(warehouse, 10, 2)
    versions = [warehouse.table(spec).version for spec in layout.ALL_TABLES]
    update_models(warehouse)
    assert [warehouse.table(spec).version for spec in layout.ALL_TABLES] == versions


def test_crypto_upsert_matches_reference_sql(spark, warehouse, awkward):
    for batch_df in make_out_of_order_batches(spark, awkward, "raw_crypto_daily"):
        upsert_coin_days(warehouse, batch_df)
    assert_matches_reference(
        warehouse.table(layout.CRYPTO_DAILY).read(), "stream_crypto_upsert", awkward
    )


def test_success_windows_match_reference_sql(spark, warehouse, awkward):
    for batch_df in make_out_of_order_batches(spark, awkward, "ingestion_log"):
        run_with_crashes(partial(success.apply_results, log=batch_df), warehouse)
        warehouse.table(layout.COUNTED_CALLS).compact()
    windows_df = warehouse.table(layout.SUCCESS_WINDOWS).read()
    assert_matches_reference(windows_df, "stream_success_windows", awkward)


def test_stale_alerts_match_reference_sql(spark, warehouse, awkward):
    for batch_df in make_out_of_order_batches(spark, awkward, "ingestion_log"):
        staleness.apply_loads(warehouse, batch_df)
    assert_matches_reference(
        staleness.read_stale_alerts(warehouse), "stream_stale_alerts", awkward
    )


def test_stale_alert_is_raised_then_closed_then_retracted_by_late_data(
    spark, warehouse
):
    steps = [
        (result(1, 0), []),
        (result(2, 900, False, symbol="other"), [("AAA", at(0), at(900), None)]),
        (result(3, 1000), [("AAA", at(0), at(900), at(1000))]),
        (result(4, 500), []),
    ]
    for row, expected_alerts in steps:
        staleness.apply_loads(warehouse, make_dataframe(spark, "ingestion_log", [row]))
        assert_rows_equal(staleness.read_stale_alerts(warehouse), expected_alerts)


def test_request_deadlines_match_reference_sql(spark, warehouse, awkward):
    batches = [
        make_out_of_order_batches(spark, awkward, name)
        for name in ("ingest_requests", "provider_responses")
    ]
    for requests_df, responses_df in zip(*batches):
        batch_df = deadlines.call_events(requests_df, responses_df)
        run_with_crashes(partial(deadlines.apply_events, batch=batch_df), warehouse)
    deadlines_df = warehouse.table(layout.REQUEST_DEADLINES).read()
    assert_matches_reference(deadlines_df, "stream_request_deadlines", awkward)


def test_range_breakouts_match_reference_sql(spark, warehouse, awkward):
    ranges_df = breakouts.get_latest_daily_ranges(
        read_table(spark, awkward, "raw_overview")
    )
    for batch_df in make_out_of_order_batches(spark, awkward, "staged_bars"):
        breakouts.apply_closes(warehouse, batch_df, ranges_df)
    alerts_df = warehouse.table(layout.RANGE_BREAKOUTS).read()
    assert_matches_reference(alerts_df, "stream_range_breakouts", awkward)


def test_each_bar_is_emitted_once_and_matches_a_source_record(spark, data_dir):
    emitted_df = queries.stream_distinct_bars(spark, data_dir)
    source_rows = to_sorted_rows(
        run_reference_sql("stage_intraday_bars", data_dir).select(emitted_df.columns)
    )
    assert set(to_sorted_rows(emitted_df)) <= set(source_rows)
    assert_rows_equal(
        emitted_df.select("symbol", "ts"), {row[:2] for row in source_rows}
    )


def test_deduplication_state_expires_after_horizon(warehouse, tmp_path):
    arrivals = [(0, 0), (0.5, 0), (5, 1), (5.1, 0)]
    for raw_id, (ingest_hour, bar_minute) in enumerate(arrivals):
        raw_row = document(
            raw_id,
            series({str(market_time(bar_minute)): entry()}),
            ingested_at=at(3600 * ingest_hour),
        )
        pq.write_table(
            make_arrow_table("raw_intraday", [raw_row]), tmp_path / f"{raw_id}.parquet"
        )
        query = prices.start_distinct_bars(
            LandingZone(str(tmp_path)), warehouse, horizon=HOUR
        )
        query.awaitTermination()
    assert_rows_equal(
        prices.read_distinct_bars(warehouse).select("raw_id"), [(0,), (2,), (3,)]
    )


def test_each_bar_is_emitted_once_when_batch_contains_late_duplicate(
    warehouse, tmp_path
):
    def make_intraday_document(
        raw_id: int, ingest_hour: float, *bar_minutes: int
    ) -> dict:
        entries = {
            str(market_time(minute)): entry(str(raw_id)) for minute in bar_minutes
        }
        return document(raw_id, series(entries), ingested_at=at(3600 * ingest_hour))

    batches = (
        [make_intraday_document(1, 9, 0)],
        [make_intraday_document(2, 9, 0)],
        [make_intraday_document(3, 0, 1), make_intraday_document(4, 9.5, 0, 1, 2)],
    )
    for batch_index, documents in enumerate(batches):
        pq.write_table(
            make_arrow_table("raw_intraday", documents),
            tmp_path / f"{batch_index}.parquet",
        )
        query = prices.start_distinct_bars(
            LandingZone(str(tmp_path)), warehouse, horizon=HOUR
        )
        query.awaitTermination()
    emitted_df = prices.read_distinct_bars(warehouse).select(
        "ts", "raw_id", "close_price"
    )
    assert_rows_equal(
        emitted_df,
        [(market_time(0), 1, 1), (market_time(1), 4, 4), (market_time(2), 4, 4)],
    )


def test_batch_replay_adds_no_duplicates_after_state_expires(spark, warehouse):
    documents = [
        document(n, series({str(market_time(n)): entry()}), ingested_at=at(9000 * n))
        for n in (0, 1)
    ]
    for _ in range(2):
        prices.append_new_bars(
            warehouse, make_dataframe(spark, "raw_intraday", documents), 0, HOUR
        )
    assert_rows_equal(
        prices.read_distinct_bars(warehouse).select("raw_id"), [(0,), (1,)]
    )
