"""Queries that backfill the streaming jobs from a dataset, restarting them between deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapemill.ingest.attempts import CALL_KEYS
from tapemill.marts.bars import BAR_KEY, BAR_VALUE_COLUMNS
from tapemill.sources import layout
from tapemill.sources.dataset import read_for_parsing, read_table
from tapemill.sources.warehouse import Warehouse
from tapemill.streaming import breakouts, deadlines, ingest, prices, staleness, success
from tapemill.streaming.runner import StreamStarter, replay

_ARRIVAL_COLUMNS = {
    "ingest_requests": "submitted_at",
    "provider_responses": "finished_at",
}


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into bronze and the ingestion log, and return the log."""
    warehouse = _backfill(spark, data_dir, ingest.start_ingest, "provider_responses")
    output_columns = [
        "symbol",
        "data_type",
        "success",
        "records_loaded",
        "bronze_table",
        "ingested_at",
    ]
    return (
        warehouse.table(layout.INGESTION_LOG).read().select(*CALL_KEYS, *output_columns)
    )


def stream_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming documents and deduplicate bars against the table's full history."""
    start_stream = partial(prices.start_distinct_bars, horizon=None)
    warehouse = _backfill(spark, data_dir, start_stream, "raw_intraday")
    return prices.read_distinct_bars(warehouse).select(
        *BAR_KEY, "raw_id", *BAR_VALUE_COLUMNS
    )


def stream_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily summary current as new, late and revised bars land."""
    warehouse = _backfill(spark, data_dir, prices.start_summary, "staged_bars")
    return warehouse.table(layout.CURRENT_SUMMARY).read()


def stream_crypto_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per coin and day as overlapping documents arrive."""
    warehouse = _backfill(spark, data_dir, prices.start_crypto, "raw_crypto_daily")
    return warehouse.table(layout.CRYPTO_DAILY).read()


def stream_success_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes and failures over 24-hour sliding windows that advance hourly."""
    warehouse = _backfill(
        spark, data_dir, success.start_success_windows, "ingestion_log"
    )
    return warehouse.table(layout.SUCCESS_WINDOWS).read()


def stream_stale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert after 15 minutes without a load, and close it when loads resume."""
    warehouse = _backfill(
        spark, data_dir, staleness.start_stale_alerts, "ingestion_log"
    )
    return staleness.read_stale_alerts(warehouse)


def stream_request_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requests received all their data within the 120-second task timeout."""
    table_names = "ingest_requests", "provider_responses"
    warehouse = _backfill(spark, data_dir, deadlines.start_deadlines, *table_names)
    return warehouse.table(layout.REQUEST_DEADLINES).read()


def stream_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per symbol, day and side when a bar closes outside the known 52-week range."""
    ranges = breakouts.get_latest_daily_ranges(
        read_for_parsing(spark, data_dir, "raw_overview")
    )
    start_stream = partial(breakouts.start_breakouts, ranges=ranges)
    return (
        _backfill(spark, data_dir, start_stream, "staged_bars")
        .table(layout.RANGE_BREAKOUTS)
        .read()
    )


def _backfill(
    spark: SparkSession, data_dir: str, start_stream: StreamStarter, *table_names: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    tables = [
        (read_table(spark, data_dir, name), _ARRIVAL_COLUMNS.get(name, "ingested_at"))
        for name in table_names
    ]
    replay(partial(start_stream, warehouse=warehouse), tables)
    return warehouse
