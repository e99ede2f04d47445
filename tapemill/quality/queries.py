"""Data quality reports for a dataset."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.ingest.attempts import CALL_KEYS
from tapemill.ingest.requests import explode_symbols
from tapemill.marts.bars import BAR_KEY, current_bars
from tapemill.operators import constraints
from tapemill.operators.joins import join_lookup
from tapemill.quality import bars, payloads, polls
from tapemill.sources.dataset import read_bronze, read_for_parsing, read_table
from tapemill.staging import intraday

BRONZE_COMPLETE_FROM = datetime(2026, 3, 13, tzinfo=UTC)


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls and bars that would violate a not-null or symbol length constraint."""
    max_lengths = {"symbol": feeds.MAX_SYMBOL_LENGTH}
    calls = explode_symbols(read_table(spark, data_dir, "ingest_requests"))
    documents = read_for_parsing(spark, data_dir, "raw_intraday")
    entries = intraday.extract_bar_entries(documents, with_fields=False)
    rule_cols = ["column_name", "rule_name"]
    call_violations = constraints.find_column_violations(
        calls, ["symbol", "data_type"], max_lengths
    ).selectExpr(
        "'calls' AS row_set",
        "request_id AS row_id",
        "CAST(pos AS string) AS item",
        *rule_cols
    )
    bar_violations = constraints.find_column_violations(
        entries, BAR_KEY, max_lengths
    ).selectExpr(
        "'bars' AS row_set", "raw_id AS row_id", "entry_key AS item", *rule_cols
    )
    return call_violations.unionByName(bar_violations)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the staged bars, the ingestion log and each bronze table."""
    documents = read_bronze(spark, data_dir)
    document_key = ["table_name", "id"]
    # Documents are large, so only compare those with duplicate IDs.
    duplicate_ids = constraints.find_duplicate_keys(documents, document_key)
    duplicate_documents = join_lookup(
        documents, duplicate_ids, document_key, "left_semi"
    )
    report = constraints.describe_duplicate_keys(
        duplicate_documents, ["id"], ["table_name"]
    )
    for name, key_cols in {"staged_bars": BAR_KEY, "ingestion_log": CALL_KEYS}.items():
        duplicates = constraints.describe_duplicate_keys(
            read_table(spark, data_dir, name), key_cols
        )
        report = report.unionByName(duplicates.withColumn("table_name", F.lit(name)))
    return report


def scan_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bronze tables per symbol and ingestion date."""
    return payloads.build_inventory(read_bronze(spark, data_dir))


def reconcile_log_with_bronze(
    spark: SparkSession, data_dir: str, complete_from: datetime = BRONZE_COMPLETE_FROM
) -> DataFrame:
    """Reconcile the loaded document counts in the ingestion log with the bronze tables."""
    log = read_table(spark, data_dir, "ingestion_log")
    return payloads.reconcile(log, read_bronze(spark, data_dir), complete_from)


def payload_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bronze document is usable and matches the requested symbol."""
    return payloads.classify_payloads(read_bronze(spark, data_dir, for_parsing=True))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: payload keys and JSON types, with first and last seen timestamps."""
    return payloads.build_key_catalogue(read_bronze(spark, data_dir, for_parsing=True))


def refetch_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much overlapping polls inflate each symbol's daily volume and bar count."""
    return bars.inflation(read_table(spark, data_dir, "staged_bars"))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of bars that the provider revised between polls."""
    return bars.find_revisions(read_table(spark, data_dir, "staged_bars"))


def bar_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with invalid prices or volume."""
    return bars.find_sanity_violations(
        current_bars(read_table(spark, data_dir, "staged_bars"))
    )


def detect_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that deviate by more than 10% from the median of neighbouring closes."""
    return bars.find_bad_ticks(current_bars(read_table(spark, data_dir, "staged_bars")))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading days that need a backfill for each symbol."""
    return bars.find_calendar_gaps(read_table(spark, data_dir, "staged_bars"))


def interval_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the provider's 5- to 60-minute bar volumes with the one-minute bars they span."""
    documents = read_for_parsing(spark, data_dir, "raw_intraday")
    return bars.compare_intervals(intraday.stage_intervals(documents))


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's trading periods that no poll covered, so their bars were never fetched."""
    return polls.find_coverage_gaps(read_for_parsing(spark, data_dir, "raw_intraday"))


def poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the intraday polls that returned at least one new bar, per symbol and day."""
    return polls.daily_yield(read_for_parsing(spark, data_dir, "raw_intraday"))
