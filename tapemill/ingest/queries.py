"""Queries over a dataset's requests and responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.ingest import attempts, requests, results
from tapemill.ingest.attempts import ATTEMPT_KEYS, CALL_KEYS
from tapemill.sources import landing
from tapemill.sources.dataset import read_for_parsing, read_table
from tapemill.sources.scratch import new_scratch_path


def read_landed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as JSON Lines and read back the three feeds, with body checksums."""
    landing_path = new_scratch_path(spark, "landing")
    landing.land_responses(
        read_for_parsing(spark, data_dir, "provider_responses"), landing_path
    )
    landed_df = (
        landing.read_intraday(spark, landing_path)
        .unionByName(landing.read_crypto(spark, landing_path))
        .unionByName(landing.read_overview(spark, landing_path))
    )
    checksum = F.sha2("body", 256).alias("body_sha256")
    return landed_df.select(
        *ATTEMPT_KEYS, "data_type", "symbol", "http_status", checksum, "requested_at"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ingest request and report the reason for any rejection."""
    return requests.build_validation_report(
        read_table(spark, data_dir, "ingest_requests")
    )


def expand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand valid requests into provider calls with their parameters."""
    calls_df = requests.build_provider_calls(
        read_table(spark, data_dir, "ingest_requests")
    )
    return calls_df.select(
        *CALL_KEYS,
        "symbol",
        "data_type",
        "provider_function",
        "bar_interval",
        "output_size",
        "market"
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch attempt as ok, throttled, malformed, HTTP error or transport error."""
    classified_df = attempts.classify(read_table(spark, data_dir, "provider_responses"))
    return classified_df.select(
        *ATTEMPT_KEYS, "symbol", "data_type", "outcome"
    ).distinct()


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's final outcome, attempt counts and elapsed time."""
    return attempts.summarize_attempts(
        read_table(spark, data_dir, "provider_responses")
    )


def route_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, returning the attempt and target bronze table for each loadable payload."""
    results_df = results.build_results_from_responses(
        read_table(spark, data_dir, "provider_responses")
    )
    return results_df.filter("records_loaded > 0").select(
        *ATTEMPT_KEYS, "symbol", "bronze_table", "ingested_at"
    )


def retry_backoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each retry against the backoff of 2, 4 and 8 seconds and the four-attempt limit."""
    return attempts.audit_backoff(read_table(spark, data_dir, "provider_responses"))
