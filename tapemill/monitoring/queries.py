"""Monitoring reports over a dataset's ingestion log, health probes and provider responses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapemill.monitoring import budget, incidents, panels
from tapemill.sources.dataset import read_table

AS_OF = datetime(2026, 3, 17, 20, tzinfo=UTC)


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest provider and warehouse probe status and the last successful ingestion."""
    return panels.health(
        read_table(spark, data_dir, "health_probes"), _read_log(spark, data_dir)
    )


def last_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of the latest successful ingestion of any symbol."""
    return panels.get_last_success(_read_log(spark, data_dir))


def data_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each symbol's staleness: green under 5 minutes, yellow under 15, otherwise red."""
    return panels.freshness(_read_log(spark, data_dir), as_of)


def success_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report successes and failures in the last 24 hours, per data type and overall."""
    return panels.success_rates(_read_log(spark, data_dir), as_of)


def ingest_latency_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's call-to-commit latency with its rolling one-hour mean."""
    return panels.rolling_latency(_read_log(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 load latency per data type and day."""
    return panels.latency_percentiles(_read_log(spark, data_dir))


def recent_ingestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest ingestion results."""
    return panels.get_latest_results(_read_log(spark, data_dir))


def call_budget_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fetcher's hourly attempts with its call budget, and count throttled attempts."""
    responses = read_table(spark, data_dir, "provider_responses")
    return budget.compute_budget_usage(
        responses, read_table(spark, data_dir, "request_fetchers")
    )


def failed_ingestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed ingestion results, with access keys masked."""
    return incidents.failed_calls(_read_log(spark, data_dir))


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged request succeeded, and which of its symbols failed."""
    return incidents.get_request_outcomes(_read_log(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's streaks of consecutive failed fetches, with the time to recovery."""
    return incidents.find_failure_streaks(_read_log(spark, data_dir))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report provider and warehouse outages, with the calls affected by each."""
    return incidents.detect_outages(
        read_table(spark, data_dir, "health_probes"), _read_log(spark, data_dir)
    )


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingestion_log")
