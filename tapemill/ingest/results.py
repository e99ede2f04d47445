"""Build the per-call results recorded in the ingestion log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.functions.columns import lookup, mask_access_keys
from tapemill.ingest.attempts import CALL_KEYS, deciding_attempts
from tapemill.ingest.requests import build_provider_calls

CALL_DETAIL_COLUMNS = [*CALL_KEYS, "run_id", "symbol", "data_type", "submitted_at"]


def build_results_from_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one result per call of each valid request. Unattempted calls count as failures."""
    return build_results_from_calls(build_provider_calls(requests), responses)


def build_results_from_calls(calls_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one result per call. ``calls_df`` must contain ``CALL_DETAIL_COLUMNS``."""
    calls_df = calls_df.select(CALL_DETAIL_COLUMNS)
    outcomes_df = deciding_attempts(responses).drop("symbol", "data_type")
    resolved_df = calls_df.join(outcomes_df, CALL_KEYS, "left").withColumns(
        {
            "outcome": F.coalesce("outcome", F.lit("not_attempted")),
            "finished_at": F.coalesce("finished_at", "submitted_at"),
        }
    )
    return _as_results(resolved_df)


def build_results_from_responses(responses: DataFrame) -> DataFrame:
    """Return one result per attempted call, for responses that arrive without their requests."""
    null_run_id = F.lit(None).cast("bigint")
    return _as_results(deciding_attempts(responses).withColumn("run_id", null_run_id))


def _as_results(resolved_df: DataFrame) -> DataFrame:
    """Route resolved calls to their ``bronze_table`` and build error messages for failures.

    A successful fetch counts as a success even if its document cannot be loaded.
    """
    is_success = F.col("outcome") == "ok"
    is_loadable = is_success & (F.length("symbol") <= feeds.MAX_SYMBOL_LENGTH)
    bronze_tables = {feed.data_type: feed.bronze_table for feed in feeds.FEEDS}
    status = F.concat(F.lit("status "), F.col("http_status").cast("string"))
    error_detail = F.nullif(mask_access_keys("error_text", any_case=True), F.lit(""))
    target_table = F.when(is_loadable, lookup(F.col("data_type"), bronze_tables))
    return resolved_df.withColumn("bronze_table", target_table).select(
        *CALL_KEYS,
        "run_id",
        "symbol",
        "data_type",
        F.col("bronze_table").isNotNull().cast("bigint").alias("records_loaded"),
        is_success.alias("success"),
        F.when(~is_success, F.concat_ws(": ", "outcome", status, error_detail)).alias(
            "error_text"
        ),
        "requested_at",
        F.col("finished_at").alias("ingested_at"),
        "attempt",
        "bronze_table",
    )
