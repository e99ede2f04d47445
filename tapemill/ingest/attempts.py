"""Classify fetch attempts and resolve each call's final outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.functions.columns import evaluate_once, first_matching_label
from tapemill.functions.documents import is_json, parse_members
from tapemill.functions.times import MICROS_PER_SECOND, micros_between
from tapemill.operators.ranking import first_per_key

CALL_KEYS = ["request_id", "pos"]
ATTEMPT_KEYS = [*CALL_KEYS, "attempt"]


def classify(responses: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each response and drop its body.

    Bodies are parsed and dropped in the stage that reads them, so they are never shuffled.
    """
    status = F.col("http_status")
    body = F.col("body")
    parsed_body = F.col("_object")
    is_http_success = status.between(200, 299)
    members = F.when(is_http_success, parse_members(body, [feeds.THROTTLE_KEY]))
    failure_rules = {
        "transport_error": status.isNull(),
        "http_error": ~is_http_success,
        "malformed": parsed_body.isNull() & ~is_json(body),
        "throttled": parsed_body[feeds.THROTTLE_KEY].isNotNull(),
    }
    return (
        responses.withColumn("_object", evaluate_once(members))
        .withColumn(
            "outcome",
            evaluate_once(first_matching_label(failure_rules, otherwise="ok")),
        )
        .drop("_object", "body")
    )


def get_attempts_within_limit(
    responses: DataFrame, max_attempts: int = feeds.MAX_ATTEMPTS
) -> DataFrame:
    """Return the classified attempts numbered 1 to ``max_attempts``."""
    return classify(responses.filter(F.col("attempt").between(1, max_attempts)))


def precedence(is_ok: Column, attempt: Column) -> Column:
    """Build a sort key that ranks a call's earliest success first, or else its latest attempt.

    A call with no attempts has a null ``attempt`` and sorts last.
    """
    order = F.when(is_ok, attempt).otherwise(F.coalesce(-attempt, F.lit(0)))
    return F.struct((~is_ok).alias("failed"), order.alias("order"))


def deciding_attempts(
    responses: DataFrame, max_attempts: int = feeds.MAX_ATTEMPTS
) -> DataFrame:
    """Classify attempts and return each attempted call's first success, or else its last attempt."""
    sort_key = precedence(F.col("outcome") == "ok", F.col("attempt"))
    return first_per_key(
        get_attempts_within_limit(responses, max_attempts), CALL_KEYS, [sort_key]
    )


def summarize_attempts(
    responses: DataFrame, max_attempts: int = feeds.MAX_ATTEMPTS
) -> DataFrame:
    """Return each call's final outcome, attempt count, throttled count and elapsed time."""
    sort_key = precedence(F.col("outcome") == "ok", F.col("attempt")).alias(
        "precedence"
    )
    attempt_struct = F.struct(
        sort_key,
        "attempt",
        "outcome",
        "symbol",
        "data_type",
        "requested_at",
        "finished_at",
    )
    # Rows for the same attempt are exact duplicates, so each set is bounded by max_attempts.
    calls_df = (
        get_attempts_within_limit(responses, max_attempts)
        .groupBy(CALL_KEYS)
        .agg(F.sort_array(F.collect_set(attempt_struct)).alias("attempts"))
        .withColumn("deciding", F.get("attempts", 0))
        .withColumn(
            "used", F.expr("filter(attempts, a -> a.attempt <= deciding.attempt)")
        )
    )
    throttled_count = F.expr("size(filter(used, a -> a.outcome = 'throttled'))")
    elapsed_micros = micros_between(
        F.array_min("used.requested_at"), "deciding.finished_at"
    )
    return calls_df.select(
        *CALL_KEYS,
        "deciding.symbol",
        "deciding.data_type",
        "deciding.outcome",
        F.col("deciding.attempt").alias("attempts_used"),
        throttled_count.cast("bigint").alias("throttled_attempts"),
        elapsed_micros.alias("elapsed_micros"),
    )


def audit_backoff(
    responses: DataFrame,
    max_attempts: int = feeds.MAX_ATTEMPTS,
    initial_backoff_seconds: int = feeds.INITIAL_BACKOFF_SECONDS,
) -> DataFrame:
    """Check each retry against the exponential backoff policy and the attempt limit."""
    attempt = F.col("attempt")
    attempts_df = responses.select(
        *ATTEMPT_KEYS, "requested_at", "finished_at"
    ).distinct()
    retries_df = attempts_df.filter(attempt >= 2).select(
        *ATTEMPT_KEYS, "requested_at", (attempt - 1).alias("predecessor")
    )
    previous_df = attempts_df.select(
        *CALL_KEYS, attempt.alias("predecessor"), "finished_at"
    )
    required_seconds = F.when(
        attempt <= max_attempts, initial_backoff_seconds * F.pow(2, attempt - 2)
    )
    audit_rules = {
        "over_limit": attempt > max_attempts,
        "unknown": F.col("waited_micros").isNull(),
        "too_soon": F.col("waited_micros") < required_seconds * MICROS_PER_SECOND,
    }
    return (
        retries_df.join(previous_df, [*CALL_KEYS, "predecessor"], "left")
        .select(
            *ATTEMPT_KEYS,
            micros_between("finished_at", "requested_at").alias("waited_micros"),
            required_seconds.cast("int").alias("required_seconds"),
        )
        .withColumn("verdict", first_matching_label(audit_rules, otherwise="ok"))
    )
