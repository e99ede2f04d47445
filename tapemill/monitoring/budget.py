"""Check each fetcher against its rate limit, modeled as a token bucket with a constant refill rate.

A call made ``n`` calls after an earlier one has consumed ``n`` more tokens, minus those refilled
in between. The worst case over all earlier calls is a running maximum, so the limit is checked
with window functions instead of simulating the calls sequentially.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, time_slot
from tapemill.ingest.attempts import ATTEMPT_KEYS, classify
from tapemill.operators.joins import join_lookup
from tapemill.operators.ordered import running_totals
from tapemill.sources.scratch import checkpointed

CALLS_PER_BLOCK = 100_000


def compute_budget_usage(
    responses: DataFrame,
    fetchers: DataFrame,
    calls_per_minute: int = feeds.CALLS_PER_MINUTE,
) -> DataFrame:
    """Compute call budget usage and throttled attempt counts per fetcher and UTC hour.

    The burst capacity is ``calls_per_minute``. ``peak_used`` is the peak token usage, including any
    overage, and an attempt is over budget if it pushes usage above the capacity. Attempts with no
    known fetcher are counted under a null ``fetcher_id`` and are not checked against the budget.
    """
    attempts = (
        classify(responses).select(*ATTEMPT_KEYS, "requested_at", "outcome").distinct()
    )
    attempts = checkpointed(join_lookup(attempts, fetchers, ["request_id"], "left"))
    refill_micros = MINUTE * MICROS_PER_SECOND // calls_per_minute
    with_usage = _with_burst_usage(
        attempts.filter("fetcher_id IS NOT NULL"), refill_micros
    )
    is_over_budget = F.col("used") > calls_per_minute
    is_throttled = F.col("outcome") == "throttled"
    hour_start = F.timestamp_seconds(time_slot("requested_at", HOUR) * HOUR)
    return (
        with_usage.unionByName(
            attempts.filter("fetcher_id IS NULL"), allowMissingColumns=True
        )
        .groupBy("fetcher_id", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("attempts"),
            F.max("used").alias("peak_used"),
            F.count_if(is_over_budget).alias("over_budget"),
            F.count_if(is_throttled).alias("throttled"),
            F.count_if(is_over_budget & is_throttled).alias("throttled_over_budget"),
        )
    )


def _with_burst_usage(attempts: DataFrame, refill_micros: int) -> DataFrame:
    """Add ``used``, computing the running maximum in blocks to spread a hot fetcher over tasks."""
    block_key = ["fetcher_id", "block"]
    row_number = F.col("number")
    sort_keys = ["requested_at", *ATTEMPT_KEYS]
    slack = F.unix_micros("requested_at") - row_number * refill_micros
    numbered = checkpointed(
        running_totals(
            attempts, ["fetcher_id"], sort_keys, {"number": F.lit(1)}
        ).withColumns({"block": F.floor(row_number / CALLS_PER_BLOCK), "slack": slack})
    )
    fetcher_window = Window.partitionBy("fetcher_id").orderBy("block")
    preceding_window = fetcher_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_max = numbered.groupBy(block_key).agg(
        F.max(F.max("slack")).over(preceding_window).alias("carried")
    )
    running_max = F.greatest(
        "carried", F.max("slack").over(Window.partitionBy(block_key).orderBy("number"))
    )
    used = (1 + (running_max - F.col("slack")) / refill_micros).alias("used")
    return (
        numbered.repartition(*block_key)
        .join(prior_max, block_key)
        .select(*attempts.columns, used)
    )
