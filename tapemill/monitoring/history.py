"""Health metric time series for charts. A *tick* is a five-minute boundary in UTC."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
)
from tapemill.monitoring.panels import FRESH_SECONDS, STALE_SECONDS, outcome_counts

TICK_SECONDS = 5 * MINUTE


def ceil_to_tick(timestamp: Column | str) -> Column:
    """Return the first ``tick`` at or after the timestamp, in epoch seconds."""
    micros = F.unix_micros(timestamp)
    rounded_up = micros + F.pmod(-micros, TICK_SECONDS * MICROS_PER_SECOND)
    return F.call_function("div", rounded_up, F.lit(MICROS_PER_SECOND)).alias("tick")


def summarize_symbol_activity(log: DataFrame) -> DataFrame:
    """Return each symbol's ``first_seen_at`` and ``last_loaded_at`` (null if never loaded)."""
    loaded_at = F.when(F.col("records_loaded") > 0, F.col("ingested_at"))
    return log.groupBy("symbol").agg(
        F.min("ingested_at").alias("first_seen_at"),
        F.max(loaded_at).alias("last_loaded_at"),
    )


def health_history(calls: DataFrame, symbol_activity: DataFrame) -> DataFrame:
    """Compute 1-hour mean latency, 24-hour outcome counts and freshness for each tick with a call.

    ``calls`` must be deduplicated log rows with a one-day lookback from the ticks of interest, and
    ``symbol_activity`` must cover every symbol. Both are aggregated to one row per tick before the
    window functions run, so the window size is bounded by the time range.
    """
    tick = ceil_to_tick("ingested_at")
    is_load = F.col("records_loaded") > 0
    latency = micros_between("requested_at", "ingested_at")
    latency = F.when(is_load & (latency >= 0), latency).cast("double")
    outcomes = calls.groupBy(tick).agg(
        *outcome_counts(),
        F.count(latency).alias("timed"),
        F.sum(latency).alias("micros"),
    )
    ages = F.explode(F.lit(list(range(0, STALE_SECONDS, TICK_SECONDS)))).alias("age")
    freshness = (
        calls.filter(is_load)
        .select("symbol", tick, ages)
        .groupBy("symbol", F.expr("tick + age AS tick"))
        .agg((F.min("age") < FRESH_SECONDS).alias("is_green"))
        .groupBy("tick")
        .agg(
            F.count_if("is_green").alias("green"),
            F.count_if(~F.col("is_green")).alias("yellow"),
        )
    )
    new_symbols = symbol_activity.groupBy(ceil_to_tick("first_seen_at")).agg(
        F.count("*").alias("new")
    )
    ticks = (
        outcomes.join(freshness, "tick", "left")
        .join(new_symbols, "tick", "full")
        .fillna(0)
    )

    def rolling_sum(seconds: int, name: str) -> Column:
        return F.sum(name).over(
            Window.orderBy("tick").rangeBetween(TICK_SECONDS - seconds, 0)
        )

    mean_latency = (
        F.try_divide(rolling_sum(HOUR, "micros"), rolling_sum(HOUR, "timed"))
        / MICROS_PER_SECOND
    )
    red_count = (
        F.sum("new").over(Window.orderBy("tick")) - F.col("green") - F.col("yellow")
    )
    history = ticks.select(
        F.expr("successes + failures > 0 AS occurs"),
        F.timestamp_seconds("tick").alias("tick"),
        mean_latency.alias("mean_latency_seconds"),
        *[rolling_sum(DAY, name).alias(name) for name in ("successes", "failures")],
        *[F.col(status).alias(f"{status}_symbols") for status in ("green", "yellow")],
        red_count.alias("red_symbols"),
    )
    return history.filter("occurs").drop("occurs")
