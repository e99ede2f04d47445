"""Health dashboard metrics. Time is passed in as ``as_of``, so results are reproducible."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.columns import first_matching_label
from tapemill.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    time_slot,
    utc_date,
    whole_seconds_between,
)
from tapemill.ingest.attempts import CALL_KEYS
from tapemill.monitoring.log import deduplicate_calls, timed_loads
from tapemill.operators.ordered import trailing_totals
from tapemill.operators.quantiles import approximate_percentiles
from tapemill.operators.ranking import top_per_key

FRESH_SECONDS = 5 * MINUTE
STALE_SECONDS = 15 * MINUTE
RECENT_RESULTS_LIMIT = 100


def get_last_success(log: DataFrame) -> DataFrame:
    """Return the time of the latest success as ``last_ingestion``, even if it loaded no records."""
    return log.filter("success").agg(F.max("ingested_at").alias("last_ingestion"))


def health(probes: DataFrame, log: DataFrame) -> DataFrame:
    """Summarise the latest probe in one row. ``status`` depends only on the provider's response."""
    latest_probe = probes.orderBy(F.desc("probed_at"), F.desc("probe_id")).limit(1)
    flags = latest_probe.agg(
        (F.count_if(F.col("http_status") == 200) > 0).alias("api_reachable"),
        (F.count_if("warehouse_connected") > 0).alias("warehouse_connected"),
        F.max("probed_at").alias("probed_at"),
    )
    return flags.select(
        F.when(F.col("api_reachable"), "healthy").otherwise("degraded").alias("status"),
        "*",
        get_last_success(log).scalar().alias("last_ingestion"),
    )


def freshness(
    log: DataFrame,
    as_of: datetime,
    fresh_seconds: int = FRESH_SECONDS,
    stale_seconds: int = STALE_SECONDS,
) -> DataFrame:
    """Label each symbol green, yellow or red by time since its last load; red if never loaded."""
    loaded_at = F.when(F.col("records_loaded") > 0, F.col("ingested_at"))
    log_as_of = log.filter(F.col("ingested_at") <= as_of)
    symbols = log_as_of.groupBy("symbol").agg(F.max(loaded_at).alias("last_loaded_at"))
    return with_freshness(symbols, as_of, fresh_seconds, stale_seconds)


def with_freshness(
    symbols: DataFrame,
    as_of: datetime,
    fresh_seconds: int = FRESH_SECONDS,
    stale_seconds: int = STALE_SECONDS,
) -> DataFrame:
    """Add ``stale_seconds`` since each symbol's ``last_loaded_at``, and its ``freshness`` label."""
    age = whole_seconds_between("last_loaded_at", F.lit(as_of))
    conditions = {"green": age < fresh_seconds, "yellow": age < stale_seconds}
    return symbols.withColumns(
        {"stale_seconds": age, "freshness": first_matching_label(conditions, "red")}
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count calls as ``successes`` and ``failures``."""
    success = F.col("success")
    return [
        F.count_if(success).alias("successes"),
        F.count_if(~success).alias("failures"),
    ]


def aggregate_outcomes(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum ``successes`` and ``failures`` per key, and add the ``success_rate``."""
    successes, failures = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("successes", "failures")
    )
    return counts.groupBy(*keys).agg(
        successes.alias("successes"),
        failures.alias("failures"),
        F.try_divide(successes, successes + failures).alias("success_rate"),
    )


def success_rates(
    log: DataFrame, as_of: datetime, window_seconds: int = DAY
) -> DataFrame:
    """Compute success rates for the window ending at ``as_of``, per data type and overall."""
    ingested_at = F.col("ingested_at")
    recent = log.filter(
        (ingested_at > add_seconds(F.lit(as_of), -window_seconds))
        & (ingested_at <= as_of)
    )
    calls = deduplicate_calls(recent, "data_type", "success")
    counts = (
        calls.groupBy("data_type")
        .agg(*outcome_counts())
        .withColumn("is_total", F.lit(False))
    )
    total = aggregate_outcomes(counts).selectExpr(
        "'all' AS data_type", "true AS is_total", "*"
    )
    return aggregate_outcomes(counts, "data_type", "is_total").unionByName(total)


def rolling_latency(log: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Return each load's latency with the trailing mean for its data type and symbol."""
    series_keys = ["data_type", "symbol"]
    totals = {"window_calls": F.lit(1), "window_micros": F.col("latency_micros")}
    mean_seconds = F.col("window_micros") / F.col("window_calls") / MICROS_PER_SECOND
    loads = timed_loads(log, *series_keys)
    return trailing_totals(
        loads, series_keys, "ingested_at", window_seconds, totals
    ).select(
        *CALL_KEYS,
        *series_keys,
        "ingested_at",
        "latency_seconds",
        "window_calls",
        mean_seconds.alias("rolling_mean_seconds"),
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 load latency per data type and UTC date."""
    loads = timed_loads(log, "data_type").withColumn(
        "ingest_date", utc_date("ingested_at")
    )
    call_count = F.count("*").alias("calls")
    keys = ["data_type", "ingest_date"]
    return approximate_percentiles(
        loads, keys, "latency_seconds", (50, 95, 99), call_count
    )


def get_latest_results(log: DataFrame, n: int = RECENT_RESULTS_LIMIT) -> DataFrame:
    """Return the ``n`` latest results, ranked by ``recency``.

    They fall within the last ``n`` minutes that have a result, so only those are deduplicated.
    """
    minutes = log.select(time_slot("ingested_at", MINUTE).alias("minute")).distinct()
    last_minutes = minutes.orderBy(F.desc("minute")).limit(n)
    cutoff = last_minutes.agg(F.timestamp_seconds(F.min("minute") * MINUTE)).scalar()
    output_cols = ["symbol", "data_type", "success", "records_loaded", "ingested_at"]
    order_by = [F.desc("ingested_at"), *CALL_KEYS]
    recent_calls = deduplicate_calls(
        log.filter(F.col("ingested_at") >= cutoff), *output_cols
    )
    latest_calls = recent_calls.orderBy(order_by).limit(n)
    return top_per_key(latest_calls, [], order_by, n, "recency").select(
        "recency", *CALL_KEYS, *output_cols
    )
