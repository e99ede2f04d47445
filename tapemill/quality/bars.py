"""Quality checks for bars: double counting, revisions, invalid values, outliers and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.functions.columns import (
    any_of,
    evaluate_once,
    all_matching_labels,
    lookup,
)
from tapemill.functions.numbers import TICKS_PER_UNIT, ticks
from tapemill.functions.times import floor_to_minutes
from tapemill.marts.bars import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    SYMBOL_DAY_KEY,
    intraday_window,
    with_trade_date,
)
from tapemill.operators.ordered import collapse_runs, running_totals
from tapemill.operators.ranking import latest_per_key
from tapemill.operators.skew import split_off_hot_keys
from tapemill.sources.scratch import checkpointed

_INGESTION_ORDER = ["ingested_at", "raw_id"]


def inflation(bar_versions: DataFrame) -> DataFrame:
    """Compare row counts and volume before and after deduplication, per symbol and date."""
    per_bar = bar_versions.groupBy(BAR_KEY).agg(
        F.count("*").alias("fetched_rows"),
        F.try_sum("volume").alias("fetched_volume"),
        F.max_by("volume", F.struct("ingested_at", "raw_id")).alias("volume"),
    )
    return (
        with_trade_date(per_bar)
        .groupBy(SYMBOL_DAY_KEY)
        .agg(
            F.sum("fetched_rows").alias("fetched_rows"),
            F.try_sum("fetched_volume").alias("fetched_volume"),
            F.count("*").alias("bars"),
            F.try_sum("volume").alias("bar_volume"),
        )
        .withColumn("inflation", F.try_divide("fetched_volume", "bar_volume"))
    )


def find_revisions(bar_versions: DataFrame) -> DataFrame:
    """Return each version of a bar that differs from the previously ingested version.

    A bar's versions are compared in one window partition, except for hot keys that are too large
    for a single task.
    """
    regular_df, hot_df = split_off_hot_keys(bar_versions, BAR_KEY)
    changes = _changes_by_window(regular_df)
    if hot_df is not None:
        changes = changes.unionByName(_changes_in_slices(hot_df))
    old, new = F.col("old"), F.col("new")
    changed_cols = all_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in BAR_VALUE_COLUMNS}
    )
    return changes.select(
        *BAR_KEY,
        F.col("revision").cast("int"),
        "raw_id",
        "ingested_at",
        F.array_join(changed_cols, ",").alias("changed_columns"),
        old["close_price"].alias("old_close"),
        new["close_price"].alias("new_close"),
        old["volume"].alias("old_volume"),
        new["volume"].alias("new_volume"),
    )


def _changes_by_window(bar_versions: DataFrame) -> DataFrame:
    window = Window.partitionBy(BAR_KEY).orderBy(_INGESTION_ORDER)
    return (
        bar_versions.select(
            *BAR_KEY, *_INGESTION_ORDER, F.struct(*BAR_VALUE_COLUMNS).alias("new")
        )
        .withColumn("old", F.lag("new").over(window))
        .filter("old != new")
        .withColumn("revision", F.row_number().over(window))
    )


def _changes_in_slices(bar_versions: DataFrame) -> DataFrame:
    states = bar_versions.distinct().select(
        *BAR_KEY, *_INGESTION_ORDER, F.struct(*BAR_VALUE_COLUMNS).alias("new")
    )
    superseded = collapse_runs(states, BAR_KEY, _INGESTION_ORDER, ["new"]).filter(
        "next_run IS NOT NULL"
    )
    numbered = running_totals(
        superseded, BAR_KEY, _INGESTION_ORDER, {"revision": F.lit(1)}
    )
    return numbered.select(
        *BAR_KEY, "next_run.*", F.col("new").alias("old"), "revision"
    )


def find_sanity_violations(bars: DataFrame) -> DataFrame:
    """Return one row per current bar and violated rule. Null comparisons are not violations."""
    rules = {
        "missing_value": any_of(map(F.isnull, BAR_VALUE_COLUMNS)),
        "price_not_positive": F.least(*feeds.BAR_PRICE_KEYS) <= 0,
        "negative_volume": F.col("volume") < 0,
        "high_below_low": F.col("high_price") < F.col("low_price"),
        "outside_range": (F.greatest("open_price", "close_price") > F.col("high_price"))
        | (F.least("open_price", "close_price") < F.col("low_price")),
    }
    invalid_bars = bars.filter(any_of(rules.values()))
    return invalid_bars.select(
        *BAR_KEY, F.explode(all_matching_labels(rules)).alias("rule_name"), "raw_id"
    )


def find_bad_ticks(
    bars: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 4,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Return current bars whose close is an outlier against the median of neighbouring closes.

    The median uses up to ``window_radius`` closes on each side. Prices are compared in integer
    ticks, so a close exactly at the tolerance is never flagged. A prefilter limits the median
    computation to the few closes that are far from at least one neighbour.
    """
    day_window = intraday_window()
    neighbour_count = F.col("neighbours")
    close_ticks = F.col("ticks")
    neighbours = F.array(
        *[
            F.lag(close_ticks, n).over(day_window)
            for n in range(-window_radius, window_radius + 1)
            if n
        ]
    )
    min_ticks = F.array_min("around")
    max_ticks = F.array_max("around")
    is_candidate = F.greatest(
        close_ticks - min_ticks, max_ticks - close_ticks
    ) + 1 > min_ticks * (tolerance_percent / 100)
    # Sort descending so that nulls (missing neighbours at the start or end of a day) come last.
    sorted_closes = F.sort_array("around", asc=False)
    twice_median = F.expr(
        "get(closes, (neighbours - 1) div 2) + get(closes, neighbours div 2)"
    )
    twice_median_decimal = F.col("twice_median").cast("decimal(20,0)")
    is_outlier = (
        F.abs(2 * close_ticks - twice_median_decimal) * 100
        > twice_median_decimal * tolerance_percent
    )
    return (
        bars.filter("close_price > 0")
        .withColumn("ticks", ticks(F.col("close_price")))
        .withColumn("around", neighbours)
        .filter(is_candidate)
        .withColumn("closes", evaluate_once(sorted_closes))
        .withColumn("neighbours", F.size(F.array_compact("closes")))
        .withColumn("twice_median", twice_median)
        .filter((neighbour_count >= min_neighbours) & is_outlier)
        .select(
            *BAR_KEY,
            "close_price",
            (F.col("twice_median") / (2 * TICKS_PER_UNIT)).alias("neighbour_median"),
            "neighbours",
        )
    )


def find_calendar_gaps(bar_versions: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each symbol's first and last bar.

    A trading day is a date on which any symbol has a bar.
    """
    symbol_days = checkpointed(
        with_trade_date(bar_versions).select(SYMBOL_DAY_KEY).distinct()
    )
    dates = symbol_days.agg(F.sort_array(F.collect_set("trade_date")).alias("dates"))
    calendar = dates.select(
        "dates", F.posexplode("dates").alias("day", "trade_date")
    ).selectExpr(
        "trade_date",
        "day",
        "get(dates, day - 1) AS day_before",
        "get(dates, day + 1) AS day_after",
    )
    window = Window.partitionBy("symbol").orderBy("day")
    # The calendar is safe to broadcast: it has one row per date regardless of the number of bars.
    return (
        symbol_days.join(F.broadcast(calendar), "trade_date")
        .select(
            "symbol",
            F.col("day_after").alias("first_missing"),
            F.lead("day_before").over(window).alias("last_missing"),
            (F.lead("day").over(window) - F.col("day") - 1).alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def compare_intervals(bar_versions: DataFrame) -> DataFrame:
    """Compare each multi-minute bar's volume with the total of the one-minute bars it spans.

    ``bar_versions`` contains all intervals and is read once. A bar overlaps at most two clock
    hours, so the range join is implemented as an equi-join on symbol and hour bucket.
    """
    key_cols = ["symbol", "bar_interval", "ts"]
    ts = F.col("ts")
    end = F.col("end")
    interval_minutes = lookup(F.col("bar_interval"), feeds.INTERVAL_MINUTES)
    hour_buckets = F.array_distinct(
        F.array(floor_to_minutes(ts, 60), floor_to_minutes(end, 60))
    )
    latest_bars = checkpointed(
        latest_per_key(bar_versions, key_cols).select(*key_cols, "volume")
    )
    multi_minute_bars = (
        latest_bars.filter(interval_minutes > 1)
        .withColumn("end", F.timestamp_add("MINUTE", interval_minutes, ts))
        .select(*key_cols, "volume", "end", F.explode(hour_buckets).alias("hour"))
    )
    minute_bars = latest_bars.filter(interval_minutes == 1).select(
        F.col("symbol").alias("minute_symbol"),
        floor_to_minutes(ts, 60).alias("minute_hour"),
        ts.alias("minute_ts"),
        F.col("volume").alias("minute_volume"),
    )
    join_condition = "symbol = minute_symbol AND hour = minute_hour AND minute_ts >= ts AND minute_ts < end"
    return (
        multi_minute_bars.join(minute_bars, F.expr(join_condition), "left")
        .groupBy(*key_cols, "volume")
        .agg(
            F.count("minute_ts").alias("minute_bars"),
            F.try_sum("minute_volume").alias("minute_volume"),
        )
        .withColumn("agrees", F.col("volume") == F.col("minute_volume"))
    )
