"""Deduplicate bars to their latest version and add intraday window metrics."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapemill.feeds import BAR_KEYS
from tapemill.functions.numbers import vwap
from tapemill.operators.joins import join_lookup
from tapemill.operators.ranking import latest_per_key, top_per_key
from tapemill.operators.skew import split_off_hot_keys

BAR_KEY = ["symbol", "ts"]
SYMBOL_DAY_KEY = ["symbol", "trade_date"]
BAR_VALUE_COLUMNS = list(BAR_KEYS)
COMPACT_LENGTH = 100


def with_trade_date(bars: DataFrame) -> DataFrame:
    """Add ``trade_date``, the wall-clock date of ``ts``."""
    return bars.withColumn("trade_date", F.col("ts").cast("date"))


def intraday_window() -> WindowSpec:
    """Return a window partitioned by symbol and trade date, ordered by ``ts``."""
    return Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("ts")


def current_bars(staged_bars: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each bar, with its ``trade_date``."""
    return with_trade_date(latest_per_key(staged_bars, BAR_KEY))


def current_bars_with_copy_counts(staged_bars: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each bar and its source document count.

    Counting needs every duplicate, so a single window both counts and deduplicates. Hot keys with
    too many duplicates for one task use a two-stage aggregation instead.
    """
    regular, hot = split_off_hot_keys(staged_bars, BAR_KEY)
    window = Window.partitionBy(BAR_KEY).orderBy("ingested_at", "raw_id")
    window_cols = {
        "copies": F.dense_rank().over(window),
        "successor": F.lead("raw_id").over(window),
    }
    output_cols = [
        *BAR_KEY,
        *BAR_VALUE_COLUMNS,
        "ingested_at",
        "raw_id",
        F.col("copies").cast("bigint"),
    ]
    bars = (
        regular.withColumns(window_cols).filter("successor IS NULL").select(output_cols)
    )
    return (
        bars
        if hot is None
        else bars.unionByName(_deduplicate_and_count_two_stage(hot).select(output_cols))
    )


def _deduplicate_and_count_two_stage(staged_bars: DataFrame) -> DataFrame:
    latest = F.max(F.struct("ingested_at", "raw_id", *BAR_VALUE_COLUMNS))
    per_document = latest_per_key(staged_bars, [*BAR_KEY, "raw_id"])
    per_bar = per_document.groupBy(BAR_KEY).agg(
        latest.alias("bar"), F.count("*").alias("copies")
    )
    return per_bar.select(*BAR_KEY, "bar.*", "copies")


def get_latest_bars(staged_bars: DataFrame, n: int = COMPACT_LENGTH) -> DataFrame:
    """Return each symbol's latest ``n`` bars, ranked by ``recency``.

    A first pass over two columns builds a bitmap of the minutes that have a bar, to find the hours
    containing the latest ``n``. Only those hours are deduplicated and ranked.
    """
    hour_key = [*SYMBOL_DAY_KEY, "hour"]
    with_hour = with_trade_date(staged_bars).withColumn("hour", F.hour("ts"))
    later_hours_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("trade_date"), F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    needed_hours = (
        with_hour.groupBy(hour_key)
        .agg(F.expr("bit_count(bit_or(shiftleft(1L, minute(ts)))) AS minutes"))
        .withColumn("later_minutes", F.sum("minutes").over(later_hours_window))
        .filter(F.coalesce("later_minutes", F.lit(0)) < n)
        .select(hour_key)
    )
    bars = latest_per_key(
        join_lookup(with_hour, needed_hours, hour_key, "left_semi"), BAR_KEY
    )
    latest = top_per_key(bars, ["symbol"], [F.desc("ts")], n, "recency")
    return latest.select(*BAR_KEY, "recency", *BAR_VALUE_COLUMNS)


def with_day_open_close(bars: DataFrame) -> DataFrame:
    """Add the day's first open and last close to each deduplicated bar, without skipping nulls."""
    window = intraday_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bars.withColumns(
        {
            "day_open": F.first("open_price").over(window),
            "day_close": F.last("close_price").over(window),
        }
    )


def with_running_vwap(bars: DataFrame) -> DataFrame:
    """Add the day's cumulative ``volume_so_far`` and running ``vwap`` to each deduplicated bar."""
    running_window = intraday_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        "volume_so_far": F.try_sum("volume").over(running_window),
        "turnover": F.try_sum(F.col("close_price") * F.col("volume")).over(
            running_window
        ),
    }
    return (
        bars.withColumns(sums)
        .withColumn("vwap", vwap(F.col("turnover"), F.col("volume_so_far")))
        .drop("turnover")
    )
