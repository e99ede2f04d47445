"""OHLCV and VWAP aggregations by day, week, month and intraday bucket.

Open and close come from the first and last bar, even if null. VWAP weights closes by volume, and a
bar with a null close still adds its volume to the denominator. Sums return null on overflow, so a
single extreme volume cannot fail the job.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.functions.numbers import vwap
from tapemill.functions.times import at_minute, minute_of_day, period_start
from tapemill.marts.bars import SYMBOL_DAY_KEY, with_day_open_close, with_trade_date

_OHLCV_COLUMNS = [*feeds.BAR_PRICE_KEYS, "total_volume"]


def daily_summary(bars: DataFrame) -> DataFrame:
    """Aggregate bars by symbol and date. The input must be unique by symbol and timestamp."""
    return _with_vwap(
        _aggregate_daily(bars, F.col("ts")), SYMBOL_DAY_KEY, "record_count"
    )


def daily_summary_with_duplicates(
    staged_bars: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate bars by symbol, date and any extra keys, including duplicates."""
    daily = _aggregate_daily(
        staged_bars, F.struct("ts", "ingested_at", "raw_id"), *extra_keys
    )
    return _with_vwap(daily, [*SYMBOL_DAY_KEY, *extra_keys], "record_count")


def daily_summary_by_windows(bars: DataFrame) -> DataFrame:
    """The daily summary as the distinct figures that windows put on each current bar.

    It sorts every bar, so it is slower than ``daily_summary`` and serves to cross-check it.
    """
    day_window = Window.partitionBy(SYMBOL_DAY_KEY)
    totals = with_day_open_close(bars).select(
        *SYMBOL_DAY_KEY,
        F.col("day_open").alias("open_price"),
        F.max("high_price").over(day_window).alias("high_price"),
        F.min("low_price").over(day_window).alias("low_price"),
        F.col("day_close").alias("close_price"),
        F.try_sum("volume").over(day_window).alias("total_volume"),
        F.try_sum(F.col("close_price") * F.col("volume"))
        .over(day_window)
        .alias("turnover"),
        F.count("*").over(day_window).alias("record_count"),
    )
    return _with_vwap(totals.distinct(), SYMBOL_DAY_KEY, "record_count")


def period_summaries(
    bars: DataFrame, period_kinds: Iterable[str] = ("week", "month")
) -> DataFrame:
    """Roll up exact daily sums to one row per symbol and calendar period."""
    period_key = ["symbol", "period_kind", "period_start"]
    periods = (
        explode_periods(_aggregate_daily(bars, F.col("ts")), period_kinds)
        .groupBy(period_key)
        .agg(
            *_ohlcv_aggregates(F.col("trade_date"), "total_volume"),
            F.try_sum("turnover").alias("turnover"),
            F.count("*").alias("trading_days"),
        )
    )
    return _with_vwap(periods, period_key, "trading_days")


def explode_periods(daily: DataFrame, period_kinds: Iterable[str]) -> DataFrame:
    """Explode each daily row into one row per ``period_kind``, with its ``period_start``."""
    date = F.col("trade_date")
    periods = [
        F.struct(
            F.lit(kind).alias("period_kind"),
            period_start(date, kind).alias("period_start"),
        )
        for kind in period_kinds
    ]
    return daily.select("*", F.inline(F.array(*periods)))


def resample(
    bars: DataFrame, intervals: Iterable[str] = feeds.LONGER_INTERVALS
) -> DataFrame:
    """Resample deduplicated one-minute bars to longer intervals, in buckets aligned to midnight.

    Each interval divides the next, so only the shortest is aggregated from bars and the others are
    rolled up from it. All intervals share a single shuffle by symbol and date.
    """
    lengths = {interval: feeds.INTERVAL_MINUTES[interval] for interval in intervals}
    minute = minute_of_day("ts")
    start = F.col("start")
    buckets = [
        F.struct(
            F.lit(interval).alias("bar_interval"),
            (start - start % length).alias("bucket"),
        )
        for interval, length in lengths.items()
    ]
    bucket_start = at_minute(F.col("trade_date"), F.col("bucket")).alias("bucket_start")
    return (
        with_trade_date(bars)
        .repartition(*SYMBOL_DAY_KEY)
        .groupBy(
            *SYMBOL_DAY_KEY, (minute - minute % min(lengths.values())).alias("start")
        )
        .agg(
            *_ohlcv_aggregates(F.col("ts"), "volume"),
            F.count("*").alias("record_count"),
        )
        .select("*", F.inline(F.array(*buckets)))
        .groupBy(*SYMBOL_DAY_KEY, "bar_interval", "bucket")
        .agg(
            *_ohlcv_aggregates(start, "total_volume"),
            F.sum("record_count").alias("record_count"),
        )
        .select("symbol", "bar_interval", bucket_start, *_OHLCV_COLUMNS, "record_count")
    )


def _ohlcv_aggregates(order_by: Column, volume_col: str) -> list[Column]:
    return [
        F.min_by("open_price", order_by).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order_by).alias("close_price"),
        F.try_sum(volume_col).alias("total_volume"),
    ]


def _aggregate_daily(bars: DataFrame, order_by: Column, *extra_keys: str) -> DataFrame:
    turnover = F.try_sum(F.col("close_price") * F.col("volume")).alias("turnover")
    grouped = with_trade_date(bars).groupBy(*SYMBOL_DAY_KEY, *extra_keys)
    return grouped.agg(
        *_ohlcv_aggregates(order_by, "volume"),
        turnover,
        F.count("*").alias("record_count"),
    )


def _with_vwap(totals: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    vwap_col = vwap(F.col("turnover"), F.col("total_volume"))
    return totals.select(*keys, *_OHLCV_COLUMNS, vwap_col.alias("vwap"), count_col)
