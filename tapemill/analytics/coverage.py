"""Approximate distinct symbol and bar counts per period, from daily HyperLogLog sketches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.marts.bars import with_trade_date
from tapemill.marts.summary import explode_periods

# 2**14 buckets: a sketch of at most 16 KB, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def build_daily_sketches(staged_bars: DataFrame) -> DataFrame:
    """Return the exact row count and HLL sketches of symbols and bars for each date.

    Values are hashed first because sketches ignore empty strings, such as an empty symbol.
    """
    return (
        with_trade_date(staged_bars)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("fetched_rows"),
            F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_PRECISION).alias(
                "symbol_sketch"
            ),
            F.hll_sketch_agg(F.xxhash64("symbol", "ts"), SKETCH_PRECISION).alias(
                "bar_sketch"
            ),
        )
    )


def estimate_period_counts(
    sketches: DataFrame, period_kinds: Iterable[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct counts for each period by merging the daily sketches."""
    return (
        explode_periods(sketches, period_kinds)
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("fetched_rows").alias("fetched_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("symbol_sketch")).alias(
                "distinct_symbols"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("bar_sketch")).alias("distinct_bars"),
        )
    )
