"""Backtests of moving-average crossover rules over each symbol's full bar history.

Each symbol's bars are partitioned into blocks, padded with the lookback bars their moving averages
need. Block boundaries come from daily counts, so assigning bars to blocks takes a single shuffle.
Blocks run in parallel, and trades that span blocks are resolved from one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapemill.functions.numbers import ticks
from tapemill.operators.joins import join_lookup
from tapemill.operators.ordered import running_totals
from tapemill.sources.scratch import checkpointed

# (fast, slow) moving-average window lengths, in bars.
TREND_RULES = ((5, 20), (20, 60), (50, 200))
BARS_PER_BLOCK = 20_000

_RULE_KEYS = ["symbol", "fast_bars", "slow_bars"]
# Null timestamps sort first, so their day number must precede every real date.
_DAY_SENTINEL = -(2**31)
_DAYS_PER_MONTH = 31


def backtest(
    bars: DataFrame,
    rules: Sequence[tuple[int, int]] = TREND_RULES,
    bars_per_block: int = BARS_PER_BLOCK,
) -> DataFrame:
    """Return ``trades``, ``winning_trades`` and ``growth`` vs. buy-and-hold per symbol and rule.

    Only bars with a positive close are used. The signal is on while the fast average is strictly
    above the slow one. To avoid look-ahead bias, each run of signals buys at the close after its
    first bar and sells at the close after its last, falling back to the final close if there is no
    next bar. Transaction costs and splits are ignored.
    """
    signals = _trade_signals(
        _assign_blocks(bars, max(map(max, rules)) + 1, bars_per_block), rules
    )
    close, entry_price = F.col("close"), F.col("paid")
    exit_price = F.when(F.col("sells"), close)
    block_stats = signals.groupBy(*_RULE_KEYS, "block").agg(
        F.count_if("opens").alias("trades"),
        F.count_if(exit_price > entry_price).alias("wins"),
        F.product(exit_price / entry_price).alias("growth"),
        F.max(F.when(entry_price.isNull(), exit_price)).alias("sold_from_before"),
        F.max_by(entry_price, "number").alias("last_paid"),
        F.min_by(close, "number").alias("first_close"),
        F.max_by(close, "number").alias("last_close"),
    )
    prior_blocks_window = (
        Window.partitionBy(_RULE_KEYS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exit_price = F.col("sold_from_before")
    one = F.lit(1.0)
    hold_growth = F.max_by("last_close", "block") / F.min_by("first_close", "block")
    return (
        block_stats.withColumn(
            "paid", F.last("last_paid", ignorenulls=True).over(prior_blocks_window)
        )
        .groupBy(_RULE_KEYS)
        .agg(
            F.sum("trades").alias("trades"),
            (F.sum("wins") + F.count_if(exit_price > entry_price)).alias(
                "winning_trades"
            ),
            F.product(
                F.coalesce("growth", one) * F.coalesce(exit_price / entry_price, one)
            ).alias("growth"),
            hold_growth.alias("hold_growth"),
        )
    )


def _assign_blocks(bars: DataFrame, lookback: int, block_size: int) -> DataFrame:
    """Assign each day's positive-close bars to their blocks and any starting within ``lookback``.

    Adds each bar's row ``number`` in the symbol's history and the block's running ``total`` of
    closes. ``lookback`` is measured in bars.
    """
    valid_bars = bars.filter("close_price > 0 AND symbol IS NOT NULL")
    day = F.coalesce(F.unix_date(F.col("ts").cast("date")), F.lit(_DAY_SENTINEL))
    dated_bars = checkpointed(
        valid_bars.select("symbol", "ts", "close_price")
    ).withColumn("day", day)
    spans = _block_spans(dated_bars, lookback, block_size)
    block_window = _block_window()
    bar_number = F.col("number")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "number": F.min("bars_before").over(block_window)
        + F.count("*").over(block_window),
        "bars_overall": F.coalesce("bars_overall", F.count("*").over(full_window)),
        "total": F.sum("close_price").over(running_window),
    }
    return (
        join_lookup(_with_month(dated_bars), spans, ["symbol", "month"], "left")
        .filter("block IS NULL OR day BETWEEN first_day AND last_day")
        .fillna(0, ["block", "bars_before"])
        .withColumns(window_columns)
        .withColumn("close", ticks(F.col("close_price")))
        .withColumn("is_own", F.col("block") == F.floor(bar_number / block_size))
        .withColumn("is_final", bar_number == F.col("bars_overall"))
    )


def _block_spans(bars: DataFrame, lookback: int, block_size: int) -> DataFrame:
    """Return each block's day ranges, with their ``bars_before`` offset and ``bars_overall``.

    Symbols that fit in block 0 are omitted. Ranges are split by month so that each bar joins to
    only a few of them, regardless of the length of the symbol's history.
    """
    daily_counts = checkpointed(bars.groupBy("symbol", "day").count())
    start_offset = F.col("bars") - F.col("count")
    end_offset = F.col("bars")
    first_block = F.floor((start_offset + 1) / block_size)
    last_block = F.floor((end_offset + lookback) / block_size)
    return (
        _with_month(
            running_totals(daily_counts, ["symbol"], ["day"], {"bars": F.col("count")})
        )
        .filter(F.col("bars_overall") >= block_size)
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .groupBy("symbol", "month", "block", "bars_overall")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min(start_offset).alias("bars_before"),
        )
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.floor(F.col("day") / _DAYS_PER_MONTH))


def _block_window() -> WindowSpec:
    return Window.partitionBy("symbol", "block").orderBy("ts")


def _trade_signals(bars: DataFrame, rules: Sequence[tuple[int, int]]) -> DataFrame:
    """Return ``opens`` and ``sells`` flags and the last entry price (``paid``) per bar and rule."""
    block_window = _block_window()
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def rolling_sum(num_bars: int) -> Column:
        return F.col("total") - F.lag("total", num_bars, 0).over(block_window)

    def build_trade_state(fast: int, slow: int) -> Column:
        signal = F.col(f"signal_{fast}_{slow}")
        signal_lag1, signal_lag2 = (
            F.lag(signal, offset, False).over(block_window) for offset in (1, 2)
        )
        entry_price = F.when(
            F.col("is_own") & signal_lag1 & ~signal_lag2, F.col("close")
        )
        return F.struct(
            F.lit(fast).alias("fast_bars"),
            F.lit(slow).alias("slow_bars"),
            (signal & ~signal_lag1).alias("opens"),
            (signal_lag1 & (~signal | F.col("is_final"))).alias("sells"),
            F.last(entry_price, ignorenulls=True).over(running_window).alias("paid"),
        )

    signals = {
        f"signal_{fast}_{slow}": (F.col("number") >= max(fast, slow))
        & (rolling_sum(fast) * slow > rolling_sum(slow) * fast)
        for fast, slow in rules
    }
    return (
        bars.withColumns(signals)
        .withColumn(
            "steps", F.array(*[build_trade_state(fast, slow) for fast, slow in rules])
        )
        .filter("is_own")
        .select("symbol", "block", "number", "close", F.inline("steps"))
    )
