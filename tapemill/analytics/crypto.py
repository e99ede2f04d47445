"""Cryptocurrency market share and drawdown metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.analytics.returns import daily_window
from tapemill.marts.bars import SYMBOL_DAY_KEY, with_trade_date
from tapemill.operators.ordered import running_totals
from tapemill.operators.ranking import latest_per_key


def get_latest_daily_records(staged: DataFrame) -> DataFrame:
    """Return the most recently ingested complete record for each coin and ``trade_date``."""
    return latest_per_key(with_trade_date(staged).drop("ts"), SYMBOL_DAY_KEY)


def compute_market_shares(daily_records: DataFrame) -> DataFrame:
    """Compute each coin's daily market cap share, market cap rank and day-over-day return."""
    market_cap = F.col("market_cap_usd")
    close = F.col("close_usd")
    is_consecutive_day = (
        F.datediff("trade_date", F.lag("trade_date").over(daily_window())) == 1
    )
    daily_return = F.when(
        is_consecutive_day, close / F.lag(close).over(daily_window()) - 1
    )
    coins = daily_records.filter((market_cap > 0) & (close > 0)).select(
        *SYMBOL_DAY_KEY, close, market_cap, daily_return.alias("daily_return")
    )
    # Emit two rows per coin: row 0 reads the number of larger coins and row 1 adds to that count.
    # Tied coins then get the same rank even when they are split across partitions.
    exploded = coins.withColumn("counts", F.explode(F.lit([0, 1])))
    increment = F.col("counts")
    totals = {"greater": increment, "cap": market_cap * increment}
    ranked = running_totals(
        exploded, ["trade_date"], [market_cap.desc(), increment, "symbol"], totals
    )
    return ranked.filter(increment == 0).select(
        *SYMBOL_DAY_KEY,
        close,
        market_cap,
        (market_cap / F.col("cap_overall")).alias("market_share"),
        (F.col("greater") + 1).cast("int").alias("cap_rank"),
        "daily_return",
    )


def compute_max_drawdowns(daily_records: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown and recovery date, breaking ties by earliest date."""
    close = F.col("close_usd")
    date = F.col("trade_date")
    running_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tiebreaker = (-F.unix_date(date)).alias("earliness")
    drawdown = (1 - close / F.col("peak.close_usd")).alias("depth")
    is_recovered = (date > F.col("worst.trade_date")) & (
        close >= F.col("worst.peak.close_usd")
    )
    return (
        daily_records.filter(close > 0)
        .withColumn(
            "peak", F.max(F.struct(close, tiebreaker, date)).over(running_window)
        )
        .withColumn(
            "worst",
            F.max(F.struct(drawdown, tiebreaker, date, "peak")).over(full_window),
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("day_count"),
            F.max("worst.depth").alias("max_drawdown"),
            F.max("worst.peak.trade_date").alias("peak_date"),
            F.max("worst.trade_date").alias("trough_date"),
            F.min(F.when(is_recovered, date)).alias("recovered_date"),
        )
    )
