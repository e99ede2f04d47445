"""Daily closes and returns, and the indicators and rankings built on them."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapemill.functions.columns import first_matching_label
from tapemill.functions.numbers import price_ratio
from tapemill.marts.bars import SYMBOL_DAY_KEY, current_bars, with_trade_date
from tapemill.operators.joins import join_lookup
from tapemill.operators.ranking import exact_medians, top_per_key, value_ranks
from tapemill.sources.scratch import checkpointed

MIN_RETURNS = 20


def daily_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def last_positive_close() -> Column:
    """Aggregate a day's current bars to the last positive ``close_price``, or null if none."""
    valid_close_ts = F.when(F.col("close_price") > 0, F.col("ts"))
    return F.max_by("close_price", valid_close_ts).alias("close_price")


def daily_closes(staged_bars: DataFrame, tail_length: int = 8) -> DataFrame:
    """Return the last positive close per symbol and date, using the latest version of each bar.

    A day's last ``tail_length`` rows almost always determine its close. They can be selected before
    the shuffle, so only a few rows per day are shuffled instead of every bar. Unresolved days fall
    back to reading all their bars. Dates without a positive close are omitted.
    """
    dated_bars = with_trade_date(staged_bars)
    newest_first = [F.desc("ts"), F.desc("ingested_at"), F.desc("raw_id")]
    tail_rows = top_per_key(
        dated_bars, SYMBOL_DAY_KEY, newest_first, tail_length, "place"
    )
    prev_row_ts = F.lag("ts").over(
        Window.partitionBy(SYMBOL_DAY_KEY).orderBy(newest_first)
    )
    close_if_current = F.when(
        ~F.col("ts").eqNullSafe(prev_row_ts), F.col("close_price")
    )
    candidate_closes = checkpointed(
        tail_rows.withColumn("close_price", close_if_current)
        .groupBy(SYMBOL_DAY_KEY)
        .agg(
            last_positive_close(), (F.count("*") == tail_length).alias("may_have_more")
        )
    )
    closes = candidate_closes.drop("may_have_more")
    unresolved_days = candidate_closes.filter("close_price IS NULL AND may_have_more")
    if not unresolved_days.isEmpty():
        bars = current_bars(
            join_lookup(dated_bars, unresolved_days, SYMBOL_DAY_KEY, "left_semi")
        )
        closes = closes.unionByName(
            bars.groupBy(SYMBOL_DAY_KEY).agg(last_positive_close())
        )
    return closes.filter("close_price IS NOT NULL")


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``daily_return`` and ``log_return`` from the symbol's previous close, across any gaps."""
    gross_return = price_ratio(
        F.col("close_price"), F.lag("close_price").over(daily_window())
    )
    return closes.withColumns(
        {"daily_return": gross_return - 1, "log_return": F.log(gross_return)}
    )


def compute_daily_returns(staged_bars: DataFrame) -> DataFrame:
    """Compute daily closes and returns, dropping each symbol's first close, which has no return."""
    return with_returns(daily_closes(staged_bars)).filter("log_return IS NOT NULL")


def build_return_series(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Collect each symbol's log ``returns`` and their ``days`` into date-ordered arrays.

    Symbols with fewer than ``min_returns`` returns are dropped. The arrays have one element per
    trading day, so they don't grow with the number of bars.
    """
    point = F.struct(
        F.unix_date("trade_date").alias("days"), F.col("log_return").alias("returns")
    )
    points = F.sort_array(F.collect_list(point))
    return (
        returns.groupBy("symbol")
        .agg(points.alias("points"), F.count("*").alias("return_count"))
        .filter(F.col("return_count") >= min_returns)
        .select("symbol", "return_count", "points.days", "points.returns")
    )


def compute_indicators(closes: DataFrame) -> DataFrame:
    """Compute log returns, 5- and 20-day moving averages and 20-day volatility.

    Each indicator is null until its window is full.
    """

    def rolling_agg(days: int, statistic: Column, column: str) -> Column:
        window = daily_window().rowsBetween(1 - days, Window.currentRow)
        return F.when(F.count(column).over(window) == days, statistic.over(window))

    mean_close = F.avg(F.col("close_price").cast("double"))
    return with_returns(closes).select(
        *SYMBOL_DAY_KEY,
        "close_price",
        "log_return",
        rolling_agg(5, mean_close, column="close_price").alias("mean_5"),
        rolling_agg(20, mean_close, column="close_price").alias("mean_20"),
        rolling_agg(20, F.stddev_samp("log_return"), column="log_return").alias(
            "volatility_20"
        ),
    )


def get_top_movers(returns: DataFrame, n: int = 10) -> DataFrame:
    """Return each date's top ``n`` gainers and losers, breaking ties by symbol."""
    daily_return = F.col("daily_return")
    side = first_matching_label({"gainer": daily_return > 0}, otherwise="loser")
    movers = returns.filter(daily_return != 0).withColumn("side", side)
    sort_order = [F.abs(daily_return).desc(), "symbol"]
    ranked = top_per_key(movers, ["trade_date", "side"], sort_order, n, "place")
    return ranked.select(
        "trade_date", "side", "place", "symbol", "close_price", "daily_return"
    )


def compute_betas(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Regress each symbol's log returns on the market, defined as each date's median log return.

    ``returns`` is read more than once.
    """
    symbol_return = F.col("log_return")
    market_return = F.col("median")
    ranks = value_ranks(returns, ["trade_date"], "log_return")
    covariance = F.when(
        F.min(market_return) < F.max(market_return),
        F.covar_pop(symbol_return, market_return),
    )
    beta = F.try_divide(covariance, F.var_pop(market_return))
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(symbol_return) * F.var_pop(market_return))
    )
    # The medians are safe to broadcast: one row per date, regardless of the number of symbols.
    return (
        returns.join(
            F.broadcast(exact_medians(ranks, ["trade_date"], "log_return")),
            "trade_date",
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            beta.alias("beta"),
            (F.avg(symbol_return) - beta * F.avg(market_return)).alias("alpha"),
            F.when(F.min(symbol_return) < F.max(symbol_return), correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("return_count") >= min_returns)
    )
