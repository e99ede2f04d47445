"""Bar-level metrics: realized volatility, volume by time of day and smoothed indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.analytics.returns import daily_window
from tapemill.functions.numbers import price_ratio
from tapemill.functions.times import minute_of_day
from tapemill.marts.bars import BAR_KEY, SYMBOL_DAY_KEY, intraday_window
from tapemill.operators.quantiles import approximate_percentiles
from tapemill.operators.recurrence import decaying_sums


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute the root sum of squared log returns between positive closes, per symbol and date."""
    log_return = F.log(
        price_ratio(F.col("close_price"), F.lag("close_price").over(intraday_window()))
    )
    return (
        bars.filter("close_price > 0")
        .withColumn("move", log_return)
        .filter("move IS NOT NULL")
        .groupBy(SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(F.col("move") * F.col("move"))).alias("realized_volatility"),
            F.max(F.abs("move")).alias("largest_move"),
        )
    )


def compute_half_hour_volumes(bars: DataFrame) -> DataFrame:
    """Aggregate each symbol's positive volume into half-hour buckets of wall-clock time."""
    minute = minute_of_day("ts")
    running_window = Window.partitionBy("symbol").orderBy("start")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volume = F.col("total_volume").cast("double")
    return (
        bars.filter("volume > 0")
        .groupBy(*SYMBOL_DAY_KEY, (minute - minute % 30).alias("start"))
        .agg(F.sum(F.col("volume").cast("decimal(19,0)")).alias("volume"))
        .groupBy("symbol", "start")
        .agg(F.sum("volume").alias("total_volume"), F.count("*").alias("active_days"))
        .select(
            "symbol",
            F.expr("format_string('%02d:%02d', start div 60, start % 60) AS half_hour"),
            F.col("total_volume").try_cast("bigint"),
            "active_days",
            (volume / F.sum(volume).over(full_window)).alias("volume_share"),
            (
                F.sum(volume).over(running_window) / F.sum(volume).over(full_window)
            ).alias("cumulative_share"),
        )
    )


def estimate_volume_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each symbol's volume per bar."""
    exact_aggs = F.count("*").alias("bars"), F.max("volume").alias("max_volume")
    valid_bars = bars.filter("volume >= 0")
    return approximate_percentiles(
        valid_bars, ["symbol"], "volume", (50, 90, 99), *exact_aggs
    )


def compute_ema_and_rsi(
    bars: DataFrame, ema_spans: Sequence[int] = (12, 26), rsi_span: int = 14
) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI over each symbol's full close history.

    Both are exponentially decaying sums with the seed value built into the inputs. An EMA gives its
    first close full weight. The RSI's initial price changes are scaled up to offset their decay
    during the warm-up period, which seeds it with their simple mean.
    """
    bar_number = F.col("number")
    change = F.col("change")
    close = F.col("close_price").cast("double")
    rsi_decay = 1 - 1 / rsi_span
    weight = F.pow(rsi_decay, F.least(bar_number - rsi_span - 1, F.lit(0))) / rsi_span
    inputs = {
        "gain": F.greatest(change, F.lit(0.0)) * weight,
        "loss": F.greatest(-change, F.lit(0.0)) * weight,
    }
    decays = dict.fromkeys(inputs, rsi_decay)
    ema_alphas = {f"ema_{span}": 2 / (span + 1) for span in ema_spans}
    for name, alpha in ema_alphas.items():
        inputs[name] = F.when(bar_number == 1, close).otherwise(close * alpha)
        decays[name] = 1 - alpha

    weighted_bars = _with_bar_sequence(bars.filter("close_price > 0")).withColumns(
        inputs
    )
    sums = decaying_sums(weighted_bars, "symbol", "trade_date", "position", decays)
    raw_rsi = F.try_divide(100 * F.col("gain"), F.col("gain") + F.col("loss"))
    rsi = F.when(bar_number > rsi_span, raw_rsi).alias(f"rsi_{rsi_span}")
    return sums.select(*BAR_KEY, "close_price", *ema_alphas, rsi)


def _with_bar_sequence(bars: DataFrame) -> DataFrame:
    """Add each bar's intraday ``position``, overall row ``number`` and ``change`` in close.

    Days are processed in parallel and linked through one summary row per day.
    """
    # Filter nulls up front. Otherwise joins push the filter into only some consumers of this
    # shuffle, which prevents exchange reuse.
    bars = bars.filter(
        "symbol IS NOT NULL AND ts IS NOT NULL AND trade_date IS NOT NULL"
    )
    bars = bars.select(*SYMBOL_DAY_KEY, "ts", "close_price").repartition(
        *SYMBOL_DAY_KEY
    )
    prior_days_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    day_start_state = (
        bars.groupBy(SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.max_by("close_price", "ts").alias("last_close"),
        )
        .select(
            *SYMBOL_DAY_KEY,
            F.coalesce(F.sum("bars").over(prior_days_window), F.lit(0)).alias(
                "bars_before"
            ),
            F.lag("last_close").over(daily_window()).alias("close_before"),
        )
    )
    intraday_columns = {
        "position": F.row_number().over(intraday_window()),
        "previous": F.lag("close_price").over(intraday_window()),
    }
    change = F.col("close_price") - F.coalesce("previous", "close_before")
    cross_day_columns = {
        "number": F.col("bars_before") + F.col("position"),
        "change": change.cast("double"),
    }
    return (
        bars.withColumns(intraday_columns)
        .join(day_start_state, SYMBOL_DAY_KEY)
        .withColumns(cross_day_columns)
    )
