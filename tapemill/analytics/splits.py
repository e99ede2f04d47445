"""Stock splits inferred from daily closes, since the provider's prices are not adjusted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.analytics.returns import daily_window
from tapemill.functions.numbers import price_ratio

# Common split and reverse split ratios, in new shares per old share.
SPLIT_RATIOS = (3 / 2, 2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 50)
REVERSE_RATIOS = tuple(1 / ratio for ratio in SPLIT_RATIOS if ratio >= 2)


def adjust_for_splits(
    closes: DataFrame,
    ratios: Sequence[float] = SPLIT_RATIOS + REVERSE_RATIOS,
    tolerance: float = 0.04,
) -> DataFrame:
    """Add ``split_ratio`` for days with a detected split, and ``adjusted_close`` for every day.

    A split divides the close by one of ``ratios``, within ``tolerance``. To rule out bad ticks, the
    same ratio must also hold, within three times the tolerance, between the close two trading days
    earlier and the next close. One of those is missing on a symbol's second and latest days, so a
    split there is flagged ``unconfirmed``. Closes are adjusted to the symbol's latest share basis.
    """
    close = F.col("close_price")
    close_lag1, close_lag2, next_close = (
        F.lag(close, offset).over(daily_window()) for offset in (1, 2, -1)
    )
    detection_columns = {
        "fall": price_ratio(close_lag1, close),
        "lasting": price_ratio(
            F.coalesce(close_lag2, close_lag1), F.coalesce(next_close, close)
        ),
        "at_edge": close_lag2.isNull() | next_close.isNull(),
    }
    matching_ratios = F.filter(
        F.lit(list(map(float, ratios))),
        lambda ratio: (F.abs(F.col("fall") / ratio - 1) <= tolerance)
        & (F.abs(F.col("lasting") / ratio - 1) <= 3 * tolerance),
    )
    later_days_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = F.coalesce(
        F.product("split_ratio").over(later_days_window), F.lit(1.0)
    )
    return (
        closes.withColumns(detection_columns)
        .withColumn("split_ratio", F.get(matching_ratios, 0))
        .withColumn("adjusted_close", close / adjustment_factor)
        .withColumn("unconfirmed", F.col("split_ratio").isNotNull() & F.col("at_edge"))
        .drop(*detection_columns)
    )
