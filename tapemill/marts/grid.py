"""Align irregular bars to a regular time grid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.times import at_minute, minute_of_day
from tapemill.marts.bars import SYMBOL_DAY_KEY

SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_CLOSE_MINUTE = 16 * 60


def build_price_grid(bars: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Return the last positive close strictly before each grid point, on days a symbol has bars.

    Each deduplicated bar is assigned to the first grid point after it. After-hours bars go to one
    extra point, which is not returned but carries its price into the next day. Prices are
    forward-filled across the points that have bars; the points in between are generated last.
    """
    n_points = (SESSION_CLOSE_MINUTE - SESSION_OPEN_MINUTE) // step_minutes
    next_point = F.floor((minute_of_day("ts") - SESSION_OPEN_MINUTE) / step_minutes) + 1
    clamped_point = F.least(F.greatest(next_point, F.lit(1)), F.lit(n_points + 1))
    price_ts = F.when(F.col("close_price") > 0, F.col("ts"))
    quotes = bars.groupBy(*SYMBOL_DAY_KEY, clamped_point.alias("point")).agg(
        F.max_by("close_price", price_ts).alias("price"),
        F.max(price_ts).alias("price_ts"),
    )

    window = Window.partitionBy("symbol").orderBy("trade_date", "point")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    date = F.col("trade_date")
    point = F.col("point")
    grid_point = F.col("grid_point")
    quote = F.when(F.col("price").isNotNull(), F.struct("price", "price_ts"))
    span_end = F.when(F.lead(date).over(window) == date, F.lead(point).over(window) - 1)
    span_cols = {
        "carried": F.last(quote, ignorenulls=True).over(preceding_window),
        "from_point": F.when(F.lag(date).over(window) == date, point).otherwise(1),
        "to_point": span_end.otherwise(n_points + 1),
    }
    grid_ts = at_minute(date, SESSION_OPEN_MINUTE + grid_point * step_minutes)
    return (
        quotes.withColumns(span_cols)
        .withColumn("grid_point", F.explode(F.sequence("from_point", "to_point")))
        .filter(grid_point <= n_points)
        .withColumn("quote", F.coalesce(F.when(grid_point >= point, quote), "carried"))
        .select("symbol", grid_ts.alias("grid_ts"), "quote.*")
    )
