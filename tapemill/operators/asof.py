"""An as-of join of daily rows to the documents ingested before each day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.times import utc_date
from tapemill.operators.ranking import latest_per_key


def asof_join(
    daily_df: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Add the columns of the key's latest version ingested before 00:00 UTC of each row's date.

    ``versions`` must have ``ingested_at`` and ``raw_id``. Its columns are null for days with no
    earlier version. ``daily_df`` should have about one row per key and date.

    A range join would pair every day with every earlier version. Instead, versions are deduplicated
    to one per day, unioned with the daily rows and forward-filled, so the work per key is bounded
    by the number of days regardless of polling frequency.
    """
    value_cols = [name for name in versions.columns if name != key]
    dated_versions = versions.withColumn(
        date_col, F.date_add(utc_date("ingested_at"), 1)
    )
    daily_versions = latest_per_key(dated_versions, [key, date_col]).select(
        key,
        date_col,
        F.struct(*value_cols).alias("_known"),
        F.lit(False).alias("_is_day"),
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_is_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_df.withColumn("_is_day", F.lit(True))
        .unionByName(daily_versions, allowMissingColumns=True)
        .withColumn("_known", F.last("_known", ignorenulls=True).over(running_window))
        .filter("_is_day")
        .select(*daily_df.columns, "_known.*")
    )
