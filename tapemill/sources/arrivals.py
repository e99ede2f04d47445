"""Split a stored table into deliveries by arrival time, for backfills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_span(df: DataFrame, arrival_col: str) -> tuple[int, int]:
    """Return the earliest and latest arrival in epoch seconds, or ``(0, 0)`` if ``df`` is empty."""
    epoch_seconds = F.unix_seconds(arrival_col)
    start, end = df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    return start or 0, end or 0


def with_delivery_number(
    df: DataFrame, arrival_col: str, num_deliveries: int
) -> DataFrame:
    """Add a zero-based ``delivery`` number by splitting arrival times into equal-width buckets."""
    start, end = arrival_span(df, arrival_col)
    fraction = (F.unix_seconds(arrival_col) - start) / (end - start + 1)
    return df.withColumn(
        "delivery", F.coalesce(F.floor(fraction * num_deliveries), F.lit(0))
    )
