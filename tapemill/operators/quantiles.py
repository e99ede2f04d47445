"""Approximate percentiles from sketches that are built before the shuffle and merged after it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 2_000


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``extra_aggs`` per key, followed by one column per percentile, such as ``p95``."""
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], ACCURACY
    )
    percentile_cols = {
        f"p{percent}": F.col("_estimates")[i] for i, percent in enumerate(percents)
    }
    grouped = df.groupBy(*keys).agg(*extra_aggs, estimates.alias("_estimates"))
    return grouped.withColumns(percentile_cols).drop("_estimates")
