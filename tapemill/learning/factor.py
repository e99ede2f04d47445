"""The common factor of daily returns: the leading singular vector of the symbol-by-date matrix."""

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.analytics.returns import MIN_RETURNS, build_return_series
from tapemill.sources.scratch import checkpointed


def compute_leading_factor(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each symbol's factor ``loading`` and the factor's explained variance ratio.

    Returns are standardised per symbol and missing values are filled with 0. The matrix stays
    distributed by symbol; only per-date values are collected to the driver. The loading vector has
    unit norm and a positive sum.
    """
    series = checkpointed(
        build_return_series(_standardise_returns(returns), min_returns)
    )
    sums_by_date = dict(
        series.select(F.inline(F.arrays_zip("days", "returns")))
        .groupBy("days")
        .agg(
            F.struct(
                F.sum("returns").alias("total"),
                F.sum(F.pow("returns", 2)).alias("squares"),
            )
        )
        .collect()
    )
    if not sums_by_date:
        return series.selectExpr(
            "symbol", "return_count", "0D AS loading", "0D AS explained_share"
        )

    dates = sorted(sums_by_date)
    zeros = F.map_from_arrays(F.lit(dates), F.array_repeat(F.lit(0.0), len(dates)))
    returns_by_date = F.map_from_arrays("days", "returns")
    dense = F.map_values(
        F.map_zip_with(
            zeros, returns_by_date, lambda _, zero, value: F.coalesce(value, zero)
        )
    )
    vectors = MLUtils.convertVectorColumnsFromML(
        series.select(array_to_vector(dense).alias("row"))
    )
    svd = RowMatrix(vectors, numCols=len(dates)).computeSVD(1)
    singular_value = float(svd.s[0])
    factor = svd.V.toArray()[:, 0]
    if factor @ [sums_by_date[day].total for day in dates] < 0:
        factor = -factor

    products = F.zip_with(
        dense, F.lit(factor.tolist()), lambda value, weight: value * weight
    )
    loading = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) / singular_value
    explained_share = singular_value**2 / sum(
        sums_by_date[day].squares for day in dates
    )
    output_columns = {"loading": loading, "explained_share": F.lit(explained_share)}
    return series.withColumns(output_columns).drop("days", "returns")


def _standardise_returns(returns: DataFrame) -> DataFrame:
    """Convert log returns to per-symbol z-scores, dropping symbols whose returns are constant."""
    symbol_window = Window.partitionBy("symbol")
    value = F.col("log_return")
    has_variance = F.min(value).over(symbol_window) < F.max(value).over(symbol_window)
    z_score = F.try_divide(
        value - F.avg(value).over(symbol_window),
        F.stddev_samp(value).over(symbol_window),
    )
    return returns.withColumn("log_return", F.when(has_variance, z_score)).filter(
        value.isNotNull()
    )
