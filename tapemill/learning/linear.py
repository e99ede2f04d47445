"""Shared helpers for linear models whose ``features`` column is an array of doubles."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COEFFICIENT_PLACES = 6


def build_training_set(
    examples: DataFrame,
    label: Column,
    feature_count: int,
    dummy_labels: Sequence[float],
) -> DataFrame:
    """Convert examples to MLlib format and append one all-zero feature row per dummy label.

    The dummy rows barely affect a fit on real data, but let training succeed even on empty input.
    """
    dummy_rows = examples.sparkSession.range(0, 1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), feature_count), F.explode(F.lit(list(dummy_labels)))
    )
    labelled = examples.select("features", label.cast("double").alias("label"))
    return labelled.union(dummy_rows).withColumn(
        "features", array_to_vector("features")
    )


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return a column with the model's intercept plus the weighted sum of the features.

    Training tasks finish in nondeterministic order, which perturbs the coefficients' last digits.
    The coefficients are rounded so that the same input always gives the same scores.
    """
    intercept, *weights = (
        round(float(value), _COEFFICIENT_PLACES)
        for value in (model.intercept, *model.coefficients)
    )
    terms = [F.col("features")[i] * weight for i, weight in enumerate(weights)]
    return sum(terms, F.lit(intercept))
