"""Per-symbol anomaly detection for trading days.

Each day is a vector of four features. A symbol's baseline uses robust statistics to avoid outlier
masking: a median and scale per feature, and the covariance of the clipped z-scores. The score is
the Mahalanobis distance from that baseline, so a wide range on low volume can be flagged even if
neither feature is anomalous on its own.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.analytics.returns import daily_window, last_positive_close
from tapemill.functions.numbers import price_ratio
from tapemill.marts.bars import SYMBOL_DAY_KEY

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum scale per feature, for symbols where the feature has near-zero variance.
MIN_SCALES = {
    "log_return": 0.001,
    "log_range": 0.001,
    "log_volume": 0.05,
    "log_bars": 0.1,
}
# The 99.9th percentile of the Mahalanobis distance for four normally distributed features.
ANOMALY_THRESHOLD = 4.3
MIN_DAYS = 10

_MEDIAN_DEVIATION_TO_SIGMA = 1.4826
_MEAN_DEVIATION_TO_SIGMA = 1.2533
_CLIP_SIGMAS = 3
_UNCORRELATED_PRIOR_DAYS = 10


def compute_daily_features(bars_df: DataFrame) -> DataFrame:
    """Compute log-transformed return, high-low range, volume and bar count per symbol and date."""
    daily_df = bars_df.groupBy(SYMBOL_DAY_KEY).agg(
        last_positive_close(),
        F.expr("max(high_price) FILTER (WHERE high_price > 0) AS high"),
        F.expr("min(low_price) FILTER (WHERE low_price > 0) AS low"),
        F.expr("sum(double(volume)) FILTER (WHERE volume >= 0) AS volume"),
        F.count("*").alias("bars"),
    )
    previous_close = F.expr("lag(close_price) IGNORE NULLS").over(daily_window())
    return daily_df.select(
        *SYMBOL_DAY_KEY,
        F.log(price_ratio(F.col("close_price"), previous_close)).alias("log_return"),
        F.log(price_ratio(F.col("high"), F.col("low"))).alias("log_range"),
        F.log1p("volume").alias("log_volume"),
        F.log("bars").alias("log_bars"),
    )


def score_days(features_df: DataFrame) -> DataFrame:
    """Add each day's anomaly ``score``, most extreme feature and ``is_unusual`` flag.

    Missing features get a z-score of zero. Symbols with fewer than ten days are never flagged.
    """
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in features_df.dtypes)
    output_schema = (
        f"{input_schema}, score double, leading_measure string, is_unusual boolean"
    )
    return features_df.groupBy("symbol").applyInArrow(_score, output_schema)


def _score(days: pa.Table) -> pa.Table:
    days = days.sort_by("trade_date")
    feature_names = list(MIN_SCALES)
    z_scores = np.column_stack(
        [
            _robust_z_scores(days[name].to_numpy(), min_scale)
            for name, min_scale in MIN_SCALES.items()
        ]
    )
    clipped = z_scores.clip(-_CLIP_SIGMAS, _CLIP_SIGMAS)
    prior = _UNCORRELATED_PRIOR_DAYS * np.eye(len(feature_names))
    covariance = (clipped.T @ clipped + prior) / (len(days) + _UNCORRELATED_PRIOR_DAYS)
    score = np.sqrt((z_scores * np.linalg.solve(covariance, z_scores.T).T).sum(axis=1))
    score_columns = {
        "score": score,
        "leading_measure": pa.array(feature_names).take(
            np.abs(z_scores).argmax(axis=1)
        ),
        "is_unusual": (score > ANOMALY_THRESHOLD) & (len(days) >= MIN_DAYS),
    }
    return pa.table({**dict(zip(days.column_names, days.columns)), **score_columns})


def _robust_z_scores(values: np.ndarray, min_scale: float) -> np.ndarray:
    """Return each value's deviation from the median, in robust standard deviations."""
    observed = values[~np.isnan(values)]
    if not len(observed):
        return np.zeros(len(values))
    median = np.median(observed)
    abs_deviations = np.abs(observed - median)
    scale = _MEDIAN_DEVIATION_TO_SIGMA * np.median(abs_deviations)
    scale = scale or _MEAN_DEVIATION_TO_SIGMA * abs_deviations.mean()
    return np.nan_to_num(values - median) / max(scale, min_scale)
