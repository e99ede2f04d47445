"""Forecast a symbol's daily volume from its own history.

Daily log volume is autocorrelated, so a single ridge regression shared by all symbols predicts
its deviation from the symbol's long-run mean. The features are the same deviation averaged over
trailing windows ranging from one day to one month.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.analytics.returns import daily_window
from tapemill.learning.linear import linear_score, build_training_set
from tapemill.marts.bars import SYMBOL_DAY_KEY

LOOKBACK_DAYS = (1, 2, 5, 20)
MIN_HISTORY_DAYS = 5
RIDGE_PENALTY = 0.01


def examples(bars: DataFrame) -> DataFrame:
    """Compute each day's ``actual`` log volume, with ``features`` from earlier days only."""
    history_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    long_run_mean = F.avg("actual").over(history_window)
    rolling_means = [
        F.avg("actual").over(daily_window().rowsBetween(-days, -1))
        for days in LOOKBACK_DAYS
    ]
    history_columns = {
        "earlier_days": F.count("*").over(history_window),
        "previous": F.lag("actual").over(daily_window()),
        "usual": long_run_mean,
        "features": F.array(
            *[rolling_mean - long_run_mean for rolling_mean in rolling_means]
        ),
    }
    return (
        bars.filter("volume > 0")
        .groupBy(SYMBOL_DAY_KEY)
        .agg(F.log(F.sum(F.col("volume").cast("double"))).alias("actual"))
        .withColumns(history_columns)
        .filter(F.col("earlier_days") >= MIN_HISTORY_DAYS)
    )


def train(daily_examples: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit a model on the examples dated before ``cutoff`` and save it to a new path."""
    training_days = daily_examples.filter(F.col("trade_date") < cutoff)
    deviation = F.col("actual") - F.col("usual")
    regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    regression.fit(
        build_training_set(training_days, deviation, len(LOOKBACK_DAYS), [0.0])
    ).save(model_path)


def forecast(daily_examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each example's log volume using a saved model."""
    predicted = F.col("usual") + linear_score(LinearRegressionModel.load(model_path))
    return daily_examples.select(
        *SYMBOL_DAY_KEY, "actual", "previous", predicted.alias("predicted")
    )
