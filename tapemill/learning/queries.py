"""Queries that fit a model to a dataset and report its predictions or parameters."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.analytics.returns import compute_daily_returns
from tapemill.learning import anomalies, clusters, factor, failures, volatility, volume
from tapemill.marts.bars import current_bars
from tapemill.sources.dataset import read_table
from tapemill.sources.scratch import checkpointed, new_scratch_path

FORECAST_START = date(2026, 3, 2)
PREDICTION_START = datetime(2026, 3, 9, tzinfo=UTC)


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each symbol's daily log volume from ``start`` onwards, training on earlier days."""
    examples = checkpointed(volume.examples(_read_current_bars(spark, data_dir)))
    model_path = _new_model_path(spark)
    volume.train(examples, start, model_path)
    return volume.forecast(examples.filter(F.col("trade_date") >= start), model_path)


def predict_call_failure(
    spark: SparkSession, data_dir: str, start: datetime = PREDICTION_START
) -> DataFrame:
    """Predict each call's failure probability from ``start`` onwards, training on earlier calls."""
    calls = checkpointed(
        failures.examples(read_table(spark, data_dir, "ingestion_log"))
    )
    model_path = _new_model_path(spark)
    failures.train(calls, start, model_path)
    return failures.predict(calls.filter(F.col("requested_at") >= start), model_path)


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into up to four clusters by their intraday trading profile."""
    return clusters.cluster(
        clusters.compute_session_shares(_read_current_bars(spark, data_dir))
    )


def leading_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the factor that explains the most daily return variance."""
    return factor.compute_leading_factor(
        compute_daily_returns(read_table(spark, data_dir, "staged_bars"))
    )


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast the next day's volatility."""
    return volatility.fit_garch(
        compute_daily_returns(read_table(spark, data_dir, "staged_bars"))
    )


def score_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's return, range, volume and bar count against the symbol's baseline."""
    return anomalies.score_days(
        anomalies.compute_daily_features(_read_current_bars(spark, data_dir))
    )


def _read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_bars(read_table(spark, data_dir, "staged_bars"))


def _new_model_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "model")
