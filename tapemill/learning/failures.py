"""Predict whether a provider call will fail, using only results available at request time.

Failures cluster in outages, in per-symbol bursts and on unreliable symbols. The features are the
corresponding log-odds of failure: recent overall, recent per symbol and all-time per symbol.
They are computed from counts per time slot, whose size does not grow with the number of calls.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.times import MINUTE, time_slot
from tapemill.ingest.attempts import CALL_KEYS
from tapemill.learning.linear import linear_score, build_training_set
from tapemill.monitoring.log import deduplicate_calls
from tapemill.operators.joins import join_lookup
from tapemill.operators.ordered import trailing_totals
from tapemill.sources.scratch import checkpointed

OVERALL_SLOT_SECONDS = 10
OVERALL_LOOKBACK_SECONDS = (MINUTE, 5 * MINUTE)
SYMBOL_LOOKBACK_MINUTES = (15, 60)
OVERALL_FEATURES = [f"overall_odds_{seconds}" for seconds in OVERALL_LOOKBACK_SECONDS]
SYMBOL_FEATURES = [
    f"symbol_odds_{lookback}" for lookback in (*SYMBOL_LOOKBACK_MINUTES, "ever")
]
FEATURE_COUNT = len(OVERALL_FEATURES) + len(SYMBOL_FEATURES)

# Additive smoothing: pseudocounts equivalent to two calls at a failure rate of 1/8.
PRIOR_FAILURES = 0.25
PRIOR_SUCCESSES = 1.75


def examples(log: DataFrame) -> DataFrame:
    """Build the ``failed`` label and ``features`` for each call with a valid request time."""
    valid_log = log.filter("requested_at <= ingested_at").withColumn(
        "failed", ~F.col("success")
    )
    calls = checkpointed(
        deduplicate_calls(valid_log, "symbol", "failed", "requested_at", "ingested_at")
    )
    by_minute = calls.withColumn("slot", time_slot("requested_at", MINUTE))
    with_symbol_odds = join_lookup(by_minute, _symbol_odds(calls), ["symbol", "slot"])
    by_slot = with_symbol_odds.withColumn(
        "slot", time_slot("requested_at", OVERALL_SLOT_SECONDS)
    )
    features = F.array(*OVERALL_FEATURES, *SYMBOL_FEATURES).alias("features")
    return join_lookup(by_slot, _overall_odds(calls), ["slot"]).select(
        *CALL_KEYS, "failed", "requested_at", "ingested_at", features
    )


def train(calls: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Fit a model on the calls that ended before ``cutoff`` and save it to a new path."""
    training_calls = calls.filter(F.col("ingested_at") < cutoff)
    regression = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
    regression.fit(
        build_training_set(training_calls, F.col("failed"), FEATURE_COUNT, [0.0, 1.0])
    ).save(model_path)


def predict(calls: DataFrame, model_path: str) -> DataFrame:
    """Predict each call's failure probability using a saved model."""
    probability = 1 / (
        1 + F.exp(-linear_score(LogisticRegressionModel.load(model_path)))
    )
    return calls.select(*CALL_KEYS, "failed", probability.alias("failure_probability"))


def _count_results_by_slot(
    calls: DataFrame, keys: list[str], slot_seconds: int
) -> DataFrame:
    """Count results and failures in the slot after their ingestion, when they are first available.

    ``begins`` flags the slots in which a call was requested.
    """
    request_slot = time_slot("requested_at", slot_seconds)
    available_slot = time_slot("ingested_at", slot_seconds) + 1
    ended = F.col("ended")
    failed = F.col("failed").cast("int")
    return (
        calls.select(
            *keys,
            "failed",
            F.posexplode(F.array(request_slot, available_slot)).alias("ended", "slot"),
        )
        .groupBy(*keys, "slot")
        .agg(
            F.sum(ended).alias("results"),
            F.sum(ended * failed).alias("failures"),
            F.bool_or(ended == 0).alias("begins"),
        )
    )


def _log_odds(failures: Column, results: Column) -> Column:
    return F.log((failures + PRIOR_FAILURES) / (results - failures + PRIOR_SUCCESSES))


def _symbol_odds(calls: DataFrame) -> DataFrame:
    symbol_window = Window.partitionBy("symbol").orderBy("slot")
    frame_starts = [
        *[1 - minutes for minutes in SYMBOL_LOOKBACK_MINUTES],
        Window.unboundedPreceding,
    ]
    frames = [
        symbol_window.rangeBetween(start, Window.currentRow) for start in frame_starts
    ]
    odds = [
        _log_odds(F.sum("failures").over(frame), F.sum("results").over(frame))
        for frame in frames
    ]
    counts = _count_results_by_slot(calls, ["symbol"], MINUTE).withColumns(
        dict(zip(SYMBOL_FEATURES, odds))
    )
    return counts.filter("begins").select("symbol", "slot", *SYMBOL_FEATURES)


def _overall_odds(calls: DataFrame) -> DataFrame:
    counts = _count_results_by_slot(calls, [], OVERALL_SLOT_SECONDS).withColumn(
        "slot_start", F.timestamp_seconds(F.col("slot") * OVERALL_SLOT_SECONDS)
    )
    for feature, seconds in zip(OVERALL_FEATURES, OVERALL_LOOKBACK_SECONDS):
        totals = {f"{name}_{seconds}": F.col(name) for name in ("failures", "results")}
        counts = trailing_totals(
            counts, [], "slot_start", seconds, totals, may_burst=False
        )
        counts = counts.withColumn(feature, _log_odds(*map(F.col, totals)))
    return counts.filter("begins").select("slot", *OVERALL_FEATURES)
