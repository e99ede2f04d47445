"""PII detection and redaction: generate candidate spans, then classify them with boosted trees.

All processing of the corpus, including tree inference, runs as Spark SQL expressions.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions.columns import evaluate_once
from tapemill.llm import spans
from tapemill.llm.boosting import Booster, fit_booster, calibrate
from tapemill.llm.pii_candidates import KINDS, candidates

MAX_CANDIDATES = 20_000

_CALIBRATION_FOLDS = 3
_THRESHOLDS = np.linspace(0.05, 0.95, 19)


class PiiModel(NamedTuple):
    """Calibrated boosted trees and the probability threshold for redacting each kind of PII."""

    booster: Booster
    thresholds: dict[str, float]


def fit_pii_model(
    examples: DataFrame,
    recall_weight: float = 2.0,
    max_candidates: int = MAX_CANDIDATES,
) -> PiiModel:
    """Train a PII classifier on ``text`` and annotated ``spans`` with ``start`` and ``end``.

    A candidate is labelled positive if it exactly matches an annotated span. At most
    ``max_candidates`` are sampled by hash. Two thirds are used to train the trees. The rest are
    held out to calibrate them and to choose the threshold with the best F-beta score for each
    kind, where beta is ``recall_weight``.
    """
    candidate_spans = examples.select(
        "text", "spans", F.inline(candidates(F.col("text")))
    )
    is_annotated = F.expr(
        "exists(spans, marked -> marked.start = start AND marked.end = end)"
    )
    labelled = candidate_spans.select(
        F.xxhash64("text").alias("draw"),
        "kind",
        "features",
        F.coalesce(is_annotated, F.lit(False)),
    ).toDF("draw", "kind", "features", "label")
    rows = labelled.orderBy(*labelled.columns).limit(max_candidates).collect()
    if not rows:
        raise ValueError("the examples hold no candidate to learn from")

    hashes, kinds, features, labels = map(np.array, zip(*rows))
    held_out = hashes % _CALIBRATION_FOLDS == 0
    booster = fit_booster(features[~held_out], labels[~held_out])
    booster = calibrate(booster, features[held_out], labels[held_out])
    scores = booster.probabilities(features)
    thresholds = {}
    for kind in KINDS:
        kind_mask = held_out & (kinds == kind)
        thresholds[kind] = _best_threshold(
            scores[kind_mask], labels[kind_mask], recall_weight
        )
    return PiiModel(booster, thresholds)


def with_pii_redaction(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``personal_data``, the PII spans found in the full ``text``, and the ``redacted`` text.

    Base spans are always redacted: e-mail addresses, IPv4 addresses, numbers of 16 to 19 digits
    that pass the Luhn check, and international phone numbers of 8 to 15 digits. Any other candidate
    is redacted if its ``score`` meets the threshold for its kind and it is not nested in another
    selected span.

    Preserves all rows, including duplicates, and does not shuffle. Null or empty texts have no
    spans and are left unchanged. Runtime is linear in text length. Among candidates with the same
    offsets, the highest-scoring one is kept. Existing columns with the output names are
    overwritten. Empty input returns an empty DataFrame.
    """
    scored = F.expr(
        "transform(personal_data, c -> named_struct('start', c.start, 'end', c.end, 'kind', c.kind,"
        f" 'base', c.base, 'score', {model.booster.as_sql('c.features')}))"
    )
    thresholds = F.create_map(
        *(F.lit(x) for pair in model.thresholds.items() for x in pair)
    )
    selected = F.filter(
        scored, lambda span: span["base"] | (span["score"] >= thresholds[span["kind"]])
    )
    return (
        docs.withColumn("personal_data", evaluate_once(candidates(F.col("text"))))
        .withColumn("personal_data", spans.drop_nested_spans(selected))
        .withColumn("redacted", spans.redacted(F.col("text"), F.col("personal_data")))
    )


def _best_threshold(
    scores: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the best F-beta score, taking the middle one if several tie."""
    predictions = scores >= _THRESHOLDS[:, None]
    denominator = recall_weight**2 * labels.sum() + predictions.sum(axis=1)
    scaled_f_scores = (predictions & labels).sum(axis=1) / np.maximum(denominator, 1)
    best_thresholds = _THRESHOLDS[scaled_f_scores == scaled_f_scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])
