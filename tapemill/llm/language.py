"""Language identification by logistic regression on the TF-IDF of hashed character n-grams."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapemill.llm.batches import (
    ROW_BYTES,
    rebatch_by_bytes,
    sizes_to_bounds,
    list_array,
    release_memory,
    run_start_mask,
    sanitize_text,
)
from tapemill.llm.ftrl import FtrlConfig, SparseRows, fit, fit_temperature, softmax

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS
MAX_EXAMPLES = 4_000
MAX_LANGUAGES = 256
LETTER = r"\p{L}"

# Numbers, keys and addresses carry no language signal, and their rare n-grams would dominate.
_NUMBER_OR_CODE = "[!-~]*[0-9][!-~]* ?"
# This batch size ensures that a row index and a feature index fit together in one 32-bit key.
_BATCH_BYTES = ROW_BYTES * 2 ** (30 - FEATURE_BITS)
_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_FOLDS = 5


class LanguageModel(NamedTuple):
    """A fitted language classifier with at most ``MAX_LANGUAGES * FEATURES`` weights."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_languages(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, config: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and a letter in ``text``.

    Document frequencies are computed over all of those rows. The weights are fitted on at most
    ``max_examples`` distinct texts, sampled by hash with an equal quota per language. Each is used
    both in full and as a short excerpt, because short texts are harder to classify. A fifth of the
    sample is held out to fit the temperature. If no rows qualify, the model has no languages.
    """
    labelled = docs.select(sanitize_text(), F.col("lang").cast("string")).dropna()
    labelled = labelled.filter(F.col("text").rlike(LETTER))
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"there are more than {min(MAX_LANGUAGES, max_examples)} languages"
        )
    if not lang_counts:
        return LanguageModel(
            [], np.ones(FEATURES, np.float32), np.zeros((0, FEATURES)), 1.0
        )

    languages = sorted(lang_counts)
    idf = _compute_idf(labelled, sum(lang_counts.values()))
    vectorise = partial(_with_features, docs.sparkSession.sparkContext.broadcast(idf))
    schema = "lang string, place int, form int, columns array<int>, values array<float>"
    sample = _sample_by_language(
        labelled, lang_counts, max_examples // len(lang_counts)
    ).mapInArrow(vectorise, schema)
    weights, temperature = _fit_sample(sample.toArrow(), languages, config)
    release_memory()
    return LanguageModel(languages, idf, weights, temperature)


def _fit_sample(
    sample: pa.Table, languages: list[str], config: FtrlConfig
) -> tuple[np.ndarray, float]:
    sample = sample.sort_by([(name, "ascending") for name in ("lang", "place", "form")])
    examples = SparseRows(
        sizes_to_bounds(pc.list_value_length(sample["columns"]).to_numpy()),
        *(pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")),
    )
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    held_out = sample["place"].to_numpy() % _CALIBRATION_FOLDS == 0
    training = np.flatnonzero(~held_out)
    calibration = np.flatnonzero(held_out)
    weights = fit(
        examples.take(training), labels[training], (len(languages), FEATURES), config
    )
    return weights, fit_temperature(
        examples.take(calibration).logits(weights), labels[calibration]
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only the full ``text``.

    Preserves all rows, including duplicates, and does not shuffle. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    by language name. Very long texts are processed in chunks. Existing columns with the output
    names are overwritten. Empty input returns an empty DataFrame.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        languages, idf, weights, temperature = broadcast_model.value
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], _BATCH_BYTES)
        logits = np.vstack(
            [tf_idf(batch["text"], idf).logits(weights) for batch in batches]
        )
        has_letter = pc.match_substring_regex(texts, LETTER)
        lang = pc.if_else(
            has_letter, pa.array(languages).take(logits.argmax(axis=1)), UNDETERMINED
        )
        score = pc.if_else(has_letter, softmax(logits / temperature).max(axis=1), 0.0)
        return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    predictions = docs.withColumn("lang_pred", predict_language(sanitize_text()))
    return predictions.withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new Parquet directory as one row, storing only non-zero weights."""
    nonzero_indices = np.flatnonzero(model.weights)
    row = {
        "languages": pa.array([model.languages], pa.list_(pa.string())),
        "idf": [model.idf],
        "places": [nonzero_indices],
        "weights": [model.weights.take(nonzero_indices)],
        "temperature": [float(model.temperature)],
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    row = spark.read.parquet(path).toArrow()
    idf, indices, values = (
        row[name][0].values.to_numpy() for name in ("idf", "places", "weights")
    )
    languages = row["languages"][0].as_py()
    weights = np.zeros((len(languages), len(idf)), values.dtype)
    weights.put(indices, values)
    return LanguageModel(languages, idf, weights, row["temperature"][0].as_py())


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text after lowercasing it and padding it with spaces."""
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), _NUMBER_OR_CODE, "")
    padded = [f" {text} " for text in cleaned.to_pylist()]
    joined = "".join(padded)
    bounds = sizes_to_bounds(list(map(len, padded)))
    row_keys = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    keys = np.zeros(0, np.uint32)
    counts = np.zeros(0, np.int64)
    for start in range(0, len(joined), _BATCH_BYTES):
        chunk = joined[start : start + _BATCH_BYTES + MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        char_row_keys = np.repeat(
            row_keys, np.diff(bounds.clip(start, start + len(code_points)))
        )
        new_keys, new_counts = _count_chunk_ngrams(code_points, char_row_keys)
        if start:
            keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        else:
            keys, counts = new_keys, new_counts
    row_bounds = np.append(np.searchsorted(keys, row_keys), len(keys))
    return SparseRows(
        row_bounds, (keys & FEATURES - 1).astype(np.intp), counts.astype(np.float32)
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute an L2-normalised TF-IDF vector for each text, using log-scaled n-gram counts."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf.take(counts.columns)
    norms = np.sqrt(counts.row_sums(values**2)).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


def _count_chunk_ngrams(
    code_points: np.ndarray, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and counts of the n-grams that start before the next chunk."""
    hashes = np.ones(len(code_points), np.uint32)
    keys = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        size = min(len(code_points) - offset, _BATCH_BYTES)
        hashes = (
            (hashes ^ hashes >> 15)[:size] + code_points[offset : offset + size]
        ) * _MULTIPLIER
        is_same_row = row_keys[:size] == row_keys[offset : offset + size]
        keys.append((row_keys[:size] | hashes >> 32 - FEATURE_BITS)[is_same_row])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _compute_idf(docs: DataFrame, count: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES, np.int64)
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            np.add.at(doc_freqs, count_ngrams(batch["text"]).columns, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "docs": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["docs"].to_numpy(), FEATURES
    )
    return (1 + np.log((1 + count) / (1 + doc_freqs))).astype(np.float32)


def _sample_by_language(
    labelled: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to ``quota`` texts per language, ranked by ``place``.

    Each text yields two rows: the full text (``form`` 0) and a short excerpt (``form`` 1).
    """
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang in lang_counts
            for x in (lang, 2 * quota / lang_counts[lang])
        )
    )
    candidates = labelled.withColumn("draw", F.pmod(F.xxhash64("text"), 2**40))
    candidates = candidates.filter(
        F.col("draw") < fractions[F.col("lang")] * 2**40
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = candidates.withColumn("place", rank).filter(F.col("place") <= quota)
    length = (8 + F.col("draw") % 41).cast("int")
    start = (1 + F.col("draw") % F.greatest(F.length("text") - length, F.lit(1))).cast(
        "int"
    )
    variants = F.posexplode(F.array("text", F.substring("text", start, length)))
    return sample.select("lang", "place", variants.alias("form", "text"))


def _with_features(
    idf: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        features = tf_idf(batch["text"], idf.value)
        yield (
            batch.drop_columns("text")
            .append_column(
                "columns",
                list_array(features.columns.astype(np.int32), features.bounds),
            )
            .append_column("values", list_array(features.values, features.bounds))
        )
