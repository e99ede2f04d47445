"""Credential detection using fixed rules and sliding-window Shannon entropy.

Native Spark expressions find the candidate strings and apply the allow-list. Only the remaining
candidates, not the full texts, are sent to the Arrow UDF for scoring.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.columns import evaluate_once
from tapemill.llm import spans
from tapemill.llm.batches import (
    sizes_to_bounds,
    byte_class,
    flatten_utf8,
    in_class,
    list_array,
    ranges,
)


class Alphabet(NamedTuple):
    """A character class and the thresholds for flagging a run of its characters as a secret.

    A run is flagged if any ``window`` consecutive characters have at least ``bits`` of entropy per
    character. Windows with fewer than ``oddities`` anomalies (see ``count_window_anomalies``) are
    ignored because they resemble ordinary words or numbers.
    """

    kind: str
    characters: str
    window: int
    bits: float
    oddities: int = 0


# Each threshold is more than two standard deviations below the mean for random text of that class.
ALPHABETS = (
    Alphabet("entropy_hex", "0-9A-Fa-f", 20, 2.9, 1),
    Alphabet("entropy_base32", "A-Z2-7", 20, 3.35, 1),
    Alphabet("entropy_base64", "A-Za-z0-9+/_-", 20, 3.6, 3),
)
# Values that look random but are public: placeholders, UUIDs, integrity hashes and alphabets.
ALLOWED_VALUES = (
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"^sha(1|256|384|512)-",
    r"(?i)abcdefgh|01234567|12345678",
)
# Prefixes that indicate a non-secret value: data URIs, public keys and digest labels.
ALLOWED_CONTEXTS = (
    r";base64,$",
    r"ssh-(rsa|dss|ed25519) $",
    r"(?i)\b(commit|checksum|digest|etag|md5|sha-?\d+)\W{1,4}$",
)
BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
# Excludes h, which lengthens consonant clusters in ordinary words, as in "sch" or "ght".
_CONSONANTS = "b-dfgj-np-tv-xz"
# Character sequences that are far more common in random text than in words, names or numbers.
_ANOMALY_PATTERNS = (
    ("[0-9]", "[A-Za-z]"),
    ("[A-Za-z]", "[0-9]"),
    ("[a-z]", "[A-Z]", "[^a-z]"),
    ("[A-Z]", "[A-Z]", "[a-z]"),
    ("[jqv]", f"[{_CONSONANTS}]"),
    ("[JQV]", f"(?i:[{_CONSONANTS}])"),
    (f"[{_CONSONANTS}]",) * 5,
    (f"[{_CONSONANTS.upper()}]",) * 5,
)
_ANOMALY_TABLES = [
    [byte_class(regex.encode()) for regex in classes] for classes in _ANOMALY_PATTERNS
]
_WINDOWS_PER_BATCH = 2**18
_FIXED_POINT = 2**32


def with_secrets(
    docs: DataFrame,
    alphabets: Sequence[Alphabet] = ALPHABETS,
    allowed_values: Sequence[str] = ALLOWED_VALUES,
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS,
) -> DataFrame:
    """Add ``secrets``, the spans detected in each full ``text``, and the ``redacted`` text.

    Base spans are always reported: an entire assignment of six or more characters to a name such
    as ``password``, an ``AKIA`` key of 20 or more characters, and 24 or more lowercase hex digits.
    A run of an alphabet's characters is also reported if it has a high-entropy window that does not
    resemble words, with the peak entropy of such windows as ``score``. The run is dropped if it is
    nested in another span, or if its value or preceding context matches the allow-list.

    All rows are preserved, including duplicates, and no shuffle is needed. Null or empty text has
    no spans and is left unchanged. Runtime is linear in the text length. Existing columns with the
    output names are overwritten. Empty input produces empty output.
    """
    text = F.col("text")

    def is_candidate(match: Column) -> Column:
        is_allowed = _matches_any(match["value"], allowed_values)
        return ~is_allowed & ~_matches_any(match["before"], allowed_contexts)

    runs = [
        spans.matches(text, _build_run_pattern(a.characters, a.window))
        for a in alphabets
    ]
    candidates = F.array(*(F.filter(run, is_candidate) for run in runs))
    docs = docs.withColumn("secrets", evaluate_once(candidates))
    entropy_spans = [
        _filter_high_entropy(F.col("secrets")[i], alphabet)
        for i, alphabet in enumerate(alphabets)
    ]
    docs = docs.withColumn(
        "secrets",
        spans.drop_nested_spans(F.concat(*_find_base_spans(text), *entropy_spans)),
    )
    return docs.withColumn("redacted", spans.redacted(text, F.col("secrets")))


def window_entropies(data: np.ndarray, window: int) -> np.ndarray:
    """Return the entropy in bits per byte of each sliding window, indexed by start offset.

    With ``S`` the sum of ``c log c`` over the byte counts, entropy is ``log w - S / w``. Each step
    changes only the counts of the bytes leaving and entering the window, so ``S`` is a running sum
    of two table lookups per step. Fixed-point entries prevent rounding errors from accumulating.
    """
    counts = np.arange(window + 1)
    deltas = np.diff(
        np.rint(counts * np.log2(counts.clip(1)) * _FIXED_POINT).astype(np.int64)
    )
    order = np.argsort(data, kind="stable")
    sorted_keys = data[order] * np.int64(len(data) + window) + order
    ranks = np.arange(len(data))
    entering = np.empty_like(order)
    leaving = np.empty_like(order)
    entering[order] = deltas[
        ranks - np.searchsorted(sorted_keys, sorted_keys - window + 1)
    ]
    leaving[order] = deltas[
        np.searchsorted(sorted_keys, sorted_keys + window) - ranks - 1
    ]
    entering[window:] -= leaving[:-window]
    return np.log2(window) - np.cumsum(entering)[window - 1 :] / (window * _FIXED_POINT)


def count_window_anomalies(data: np.ndarray, window: int) -> np.ndarray:
    """Count the anomalies fully contained in each sliding window, indexed by start offset.

    Anomalies are letter-digit transitions, irregular capitalization and unusual consonant clusters.
    """
    counts = np.zeros(len(data) - window + 1, np.int64)
    for tables in _ANOMALY_TABLES:
        n_starts, starts_per_window = (
            len(data) - len(tables) + 1,
            window - len(tables) + 1,
        )
        if starts_per_window > 0:
            masks = [
                in_class(data[i : i + n_starts], table)
                for i, table in enumerate(tables)
            ]
            prefix_sums = sizes_to_bounds(np.logical_and.reduce(masks))
            counts += prefix_sums[starts_per_window:] - prefix_sums[:-starts_per_window]
    return counts


def max_window_entropies(
    values: pa.Array, window: int, min_anomalies: int = 0
) -> np.ndarray:
    """Return the maximum sliding-window entropy of each string.

    Strings must be ASCII and at least ``window`` characters long. Windows with fewer than
    ``min_anomalies`` anomalies are treated as having zero entropy.
    """

    def score_windows(batch: np.ndarray) -> np.ndarray:
        return window_entropies(batch, window) * (
            count_window_anomalies(batch, window) >= min_anomalies
        )

    data, bounds = flatten_utf8(values)
    if not len(data):
        return np.zeros(0)
    starts = range(0, len(data) - window + 1, _WINDOWS_PER_BATCH)
    batches = (
        data[start : start + _WINDOWS_PER_BATCH + window - 1] for start in starts
    )
    entropies = np.concatenate([score_windows(batch) for batch in batches])
    n_windows = np.diff(bounds) - window + 1
    return np.maximum.reduceat(
        entropies[ranges(bounds[:-1], n_windows)], sizes_to_bounds(n_windows)[:-1]
    )


def _filter_high_entropy(candidates: Column, alphabet: Alphabet) -> Column:
    window = alphabet.window
    min_anomalies = alphabet.oddities

    @F.arrow_udf("array<double>")
    def peak_entropy(values: pa.Array) -> pa.Array:
        sizes = values.value_lengths().to_numpy()
        return list_array(
            max_window_entropies(values.flatten(), window, min_anomalies),
            sizes_to_bounds(sizes),
        )

    scored_spans = F.zip_with(
        candidates,
        peak_entropy(candidates["value"]),
        lambda match, entropy: spans.span(
            match, F.lit(alphabet.kind), F.lit(False), entropy
        ),
    )
    return F.filter(scored_spans, lambda s: s["score"] >= alphabet.bits)


def _find_base_spans(text: Column) -> list[Column]:
    assignments = F.filter(
        spans.matches(
            text, _ASSIGNMENT_PATTERN, text.contains("=") | text.contains(":")
        ),
        lambda match: F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= 6,
    )
    access_keys = spans.matches(text, "AKIA[A-Z0-9]{16,}", text.contains("AKIA"))
    hex_runs = spans.matches(text, _build_run_pattern("0-9a-f", 24))

    def to_base_spans(kind: str, matches: Column) -> Column:
        return F.transform(
            matches, lambda m: spans.span(m, F.lit(kind), F.lit(True), F.lit(None))
        )

    return list(map(to_base_spans, BASE_KINDS, [assignments, access_keys, hex_runs]))


def _build_run_pattern(characters: str, min_length: int) -> str:
    return f"(?<![{characters}])[{characters}]{{{min_length},}}+"


def _matches_any(text: Column, patterns: Sequence[str]) -> Column:
    return text.rlike("|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)")
