"""Plain Python reference implementations of the operators, written for clarity, not scale."""

import re
from collections.abc import Callable
from itertools import combinations

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapemill.llm.encoding import resolve_tokenizer_path


def tokenizer(name: str) -> Callable[[str], list[int]]:
    """Return a function that encodes a whole text directly with the tokenizer's library."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


def jaccard_groups(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    """Return each document's ID, shingle count and component ID using an all-pairs comparison."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + width]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= percent * (
            len(left_set) + len(right_set) - overlap
        ):
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id, _ in rows
    ]


def secrets(text: str) -> list[tuple]:
    """Return ``(kind, start, end)`` spans matching the base secret rules, sorted by start."""
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?ia)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_data(text: str) -> list[tuple]:
    """Return ``(kind, start, end)`` spans matching the base PII rules, grouped by kind."""

    def reversed_digits(value: str) -> list[int]:
        return [int(character) for character in reversed(value) if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed_digits(value))
        )
        return 16 <= len(reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def make_overlap_scanner(items: list[tuple]) -> Callable[[str | None], tuple]:
    """Build a function that returns ``(n_words, n_hit, item_ids, contaminated)`` for a text."""

    def split_words(text: str | None) -> tuple:
        pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
        return tuple(re.findall(pattern, (text or "").encode().lower()))

    ngram_index: dict[tuple, set] = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))

    def scan(text: str | None) -> tuple:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        return (
            len(words),
            len(hit_positions),
            sorted_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )

    return scan


def find_nearest_neighbors(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> dict[tuple, float]:
    """Return each query's top ``k`` scores by ``(query_id, vec_id)``, excluding self-matches."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[n] for n in ids], float)
    top_scores = {}
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        ranked = np.argsort(-scores, kind="stable")
        top_scores |= {
            (query_id, ids[row]): scores[row]
            for row in ranked[ids[ranked] != query_id][:k]
        }
    return top_scores
