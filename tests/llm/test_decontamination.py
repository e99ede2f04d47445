"""Tests for the FM-index and decontamination against brute-force reference scans."""

from random import Random

import numpy as np
import pytest

from tapemill.llm import decontamination
from tapemill.llm.decontamination import with_contamination
from tapemill.llm.fm_index import FmIndex, suffix_array
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return documents(spark, items).selectExpr("doc_id AS item_id", "text")


@pytest.mark.parametrize("alphabet", [1, 2, 7, 300])
def test_fm_index_locates_all_occurrences(alphabet):
    rng = np.random.default_rng(alphabet)
    for size in (1, 63, 64, 700):
        text = rng.integers(1, alphabet + 1, size).tolist()
        expected_order = sorted(range(size + 1), key=lambda start: text[start:])
        assert suffix_array(np.array([*text, 0])).tolist() == expected_order

        symbols = np.array([*text, *rng.integers(1, alphabet + 3, 40), -1, 1, 1, 1, 1])
        starts = rng.integers(0, size + 42, 60)
        lengths = rng.integers(1, 5, 60)
        index = FmIndex(np.array(text), sample_rate=5)
        for start, length, low, high in zip(
            starts, lengths, *index.search(symbols, starts, lengths)
        ):
            pattern = symbols[start : start + length].tolist()
            expected_positions = [
                i for i in range(size) if text[i : i + length] == pattern
            ]
            assert sorted(index.locate(np.arange(low, high))) == expected_positions


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 2000, "block_bytes": 2000}])
def test_overlap_is_independent_of_shard_and_block_size(spark, limits):
    rng = Random(12)
    items = [
        (n, generate_text(rng, size, "fr"))
        for n, size in enumerate([2, 5, 12, 13, 14, *[40] * 9])
    ]
    items += [
        (3, "same id, other text"),
        (20, items[9][1]),
        (None, "no id"),
        (21, None),
        (22, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, "Same ID: other-text", "no", "id", "no id"]
    for _ in range(80):
        excerpts = [
            (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 9]) :]
            for _ in range(2)
        ]
        excerpts = [
            rng.choice([" ", ",\n"]).join(excerpt[: rng.choice([12, 13, 30])])
            for excerpt in excerpts
        ]
        texts.append(" ".join([generate_text(rng, rng.choice([0, 9, 400])), *excerpts]))
    result_df = with_contamination(
        documents(spark, list(enumerate(texts))), benchmark(spark, items), **limits
    )
    actual_df = result_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    scan = plain.make_overlap_scanner(items)
    assert_rows_equal(actual_df, [(n, *scan(text)) for n, text in enumerate(texts)])


def test_multi_block_benchmark_checkpoints_hits_without_document_text(
    spark, monkeypatch
):
    checkpoints = []
    original_checkpointed = decontamination.checkpointed

    def record_checkpoint(df):
        checkpoints.append(original_checkpointed(df))
        return checkpoints[-1]

    monkeypatch.setattr(decontamination, "checkpointed", record_checkpoint)
    rows = [*[(1, "a b c x d")] * 3, (2, "x c"), (3, "clean"), (4, None)]
    docs_df = with_conflicting_columns(documents(spark, rows), "digest met")
    result_df = with_contamination(
        docs_df, benchmark(spark, list(enumerate("abcd"))), block_bytes=100
    )
    expected = [
        *[(1, list("0123"), " x ")] * 3,
        (2, ["2"], "x "),
        (3, [], "clean"),
        (4, [], None),
    ]
    assert_rows_equal(result_df.select("doc_id", "items", "clean_text"), expected)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert [
        (hits_df.count(), "text" in hits_df.columns) for hits_df in checkpoints[1:]
    ] == [(2, False)]


def test_overlapping_and_adjacent_hits_are_removed_as_one_span(spark):
    benchmark_df = benchmark(spark, [(1, "b c"), (2, "c dé"), (3, "e"), (4, "g")])
    (row,) = with_contamination(
        documents(spark, [(1, "𝔸 B, c dé e; f g.")]), benchmark_df
    ).collect()
    assert (list(map(tuple, row.hits)), row.clean_text) == (
        [(1, 5, 2, 11), (6, 7, 15, 16)],
        "𝔸 ; f .",
    )


def test_edge_case_rows_and_contamination_threshold_boundary(spark):
    rows = [
        (1, "hit" + " x" * 19),
        (2, "hit" + " x" * 20),
        *[(None, "hit")] * 2,
        (3, "hit " * 600_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "hits items n_words n_hit contaminated clean_text"
    )
    result_df = with_contamination(docs_df, benchmark(spark, [(1, "hit"), (1, "hit")]))
    expected = [
        (1, 1, True),
        (2, 1, False),
        (None, 1, True),
        (None, 1, True),
        (3, 600_000, True),
    ]
    assert_rows_equal(result_df.select("doc_id", "n_hit", "contaminated"), expected)
    unmatched_df = with_contamination(
        documents(spark, [rows[0], (2, None)]), benchmark(spark, [])
    )
    assert_rows_equal(unmatched_df.select("n_words", "n_hit"), [(20, 0), (0, 0)])
