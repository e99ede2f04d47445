"""Tests for Hilbert curves and for nearest neighbour search against a brute-force reference."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tapemill.llm import neighbours
from tapemill.llm.hilbert import hilbert_keys
from tapemill.llm.neighbours import SearchConfig, nearest_neighbours
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"])).coalesce(3)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


@pytest.mark.parametrize("clustered", [True, False])
def test_meets_recall_target_and_narrows_window_for_clustered_vectors(
    uncoalesced, monkeypatch, clustered
):
    rng = np.random.default_rng(15)
    window_radii = []
    original_reach_for_recall = neighbours._reach_for_recall
    vectors = rng.normal(size=(4000, 24))
    if clustered:
        vectors = vectors / 8 + rng.normal(size=(100, 24))[rng.integers(0, 100, 4000)]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors.astype(np.float32)
    vectors[::3] = vectors[0]

    def record_window_radius(*args) -> int:
        window_radii.append(original_reach_for_recall(*args))
        return window_radii[-1]

    monkeypatch.setattr(neighbours, "_reach_for_recall", record_window_radius)
    vectors_df = embeddings(uncoalesced, list(enumerate(vectors)))
    config = SearchConfig(curves=6, segment_rows=150)
    result_rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, config
    ).collect()

    ground_truth = plain.find_nearest_neighbors(
        dict(enumerate(vectors)), list(range(0, 4000, 10)), 10
    )
    scores = {(row.query_id, row.vec_id): row.score for row in result_rows}
    assert len(result_rows) == len(ground_truth) and len(
        ground_truth.keys() & scores
    ) >= 0.92 * len(ground_truth)
    assert all(
        abs(scores[pair] - ground_truth[pair]) < 1e-12
        for pair in ground_truth.keys() & scores
    )
    assert (window_radii[0] < 100) == clustered


def test_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (1, [1, 0]),
        (2, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (4, [-1]),
        (None, [9, 9]),
    ]
    vectors_df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    vectors_df = with_conflicting_columns(
        vectors_df, "vector digest point rank score query_id"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 4)"), 5
    )
    expected = [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
        (3, 1, 2, 3),
        (3, 2, 1, 2),
        (3, 3, 4, -2),
    ]
    assert_rows_equal(result_df, expected)


def test_empty_vectors_or_queries_return_empty_result(spark):
    single_row_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ]:
        result_df = nearest_neighbours(vectors_df, queries_df, 3)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.isEmpty()
        )
