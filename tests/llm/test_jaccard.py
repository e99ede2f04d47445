"""Tests for the Jaccard similarity join against an all-pairs reference implementation."""

from random import Random

import pytest

from tapemill.llm import jaccard, venues
from tapemill.llm.jaccard import jaccard_components, drop_near_duplicates
from tapemill.llm.venues import TaskLimits
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_near_duplicates(rng: Random) -> list[tuple]:
    """Generate near-duplicate chains and clusters of varied length, straddling the threshold."""

    def apply_random_edit(words: list[str]) -> list[str]:
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        return (
            words[:pos]
            + generate_text(rng, rng.randint(0, 2)).split()
            + words[pos + rng.randint(0, 2) :]
        )

    texts = list(EDGE_CASE_TEXTS)
    shared_passage = generate_text(rng, 60)
    for n_words, n_variants in [
        (1, 4),
        (4, 5),
        (11, 9),
        (13, 9),
        (22, 9),
        (45, 12),
        (70, 70),
        (400, 30),
    ]:
        variants = [generate_text(rng, n_words).split()]
        for _ in range(n_variants):
            variants.append(
                apply_random_edit(
                    apply_random_edit(rng.choice([variants[0], variants[-1]]))
                )
            )
        texts += [" ".join(words) for words in variants] + [
            "\n".join(variants[0]).upper()
        ] * 3
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(1, 12))}" for _ in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(
    ("width", "percent", "boundary", "limits"),
    [
        (3, 90, None, TaskLimits()),
        (3, 90, 0, TaskLimits(short_list=4, block_sets=5)),
        (5, 80, 43, TaskLimits(block_shingles=700)),
    ],
)
def test_components_match_reference_across_size_boundaries_and_task_limits(
    spark, monkeypatch, width, percent, boundary, limits
):
    if boundary is not None:
        monkeypatch.setattr(jaccard, "size_boundary", lambda *_: boundary)
    rows = generate_near_duplicates(Random(boundary or 7))
    components_df = jaccard_components(documents(spark, rows), width, percent, limits)
    assert_rows_equal(components_df, plain.jaccard_groups(rows, width, percent))


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    def record_compare(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    assignment_counts = []
    original_compare = venues._compare
    rng = Random(8)
    monkeypatch.setattr(venues, "_compare", record_compare)
    base_text = generate_text(rng, 100)
    shared_passage = generate_text(rng, 100)
    rows = [(n, f"{base_text} {n}") for n in range(1500)]
    rows += [
        (n, shared_passage + "".join(f" {n}-{i}" for i in range(9)))
        for n in range(1500, 3000)
    ]
    components_df = jaccard_components(
        documents(spark, rows), 3, 90, TaskLimits(block_sets=20)
    )
    assert_rows_equal(
        components_df.drop("n_shingles"), [(n, n if n >= 1500 else 0) for n, _ in rows]
    )
    assert sum(assignment_counts) < 3 * 1500


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(list_length: int) -> int:
        entry_expr = (
            f"named_struct('sets', {list_length}, 'shingle', xxhash64(id, place))"
        )
        prefix_expr = (
            f"transform(sequence(1, id DIV 10 + 2), place -> {entry_expr}) AS prefix"
        )
        return jaccard.size_boundary(
            spark.range(900).selectExpr("id AS size", prefix_expr), 9
        )

    # For a prefix of length p, subsets cost p - 1 per shingle. Posting lists cost 1.5 for a unique
    # shingle and 5.5 for a long list, so subsets are cheaper up to p = 2 and p = 6 respectively.
    assert [compute_boundary(0), compute_boundary(1000)] == [9, 49]


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    words = [f"w{n}" for n in range(10)]
    long_text = " ".join(f"v{n}" for n in range(300_000))
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:9])),
        (3, " ".join(words[2:])),
        (None, words[0]),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, "a"),
        (7, "b"),
        (7, "b"),
        (8, "a"),
        (8, "b"),
        (9, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (10, long_text + " more")]),
        "size set node root digest",
    )
    expected = [(1, 10, 1), (2, 9, 1), (3, 8, 3), (None, 1, None), (4, 0, 4), (5, 0, 5)]
    expected += [(n, 1, 6) for n in (6, 7, 7, 8, 8)] + [
        (9, 300_000, 9),
        (10, 300_001, 9),
    ]
    assert_rows_equal(jaccard_components(docs_df, 1, 90), expected)


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A\nB"),
        (3, ""),
        (4, ""),
        (None, "a b"),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "doc n stays")
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, None, None, *["clash"] * 4) for row in [rows[0], *rows[3:]]],
    )


def test_rejects_threshold_of_50_percent(spark):
    with pytest.raises(ValueError, match="above 50"):
        jaccard_components(documents(spark, []), percent=50)
