"""Tests for source mixing against hand-computed budgets and a sequential reference scan."""

from collections import Counter
from random import Random

from tapemill.llm.mixing import cyclic_weights, mix_documents, named_weights, plan_mix
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def corpus(spark, words_per_source: dict):
    """Build a corpus with the given word count per source and up to 30 words per document."""
    rng, rows = Random(11), []
    for source, remaining_words in words_per_source.items():
        while remaining_words:
            n_words = min(remaining_words, rng.randint(1, 30))
            rows.append((len(rows), generate_text(rng, n_words) + "\n", "en", source))
            remaining_words -= n_words
    return documents(spark, rows)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(uncoalesced):
    # In code point order, nulls last, the weights are 1, 2, 3, 1, 2. The second source is capped
    # first. Its excess pushes the third over its cap too, leaving 6,000 - 30 - 2,100 for the rest.
    docs_df = corpus(uncoalesced, {"": 3000, "B": 10, "Ａ": 700, "𝔸": 1290, None: 1000})
    targets = {"": 967.5, "B": 30, "Ａ": 2100, "𝔸": 967.5, None: 1935}
    plan = plan_mix(docs_df, cyclic_weights([1, 2, 3])).collect()
    assert {(row.source, row.target) for row in plan} == set(targets.items())

    for source, target in targets.items():
        source_rows = sorted(
            (row for row in plan if row.source == source), key=lambda row: row.draw
        )
        doc_id_per_word = [
            row.doc_id for row in source_rows for _ in range(row["size"])
        ] * 3
        assert +Counter({row.doc_id: row.taken for row in source_rows}) == Counter(
            doc_id_per_word[: int(target + 0.5)]
        )
    assert_rows_equal(plan_mix(docs_df.repartition(5), cyclic_weights([1, 2, 3])), plan)


def test_mixed_documents_match_word_budgets_exactly(spark):
    docs_df = corpus(spark, {"large": 2600, "small": 400, "unwanted": 1000})
    mixed_rows = mix_documents(
        docs_df, named_weights({"large": 1, "small": 1}), share=0.5
    ).collect()
    original_texts = dict(docs_df.select("doc_id", "text").collect())
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
        assert (
            original_texts[row.doc_id].split()[: len(row.text.split())]
            == row.text.split()
        )
    assert word_counts == {"large": 1000, "small": 1000}
    assert sum(row.text != original_texts[row.doc_id] for row in mixed_rows) <= 2
    assert set(
        Counter(row.doc_id for row in mixed_rows if row.source == "small").values()
    ) == {2, 3}


def test_edge_case_rows(spark):
    rows = [(None, "a b c d", None, None)] * 3 + [
        (1, None, None, "x"),
        (2, "", None, "x"),
    ]
    rows.append((3, " w" * 299_988, None, "long"))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "doc key draw size cut offset epochs"
    )
    mixed_df = mix_documents(
        docs_df, named_weights({None: 10, "x": 5, "long": 149_990}), share=0.5
    )
    assert mixed_df.columns == docs_df.columns
    expected = [
        (None, "a b c d"),
        (None, "a b c d"),
        (None, "a b"),
        (3, " w" * 149_990),
    ]
    assert_rows_equal(mixed_df.select("doc_id", "text"), expected)
