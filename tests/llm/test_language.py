"""Tests for language identification on synthetic languages, evaluated on held-out texts."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tapemill.llm import ftrl, language
from tapemill.llm.language import fit_languages, with_language
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)


def labelled(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (n, generate_text(rng, rng.randint(2, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (None, "123", "xx"), (None, "no label", None)]
    return fit_languages(
        documents(spark, labelled(16, 1500) + invalid_rows), max_examples=300
    )


def test_ngrams_are_counted_per_text_and_across_chunk_boundaries(monkeypatch):
    texts = ["", "Abab", "é𝔸é𝔸é", "the theme there", "x"]
    unchunked_counts = language.count_ngrams(pa.array(texts))
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        ngrams = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(unchunked_counts.take(np.array([row])).values) == sorted(
            ngrams.values()
        )
    monkeypatch.setattr(language, "_BATCH_BYTES", 4)
    assert all(
        map(np.array_equal, language.count_ngrams(pa.array(texts)), unchunked_counts)
    )


def test_ngram_counts_ignore_numbers_and_codes():
    counts = language.count_ngrams(pa.array(["call me", 'call +1 555-0134 "9f3a" me']))
    assert all(
        map(np.array_equal, counts.take(np.array([0])), counts.take(np.array([1])))
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(17)
    labels = rng.integers(0, 3, 900)
    feature_indices = np.column_stack([labels, rng.integers(3, 300, 900)]).ravel()
    examples = ftrl.SparseRows(np.arange(0, 1801, 2), feature_indices, np.ones(1800))
    weights = ftrl.fit(examples, labels, (3, 300), ftrl.FtrlConfig(l1=2.0))
    assert (examples.logits(weights).argmax(axis=1) == labels).all()
    assert weights[:, :3].all() and not weights[:, 3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(18)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert ftrl.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_classifies_held_out_documents_from_text_only(spark, model):
    rows = labelled(19, 600)
    docs_df = documents(spark, [(n, text, "wrong") for n, text, _ in rows])
    predictions = with_language(docs_df, model).collect()
    accuracy = np.mean([row.lang_pred == rows[row.doc_id][2] for row in predictions])
    assert model.languages == ["de", "en", "fr"] and accuracy > 0.99
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.02
    )


def test_idf_uses_all_rows_not_just_training_sample(model):
    assert model.idf.max() == pytest.approx(1 + np.log(1501))


def test_edge_case_rows(spark, model):
    rng = Random(20)
    padded_text = "? " * 200_000 + generate_text(rng, 50_000, "de")
    lang_by_text = {
        None: "und",
        "": "und",
        "12 ?!": "und",
        padded_text: "de",
        generate_text(rng, 9, "fr").upper(): "fr",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in lang_by_text] * 2), "lang_pred score"
    )
    result_df = with_language(docs_df, model).selectExpr("lang_pred", "score > 0")
    assert_rows_equal(
        result_df, [(lang, lang != "und") for lang in lang_by_text.values()] * 2
    )
    assert_rows_equal(with_language(documents(spark, []), model), [])


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0)), ([(1, "a", "en")], ("en", 1))]
)
def test_empty_and_single_language_models(spark, rows, verdict):
    result_df = with_language(
        documents(spark, [(1, "word")]), fit_languages(documents(spark, rows))
    )
    assert_rows_equal(result_df.select("lang_pred", "score"), [verdict])
