"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapemill.llm import spans
from tapemill.llm.boosting import fit_booster, calibrate
from tapemill.llm.pii import fit_pii_model, with_pii_redaction
from tapemill.llm.pii_candidates import BASE_KINDS, CANDIDATE_GENERATORS, candidates
from tapemill.llm.pii_examples import generate_synthetic_examples
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_calibrated_booster_learns_feature_interaction_and_matches_generated_sql(spark):
    rng = np.random.default_rng(13)
    features = rng.integers(0, 6, (20_000, 3))
    true_probs = np.where((features[:, 0] > 1) ^ (features[:, 1] > 3), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs
    booster = calibrate(
        fit_booster(features[::2], labels[::2], 4), features[1::2], labels[1::2]
    )
    assert np.abs(booster.probabilities(features) - true_probs).mean() < 0.02

    df = spark.createDataFrame(
        list(enumerate(features[:200].tolist())), "id int, x array<int>"
    )
    expected = enumerate(booster.probabilities(features[:200]))
    assert_rows_equal(df.selectExpr("id", booster.as_sql("x")), expected)


def test_base_spans_match_reference_regexes(spark, model):
    rng = Random(14)
    fragments = [
        *"@..-+  ()_%é𝔸\n",
        "a",
        "b.c",
        "0",
        "7",
        "25",
        "256",
        ".1",
        ".0255",
        "4111",
        "1111 ",
        "+49",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1000)]
    texts += [
        "".join(rng.choices(fragments[-9:], k=rng.randint(4, 9))) for _ in range(500)
    ]
    texts += [str(rng.randrange(10 ** rng.randint(15, 20))) for _ in range(200)] + [
        "a@b.c_d@e.f"
    ]
    seen_kinds = set()
    for row in with_pii_redaction(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        base_spans = {
            (span.kind, span.start, span.end) for span in row.personal_data if span.base
        }
        assert base_spans == set(plain.personal_data(row.text)), row.text
        seen_kinds |= {span[0] for span in base_spans}
    assert seen_kinds == set(BASE_KINDS)


def test_prefilter_does_not_change_candidates_of_any_generator(spark, monkeypatch):
    at_variants = ["@", " at ", " At ", "[at]", " [At] ", "(aT)", " {AT}"]
    dot_variants = [".", " dot ", " Dot ", " [dot] ", "(dot)", "{DOT}"]
    texts = [f"jordan{at}example{dot}com" for at in at_variants for dot in dot_variants]
    texts += [
        "fdab:cafe::beef",
        "192.0.2.1",
        "4111 1111 1111 1111",
        "+1 (415) 555-0134",
    ]
    texts += ["219-09-9999", "GB82 WEST 1234 5698 7654 32"]
    docs = documents(spark, list(enumerate(texts)))

    def collect_candidates() -> set:
        rows = docs.select("text", F.inline(candidates(F.col("text")))).collect()
        return {(row.features[0], row.text, row.start, row.end) for row in rows}

    prefiltered = collect_candidates()
    original_matches = spans.matches
    monkeypatch.setattr(
        spans, "matches", lambda text, pattern, gate: original_matches(text, pattern)
    )
    assert prefiltered == collect_candidates()
    assert {generator for generator, *_ in prefiltered} == set(
        range(len(CANDIDATE_GENERATORS))
    )


def test_redacts_obfuscated_emails_but_not_website_mentions(spark, model):
    obfuscated = [
        "jordan at example [dot] com",
        "jordan at example(dot)com",
        "jordan[At]example.com",
    ]
    obfuscated += ["jordan [At] example.com", "jo.smith at example Dot com"]
    redactions = {f"ask {address} now": "ask [EMAIL] now" for address in obfuscated}
    redactions["write to jordan at example.com now"] = "write to [EMAIL] now"
    non_pii_texts = [
        "It is available at example.com today",
        "Read more at www.example.org today",
        "Then look at setup.py first",
        "It calls Face::add twice",
    ]
    redactions |= {text: text for text in non_pii_texts}
    redacted_df = with_pii_redaction(
        documents(spark, list(enumerate(redactions))), model
    )
    assert_rows_equal(redacted_df.select("text", "redacted"), redactions.items())


def test_recall_and_false_positive_rate_on_holdout_set(spark, model):
    holdout_df = generate_synthetic_examples(spark, 10_000).offset(8000)
    rows = (
        with_pii_redaction(holdout_df, model).select("spans", "personal_data").collect()
    )
    predictions = [{(s.start, s.end) for s in row.personal_data} for row in rows]
    recall = np.mean(
        [
            tuple(row.spans[0]) in predicted
            for row, predicted in zip(rows, predictions)
            if row.spans
        ]
    )
    false_positive_rate = np.mean(
        [any(not s.base for s in row.personal_data) for row in rows if not row.spans]
    )
    assert recall > 0.97 and false_positive_rate < 0.03


def test_context_resolves_ambiguous_formats(spark, model):
    redactions = {
        "Please call me on 4155550134 today": "Please call me on [PHONE] today",
        "She moved. (415) 555-0134 is new.": "She moved. [PHONE] is new.",
        "𝔸 +1 (415) 555-0134, jo@mail.example": "𝔸 [PHONE], [EMAIL]",
        "ask jordan [at] example [dot] com now": "ask [EMAIL] now",
        "His SSN is 219-09-9999.": "His SSN is [SSN].",
        "pay GB82 WEST 1234 5698 7654 32 soon": "pay [IBAN] soon",
        "seen at 2001:db8:85a3::8a2e once": "seen at [IP] once",
        "my card 4111 1111 1111 1112 failed": "my card [CARD] failed",
    }
    non_pii_texts = [
        "Your order 4155550134 shipped",
        "at 2026-03-17 12:30:45 or so",
        "pi is 3.141592653589793",
    ]
    redactions |= {text: text for text in [*non_pii_texts, "build 10.0.19041.1 is out"]}
    redacted_df = with_pii_redaction(
        documents(spark, list(enumerate(redactions))), model
    )
    assert_rows_equal(redacted_df.select("text", "redacted"), redactions.items())


def test_handles_edge_case_rows_without_python_udfs_or_shuffles(spark, model, capsys):
    long_text = " ".join(
        ["a" * 200_000, "1" * 200_000, "1 " * 100_000, "x." * 100_000, "(at) dot "]
    )
    redactions = {text: text for text in EDGE_CASE_TEXTS} | {
        long_text + "a@b.c " * 5000: long_text + "[EMAIL] " * 5000
    }
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in redactions] * 2),
        "personal_data c redacted",
    )
    redacted_df = with_pii_redaction(docs, model).select("text", "redacted")
    assert_rows_equal(redacted_df, [*redactions.items()] * 2)
    assert_rows_equal(with_pii_redaction(documents(spark, []), model), [])
    redacted_df.explain()
    assert not re.search("Python|Pandas|InArrow|Exchange", capsys.readouterr().out)
