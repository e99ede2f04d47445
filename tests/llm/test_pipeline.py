"""Tests for the pipeline stages, using a synthetic corpus with injected bad records."""

from collections import Counter
from random import Random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def write_corpus(spark, data_dir, doc_rows, benchmark_rows) -> str:
    docs = documents(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = with_conflicting_columns(
        docs, "doc score lang_pred contaminated size folder"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = documents(spark, benchmark_rows).selectExpr("doc_id AS item_id", "text")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_the_expected_bad_records(spark, tmp_path):
    rng = Random(21)
    valid_rows = [
        (doc_id, generate_text(rng, 100, lang), lang, "ab"[doc_id % 2])
        for doc_id, lang in enumerate(["en", "de", "fr"] * 20)
    ]
    valid_rows += [
        (60, generate_text(rng, 30_000), None, None),
        (None, generate_text(rng, 50), "en", "a"),
    ]
    question = generate_text(rng, 30)
    bad_rows_by_stage = [
        [(100, None, "en", "a"), (101, "", None, "a"), (102, "1 2 3", "de", "b")],
        [
            valid_rows[0],
            (103, *valid_rows[1][1:]),
            (104, valid_rows[2][1] + " more", "fr", "b"),
        ],
        [(105, f"{generate_text(rng, 100)} {question}", "en", "a")],
    ]
    data_dir = write_corpus(
        spark, tmp_path, sum(bad_rows_by_stage, valid_rows), [(1, question)]
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        results.append(spark.read.parquet(f"{data_dir}/{name}"))

    input_df, *filtered_dfs, mixed_df, tokens_df = results
    assert all(df.dtypes == input_df.dtypes for df in (*filtered_dfs, mixed_df))
    for n_completed, filtered_df in enumerate(filtered_dfs, 1):
        expected = [
            (*row, "clash") for row in sum(bad_rows_by_stage[n_completed:], valid_rows)
        ]
        assert_rows_equal(
            filtered_df.select("doc_id", "text", "lang", "source", "score"), expected
        )
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text)
    assert word_counts == {"a": 6763, "b": 9000, None: 20_288}
    assert_rows_equal(tokens_df.select("doc_id"), mixed_df.select("doc_id"))
    assert tokens_df.selectExpr("max(start + n_tokens) = sum(n_tokens)").first()[0]


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], []), f"{tmp_path}/out"
    )
    assert (tmp_path / "out" / "manifest").is_dir()
    assert (
        tokens_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and tokens_df.isEmpty()
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def flaky_stage(spark, docs, data_dir):
        calls.append(data_dir)
        text = (
            F.raise_error("stopped")
            if len(calls) == 2
            else F.concat("text", F.lit("+"))
        )
        return docs.select("doc_id", text.cast("string").alias("text"))

    def run_pipeline(data_dir):
        return corpus_pipeline.run(spark, data_dir, work_folder=str(tmp_path / "work"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    dir_a, dir_b = (
        write_corpus(spark, tmp_path / text, [(1, text)], []) for text in "ab"
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(dir_a)
    for _ in range(2):
        assert_rows_equal(run_pipeline(dir_a), [(1, "a++")])
    assert_rows_equal(run_pipeline(dir_b), [(1, "b++")])
    assert calls == [dir_a] * 3 + [dir_b] * 2


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "word"), (2, "1 2"), (3, None)])
    assert_rows_equal(
        corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id"), [(1,)]
    )
