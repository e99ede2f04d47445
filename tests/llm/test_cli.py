"""Tests for the corpus CLI. All texts, addresses and credentials are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapemill.llm import cli, corpus
from tapemill.llm.encoding import resolve_tokenizer_path
from tapemill.llm.language import fit_languages, with_language
from tapemill.llm.token_files import read_token_files
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_text


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name: str, **columns: list) -> str:
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_path: str, *options: str) -> str:
        cli.main([command, input_path, str(tmp_path / command), *options], spark)
        return str(tmp_path / command)

    return run_command


def test_commands_chain_from_raw_documents_to_token_files(spark, stored, run):
    base_text = generate_text(Random(40), 60)
    texts = [f"{base_text} test item", f"{base_text} test item", "a test item"]
    texts.append("password=notreal99 or write to nobody@example.org")
    path = stored("docs", doc_id=[1, 2, 3, 4], text=texts, source=["web"] * 4)
    benchmark_path = stored("benchmark", item_id=[1], text=["test item"])
    path = run("decontaminate", run("deduplicate", path), "--benchmark", benchmark_path)
    path = run("redact-pii", run("redact-secrets", path))
    path = run("mix", path, "--weights", "web=1", "--share", "2")
    expected = [(1, f"{base_text} "), (4, "[ASSIGN] or write to [EMAIL]")] * 2
    assert_rows_equal(spark.read.parquet(path).select("doc_id", "text"), expected)

    tokenizer_args = "--tokenizer", resolve_tokenizer_path(corpus.TOKENIZER)
    counts_df = spark.read.parquet(run("count-tokens", path, *tokenizer_args))
    encoded_df = read_token_files(spark, run("encode", path, *tokenizer_args))
    assert_rows_equal(
        encoded_df.select("doc_id", "n_tokens"),
        counts_df.selectExpr("doc_id", "n_tokens + 1"),
    )


@pytest.mark.parametrize("labelled", [True, False])
def test_saved_language_model_matches_fitted_model_predictions(
    spark, stored, run, labelled
):
    rng = Random(41)
    languages = ["en", "de", "fr"] * 8
    labels = pa.array([lang if labelled else None for lang in languages], pa.string())
    path = stored(
        "docs", text=[generate_text(rng, 6, lang) for lang in languages], lang=labels
    )
    docs_df = spark.read.parquet(path)
    output_path = run("fit-languages", path)
    output_path = run("label-languages", path, "--model", output_path)
    assert_rows_equal(
        spark.read.parquet(output_path), with_language(docs_df, fit_languages(docs_df))
    )


def test_extract_and_neighbours_commands(spark, stored, run):
    extracted_path = run(
        "extract",
        stored("pages", page_id=[1], url=["http://a/"], html=["<nav>m</nav>a"]),
    )
    assert_rows_equal(spark.read.parquet(extracted_path).select("text"), [("a",)])
    vectors_path = stored("vectors", vec_id=[1, 2, 3], embedding=[[1.0], [2.0], [3.0]])
    neighbours_df = spark.read.parquet(
        run("neighbours", vectors_path, "--queries", vectors_path, "--k", "1")
    )
    assert_rows_equal(
        neighbours_df.select("query_id", "vec_id"), [(1, 3), (2, 3), (3, 2)]
    )
