"""Tests for the batching, prefix sum and span helpers shared by several operators."""

import re
import subprocess
import sys
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tapemill.llm import decontamination, encoding, jaccard, language, page_diff, spans
from tapemill.llm.batches import ROW_BYTES, rebatch_by_bytes, byte_class, split_words
from tapemill.llm.offsets import with_offset
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_rebatch_fills_byte_limit_and_isolates_oversized_text():
    texts = ["a" * 36, None, "b" * 36, "c" * 900, "d" * 36, "e" * 36, "f" * 36, ""]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:5], texts[5:])
    ]
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(batches, 3 * (36 + ROW_BYTES))
    ]
    assert rebatched == [texts[:3], texts[3:4], texts[4:7], texts[7:]]


def test_split_words_respects_text_boundaries():
    texts = ["One", "two three ", *EDGE_CASE_TEXTS, "", "END"]
    words = split_words(pa.array(texts), byte_class(rb"\S"))
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    words_by_text = [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert words_by_text == [(text or "").encode().lower().split() for text in texts]


def test_offsets_accumulate_across_range_partitions(uncoalesced):
    df = uncoalesced.range(500, numPartitions=4).selectExpr(
        "nullif(id, 499) AS id", "id % 7 AS n"
    )
    expected_offsets = accumulate((row_id % 7 for row_id in range(499)), initial=0)
    result_df = with_offset(df, ["id"], F.col("n")).select("id", "offset")
    assert_rows_equal(result_df, zip([*range(499), None], expected_offsets))


def test_spans_use_code_point_offsets_and_replace_many_matches(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "7",
        "𝔸é1 22\n333x",
        "é" * 2000 + "5" + "𝔸" * 700,
        "1 𝔸 " * 30_000,
    ]
    match_spans = spans.matches(F.col("text"), "[0-9]+")
    df = documents(spark, list(enumerate(texts))).withColumn("found", match_spans)
    masked_text = spans.replace_spans(
        F.col("text"), F.col("found"), lambda _: F.lit("#")
    )
    expected = [
        (
            n,
            [m.start() for m in re.finditer("[0-9]+", text or "")],
            text and re.sub("[0-9]+", "#", text),
        )
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(df.select("doc_id", "found.start", masked_text), expected)


def test_executor_functions_unpickle_without_package_installed():
    executor_funcs = [
        page_diff._parse_page_batches,
        page_diff._diff_page_batches,
        jaccard._sample_shingles,
        encoding.encoder_of,
    ]
    executor_funcs += [decontamination._search_shards, language.tf_idf]
    unpickle_script = "import pickle, sys; sys.modules['tapemill'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", unpickle_script]
    subprocess.run(
        command, input=cloudpickle.dumps(executor_funcs), check=True, timeout=120
    )
