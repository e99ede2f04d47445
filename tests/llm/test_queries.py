"""Compare corpus queries with Python reference implementations on the full provided dataset."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tapemill import registry
from tapemill.llm import corpus, queries
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm import plain


@pytest.fixture(scope="module")
def given(datasets):
    return datasets["given"]


@pytest.fixture(scope="module")
def docs(given):
    return table(given, "documents", "doc_id", "text")


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return to_sorted_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    )


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


def test_page_texts(spark, given):
    expected = []
    for page_id, url, page in table(given, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, given).drop("n_shared_lines"), expected)


def test_near_duplicate_groups(spark, given, docs):
    assert_rows_equal(
        queries.near_copy_groups(spark, given), plain.jaccard_groups(docs, 3, 90)
    )


def test_token_counts_and_packed_tokens(spark, given, docs):
    token_ids = list(map(plain.tokenizer(corpus.TOKENIZER), [text for _, text in docs]))
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in zip(docs, token_ids)
    ]
    assert_rows_equal(queries.token_counts(spark, given), counts)
    ids_with_eos = [np.array([*ids, 0], "<u4") for ids in token_ids]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = zip(
        [doc_id for doc_id, _ in docs],
        offsets,
        map(len, ids_with_eos),
        map(zlib.crc32, ids_with_eos),
    )
    assert_rows_equal(queries.packed_tokens(spark, given), expected)


@pytest.mark.parametrize(
    ("query", "scan", "kinds"),
    [
        (queries.secret_findings, plain.secrets, "assign access hex"),
        (queries.personal_data_findings, plain.personal_data, "email ip card phone"),
    ],
)
def test_findings(spark, given, docs, query, scan, kinds):
    for (*row, spans), (doc_id, text) in zip(
        to_sorted_rows(query(spark, given)), docs, strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in scan(text)]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in kinds.split()
        ]
        assert row == [doc_id, *counts, digest(expected_spans)]
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
        assert not spans or re.search("[0-9]", text)


def test_source_mix(spark, given):
    rows = queries.source_mix(spark, given).collect()
    sampled_word_counts = Counter()
    for row in rows:
        sampled_word_counts[row.source, row.target] += row.taken
        assert 0 <= row.taken <= 3 * row["size"]
    assert all(
        abs(n_words - target) <= 0.5
        for (_, target), n_words in sampled_word_counts.items()
    )
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        sum(row["size"] for row in rows)
    )


def test_benchmark_overlap(spark, given, docs):
    scan = plain.make_overlap_scanner(table(given, "benchmark", "item_id", "text"))
    overlaps = [(doc_id, *scan(text)) for doc_id, text in docs]
    expected = [(*row[:3], len(row[3]), digest(row[3]), row[4]) for row in overlaps]
    assert any(row[4] for row in overlaps)
    assert_rows_equal(queries.benchmark_overlap(spark, given), expected)


def test_embedding_neighbours(spark, given):
    vectors = dict(table(given, "embeddings", "vec_id", "embedding"))
    expected = plain.find_nearest_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = to_sorted_rows(
        queries.embedding_neighbours(spark, given).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected.keys() & actual) >= 0.9 * len(
        expected
    )


def test_document_languages(spark, given):
    languages = dict(table(given, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, given).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )


@pytest.mark.parametrize("name", registry.get_area_queries("llm"))
def test_empty_tables_produce_empty_results(spark, given, tmp_path, name):
    for filename in (
        f"{table_name}.parquet"
        for table_name in ("documents", "pages", "benchmark", "embeddings")
    ):
        pq.write_table(
            pq.read_schema(f"{given}/{filename}").empty_table(), tmp_path / filename
        )
    assert_rows_equal(getattr(queries, name)(spark, str(tmp_path)), [])
