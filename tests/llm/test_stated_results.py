"""Compare the corpus queries that can be expressed in SQL with their reference SQL."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapemill.llm import queries
from tests.compare import assert_matches_reference
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module", params=["given", "odd"])
def corpus_dir(request, datasets, tmp_path_factory):
    if request.param == "given":
        return datasets["given"]
    data_dir = tmp_path_factory.mktemp("corpus")
    words = generate_text(Random(30), 120).split()
    # Adjacent texts are near-duplicates; the first and last are only connected transitively.
    chain = [" ".join(words[start : start + 100]) for start in (0, 4, 8, 12)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *chain, chain[0].upper()]
    sources = ["a", "B", None, "é"]
    docs = [
        {"doc_id": -n, "text": text, "source": sources[n % 4]}
        for n, text in enumerate(texts)
    ]
    docs.append({"doc_id": 1, "text": "soon used up", "source": "tiny"})
    benchmark = {
        "item_id": [10, 9, 9, 3],
        "text": [" ".join(words[:20]), "X!", words[50], None],
    }
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [queries.near_copy_groups, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_reference(query(spark, corpus_dir), query.__name__, corpus_dir)


def test_source_mix_targets_match_reference_sql(spark, corpus_dir):
    targets = queries.source_mix(spark, corpus_dir).drop("taken", "source")
    assert_matches_reference(targets, "source_targets", corpus_dir)
