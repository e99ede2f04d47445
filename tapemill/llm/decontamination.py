"""Benchmark decontamination: search an FM-index of each training shard for benchmark n-grams."""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.llm import spans
from tapemill.llm.batches import (
    ROW_BYTES,
    Words,
    rebatch_by_bytes,
    byte_class,
    flatten_utf8,
    ranges,
    split_words,
)
from tapemill.llm.fm_index import FmIndex
from tapemill.llm.offsets import with_offset
from tapemill.operators.joins import join_lookup
from tapemill.sources.scratch import checkpointed

SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"
# In the FM-index, symbol 0 terminates the shard and 1 terminates a document. Word symbols follow.
_FIRST_WORD_SYMBOL = 2


class _BenchmarkNgrams(NamedTuple):
    """Benchmark n-grams, stored as ranges into the concatenated words of all items."""

    words: Words
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: np.ndarray


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each full ``text`` with its overlap with the benchmark's ``item_id, text`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``; ``hits``, the merged spans of all matches as word and code point offsets;
    ``items``, the sorted distinct item ids as strings; ``n_hit``, the number of matched words;
    ``contaminated``, whether those make up at least ``min_percent`` of all words; and
    ``clean_text``, the text with the hits removed.

    Each task indexes its documents ``shard_bytes`` at a time, so they are never shuffled. An
    oversized document gets its own shard. The benchmark is sized and broadcast ``block_bytes`` at
    a time, with one pass over the documents per block. Only hits are checkpointed between passes.

    All rows are preserved, including duplicates. Null and empty texts have no words in either
    input. Items that share an id count as one, and an item with a null id produces hits but is not
    listed. Existing columns named like the added ones are overwritten. An empty benchmark produces
    no hits.
    """
    initial_columns = {
        "n_words": F.lit(0).cast("long"),
        "hits": F.array().cast(_SPANS),
        "items": F.array().cast("array<string>"),
    }
    rows = docs.withColumns(initial_columns)
    # Temporarily rename pass-through columns, since Arrow functions fail on names containing dots.
    column_names = rows.columns
    search_columns = ("text", *initial_columns)
    rows = rows.toDF(
        *(
            name if name in search_columns else f"_{i}"
            for i, name in enumerate(column_names)
        )
    )

    def search_block(texts: DataFrame, block: Broadcast) -> DataFrame:
        return texts.mapInArrow(
            partial(_search_shards, block, window, shard_bytes), texts.schema
        )

    blocks = map(
        docs.sparkSession.sparkContext.broadcast,
        _iter_benchmark_blocks(benchmark, block_bytes),
    )
    first_block, stored_hits = next(blocks), []
    for block in blocks:
        matched = search_block(rows.select(*search_columns), block).filter(
            "size(hits) > 0"
        )
        stored_hits.append(
            checkpointed(matched.select(_digest(), "hits", "items").distinct())
        )
        block.destroy()
    rows = search_block(
        _with_stored_hits(rows, stored_hits) if stored_hits else rows, first_block
    )

    n_hit = F.expr(
        "aggregate(hits, 0L, (total, hit) -> total + hit.end_word - hit.first_word)"
    )
    return rows.toDF(*column_names).withColumns(
        {
            "n_hit": n_hit,
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_percent * F.col("n_words")),
            "clean_text": spans.replace_spans(
                F.col("text"), F.col("hits"), lambda _: F.lit("")
            ),
        }
    )


def _digest() -> Column:
    return F.sha2("text", 256).alias("digest")


def _with_stored_hits(rows: DataFrame, stored_hits: list[DataFrame]) -> DataFrame:
    """Join the ``hits`` and ``items`` from other benchmark blocks on the text digest.

    Each block contributes at most one row per text.
    """
    hit_columns = ("hits", "items")
    aggregated = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in hit_columns)
    )
    # Serialise to JSON so that the lookup's size can be measured before it is broadcast.
    lookup = (
        reduce(DataFrame.union, stored_hits)
        .groupBy("digest")
        .agg(F.to_json(aggregated).alias("met"))
    )
    joined = join_lookup(rows.select("*", _digest()), lookup, ["digest"], "left")
    parsed = F.from_json("met", rows.select(*hit_columns).schema)
    return joined.withColumns(
        {name: F.coalesce(parsed[name], name) for name in hit_columns}
    ).select(rows.columns)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items as one or more Arrow tables, each at most ``block_bytes`` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + ROW_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    items_with_offset = checkpointed(
        with_offset(items, ["item_id", "text"], item_bytes)
    )
    for start in range(0, total_bytes, block_bytes):
        if block := items_with_offset.filter(
            F.col("offset").between(start, start + block_bytes - 1)
        ).toArrow():
            yield block


def _search_shards(
    items: Broadcast, window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngrams = _build_benchmark_ngrams(items.value, window)
    for shard in rebatch_by_bytes(batches, shard_bytes):
        words = split_words(shard["text"], _WORD_BYTES)
        hits, item_ids = shard["hits"].to_pylist(), shard["items"].to_pylist()
        starts, lengths, item_ids_by_doc = _find_occurrences(words, ngrams)
        spans_by_doc = _spans_by_document(shard["text"], words, starts, lengths)
        for doc in (
            doc
            for doc, existing_hits in enumerate(hits)
            if existing_hits or doc in spans_by_doc
        ):
            hits[doc] = _merge_spans(hits[doc] + spans_by_doc.get(doc, []))
            item_ids[doc] = sorted(
                {*item_ids[doc], *item_ids_by_doc.get(doc, ())} - {None}
            )
        updates = {"n_words": np.diff(words.bounds), "hits": hits, "items": item_ids}
        columns = [
            (
                pa.array(updates[field.name], field.type)
                if field.name in updates
                else column
            )
            for field, column in zip(shard.schema, shard.columns)
        ]
        yield pa.record_batch(columns, schema=shard.schema)


def _build_benchmark_ngrams(items: pa.Table, window: int) -> _BenchmarkNgrams:
    words = split_words(items["text"].combine_chunks(), _WORD_BYTES)
    word_counts = np.diff(words.bounds)
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - window + 1, 1), 0)
    return _BenchmarkNgrams(
        words,
        ranges(words.bounds[:-1], ngram_counts),
        np.repeat(np.minimum(word_counts, window), ngram_counts),
        np.repeat(items["item_id"].to_numpy(), ngram_counts),
    )


def _find_occurrences(
    words: Words, ngrams: _BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray, dict[int, set]]:
    """Return each match's starting word index and length, and the matched item ids per document."""
    index = FmIndex(np.insert(words.ids + _FIRST_WORD_SYMBOL, words.bounds[1:], 1))
    shard_word_ids = pc.index_in(ngrams.words.vocabulary, words.vocabulary)
    symbols = (
        pc.add(shard_word_ids, _FIRST_WORD_SYMBOL)
        .fill_null(-1)
        .to_numpy()[ngrams.words.ids]
    )
    low, high = index.search(symbols, ngrams.starts, ngrams.lengths)

    # Deduplicate repeated benchmark n-grams so that each is located only once.
    item_ids_by_ngram: dict[tuple[int, int, int], set] = {}
    for i in np.flatnonzero(low < high):
        key = (low[i], high[i] - low[i], ngrams.lengths[i])
        item_ids_by_ngram.setdefault(key, set()).add(ngrams.item_ids[i])
    lows, counts, lengths = np.array(list(item_ids_by_ngram), np.int64).reshape(-1, 3).T
    positions = index.locate(ranges(lows, counts))
    docs = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    item_ids_by_doc: dict[int, set] = {}
    for item_ids, matched_docs in zip(
        item_ids_by_ngram.values(), np.split(docs, np.cumsum(counts))
    ):
        for doc in set(matched_docs.tolist()):
            item_ids_by_doc.setdefault(doc, set()).update(item_ids)
    return positions - docs, np.repeat(lengths, counts), item_ids_by_doc


def _spans_by_document(
    texts: pa.Array, words: Words, starts: np.ndarray, lengths: np.ndarray
) -> dict[int, list[dict]]:
    """Return each document's maximal spans of matched words, with document-relative offsets."""
    size = len(words.ids) + 1
    deltas = np.bincount(starts, minlength=size) - np.bincount(
        starts + lengths, minlength=size
    )
    is_hit = np.cumsum(deltas) > 0
    data, text_bounds = flatten_utf8(texts)
    spans_by_doc = {}
    for doc in set((np.searchsorted(words.bounds, starts, "right") - 1).tolist()):
        doc_slice = slice(words.bounds[doc], words.bounds[doc + 1])
        span_bounds = np.flatnonzero(
            np.diff(is_hit[doc_slice], prepend=False, append=False)
        )
        first_words = span_bounds[::2]
        end_words = span_bounds[1::2]
        byte_starts = words.first_bytes[doc_slice] - text_bounds[doc]
        byte_spans = [
            byte_starts[first_words],
            (byte_starts + words.byte_lengths[doc_slice])[end_words - 1],
        ]
        code_point_starts = np.flatnonzero(
            data[text_bounds[doc] : text_bounds[doc + 1]] & 0xC0 != 0x80
        )
        span_rows = np.column_stack(
            [first_words, end_words, *np.searchsorted(code_point_starts, byte_spans)]
        )
        spans_by_doc[doc] = [dict(zip(_SPAN_FIELDS, row)) for row in span_rows.tolist()]
    return spans_by_doc


def _merge_spans(hits: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans, which can come from different benchmark blocks."""
    merged: list[dict] = []
    for hit in sorted(hits, key=lambda hit: hit["first_word"]):
        if not merged or hit["first_word"] > merged[-1]["end_word"]:
            merged.append(hit)
        elif hit["end_word"] > merged[-1]["end_word"]:
            merged[-1].update(end_word=hit["end_word"], end=hit["end"])
    return merged
