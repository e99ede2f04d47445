"""Main-text extraction by diffing each page against its nearest neighbour by URL.

Pages with similar paths on the same host share a template, so lines that appear in both pages in
the same order are treated as boilerplate.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.columns import ascii_lower
from tapemill.llm.batches import rebatch_by_bytes, sanitize_text
from tapemill.llm.boxes import select_article_lines
from tapemill.llm.html_lines import (
    ARTICLE,
    HEADER,
    MAIN,
    PROSE,
    UNMARKED,
    Box,
    Line,
    PageLines,
    parse_page_lines,
)

_BATCH_BYTES = 2 * 2**20
_URL_PATTERN = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+([^/?#:]*+)[^/?#]*+([^?#]*+)"
_SORTED_URL_CHARS = 512
_PARSED_SCHEMA = (
    "page_id long, url string, key string, range int, is_own boolean, lines binary"
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_shared_lines": pa.int64(),
    }
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    key: str
    is_own: bool
    content: PageLines


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page using ``extract_main_lines``.

    Takes ``page_id, url, html`` and returns ``page_id, url, text, n_shared_lines``.

    Pages are range-partitioned by host and path, so large hosts do not cause skew. They are parsed
    map-side and shuffled once, as compressed lines. The first and last page of each partition are
    replicated to the adjacent partition, so results do not depend on partition boundaries. A task
    holds three pages at a time.

    Each input row, including duplicates, produces one output row. Pages with the same path are
    ordered by id. Null or empty HTML yields empty text, and HTML is never truncated. A page without
    a host has no neighbours. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    keyed = pages.select(
        F.col("page_id").cast("long"), "url", "html", _page_sort_key().alias("key")
    )
    # Without an explicit count, Spark would size the partitions for the keys, not the full pages.
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = (
        keyed.select("key")
        .repartitionByRange(num_partitions, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
    )
    # Collects only one pair of short keys per shuffle partition.
    edges = sorted((row["first"], row["last"]) for row in edges.collect())
    parse = partial(
        _parse_page_batches, pages.sparkSession.sparkContext.broadcast(edges)
    )
    return (
        keyed.select("page_id", "url", "key", sanitize_text("html").alias("text"))
        .mapInArrow(parse, _PARSED_SCHEMA)
        .repartitionById(max(len(edges), 1), "range")
        .sortWithinPartitions("key", "lines")
        .mapInArrow(
            _diff_page_batches,
            "page_id long, url string, text string, n_shared_lines long",
        )
    )


def extract_main_lines(
    page: PageLines, neighbours: Sequence[PageLines]
) -> tuple[list[str], int]:
    """Return a page's main text lines and the number of shared lines removed.

    ``neighbours`` must be ordered nearest first. Lines in a longest common subsequence with the
    nearest neighbour are removed. If these include the page's longest line, the neighbour may
    contain the same article, so lines must also match the next neighbour. Prose in a marked-up
    article is never treated as boilerplate, since articles can repeat each other. Boilerplate that
    varies between pages, such as adverts, is detected by its markup or its box (see
    ``select_article_lines``). A headline in the page header is kept if the neighbour's differs.
    """
    lines = page.lines
    content_indices = [
        i for i, (zone, _) in enumerate(lines) if zone in (MAIN, ARTICLE, PROSE)
    ]
    candidates = content_indices or [
        i for i, (zone, _) in enumerate(lines) if zone == UNMARKED
    ]
    longest_idx = max(candidates, key=lambda i: len(lines[i][1]), default=None)
    shared, similar_pages = None, []
    for neighbour in neighbours:
        aligned = common_subsequence(lines, neighbour.lines)
        if len(aligned) < len(lines):
            shared = aligned if shared is None else shared & aligned
            if aligned:
                similar_pages.append(neighbour)
            if longest_idx not in shared:
                break
    boilerplate = {i for i in shared or () if lines[i][0] != PROSE}
    main_indices = [i for i in candidates if i not in boilerplate]
    if shared and set(page.headlines).isdisjoint(main_indices):
        main_indices = sorted(
            main_indices
            + [i for i in set(page.headlines) - shared if lines[i][0] == HEADER]
        )
    return [
        lines[i][1]
        for i in select_article_lines(page, main_indices, shared or (), similar_pages)
    ], len(boilerplate)


def common_subsequence(left: Sequence[Line], right: Sequence[Line]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence (Hirschberg, 1975)."""
    common = set(left) & set(right)
    indices = [i for i, line in enumerate(left) if line in common]
    stack = [(indices, [line for line in right if line in common])]
    lcs_indices = set()
    while stack:
        indices, right_lines = stack.pop()
        left_lines = [left[i] for i in indices]
        remaining = iter(right_lines)
        if all(line in remaining for line in left_lines):
            lcs_indices.update(indices)
        elif len(left_lines) > 1 and right_lines:
            mid = len(left_lines) // 2
            forward = _prefix_lengths(left_lines[:mid], right_lines)
            backward = _prefix_lengths(left_lines[mid:][::-1], right_lines[::-1])[::-1]
            split = max(
                range(len(right_lines) + 1), key=lambda j: forward[j] + backward[j]
            )
            stack += [
                (indices[:mid], right_lines[:split]),
                (indices[mid:], right_lines[split:]),
            ]
    return lcs_indices


def _prefix_lengths(
    left: Sequence[Line], right: Sequence[Line], strip: int = 8192
) -> list[int]:
    """Return the longest common subsequence length of ``left`` and each prefix of ``right``.

    Each row of the dynamic programming table is a bit vector with a zero wherever the length
    increases (Crochemore et al., 2001). Processing ``strip`` columns at a time keeps memory linear
    for very long pages.
    """
    lengths, carries = [0], [0] * len(left)
    for start in range(0, len(right), strip):
        chunk, masks = right[start : start + strip], {}
        for bit, line in enumerate(chunk):
            masks[line] = masks.get(line, 0) | 1 << bit
        row = ones = (1 << len(chunk)) - 1
        for i, line in enumerate(left):
            matched = row & masks.get(line, 0)
            total = row + matched + carries[i]
            row, carries[i] = (total | row - matched) & ones, total >> len(chunk)
        for bit in reversed(f"{row:0{len(chunk)}b}"):
            lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def _page_sort_key() -> Column:
    """Build a bounded-length key from host, path and id, delimited by NUL, which sorts first."""
    url = F.left(sanitize_text("url"), F.lit(_SORTED_URL_CHARS))
    host = ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return F.concat_ws("\0", host, path, F.lpad(F.hex("page_id"), 16, "0"))


def _parse_page_batches(
    edges: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_keys, max_keys = ([bounds[side] for bounds in edges.value] for side in (0, 1))
    compress = zstandard.ZstdCompressor().compress
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        assignments = []
        for row_idx, (key, html) in enumerate(
            zip(batch["key"].to_pylist(), batch["text"].to_pylist())
        ):
            lines = compress(
                json.dumps(parse_page_lines(html), ensure_ascii=False).encode()
            )
            primary_partition = bisect_left(max_keys, key)
            first_partition = bisect_left(min_keys, key) - 1
            last_partition = bisect_right(max_keys, key)
            for partition_id in range(
                max(first_partition, 0), min(last_partition + 1, len(max_keys))
            ):
                assignments.append(
                    (row_idx, partition_id, partition_id == primary_partition, lines)
                )
        row_indices, partition_ids, is_primary, lines = zip(*assignments)
        yield (
            batch.drop_columns("text")
            .take(pa.array(row_indices))
            .append_column("range", pa.array(partition_ids, pa.int32()))
            .append_column("is_own", pa.array(is_primary))
            .append_column("lines", pa.array(lines))
        )


def _deserialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    decompress = zstandard.ZstdDecompressor().decompress
    for row in (row for batch in batches for row in batch.to_pylist()):
        lines, boxes, *other_fields = json.loads(decompress(row["lines"]))
        content = PageLines(
            list(map(tuple, lines)), list(map(Box._make, boxes)), *other_fields
        )
        yield _Page(row["page_id"], row["url"], row["key"], row["is_own"], content)


def _diff_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = chain([None], _deserialize_pages(batches), [None])
    buffer = []
    buffer_size = 0
    for (prev_page, page), (_, next_page) in pairwise(pairwise(pages)):
        if not page.is_own:
            continue
        host = page.key[: page.key.index("\0") + 1]
        neighbours = [
            p
            for p in (prev_page, next_page)
            if p and len(host) > 1 and p.key.startswith(host)
        ]
        neighbours.sort(key=lambda other: -len(commonprefix([page.key, other.key])))
        main_lines, n_shared_lines = extract_main_lines(
            page.content, [p.content for p in neighbours if p.content.lines]
        )
        text = "\n\n".join(main_lines)
        buffer.append(
            dict(
                zip(
                    _EXTRACTED_SCHEMA.names,
                    (page.page_id, page.url, text, n_shared_lines),
                )
            )
        )
        buffer_size += len(text) + len(page.key)
        if buffer_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _EXTRACTED_SCHEMA)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _EXTRACTED_SCHEMA)
