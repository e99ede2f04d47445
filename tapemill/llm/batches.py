"""Helpers for processing text in size-bounded Arrow batches within a task."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-row overhead added to the text size, so that a batch of empty texts is bounded too.
ROW_BYTES = 64


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe to decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with at most ``max_bytes`` of ``text``, preserving order.

    An oversized row gets its own batch.
    """
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        release_memory()
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = sizes_to_bounds(sizes + ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = (
                np.searchsorted(bounds, bounds[start] + remaining_bytes, side="right")
                - 1
            )
            stop = max(stop, start if pending else start + 1)
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= bounds[stop] - bounds[start]
            start = stop
            if start < len(batch):
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)
    release_memory()


def release_memory() -> None:
    """Return unused allocator memory to the OS, as this long-lived worker runs alongside a JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def chunk_ranges(bounds: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Group segments into ``(start, stop)`` index ranges that each span about ``chunk_size``."""
    split_points = np.searchsorted(
        bounds, np.arange(chunk_size, bounds[-1], chunk_size)
    )
    split_points = np.unique(
        np.concatenate([[0], split_points, [len(bounds) - 1]])
    ).tolist()
    return zip(split_points, split_points[1:])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and the byte offsets in ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values`` and the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def byte_class(pattern: bytes) -> bytes:
    """Build a byte lookup table for ``in_class`` from a regex character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def in_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(table), bool)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    first_bytes: np.ndarray
    byte_lengths: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Lowercase ASCII letters, then tokenise each text into maximal runs of a ``byte_class``."""
    data, text_bounds = flatten_utf8(pc.ascii_lower(texts))
    is_word_byte = in_class(data, word_bytes)
    is_run_start = run_start_mask(is_word_byte)
    is_run_start[text_bounds[text_bounds < len(data)]] = True
    run_bounds = np.append(np.flatnonzero(is_run_start), len(data))
    is_word = is_word_byte[run_bounds[:-1]]
    starts = run_bounds[:-1][is_word]
    lengths = np.diff(run_bounds)[is_word]
    words = binary_array(
        data[is_word_byte], sizes_to_bounds(lengths)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return Words(words.indices.to_numpy(), words.dictionary, bounds, starts, lengths)
