"""Hashed word shingle sets, and exact Jaccard clustering of a bounded number of sets."""

import numpy as np
import pyarrow as pa
import xxhash

from tapemill.llm.batches import (
    sizes_to_bounds,
    byte_class,
    ranges,
    run_start_mask,
    split_words,
)

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_BATCH = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with its bounds.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts, _WORD_BYTES)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes ^= padded[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 32

    sizes = np.diff(words.bounds)
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(sizes))
    shingles = window_hashes[ranges(starts, counts)].view(np.int64)
    bounds = sizes_to_bounds(counts)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(shingles)
    is_first[bounds[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def find_component_roots(
    shingles: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return, for each set, the lowest set index in its connected component.

    ``shingles`` holds the concatenated sets. Two sets are adjacent if their Jaccard similarity is
    at least ``percent`` percent. All intersection sizes come from one matrix product over the
    shared shingles, so processing a group of near-duplicates costs little more than reading it.
    """
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_starts = np.flatnonzero(run_start_mask(columns // _COLUMNS_PER_BATCH))
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(columns)]):
        batch_columns = columns[start:stop] % _COLUMNS_PER_BATCH
        incidence = np.zeros((len(sizes), batch_columns[-1] + 1), np.float32)
        incidence[set_ids[start:stop], batch_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    adjacency = 100 * intersections >= percent * (
        sizes[:, None] + sizes - intersections
    )

    roots = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
