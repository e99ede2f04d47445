"""Simple-8b encoding of 32-bit IDs (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how the other 60 are divided into equal-width slots. A slot of
all ones is an escape: its ID is the next entry in a separate list, so one rare token does not widen
the neighbouring slots. Each block of ``BLOCK_SIZE`` IDs starts a new word. Per-block offsets into
the words and escapes let any range of blocks be decoded independently in a few array operations.
"""

from typing import NamedTuple

import numpy as np

from tapemill.llm.batches import sizes_to_bounds

BLOCK_SIZE = 1024
# Slots per word and bits per slot, indexed by selector. Zero-width slots encode runs of zeros.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

# A block's last word may extend past its end, so pad each block by the maximum slots per word.
_STRIDE = BLOCK_SIZE + int(SELECTOR_COUNTS[0])
_BLOCKS_PER_BATCH = 256


class PackedIds(NamedTuple):
    """Encoded IDs. Row ``b`` of ``offsets`` holds the word and escape offsets of block ``b``."""

    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode a non-empty array of IDs. Escapes are uint16 if all IDs fit, and uint32 otherwise."""
    escape_type = np.dtype("<u2" if ids.max() < 2**16 else "<u4")
    batch_size = BLOCK_SIZE * _BLOCKS_PER_BATCH
    batches = [
        _pack_blocks(ids[i : i + batch_size], escape_type)
        for i in range(0, len(ids), batch_size)
    ]
    word_counts, escape_counts, words, escapes = map(np.concatenate, zip(*batches))
    offsets = np.column_stack(
        [sizes_to_bounds(word_counts), sizes_to_bounds(escape_counts)]
    )
    return PackedIds(offsets.astype("<u4"), words.astype("<u8", copy=False), escapes)


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the IDs at positions ``[start, stop)``, decoding only the blocks that contain them."""
    first_block = start // BLOCK_SIZE
    word_bounds, escape_bounds = (
        packed.offsets[first_block : -(-stop // BLOCK_SIZE) + 1].astype(np.int64).T
    )
    words = packed.words[word_bounds[0] : word_bounds[-1]]
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    n_blocks = len(word_bounds) - 1
    slot_bounds = sizes_to_bounds(SELECTOR_COUNTS[selectors])
    alignment_offsets = (
        np.arange(n_blocks) * _STRIDE - slot_bounds[word_bounds[:-1] - word_bounds[0]]
    )
    starts = slot_bounds[:-1] + np.repeat(alignment_offsets, np.diff(word_bounds))

    ids = np.zeros(n_blocks * _STRIDE, np.uint32)
    is_escaped = np.zeros(n_blocks * _STRIDE, bool)
    for selector, width in enumerate(SELECTOR_BIT_WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        if width and len(word_indices):
            positions, shifts, mask = _slot_layout(selector, starts[word_indices])
            slots = (words[word_indices] >> shifts) & mask
            ids[positions] = slots
            is_escaped[positions[slots == mask]] = True
    ids[is_escaped] = packed.escapes[escape_bounds[0] : escape_bounds[-1]]
    return ids.reshape(-1, _STRIDE)[:, :BLOCK_SIZE].ravel()[
        start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
    ]


def _slot_layout(
    selector: int, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Return the ID positions (slots x words), bit shifts and slot mask for one selector's words."""
    slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
    width = SELECTOR_BIT_WIDTHS[selector]
    return starts + slots, (slots * width).astype(np.uint64), np.uint64(2**width - 1)


def _pack_blocks(
    batch_ids: np.ndarray, escape_type: np.dtype
) -> tuple[np.ndarray, ...]:
    blocks = np.pad(
        batch_ids.astype(np.uint32), (0, -len(batch_ids) % BLOCK_SIZE)
    ).reshape(-1, BLOCK_SIZE)
    ids = np.pad(blocks, [(0, 0), (0, _STRIDE - BLOCK_SIZE)]).ravel()
    best_selectors = _choose_selectors(ids, 8 * escape_type.itemsize)

    # Each word starts where the previous one ends, so iterate by word and vectorize across blocks.
    is_word_start = np.zeros(len(ids), bool)
    cursors = np.arange(0, len(ids), _STRIDE)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[best_selectors[cursors]]
        cursors = cursors[cursors % _STRIDE < BLOCK_SIZE]
    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]

    words = selectors.astype(np.uint64) << np.uint64(60)
    is_escaped = np.zeros(len(ids), bool)
    for selector, width in enumerate(SELECTOR_BIT_WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        if width and len(word_indices):
            positions, shifts, mask = _slot_layout(selector, starts[word_indices])
            slots = np.minimum(ids[positions].astype(np.uint64), mask)
            words[word_indices] |= np.bitwise_or.reduce(slots << shifts)
            is_escaped[positions[slots == mask]] = True
    word_counts = np.bincount(starts // _STRIDE)
    escape_counts = np.bincount(
        np.flatnonzero(is_escaped) // _STRIDE, minlength=len(blocks)
    )
    return word_counts, escape_counts, words, ids[is_escaped].astype(escape_type)


def _choose_selectors(ids: np.ndarray, escape_bits: int) -> np.ndarray:
    """Choose the selector with the fewest bits per ID at each position, allowing at most one escape."""
    options = [
        (s, escapes)
        for s, width in enumerate(SELECTOR_BIT_WIDTHS)
        for escapes in range(1 + (width > 0))
    ]
    options.sort(
        key=lambda option: (64 + option[1] * escape_bits) / SELECTOR_COUNTS[option[0]]
    )
    n_positions = len(ids) - SELECTOR_COUNTS[0]
    best_ranks = np.full(n_positions, 255, np.uint8)
    for selector, (count, width) in enumerate(
        zip(SELECTOR_COUNTS, SELECTOR_BIT_WIDTHS)
    ):
        overflows = _window_sums((ids >= max(2**width - 1, 1)).view(np.uint8), count)[
            :n_positions
        ]
        for rank, (candidate, escapes) in enumerate(options):
            if candidate == selector:
                np.minimum(
                    best_ranks,
                    (overflows > escapes).view(np.uint8) * 255 | rank,
                    out=best_ranks,
                )
    return np.array([selector for selector, _ in options], np.uint8).take(best_ranks)


def _window_sums(flags: np.ndarray, window: int) -> np.ndarray:
    """Return sliding-window sums of ``flags``. Recursive halving is much faster than a running sum."""
    if window == 1:
        return flags
    half_sums = _window_sums(flags, window // 2)
    sums = half_sums[: -(window // 2)] + half_sums[window // 2 :]
    return sums[:-1] + flags[window - 1 :] if window % 2 else sums
