"""An FM-index over the word ids of one shard (Ferragina and Manzini, 2000).

The wavelet tree is stored level by level, as a wavelet matrix. All operations are vectorised
over arrays of queries.
"""

import numpy as np

from tapemill.llm.batches import sizes_to_bounds, run_start_mask

SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    The last symbol must be a sentinel 0 that occurs nowhere else.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = symbols.astype(np.int64)
    base = max(size, int(rank.max()) + 1)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return whether the bit at each index is set."""
        return (self._words[indices >> 6] >> (indices & 63).astype(np.uint64)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index."""
        low_mask = (1 << (indices & 63).astype(np.uint64)) - 1
        return self._before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & low_mask
        )

    def descend(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each index to the next level of the wavelet matrix, following the given bit."""
        ones = self.rank(indices)
        return np.where(bits, self.zeros + ones, indices - ones)


class FmIndex:
    """Counts and locates phrases in a sequence of positive symbols without storing the sequence."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        # Levels start from the least significant bit, so the last level leaves the symbols sorted.
        # A descent then gives the LF mapping: a symbol's rank plus the count of smaller symbols.
        self._levels, bwt = [], symbols[suffixes - 1]
        for bit in range(int(symbols.max()).bit_length()):
            is_set = bwt & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase ``symbols[start:start + length]``.

        Returns two rows: the start and exclusive end of each phrase's suffix array interval, which
        is empty if there is no match. Negative symbols represent out-of-vocabulary words.
        """
        intervals = np.zeros((2, len(starts)), np.int64)
        oov_cumsum = sizes_to_bounds(
            (symbols <= 0) | (symbols >> len(self._levels) > 0)
        )
        active = np.flatnonzero(oov_cumsum[starts + lengths] == oov_cumsum[starts])
        intervals[1, active] = self._size
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step)
                & (intervals[0, active] < intervals[1, active])
            ]
            targets = symbols[starts[active] + lengths[active] - step]
            rows = intervals[:, active]
            for bit, level in enumerate(self._levels):
                rows = level.descend(rows, targets >> bit & 1)
            intervals[:, active] = rows
        return intervals

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each suffix array row's text position by stepping back to the nearest sample."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            samples = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
        return positions
