"""Suffix array and wavelet tree indexes for internal pattern matching, with vectorized queries."""

from __future__ import annotations

import numpy as np

from separatrix.llm.batches import lengths_to_offsets


class SuffixArray:
    """A suffix array built by prefix doubling. The sequence must end in a unique sentinel.

    Attributes:
        order: The start positions of the suffixes, in ascending lexicographic order.
        names: For each level, the rank (first index in ``order``) of the substring of length
            2 ** level at each position. Equal ranks mean equal substrings. All ranks in the last
            level are distinct.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.arange(size, dtype=np.int32)
        self.names = []
        tied = np.arange(size)
        keys = symbols
        ranks = np.zeros(size, np.int32)
        while len(tied):
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = self.order[tied[sort_order]]
            group_starts = np.flatnonzero(np.diff(keys[sort_order], prepend=-1))
            group_sizes = np.diff(group_starts, append=len(tied))
            ranks = ranks.copy()
            ranks[suffixes] = np.repeat(tied[group_starts], group_sizes)
            tied = tied[np.repeat(group_sizes > 1, group_sizes)]
            suffixes = self.order[tied]
            prefix_length = 1 << len(self.names)
            keys = (
                ranks[suffixes].astype(np.int64) * size
                + ranks[suffixes + prefix_length]
            )
            self.names.append(ranks)

    def interval(self, starts: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` with all occurrences of each block of length 2 ** level."""
        first = self.names[level][starts]
        return first, first + np.bincount(self.names[level])[first]

    def stretch(
        self, starts: np.ndarray, periods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the maximal periodic span for each start position and period."""
        begins = starts.astype(np.int64)
        ends = starts.astype(np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            ends += (ranks[ends] == ranks[ends + periods]) << level
            extended = np.maximum(begins - (1 << level), 0)
            begins = np.where(
                ranks[extended] == ranks[extended + periods], extended, begins
            )
        return begins, ends + periods


class WaveletTree:
    """A wavelet tree over a permutation of 0 .. n - 1, with one bit vector per bit position.

    Each level is stored contiguously, without pointers (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, values: np.ndarray):
        self.size, self._levels = len(values), {}
        for bit in reversed(range(self.size.bit_length())):
            is_set = (values & (1 << bit)) != 0
            self._levels[bit] = _BitVector(is_set)
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successor(
        self, first: np.ndarray, stop: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= its lower bound in each index range, or n if none exists."""
        n_smaller = self._count_below(
            np.stack([first, stop]), np.minimum(lower_bounds, self.size)
        )
        result = np.full(len(first), self.size)
        exists = first + n_smaller < stop
        result[exists] = self._nth_smallest(
            np.stack([first, stop])[:, exists], n_smaller[exists]
        )
        return result

    def _count_below(self, ranges: np.ndarray, limits: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(limits), np.int64)
        for bit, bit_vector in self._levels.items():
            left, right = bit_vector.children(ranges)
            goes_right = (limits >> bit) & 1
            counts += goes_right * (left[1] - left[0])
            ranges = np.where(goes_right, right, left)
        return counts

    def _nth_smallest(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros(len(ranks), np.int64)
        for bit, bit_vector in self._levels.items():
            left, right = bit_vector.children(ranges)
            goes_right = ranks >= left[1] - left[0]
            ranks = ranks - goes_right * (left[1] - left[0])
            values += goes_right << bit
            ranges = np.where(goes_right, right, left)
        return values


class _BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions to the next level's left (zero-bit) and right (one-bit) children."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        n_ones = self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )
        return positions - n_ones, self._zeros + n_ones
