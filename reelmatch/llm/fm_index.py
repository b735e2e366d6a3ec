"""FM-index over a shard's word ids, with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from reelmatch.functions.ragged import lengths_to_offsets, run_start_mask

SAMPLE_RATE = 8


class RankBitVector:
    """Packed bit vector with constant-time rank queries (count of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        blocks = positions >> 6
        return self._before[blocks] + np.bitwise_count(self._words[blocks] & low_mask)


class WaveletTree:
    """Wavelet tree that answers symbol rank queries with one bit-vector rank per symbol bit.

    All nodes on a level share one bit vector, with left children stored before right children, so
    the tree needs no pointers even for a large alphabet (Claude and Navarro, 2012).
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self._levels = {}
        for bit in reversed(range(n_symbols.bit_length())):
            is_right = symbols & (1 << bit) != 0
            self._levels[bit] = RankBitVector(is_right)
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(n_symbols, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level in self._levels.items():
            positions = self._descend(level, positions, symbols & (1 << bit) != 0)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for level in self._levels.values():
            is_right = level.at(positions)
            symbols = symbols << 1 | is_right
            positions = self._descend(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        n_ones = level.ones_before(positions)
        return np.where(is_right, level.n_zeros + n_ones, positions - n_ones)


class FmIndex:
    """FM-index over a sequence of positive integer symbols (Ferragina and Manzini, 2000).

    A row is an index into the suffix array. Only the Burrows-Wheeler transform and the suffix array
    entries for every `sample_rate`th text position are stored.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        counts = np.bincount(text)
        self._first_rows = lengths_to_offsets(counts)
        self._preceding = WaveletTree(text[suffix_array - 1], len(counts))
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, using backward search.

        Each phrase is a slice of `symbols`, where 0 represents any symbol missing from the index.
        """
        rows = np.zeros((2, len(starts)), np.int64)
        rows[1] = self._first_rows[-1]
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            current = symbols[starts[active] + lengths[active] - 1 - step]
            next_rows = self._first_rows[current] + self._preceding.rank(
                current, rows[:, active]
            )
            rows[:, active] = next_rows * (current != 0)
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > step + 1)
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled row."""
        positions = np.zeros_like(rows)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._is_sampled.at(rows)
            positions[active[is_sampled]] += self._samples[
                self._is_sampled.ones_before(rows[is_sampled])
            ]
            active = active[~is_sampled]
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            positions[active] += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on ties. `text` must end with a unique 0 sentinel."""
    suffix_array = np.arange(len(text))
    ranks = np.empty_like(suffix_array)
    tied_rows = suffix_array.copy()
    keys = text.astype(np.int64) << 32 | np.roll(text, -1)
    prefix_length = 2
    while len(tied_rows):
        sort_order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffix_array[tied_rows[sort_order]]
        is_first = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_first)
        tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        tied_rows = tied_rows[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array
