"""An FM-index over one shard of word codes, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree layout follows Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the compared length and re-sorts only tied suffixes.
    """
    suffix_array = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int64)
    rows = suffix_array.copy()
    keys = symbols.astype(np.int64)
    prefix_length = 1
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = starts = suffix_array[rows][order]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        rank[starts] = np.maximum.accumulate(rows * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        rows, starts = rows[is_tied], starts[is_tied]
        keys = rank[starts] * len(symbols) + rank[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


class _RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumulative_sum(
            popcounts, dtype=np.int64, include_initial=True
        )
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map `positions` to the next wavelet tree level, following the branches in `bits`."""
        ones = self.ones_before(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FmIndex:
    """A phrase index over `symbols` that does not retain the input. The last symbol must be unique.

    Stores the Burrows-Wheeler transform as a wavelet tree, plus a sampled suffix array covering
    the suffixes that start at a multiple of `sample_rate`.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = _RankBitVector(is_sampled)
        self._positions = suffix_array[is_sampled]

        self._levels: list[_RankBitVector] = []
        bwt = symbols[suffix_array - 1].astype(np.int32)
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

        # Offset from each symbol's leaf to the suffix array rows that start with that symbol.
        counts = np.bincount(symbols)
        leaf_starts = self._leaf_places(np.zeros_like(counts), np.arange(len(counts)))
        self._leaf_to_row = np.cumsum(counts) - counts - leaf_starts

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match, given one phrase per row.

        Shorter phrases are right-padded with -1. Symbols missing from the index never match.
        """
        phrase_ids = np.flatnonzero((phrases < len(self._leaf_to_row)).all(axis=1))
        ranges = np.tile(
            [[0], [self._sampled.zeros + len(self._positions)]], len(phrase_ids)
        )
        for column in phrases.T[::-1]:
            symbols = column[phrase_ids]
            next_ranges = (
                self._leaf_places(ranges, symbols) + self._leaf_to_row[symbols]
            )
            ranges = np.where(symbols < 0, ranges, next_ranges)
            has_match = ranges[0] < ranges[1]
            phrase_ids = phrase_ids[has_match]
            ranges = ranges[:, has_match]
        counts = ranges[1] - ranges[0]
        return np.repeat(phrase_ids, counts), self._locate(
            concat_ranges(ranges[0], counts)
        )

    def _leaf_places(self, positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's leaf offset plus its rank (occurrences before the position)."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, symbols >> level & 1)
        return positions

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying LF-mapping until each reaches a sample."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            sample_indices = self._sampled.ones_before(rows[is_sampled])
            positions[pending[is_sampled]] = self._positions[sample_indices] + steps
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            symbols = np.zeros_like(rows)
            for level, bit_vector in enumerate(self._levels):
                bits = bit_vector.get(rows)
                rows = bit_vector.descend(rows, bits)
                symbols = symbols | bits << level
            rows += self._leaf_to_row[symbols]
        return positions
