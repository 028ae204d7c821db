"""An FM-index over the symbols of one shard (Ferragina and Manzini, 2000)."""

import numpy as np

from assayline.llm.arrays import lengths_to_offsets, mark_run_starts


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        words = self._words[word_indices]
        bit_masks = np.uint64(1) << (positions & 63).view(np.uint64)
        rank_in_word = np.bitwise_count(words & (bit_masks - np.uint64(1)))
        return words & bit_masks != 0, self._ones_before[word_indices] + rank_in_word


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, with zeros partitioned to the left.

    Partitioning starts at the least significant bit, so the leaves are sorted by symbol. Descending
    from position ``i`` along symbol ``c`` thus ends at (number of symbols < c) + (rank of c at i).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf positions along ``symbols``, which default to the stored symbols."""
        for level, bit_vector in enumerate(self._levels):
            stored_bits, ranks = bit_vector.probe(positions)
            go_right = stored_bits if symbols is None else symbols & (1 << level) != 0
            positions = np.where(go_right, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase index over positive symbols that stores neither the string nor its full suffix array.

    One in every ``sample_rate`` suffix positions is stored, so locating a row takes fewer than
    ``sample_rate`` steps.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        symbols = np.append(symbols.astype(np.int32), np.int32(0))
        suffix_array = _sort_suffixes(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._rows = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the half-open row range of each phrase ``symbols[start:stop]`` by backward search."""
        row_ranges = np.zeros((2, len(starts)), np.int64)
        row_ranges[1] = self._rows
        active = np.flatnonzero(starts < stops)
        matched_length = 0
        while len(active):
            matched_length += 1
            positions = stops[active] - matched_length
            low, high = row_ranges[:, active] = self._preceding.descend(
                row_ranges[:, active], symbols[positions]
            )
            active = active[(low < high) & (positions > starts[active])]
        return row_ranges[0], row_ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            steps = steps + 1
        return positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    When the symbols are words, most ties resolve within a few rounds.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    slots = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    while len(slots):
        tied = suffix_array[slots]
        keys = ranks[tied] << 32 | ranks.take(tied + prefix_length, mode="clip")
        order = np.argsort(keys)
        suffix_array[slots] = tied = tied[order]
        is_run_start = mark_run_starts(keys[order])
        ranks[tied] = np.maximum.accumulate(slots * is_run_start)
        slots = slots[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 2 * prefix_length
    return suffix_array
