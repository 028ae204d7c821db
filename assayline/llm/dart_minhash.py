"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, 2020).

Each element maps to a 2D region with a weight axis and a rank axis. Hashing generates points
("darts") in that region as a Poisson process shared by all sets. A dart hits a set if it falls
below the set's weight for that element. Each dart is assigned to one signature coordinate, which
keeps the hit with the lowest rank. Two sets then match in a coordinate with probability equal to
their weighted Jaccard similarity, and only about ``size * ln(size)`` darts are needed per set.
"""

from math import exp, factorial, log
from typing import NamedTuple

import numpy as np

from assayline.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    mark_run_starts,
    sum_by,
)
from assayline.llm.texts import WHITESPACE_SPLIT_TABLE, Texts, split_words

# The text index and a 56-bit shingle hash are packed into a uint64, so one sort groups by both.
MAX_TEXTS = 256
_SHINGLE_BITS = 56
_SHINGLE_MASK = np.uint64(2**_SHINGLE_BITS - 1)

# CDF of the Poisson distribution with mean 1, scaled to 16 bits.
_POISSON_CDF_THRESHOLDS = np.cumsum([2**16 * exp(-1) / factorial(k) for k in range(9)])


class WeightedSets(NamedTuple):
    """Weighted shingles of ``count`` texts, sorted by text index (``owners``) and then by hash."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    count: int

    def totals(self) -> np.ndarray:
        return sum_by(self.owners, self.weights, self.count)


def build_weighted_shingles(texts: Texts, shingle_size: int) -> WeightedSets:
    """Build weighted shingles of ``shingle_size`` words per text, with ASCII case folding.

    A text with fewer words yields a single shingle of all its words. A shingle that occurs n times
    has weight 1 + ln n, so that one repeated line cannot dominate a text.
    """
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"at most {MAX_TEXTS} texts can be shingled together")
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    hashes = padded_hashes
    for shift in range(1, shingle_size):
        hashes = combine_hashes(hashes[:-1], padded_hashes[shift:])

    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    keys = hashes[ranges(padded_offsets[:-1], shingle_counts)] & _SHINGLE_MASK
    keys |= lengths_to_parent_indices(shingle_counts).view(np.uint64) << _SHINGLE_BITS
    keys.sort()
    run_starts = np.flatnonzero(mark_run_starts(keys))
    weights = 1 + np.log(np.diff(run_starts, append=len(keys)))
    keys = keys[run_starts]
    text_indices = (keys >> _SHINGLE_BITS).view(np.int64)
    return WeightedSets(text_indices, keys & _SHINGLE_MASK, weights, len(texts))


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return one signature per set: each coordinate's minimum rank, which identifies its dart."""
    no_hit_rank = np.iinfo(np.uint64).max
    min_ranks = np.full((sets.count, size), no_hit_rank)
    scaled_pmf = np.diff(_POISSON_CDF_THRESHOLDS.round(), prepend=0).astype(int)
    poisson_lookup = np.repeat(np.arange(len(scaled_pmf), dtype=np.uint8), scaled_pmf)

    # Divide each region into a grid of unit-area cells: weight strips by rank levels.
    strip_counts = np.ceil(sets.weights).astype(np.int64)
    element = lengths_to_parent_indices(strip_counts)
    strip = ranges(0, strip_counts)
    set_ids = sets.owners[element]
    seeds = combine_hashes(sets.elements[element], strip)
    thresholds = ((sets.weights[element] - strip) * 2**16).astype(np.uint64)
    levels = np.ceil(size * (log(size) + 2) / sets.totals()[set_ids]).astype(np.int64)

    iteration = 0
    while len(seeds):
        strip = lengths_to_parent_indices(levels)
        level = ranges(iteration * levels, levels).view(np.uint64)
        cell_hashes = combine_hashes(seeds[strip], level)
        dart_counts = poisson_lookup[(cell_hashes >> 48).view(np.int64)]
        cell = lengths_to_parent_indices(dart_counts)
        darts = combine_hashes(
            cell_hashes[cell], ranges(1, dart_counts).view(np.uint64)
        )
        strip = strip[cell]
        # Dart bit layout: 32 for rank within the level, 16 for weight, 16 for the coordinate.
        is_hit = (darts >> 16 & 0xFFFF) < thresholds[strip]
        ranks = np.where(
            is_hit, level[cell] << 32 | darts >> 32, np.uint64(no_hit_rank)
        )
        coordinates = ((darts & 0xFFFF) * np.uint64(size) >> 16).view(np.int64)
        np.minimum.at(min_ranks.reshape(-1), set_ids[strip] * size + coordinates, ranks)

        pending = (min_ranks == no_hit_rank).any(axis=1)[set_ids]
        set_ids = set_ids[pending]
        seeds = seeds[pending]
        thresholds = thresholds[pending]
        levels = levels[pending]
        iteration += 1
    return min_ranks


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` coordinates, with its band index, into one key."""
    bands = signatures.reshape(
        len(signatures), signatures.shape[1] // rows_per_band, rows_per_band
    )
    keys = np.arange(bands.shape[1], dtype=np.uint64)
    for row in range(rows_per_band):
        keys = combine_hashes(keys, bands[:, :, row])
    return keys.view(np.int64)


def compute_weighted_jaccard(
    sets: WeightedSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of the sets ``left[i]`` and ``right[i]``."""
    offsets = lengths_to_offsets(np.bincount(sets.owners, minlength=sets.count))
    totals = sets.totals()
    intersection = np.zeros(len(left))
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        slice_a = slice(offsets[a], offsets[a + 1])
        slice_b = slice(offsets[b], offsets[b + 1])
        _, indices_a, indices_b = np.intersect1d(
            sets.elements[slice_a],
            sets.elements[slice_b],
            assume_unique=True,
            return_indices=True,
        )
        min_weights = np.minimum(
            sets.weights[slice_a][indices_a], sets.weights[slice_b][indices_b]
        )
        intersection[i] = min_weights.sum()
    return intersection / np.maximum(totals[left] + totals[right] - intersection, 1)
