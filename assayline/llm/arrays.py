"""NumPy helpers for ragged arrays: many short lists stored in one flat array."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the next value in its sequence."""
    return mix_hash(
        hashes * _GOLDEN_RATIO_64 + next_values.astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and each input hash's index into them.

    Sorting the high bits packed with the original position is several times faster than an
    argsort, and leaves only a few adjacent values out of order.
    """
    position_bits = len(hashes).bit_length()
    packed = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    order = np.bitwise_and(packed, np.uint64(2**position_bits - 1), out=packed).view(
        np.int64
    )
    hashes = hashes[order]
    if np.any(hashes[1:] < hashes[:-1]):
        correction = np.argsort(hashes, kind="stable")
        order = order[correction]
        hashes = hashes[correction]
    is_run_start = mark_run_starts(hashes)
    codes = np.empty(len(hashes), np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return hashes[is_run_start], codes


def sum_by(owners: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum ``values`` as doubles into ``count`` groups, using ``owners`` as group indices."""
    return np.bincount(owners, values, count).astype(np.float64, copy=False)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    return starts[is_new_span], stops[np.roll(is_new_span, -1)]


def merge_spans_per_list(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply :func:`merge_spans` within each list and return parent indices, starts and stops."""
    parent_indices = np.searchsorted(offsets, starts, "right") - 1
    # Shift each list by its index so that spans cannot merge across list boundaries.
    starts, stops = merge_spans(starts + parent_indices, stops + parent_indices)
    parent_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    )
    return parent_indices, starts - parent_indices, stops - parent_indices


def build_list_array(
    owners: np.ndarray, values: pa.Array | np.ndarray, count: int
) -> pa.ListArray:
    """Build an Arrow array of ``count`` lists from values sorted by parent index (``owners``)."""
    offsets = lengths_to_offsets(np.bincount(owners, minlength=count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
