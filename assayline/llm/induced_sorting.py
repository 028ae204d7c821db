"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).

A suffix is *S-type* if it sorts before the suffix that starts one position later, and *L-type*
otherwise. An S-type suffix that follows an L-type suffix is *leftmost S-type* (LMS).
"""

import numpy as np

from assayline.llm.arrays import lengths_to_offsets, ranges, mark_run_starts


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, in lexicographic order of the suffixes."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return, by position, each suffix's LCP length in bytes with its suffix array predecessor.

    If both suffixes continue the pair one position earlier, the value is reducible: it is that
    pair's LCP minus one. Only irreducible pairs are compared, eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    padded = np.frombuffer(data + bytes(8), np.uint8)
    uint64_windows = np.ndarray(size + 1, "<u8", padded, strides=1)
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        padded[predecessors] == padded[:size]
    )[:-1]

    match_ends = np.zeros(size, np.int32)
    positions = offsets = np.flatnonzero(~is_reducible)
    prev_offsets = predecessors[positions]
    while len(positions):
        diff_bits = uint64_windows[offsets] ^ uint64_windows[prev_offsets]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        equal_bytes = np.minimum(equal_bytes, size - np.maximum(offsets, prev_offsets))
        match_ends[positions] = offsets + equal_bytes
        is_full_match = equal_bytes == 8
        positions = positions[is_full_match]
        offsets = offsets[is_full_match] + 8
        prev_offsets = prev_offsets[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string that ends with a unique 0 sentinel."""
    size = len(symbols)
    if np.bincount(symbols).max() == 1:
        return np.argsort(symbols).astype(np.int32)

    # All suffixes that start in a run of equal symbols have the same type.
    run_starts = np.flatnonzero(mark_run_starts(symbols))
    is_s_type_run = np.append(np.diff(symbols[run_starts]) > 0, True)
    is_s_type = np.repeat(is_s_type_run, np.diff(run_starts, append=size))
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    # Induced sorting orders the LMS substrings regardless of the seed order within each bucket.
    partially_sorted = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    lms_order = (
        np.cumsum(is_lms, dtype=np.int32)[partially_sorted[is_lms[partially_sorted]]]
        - 1
    )
    reduced_string = _name_substrings(symbols, lms_positions, lms_order)
    return _induced_sort(
        symbols, is_s_type, lms_positions[_sort_suffixes(reduced_string)]
    )


def _name_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank, so that equal substrings get the same name."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    is_new = mark_run_starts(lengths)
    same_length = np.flatnonzero(~is_new)
    if len(same_length):
        lengths = lengths[same_length]
        offsets = ranges(starts[same_length], lengths)
        prev_offsets = offsets + np.repeat(
            starts[same_length - 1] - starts[same_length], lengths
        )
        is_mismatch = symbols[offsets] != symbols[prev_offsets]
        is_new[same_length] = np.logical_or.reduceat(
            is_mismatch, lengths_to_offsets(lengths)[:-1]
        )
    # NumPy uses radix sort for 16-bit integers, which speeds up the next recursion level's scans.
    names = np.empty(len(lms_order), np.int16 if is_new.sum() < 2**15 else np.int32)
    names[lms_order] = np.cumsum(is_new) - 1
    return names


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from ``lms_positions`` in a forward scan, then S-type ones backward."""
    forward_order = _scan_buckets(symbols, ~is_s_type, lms_positions)
    l_type_suffixes = forward_order[~is_s_type[forward_order]]
    is_induced = is_s_type.copy()
    is_induced[-1] = False
    seeds = np.append(l_type_suffixes[::-1], np.int32(len(symbols) - 1))
    return _scan_buckets(symbols.max() - symbols, is_induced, seeds)[::-1]


def _scan_buckets(
    symbols: np.ndarray, is_induced: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Run one induction scan over buckets that hold induced suffixes first and sorted seeds last.

    Each scanned suffix inserts the suffix one position earlier at the head of that suffix's bucket.
    All slots before the first empty one are final, so they are processed as one vectorized batch.
    """
    alphabet_size = int(symbols.max()) + 1
    induced_offsets = lengths_to_offsets(
        np.bincount(symbols[is_induced], minlength=alphabet_size)
    )
    seed_symbols = symbols[seeds]
    bucket_heads = induced_offsets + lengths_to_offsets(
        np.bincount(seed_symbols, minlength=alphabet_size)
    )
    size = int(bucket_heads[-1])
    indices = np.arange(size + 1)
    slots = np.full(size + 1, -1, np.int32)
    slots[induced_offsets[1:][seed_symbols] + indices[: len(seeds)]] = seeds
    predecessor_buckets = np.roll(np.where(is_induced, symbols, -1), 1)

    position, look_ahead = 0, 256
    while position < size:
        batch = slots[position : position + look_ahead]
        first_empty = batch.argmin()
        if batch[first_empty] < 0:
            batch = batch[:first_empty]
        position += len(batch)
        look_ahead = 2048 + 4 * len(batch)

        buckets = predecessor_buckets.take(batch)
        active = (buckets >= 0).nonzero()[0]
        buckets = buckets[active]
        order = buckets.argsort(kind="stable")
        buckets = buckets[order].astype(np.intp)
        target_slots = (
            bucket_heads[buckets]
            + indices[: len(order)]
            - buckets.searchsorted(buckets)
        )
        slots[target_slots] = batch[active[order]] - 1
        np.add.at(bucket_heads, buckets, 1)
    return slots[:size]
