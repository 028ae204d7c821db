"""Executor-side byte and word operations on text columns. Nulls are treated as empty strings."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from assayline.llm.arrays import (
    combine_hashes,
    mix_hash,
    lengths_to_offsets,
    mark_run_starts,
)

# A split table maps each byte to its normalized form, or to a space if it is a word delimiter.
# Both tables lowercase A-Z and leave non-ASCII bytes unchanged.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
ALPHANUMERIC_SPLIT_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

Texts = pa.Array | pa.ChunkedArray


class WordSpans(NamedTuple):
    """Ordered word spans over the concatenated, normalized bytes of a text column."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray
    text_offsets: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        words = build_binary_array(
            self.data.translate(None, b" "), self.stops - self.starts
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. The first and last 8 bytes cover most words."""
        byte_windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        lengths = self.stops - self.starts
        excess_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
        hashes = combine_hashes(
            mix_hash(byte_windows[self.starts] << excess_bits), lengths
        )
        long_indices = np.flatnonzero(lengths > 8)
        hashes[long_indices] = combine_hashes(
            hashes[long_indices], byte_windows[self.stops[long_indices] - 8]
        )
        long_indices = long_indices[lengths[long_indices] > 16]
        hashes[long_indices] = hash_spans(
            self.data, self.starts[long_indices], self.stops[long_indices]
        )
        return hashes


def concat_text_bytes(texts: Texts) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of n texts and their n + 1 boundary offsets."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def build_binary_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` into values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def split_words(texts: Texts, split_table: bytes) -> WordSpans:
    data, offsets = concat_text_bytes(texts)
    data = data.translate(split_table)
    is_word_byte = np.frombuffer(data, np.uint8) != 32
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    stops = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return WordSpans(
        data, starts, stops, np.diff(np.searchsorted(starts, offsets)), offsets
    )


def hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    spans = map(slice, starts.data, stops.data)
    return np.fromiter(
        map(xxh3_64_intdigest, map(data.__getitem__, spans)), np.uint64, len(starts)
    )


def iter_row_slices(
    texts: Texts, max_bytes: int, max_rows: int = 2**20
) -> Iterator[slice]:
    """Yield row slices of similar byte size, each exceeding ``max_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(lengths)
    total_bytes = max(offsets[-1], 1)
    chunk_ids = (
        np.minimum(offsets[:-1], total_bytes - 1)
        * -(-total_bytes // max_bytes)
        // total_bytes
    )
    slice_starts = np.flatnonzero(
        mark_run_starts(chunk_ids, np.arange(len(texts)) // max_rows)
    )
    for start, stop in pairwise([*slice_starts.tolist(), len(texts)]):
        yield slice(start, stop)
