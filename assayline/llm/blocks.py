"""Corpus-wide key lookups for blocks of documents.

Some operators need a corpus-wide value, such as a count, for nearly every word of every document.
A join with one row per word would shuffle many times the corpus size, and frequent words would be
hot keys. Instead, documents are partitioned into blocks of bounded size. Each block requests each
distinct key once, the keys are partitioned into buckets of bounded size, and the responses are
cogrouped with the block. Each key therefore costs one record per block, regardless of frequency.

Records sent from one group to another are batched into one compressed message row, called a cell.
With very many groups, messages would shrink to single records. In that case they are routed in two
hops through a grid of relays, so each of n groups sends and receives only about sqrt(n) messages.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.columns import sum_or_zero
from assayline.llm.arrays import factorize_hashes, mark_run_starts
from assayline.llm.columns import text_or_empty

# Message schema. A negative target addresses a relay, and a null source marks a relayed message.
# In both cases the actual target or source ID is appended to each record as a tag.
CELLS = "target int, source int, kind int, width int, records binary"

_COUNT_REQUEST = np.dtype([("gap", "<u8"), ("count", "<u4")])
_DIRECT_GROUPS = 2048
_ROW_BYTES = 16
_SMALLEST_BLOCK_BYTES = 2**19


@dataclass(frozen=True)
class Blocks:
    """Documents assigned to ``count`` blocks, identified by a zero-based ``block`` column."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs_df: DataFrame, block_bytes: int) -> "Blocks":
        """Eagerly measure ``docs_df`` and hash-partition it into blocks of about ``block_bytes``."""
        total_bytes = docs_df.agg(
            sum_or_zero(F.octet_length(text_or_empty()) + _ROW_BYTES)
        ).first()[0]
        shuffle_partitions = int(
            docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        min_parallelism = min(
            2 * shuffle_partitions, total_bytes // _SMALLEST_BLOCK_BYTES
        )
        num_blocks = max(ceil(total_bytes / block_bytes), min_parallelism, 1)
        block = F.pmod(F.xxhash64("doc_id", "text"), num_blocks).cast("int")
        return cls(docs_df.withColumn("block", block), num_blocks)

    def ask(self, func: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """Build each block's request messages with ``func(block, documents)`` and route them."""

        def build_requests(key: tuple, docs: pa.Table) -> pa.Table:
            return func(key[0].as_py(), _sort_documents(docs))

        return route_messages(self.rows.groupBy("block"), build_requests, self.count)

    def receive(
        self,
        cells: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each block with its messages and apply ``func(block, documents, messages)``.

        Document order is deterministic, and documents are shuffled only once per query.
        """

        def process_block(key: tuple, docs: pa.Table, messages: pa.Table) -> pa.Table:
            return func(key[0].as_py(), _sort_documents(docs), messages)

        cogrouped = self.rows.groupBy("block").cogroup(cells.groupBy("target"))
        return cogrouped.applyInArrow(process_block, schema)


def route_messages(
    grouped: GroupedData, func: Callable[..., pa.Table], num_groups: int
) -> DataFrame:
    """Build each group's messages with ``func`` and route them via any relays to their targets."""
    cells = grouped.applyInArrow(func, CELLS)
    if num_groups <= _DIRECT_GROUPS:
        return cells
    return cells.groupBy("target", "kind").applyInArrow(_relay_messages, CELLS)


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into buckets, preserving key order."""
    return ((keys >> 32) * np.uint64(buckets) >> 32).astype(np.int32)


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def encode_messages(
    records: np.ndarray,
    targets: np.ndarray,
    source: int,
    num_groups: int,
    kind: int = 0,
) -> pa.Table:
    """Encode records as messages to their target groups, preserving record order."""
    rows = records.view(np.uint8).reshape(-1, records.itemsize)
    if num_groups <= _DIRECT_GROUPS:
        return _pack_messages(rows, targets, source, kind)
    grid_width = isqrt(num_groups - 1) + 1
    relays = targets // grid_width * grid_width + source // grid_width
    return _pack_messages(_append_tags(rows, targets), -1 - relays, source, kind)


def decode_messages(
    cells: pa.Table, dtype: np.dtype, kind: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages of one ``kind`` into records and their source IDs, sorted by source.

    If a block sends sorted keys and each bucket responds to its records in order, the responses
    align with the keys by position and do not need to include them.
    """
    cells = cells.filter(pc.equal(cells["kind"], kind))
    if not len(cells):
        return np.empty(0, dtype), np.empty(0, np.int32)
    rows, sources = _unpack_messages(cells.sort_by("source"))
    if cells["source"].null_count:
        rows, sources = _split_tags(rows)
        order = np.argsort(sources, kind="stable")
        rows, sources = rows[order], sources[order]
    return rows.reshape(-1).view(dtype), sources


def encode_count_requests(
    keys: np.ndarray, counts: np.ndarray, block: int, buckets: int, kind: int = 0
) -> pa.Table:
    """Encode a block's ``counts`` as messages, delta-encoding its sorted, distinct ``keys``."""
    targets = assign_buckets(keys, buckets)
    deltas = np.where(mark_run_starts(targets), keys, keys - np.roll(keys, 1))
    return encode_messages(
        build_records(_COUNT_REQUEST, deltas, counts), targets, block, buckets, kind
    )


def decode_count_requests(
    cells: pa.Table, kind: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a bucket's :func:`encode_count_requests` messages into keys, counts and block IDs."""
    records, blocks = decode_messages(cells, _COUNT_REQUEST, kind)
    run_starts = np.flatnonzero(mark_run_starts(blocks))
    keys = np.cumsum(records["gap"])
    keys -= np.repeat(
        keys[run_starts] - records["gap"][run_starts],
        np.diff(run_starts, append=len(keys)),
    )
    return keys, records["count"], blocks


def aggregate_counts(requests: DataFrame, buckets: int) -> DataFrame:
    """Respond to each :func:`encode_count_requests` key with its ``int64`` sum over all blocks."""

    def sum_bucket_counts(key: tuple, cells: pa.Table) -> pa.Table:
        bucket, kind = (part.as_py() for part in key)
        keys, counts, blocks = decode_count_requests(cells, kind)
        _, codes = factorize_hashes(keys)
        totals = np.bincount(codes, counts).astype(np.int64)
        return encode_messages(totals[codes], blocks, bucket, buckets, kind)

    return route_messages(
        requests.groupBy("target", "kind"), sum_bucket_counts, buckets
    )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([(name, "ascending") for name in ("doc_id", "text")])


def _relay_messages(key: tuple, cells: pa.Table) -> pa.Table:
    target, kind = (part.as_py() for part in key)
    if target >= 0:
        return cells
    rows, sources = _unpack_messages(cells)
    rows, targets = _split_tags(rows)
    return _pack_messages(_append_tags(rows, sources), targets, None, kind)


def _append_tags(rows: np.ndarray, tags: np.ndarray) -> np.ndarray:
    return np.hstack([rows, tags.astype("<i4").view(np.uint8).reshape(-1, 4)])


def _split_tags(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rows[:, :-4], rows[:, -4:].ravel().view("<i4")


def _pack_messages(
    rows: np.ndarray, targets: np.ndarray, source: int | None, kind: int
) -> pa.Table:
    if np.any(targets[1:] < targets[:-1]):
        order = np.argsort(targets, kind="stable")
        rows, targets = rows[order], targets[order]
    run_starts = np.flatnonzero(mark_run_starts(targets))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _compress(compressor, rows[a:b]) for a, b in pairwise([*run_starts, len(rows)])
    ]
    header = {"source": source, "kind": kind, "width": rows.shape[1]}
    return pa.table(
        {
            "target": targets[run_starts].astype(np.int32),
            **{
                name: pa.array([value] * len(payloads), pa.int32())
                for name, value in header.items()
            },
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_messages(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    width = cells["width"][0].as_py()
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(payload), np.uint8).reshape(width, -1).T
        for payload in cells["records"].to_pylist()
    ]
    lengths = [len(chunk) for chunk in chunks]
    rows = np.concatenate(chunks, out=np.empty((sum(lengths), width), np.uint8))
    return rows, np.repeat(cells["source"].to_numpy(), lengths)


def _compress(compressor: zstandard.ZstdCompressor, rows: np.ndarray) -> bytes:
    """Compress each byte plane separately, since most are nearly constant and the rest random."""
    stream = compressor.compressobj(rows.size)
    chunks = []
    for plane in np.ascontiguousarray(rows.T):
        chunks += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join(chunks) + stream.flush()
