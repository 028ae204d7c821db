"""Exact substring deduplication across a corpus, using one suffix array per shard.

A *window* is a substring of ``length`` bytes. Sharding by document would miss duplicates across
shards, so text is sharded by content instead. A window's *anchor* is its minimizer: the lowest hash
among its substrings of a third of its length. A *fragment* is a run of windows with the same
anchor. Identical windows have the same anchor, so sharding fragments by anchor colocates them.

1. Each block of documents emits its anchors. If an anchor occurs in only one distinct fragment,
   and only once within it, that text needs no sorting and is not shuffled.
2. The remaining fragments are deduplicated within each block and shuffled to shards. Each shard
   builds a suffix array and finds identical windows by longest common prefix (LCP). Every
   occurrence after the first is a repeat.
3. Skewed anchors with many fragments, such as those at boilerplate boundaries, are salted across
   shards. Each shard's first occurrences are then compared across shards by a 96-bit hash.
4. The repeats are routed back to their source blocks and merged into spans.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.llm.arrays import (
    combine_hashes,
    build_list_array,
    merge_spans,
    merge_spans_per_list,
    mix_hash,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    mark_run_starts,
    build_struct_array,
)
from assayline.llm.blocks import (
    Blocks,
    assign_buckets,
    decode_messages,
    build_records,
    route_messages,
    encode_messages,
)
from assayline.llm.columns import (
    SPANS_SCHEMA,
    remove_document_spans,
    positional_column_names,
)
from assayline.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from assayline.llm.texts import hash_spans, concat_text_bytes

# "place" packs the block id (high 32 bits) and a byte offset into its concatenated texts (low 32).
_FRAGMENTS_SCHEMA = (
    "shard int, anchor bigint, salted boolean, doc_id bigint, place bigint, windows bigint,"
    " data binary"
)
_ANCHOR_DTYPE = np.dtype(
    [("anchor", "<u8"), ("content", "<u8"), ("doc_id", "<i8"), ("variants", "<u4")]
)
_ANCHOR_DECISION_DTYPE = np.dtype([("seen_earlier", "?"), ("salts", "<u4")])
_WINDOW_DTYPE = np.dtype(
    [("content", "<u8"), ("anchor", "<u4"), ("doc_id", "<i8"), ("place", "<i8")]
)
_RUN_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u4")])
_REPEATS, _UNDECIDED = 0, 1

_MAX_DOC_ID = np.iinfo(np.int64).max
_FRAGMENT_WINDOWS = 128
_CACHE_BYTES = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeats(
    docs: DataFrame,
    length: int = 100,
    block_bytes: int = 8 * 2**20,
    shard_bytes: int = 2**20,
    anchor_fragments: int = 512,
) -> DataFrame:
    """Add ``spans``, the byte ranges of ``text`` covered by windows that also occur earlier.

    Occurrences are ordered by ``doc_id``, then by byte offset. Windows never cross document
    boundaries, may overlap, and are matched against the original input. ``block_bytes`` and
    ``shard_bytes`` limit memory per task, and anchors with more than ``anchor_fragments`` fragments
    are salted. These three settings do not affect the result when ids are unique.

    Null, empty and short texts have no spans. Null ids sort last. Among rows with the same id, one
    is treated as the earliest, so a duplicate row has its entire text marked. An existing ``spans``
    column is replaced; all other columns are preserved.
    """
    if length < 8:
        raise ValueError("a window must have at least 8 bytes")
    docs = docs.drop("spans")
    column_names = positional_column_names(docs, "doc_id", "text")
    blocks = Blocks.of(docs.toDF(*column_names), block_bytes)
    num_blocks = blocks.count

    anchor_groups = blocks.ask(partial(_emit_anchors, length, num_blocks)).groupBy(
        "target"
    )
    decisions = route_messages(
        anchor_groups,
        lambda cells: _resolve_anchors(num_blocks, anchor_fragments, cells),
        num_blocks,
    )
    fragments = blocks.receive(
        decisions, partial(_emit_fragments, length, num_blocks), _FRAGMENTS_SCHEMA
    )
    shards = fragments.groupBy("shard")
    shard_results = route_messages(
        shards,
        lambda rows: _sort_shards(length, num_blocks, shard_bytes, rows),
        num_blocks,
    )
    repeats = route_messages(
        shard_results.groupBy("target"),
        lambda cells: _merge_salted_windows(num_blocks, cells),
        num_blocks,
    )
    schema = StructType(
        [*blocks.rows.schema, *StructType.fromDDL(f"spans {SPANS_SCHEMA}")]
    )
    docs_with_spans = blocks.receive(repeats, partial(_collect_spans, length), schema)
    return docs_with_spans.drop("block").toDF(*docs.columns, "spans")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each text, preserving the schema.

    Multi-byte characters are never split, ``n_chars`` is updated, and documents with no remaining
    text are dropped.
    """
    docs_with_spans = find_repeats(
        docs.toDF(*positional_column_names(docs, "doc_id", "text", "n_chars")), length
    )
    return (
        remove_document_spans(docs_with_spans, F.col("spans"))
        .drop("spans")
        .toDF(*docs.columns)
    )


class _Fragments(NamedTuple):
    """The fragments of one block, sorted by anchor, content hash and position.

    ``recurs`` flags fragments in which the anchor occurs more than once. Only these can contain
    the same window twice.
    """

    data: bytes
    anchors: np.ndarray
    contents: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    recurs: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, length: int) -> "_Fragments":
        data, offsets = concat_text_bytes(docs["text"])
        run_starts, anchors, recurrences = _find_anchor_runs(data, length)
        eligible_docs = np.flatnonzero(np.diff(offsets) >= length)
        doc_starts = offsets[eligible_docs]
        doc_window_stops = offsets[eligible_docs + 1] - length + 1

        boundaries = np.sort(np.concatenate([run_starts, doc_starts, doc_window_stops]))
        doc_idx = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
        in_document = boundaries[:-1] < np.append(doc_window_stops, 0)[doc_idx]
        starts = boundaries[:-1][in_document]
        stops = boundaries[1:][in_document]
        doc_idx = doc_idx[in_document]

        # Cap the fragment size, since periodic text can keep the same anchor indefinitely.
        fragment_counts = -(-(stops - starts) // _FRAGMENT_WINDOWS)
        run_idx = lengths_to_parent_indices(fragment_counts)
        starts = starts[run_idx] + ranges(0, fragment_counts) * _FRAGMENT_WINDOWS
        window_counts = np.minimum(stops[run_idx] - starts, _FRAGMENT_WINDOWS)

        anchors = mix_hash(anchors[np.searchsorted(run_starts, starts, "right") - 1])
        content_hashes = hash_spans(data, starts, starts + window_counts + length - 1)
        doc_ids = docs["doc_id"].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()
        doc_ids = doc_ids[eligible_docs][doc_idx[run_idx]]
        anchor_recurs = np.searchsorted(recurrences, starts + 1) < np.searchsorted(
            recurrences, starts + window_counts
        )
        order = np.argsort(anchors)
        is_run_start = mark_run_starts(anchors[order])
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied_idx = order[is_tied]
        order[is_tied] = tied_idx[
            np.lexsort((tied_idx, content_hashes[tied_idx], anchors[tied_idx]))
        ]
        columns = (
            anchors,
            content_hashes,
            doc_ids,
            starts,
            window_counts,
            anchor_recurs,
        )
        return cls(data, *(column[order] for column in columns))


def _find_anchor_runs(
    data: bytes, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of consecutive windows that share an anchor.

    Returns the start offset of each run, its anchor, and the offsets at which another occurrence
    of the current anchor enters the sliding window.
    """
    chunks = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    previous_anchor = None
    for start in range(0, len(data) - length + 1, _CACHE_BYTES):
        size = min(_CACHE_BYTES + length - 1, len(data) - start)
        hashes = np.ndarray(size - 7, "<u8", data, start, strides=1).copy()
        covered_bytes = 8
        while 2 * covered_bytes <= length // 3:
            # A cheap hash is sufficient here because a collision only causes extra sorting.
            left = hashes[:-covered_bytes] * _HASH_MULTIPLIER
            left ^= left >> 32
            left *= np.uint64(2 * covered_bytes + 1)
            hashes = np.add(left, hashes[covered_bytes:], out=left)
            covered_bytes = 2 * covered_bytes
        hashes *= _HASH_MULTIPLIER

        min_hashes, num_compared = hashes, 1
        while covered_bytes < length:
            step = min(num_compared, length - covered_bytes)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_compared = num_compared + step
            covered_bytes = covered_bytes + step
        is_run_start = mark_run_starts(min_hashes)
        is_run_start[0], previous_anchor = (
            min_hashes[0] != previous_anchor,
            min_hashes[-1],
        )
        run_starts = np.flatnonzero(is_run_start)
        recurrences = np.flatnonzero(
            (min_hashes == hashes[num_compared - 1 :]) & ~is_run_start
        )
        chunks.append((start + run_starts, min_hashes[run_starts], start + recurrences))
    return tuple(map(np.concatenate, zip(*chunks, strict=True)))


def _emit_anchors(length: int, buckets: int, block: int, docs: pa.Table) -> pa.Table:
    fragments = _Fragments.of(docs, length)
    is_run_start = mark_run_starts(fragments.anchors)
    is_distinct = mark_run_starts(fragments.anchors, fragments.contents)
    variant_counts = np.bincount(
        np.cumsum(is_run_start) - 1, is_distinct * (1 + fragments.recurs)
    )
    anchors = fragments.anchors[is_run_start]
    records = build_records(
        _ANCHOR_DTYPE,
        anchors,
        fragments.contents[is_run_start],
        fragments.doc_ids[is_run_start],
        variant_counts,
    )
    return encode_messages(records, assign_buckets(anchors, buckets), block, buckets)


def _resolve_anchors(
    num_groups: int, anchor_fragments: int, cells: pa.Table
) -> pa.Table:
    """Return a decision for each anchor, addressed to the block that emitted it.

    Anchors that need suffix sorting get a salt count. For the rest, the decision says whether the
    block's fragment duplicates an earlier one.
    """
    records, source_blocks = decode_messages(cells, _ANCHOR_DTYPE)
    order = np.argsort(records["anchor"])
    records = records[order]
    is_run_start = mark_run_starts(records["anchor"])
    anchor_idx = np.cumsum(is_run_start) - 1
    has_variants = (records["variants"] > 1) | (
        mark_run_starts(records["content"]) & ~is_run_start
    )
    needs_sort = (np.bincount(anchor_idx, has_variants) > 0)[anchor_idx]
    salt_counts = np.ceil(
        np.bincount(anchor_idx, records["variants"]) / anchor_fragments
    )[anchor_idx]
    seen_earlier = ~_mark_first_occurrences(
        is_run_start, records["doc_id"], source_blocks[order].astype(np.int64)
    )
    decisions = np.empty(len(records), _ANCHOR_DECISION_DTYPE)
    decisions[order] = build_records(
        _ANCHOR_DECISION_DTYPE, seen_earlier & ~needs_sort, salt_counts * needs_sort
    )
    return encode_messages(
        decisions, source_blocks, cells["target"][0].as_py(), num_groups
    )


def _emit_fragments(
    length: int, shards: int, block: int, docs: pa.Table, cells: pa.Table
) -> pa.Table:
    """Emit the fragments to sort, plus runs of known duplicate windows with null ``data``."""
    fragments = _Fragments.of(docs, length)
    decisions = decode_messages(cells, _ANCHOR_DECISION_DTYPE)[0][
        np.cumsum(mark_run_starts(fragments.anchors)) - 1
    ]
    is_duplicate = decisions["seen_earlier"] | ~mark_run_starts(
        fragments.anchors, fragments.contents
    )
    starts, stops = merge_spans(
        fragments.starts[is_duplicate],
        (fragments.starts + fragments.windows)[is_duplicate],
    )
    duplicate_runs = {
        "shard": np.full(len(starts), block, np.int32),
        "place": block << 32 | starts,
        "windows": stops - starts,
    }

    needs_sort = ~is_duplicate & (decisions["salts"] > 0)
    anchors = fragments.anchors[needs_sort]
    salt_counts = decisions["salts"][needs_sort]
    sizes = fragments.windows[needs_sort] + length - 1
    spans = zip(fragments.starts[needs_sort].tolist(), sizes.tolist())
    fragments_to_sort = {
        "shard": assign_buckets(
            combine_hashes(anchors, fragments.contents[needs_sort] % salt_counts),
            shards,
        ),
        "anchor": anchors.view(np.int64),
        "salted": salt_counts > 1,
        "doc_id": fragments.doc_ids[needs_sort],
        "place": block << 32 | fragments.starts[needs_sort],
        "windows": fragments.windows[needs_sort],
        "data": pa.array(
            [fragments.data[start : start + size] for start, size in spans], pa.binary()
        ),
    }
    return pa.concat_tables(
        [pa.table(fragments_to_sort), pa.table(duplicate_runs)],
        promote_options="default",
    )


def _sort_shards(
    length: int, buckets: int, shard_bytes: int, rows: pa.Table
) -> pa.Table:
    source = rows["shard"][0].as_py()
    duplicate_runs = rows.filter(rows["data"].is_null())
    runs = [
        (
            duplicate_runs["place"].to_numpy(),
            pc.add(duplicate_runs["place"], duplicate_runs["windows"]).to_numpy(),
        )
    ]
    undecided = [np.empty(0, _WINDOW_DTYPE)]

    fragments = rows.filter(rows["data"].is_valid())
    num_parts = -(-fragments["data"].nbytes // shard_bytes) if len(fragments) else 0
    for part in range(num_parts):
        shard = fragments.filter(fragments["anchor"].to_numpy() % num_parts == part)
        repeats, windows = _sort_shard(shard, length)
        runs.append(merge_spans(repeats, repeats + 1))
        undecided.append(windows)

    starts, stops = map(np.concatenate, zip(*runs))
    windows = np.concatenate(undecided)
    targets = assign_buckets(windows["content"], buckets)
    undecided_messages = encode_messages(windows, targets, source, buckets, _UNDECIDED)
    return pa.concat_tables(
        [_encode_repeat_messages(starts, stops, source, buckets), undecided_messages]
    )


def _sort_shard(fragments: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's repeated window positions and its first occurrences of salted windows."""
    data, offsets = concat_text_bytes(fragments["data"])
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < length, dtype=np.int32
    )

    # Exclude suffixes near the end of a fragment, whose windows would cross into the next one.
    window_counts = fragments["windows"].to_numpy()
    fragment_idx = np.full(len(data), -1, np.int32)
    fragment_idx[ranges(offsets[:-1], window_counts)] = lengths_to_parent_indices(
        window_counts
    )
    fragment_idx = fragment_idx[suffix_array]
    starts, group_ids, fragment_idx = (
        array[fragment_idx >= 0] for array in (suffix_array, group_ids, fragment_idx)
    )

    doc_ids = fragments["doc_id"].to_numpy()[fragment_idx]
    positions = (fragments["place"].to_numpy() - offsets[:-1])[fragment_idx] + starts
    is_first = _mark_first_occurrences(mark_run_starts(group_ids), doc_ids, positions)
    is_undecided = is_first & fragments["salted"].to_numpy()[fragment_idx]
    content_hashes = hash_spans(
        data, starts[is_undecided], starts[is_undecided] + length
    )
    anchors = fragments["anchor"].to_numpy()[fragment_idx[is_undecided]]
    return positions[~is_first], build_records(
        _WINDOW_DTYPE,
        content_hashes,
        anchors,
        doc_ids[is_undecided],
        positions[is_undecided],
    )


def _merge_salted_windows(num_groups: int, cells: pa.Table) -> pa.Table:
    windows, _ = decode_messages(cells, _WINDOW_DTYPE, _UNDECIDED)
    windows = windows[np.argsort(combine_hashes(windows["content"], windows["anchor"]))]
    is_run_start = mark_run_starts(windows["content"], windows["anchor"])
    repeats = windows["place"][
        ~_mark_first_occurrences(is_run_start, windows["doc_id"], windows["place"])
    ]
    repeat_messages = _encode_repeat_messages(
        *merge_spans(repeats, repeats + 1), cells["target"][0].as_py(), num_groups
    )
    return pa.concat_tables(
        [repeat_messages, cells.filter(pc.equal(cells["kind"], _REPEATS))]
    )


def _collect_spans(
    length: int, block: int, docs: pa.Table, cells: pa.Table
) -> pa.Table:
    runs, _ = decode_messages(cells, _RUN_DTYPE, _REPEATS)
    offsets = lengths_to_offsets(pc.binary_length(docs["text"]).fill_null(0).to_numpy())
    starts = runs["start"].astype(np.int64)
    stops = starts + runs["windows"] + length - 1
    doc_idx, starts, stops = merge_spans_per_list(offsets, starts, stops)
    spans = build_struct_array(
        start=starts - offsets[doc_idx], stop=stops - offsets[doc_idx]
    )
    return docs.append_column("spans", build_list_array(doc_idx, spans, len(docs)))


def _encode_repeat_messages(
    starts: np.ndarray, stops: np.ndarray, source: int, num_groups: int
) -> pa.Table:
    runs = build_records(_RUN_DTYPE, starts & 0xFFFFFFFF, stops - starts)
    return encode_messages(runs, starts >> 32, source, num_groups, _REPEATS)


def _mark_first_occurrences(
    is_run_start: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Mark the row with the lowest document id in each run, breaking ties by position."""
    run_starts = np.flatnonzero(is_run_start)
    run_idx = np.cumsum(is_run_start) - 1
    in_first_document = doc_ids == np.minimum.reduceat(doc_ids, run_starts)[run_idx]
    positions = np.where(in_first_document, positions, _MAX_DOC_ID)
    return positions == np.minimum.reduceat(positions, run_starts)[run_idx]
