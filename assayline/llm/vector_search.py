"""Exact top-k inner-product search over a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Each index shard stores every bit of every quantised attribute as a bitmap over its rows. Adders
built from AND, OR and XOR combine these slices into bit-sliced scores, 64 rows per machine word.
The top rows are then selected by scanning the score slices from the most significant bit down.

Each (shard, query block) pair forms a tile, which emits at most k rows per query.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.arrays import lengths_to_parent_indices, ranges
from assayline.session import materialize

INDEX_SCHEMA = (
    "shard int, vec_ids array<bigint>, lowest array<bigint>, depth int, slices binary"
)
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Subset sums are precomputed for each group of this many attributes and reused across queries.
_GROUP_SIZE = 4
_WORDS_IN_CACHE = 2**13


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` to an integer ``vector`` using floor(scale * x).

    A row is dropped if its ``vec_id`` or embedding is null, if any component is null or not
    finite, or if the scaled L2 norm is at least 2**31, since scores could then overflow 64 bits.
    Other columns are dropped.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, values_per_shard: int = 2**19) -> DataFrame:
    """Index quantised vectors as ``INDEX_SCHEMA`` rows of about ``values_per_shard`` values each."""
    return (
        _hash_partition_vectors(vectors, "shard", values_per_shard)
        .groupBy("shard")
        .applyInArrow(_bit_slice_shard, INDEX_SCHEMA)
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 10, values_per_block: int = 2**14
) -> DataFrame:
    """Return each quantised query's top ``k`` rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by lowest ``vec_id``, and rows with the query's own id are excluded. Shorter
    vectors are zero-padded. Duplicate index rows are separate candidates, while queries are
    deduplicated by id, keeping the minimum vector. A query with no candidates returns no rows.
    """
    index = materialize(index, "index")
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = _hash_partition_vectors(queries, "block", values_per_block).groupBy(
        "block"
    )
    blocks = blocks.agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    blocks = materialize(blocks, "queries")

    def replicate_rows(
        rows: DataFrame, partition_col: str, other: DataFrame
    ) -> DataFrame:
        max_id = other.agg(F.max(partition_col)).first()[0] or 0
        rows = rows.withColumn(
            partition_col, F.explode(F.sequence(F.lit(0), F.lit(max_id)))
        )
        # An explicit partition count stops AQE from coalescing these small, CPU-heavy partitions.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(num_partitions, "shard", "block")

    tiles = replicate_rows(index, "block", blocks).hint("merge")
    tiles = tiles.join(replicate_rows(blocks, "shard", index), ["shard", "block"])
    candidates = tiles.mapInArrow(partial(_search_tiles, k), _SCORES_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_partition_vectors(
    vectors: DataFrame, partition_col: str, target_size: int
) -> DataFrame:
    """Assign vectors by id hash to partitions of about ``target_size`` values each."""
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_partitions = max(ceil(rows * max(width or 0, _GROUP_SIZE) / target_size), 1)
    return vectors.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[lengths_to_parent_indices(lengths), ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _bit_slice_shard(rows: pa.Table) -> pa.Table:
    """Bit-slice each attribute's offset from its minimum in the shard, with rows sorted by id."""
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    width = max(vectors.value_lengths().to_numpy().max(), 1)
    attributes = _to_matrix(vectors, width + -width % _GROUP_SIZE).T
    min_values = attributes.min(axis=1)
    offsets = np.ascontiguousarray(attributes - min_values[:, None])
    bit_depth = max(int(offsets.max()).bit_length(), 1)
    slices = np.stack(
        [_pack_bitmaps(offsets & (1 << bit) != 0) for bit in range(bit_depth)]
    )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "vec_ids": [rows["vec_id"].to_numpy()],
            "lowest": [min_values],
            "depth": pa.array([bit_depth], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_tiles(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in range(len(batch)):
            vec_ids = batch["vec_ids"][tile].values.to_numpy()
            min_values = batch["lowest"][tile].values.to_numpy()
            slices = np.frombuffer(batch["slices"][tile].as_py(), "<u8")
            subset_sums = _compute_subset_sums(
                slices.reshape(batch["depth"][tile].as_py(), len(min_values), -1)
            )
            query_ids, vectors = batch["queries"][tile].values.flatten()
            query_ids = query_ids.to_numpy()
            weights = _to_matrix(vectors, len(min_values))

            results = []
            chunk_size = max(_WORDS_IN_CACHE // subset_sums[0, 0].size, 1)
            for start in range(0, len(weights), chunk_size):
                chunk_ids = query_ids[start : start + chunk_size]
                chunk_weights = weights[start : start + chunk_size]
                totals, bias = _compute_weighted_sums(subset_sums, chunk_weights)
                query_idx, row_idx = _select_top_k_rows(
                    totals, _pack_bitmaps(vec_ids != chunk_ids[:, None]), k
                )
                scores = (
                    _decode_totals(totals, query_idx, row_idx)
                    + (chunk_weights @ min_values)[query_idx]
                    - bias
                )
                results.append((chunk_ids[query_idx], vec_ids[row_idx], scores))
            columns = list(map(np.concatenate, zip(*results, strict=True)))
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _ripple_carry_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add bit-sliced integers of equal bit depth. The first axis is the bit position."""
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[...] = 0
    for a, b, out in zip(left, right, total, strict=False):
        half_sum = a ^ b
        np.bitwise_xor(half_sum, carry, out=out)
        carry &= half_sum
        carry |= a & b
    return total


def _compute_subset_sums(slices: np.ndarray) -> np.ndarray:
    """Compute each group's subset sums, from (bit, attribute, word) to (bit, subset, group, word)."""
    bit_depth, num_attributes, num_words = slices.shape
    grouped = slices.reshape(
        bit_depth, num_attributes // _GROUP_SIZE, _GROUP_SIZE, num_words
    ).transpose(0, 2, 1, 3)
    subset_masks = -(np.arange(2**_GROUP_SIZE) >> np.arange(_GROUP_SIZE)[:, None] & 1)
    return _tree_sum(
        grouped[:, :, None] & subset_masks.view(np.uint64)[:, :, None, None]
    )


def _tree_sum(terms: np.ndarray) -> np.ndarray:
    """Sum over the second axis with an adder tree."""
    while terms.shape[1] > 1:
        if terms.shape[1] % 2:
            terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
        terms = _ripple_carry_add(*np.split(terms, 2, axis=1))
    return terms[:, 0]


def _compute_weighted_sums(
    subset_sums: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.int64]:
    """Return each query's weighted attribute sum as (bit, query, word), and its constant bias.

    Bit j of the weights selects the attributes added with a factor of 2**j. The sign bit has a
    negative factor, so its sum is added as a ones' complement, which exceeds the negation by a
    constant bias.
    """
    sign_bit = int(np.abs(weights).max()).bit_length()
    grouped_weights = weights.reshape(len(weights), -1, _GROUP_SIZE)
    group_idx = np.arange(grouped_weights.shape[1])[:, None]
    low_bits, high_bits = [], None
    for bit in range(sign_bit + 1):
        subset_idx = (
            ((grouped_weights >> bit & 1) << np.arange(_GROUP_SIZE)).sum(axis=2).T
        )
        selected_sums = subset_sums.reshape(
            len(subset_sums), -1, subset_sums.shape[-1]
        ).take(subset_idx * len(group_idx) + group_idx, 1)
        term = _tree_sum(selected_sums)
        if bit == sign_bit:
            term = ~term
        total = _ripple_carry_add(
            np.zeros_like(term) if high_bits is None else high_bits, term
        )
        low_bits.append(total[0])
        high_bits = total[1:]
    bias = np.uint64(((2 ** len(term) - 1) << sign_bit) % 2**64).view(np.int64)
    return np.concatenate([low_bits, high_bits]), bias


def _select_top_k_rows(
    totals: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's k highest totals."""
    selected, tied = np.zeros_like(candidates), candidates
    for bit_slice in totals[::-1]:
        tentative = selected | tied & bit_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)

    # Rows at the cutoff have equal scores, so fill the remaining slots in row order.
    selected, tied = (
        np.unpackbits(bitmap.view(np.uint8), axis=1, bitorder="little").view(bool)
        for bitmap in (selected, tied)
    )
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _decode_totals(
    totals: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the bit-sliced totals at the given (query, row) indices, modulo 2**64."""
    bits = totals[:64, query_idx, row_idx >> 6] >> (row_idx & 63).astype(
        np.uint64
    ) & np.uint64(1)
    return (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
        .sum(axis=0)
        .view(np.int64)
    )
