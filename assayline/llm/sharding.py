"""Assign groups of rows to shards with longest-processing-time (LPT) scheduling (Graham, 1969).

Groups are processed in descending order of size, and each is assigned to the least loaded shard.
The maximum shard load is then at most 4/3 of the optimum.

Groups of equal size are interchangeable, so the scheduler only needs a histogram of group sizes.
This produces the same loads as scheduling each group individually, without collecting the groups
to the driver. Sizes that sum to n have fewer than sqrt(2 n) distinct values.
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import build_list_array
from assayline.operators.ordering import with_running_sums
from assayline.operators.skew import (
    build_hot_key_predicate,
    join_lookup,
    join_salted,
    get_salt_count,
)
from assayline.session import Scratch, materialize


def assign_shards(
    df: DataFrame, group_col: str, size_col: str, num_shards: int
) -> DataFrame:
    """Add a ``shard`` in ``[0, num_shards)`` and a zero-based ``slot`` within it to each row.

    Rows with the same ``group_col`` value, including null, share a shard. ``size_col`` holds
    integers; null and negative sizes count as 0. Ties between equal-sized groups are broken by
    group hash, and ties between equal loads by lowest shard id. Slots are ordered by a hash of
    ``doc_id``, so each shard is deterministically shuffled. Duplicate rows get separate slots.
    Existing ``shard`` and ``slot`` columns are replaced, and all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        F.array(group_col).alias("group"),
        F.greatest(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
    )
    with Scratch(df.sparkSession, "sharding") as scratch:
        df = scratch.store(df)
        groups = scratch.store(df.groupBy("group").agg(F.sum("size").alias("size")))
        assigned = join_salted(
            df, _assign_groups_to_shards(groups, num_shards), ["group"]
        )
        assigned = materialize(assigned.select("row", "shard"), "shards")
    numbered = _add_row_numbers(assigned, "shard", "row.doc_id", F.lit(True))
    return numbered.select("row.*", "shard", F.col("number").alias("slot"))


def schedule_groups(
    size_counts: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (size, shard, group count) assignments from (size, group count) pairs, largest first."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, remaining in size_counts:
        while remaining:
            # Pop the shards that each get one group before the least loaded gets a second.
            round_shards = [heapq.heappop(heap)]
            while (
                heap
                and len(round_shards) < remaining
                and heap[0] < (round_shards[0][0] + size, round_shards[0][1])
            ):
                round_shards.append(heapq.heappop(heap))
            # Assign round-robin until their loads reach that of the next shard in the heap.
            num_rounds = remaining // len(round_shards)
            if heap and size:
                num_rounds = min(
                    num_rounds, max((heap[0][0] - round_shards[-1][0]) // size, 1)
                )
            for load, shard in round_shards:
                heapq.heappush(heap, (load + num_rounds * size, shard))
                yield size, shard, num_rounds
            remaining -= num_rounds * len(round_shards)


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Number the groups of each size and assign ranges of those numbers to shards."""
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    schedule = schedule_groups(
        zip(*size_counts.to_pydict().values(), strict=True), num_shards
    )
    size, shard, count = np.fromiter(schedule, np.dtype((np.int64, 3))).T
    stop = np.cumsum(count)
    stop -= (stop - count)[np.searchsorted(-size, -size)]
    negated_sizes, size_indices = np.unique(-size, return_inverse=True)
    columns = [
        build_list_array(size_indices, values, len(negated_sizes))
        for values in (shard.astype(np.int32), stop)
    ]
    shard_ranges = pa.table([-negated_sizes, *columns], ["size", "shards", "stops"])
    shard_ranges = groups.sparkSession.createDataFrame(shard_ranges)

    numbered = _add_row_numbers(
        groups, "size", "group", build_hot_key_predicate(groups, ["size"])
    )
    range_index = F.size(F.filter("stops", lambda stop: stop <= F.col("number")))
    shard = F.get("shards", range_index).alias("shard")
    return join_lookup(numbered, shard_ranges, ["size"]).select("group", shard)


def _add_row_numbers(
    df: DataFrame, partition_col: str, hash_col: str, is_hot_key: Column
) -> DataFrame:
    """Add a zero-based ``number`` per ``partition_col`` value, ordered by the hash of ``hash_col``."""
    sort_hash = F.shiftrightunsigned(F.xxhash64(hash_col), 32)
    bucket = F.when(is_hot_key, F.shiftright(sort_hash * get_salt_count(df), 32))
    df = df.withColumn("one", F.lit(1))
    running_counts = with_running_sums(
        df, [partition_col], [sort_hash, hash_col], bucket, ["one"]
    )
    return running_counts.withColumn("number", F.col("running_one") - 1)
