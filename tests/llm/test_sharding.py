import heapq
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm import queries
from assayline.llm.sharding import assign_shards, schedule_groups
from tests.helpers import collect_rows
from tests.llm.corpus import read_sample_rows, table, with_conflicting_columns

SIZES = st.integers(0, 12) | st.integers(0, 900)


def brute_force_shard_counts(sizes, num_shards):
    """Count groups per (size, shard), assigning each to the least-loaded shard, largest first."""
    heap = [(0, shard) for shard in range(num_shards)]
    group_counts = Counter()
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        group_counts[size, shard] += 1
    return group_counts


def assert_valid_shard_assignment(rows, num_shards):
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in rows:
        group_sizes[group, shard] += max(size or 0, 0)
        slots_by_shard[shard].append(slot)
    assert len(group_sizes) == len({group for group, _ in group_sizes})
    group_counts = Counter((size, shard) for (_, shard), size in group_sizes.items())
    assert group_counts == brute_force_shard_counts(group_sizes.values(), num_shards)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(SIZES, st.integers(1, 60)), st.integers(1, 9))
def test_batched_scheduling_matches_per_group_scheduling(counts_by_size, num_shards):
    group_counts = Counter()
    for size, shard, count in schedule_groups(
        sorted(counts_by_size.items(), reverse=True), num_shards
    ):
        group_counts[size, shard] += count
    assert group_counts == brute_force_shard_counts(
        Counter(counts_by_size).elements(), num_shards
    )


def test_schedule_size_does_not_grow_with_group_count():
    assert len(list(schedule_groups([(10**9, 1), (3, 10**12)], 8))) < 40


@pytest.mark.usefixtures("skew_paths")
def test_assign_shards_handles_skew_nulls_and_negative_sizes(spark):
    rng = Random(0)
    rows = [(n, "hot", 5) for n in range(100)] + [
        (n, f"g{n}", 7) for n in range(100, 200)
    ]
    rows += [(n, f"g{n % 40}", rng.randint(1, 90)) for n in range(200, 300)]
    rows += [(None, None, 4), (None, None, 4), (1, "", None), (1, "below", -3)]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, group string, size int", rows)
    )
    sharded_df = assign_shards(
        docs_df.withColumn("slot", docs_df["size"]), "group", "size", 5
    )
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert Counter(collect_rows(sharded_df, "doc_id", "group", "size")) == Counter(rows)
    assert_valid_shard_assignment(
        collect_rows(sharded_df, "group", "size", "shard", "slot"), 5
    )


def test_sample_documents_are_assigned_to_balanced_shards(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    rows = collect_rows(queries.balanced_shards(spark, sample_dir))
    expected = [
        (doc_id, len(text) + 1, crc32(text), "bytes") for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert_valid_shard_assignment(
        [(texts[row[0]], row[1], *row[4:6]) for row in rows], 8
    )
