"""Tests that skew-aware operators return correct results and distribute hot keys across tasks."""

import re
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from assayline.operators import dedup, gold
from assayline.operators.components import connected_components
from assayline.operators.messages import decode_messages
from assayline.operators.ordering import (
    magnitude_bucket,
    with_running_sums,
    select_order_statistics,
    with_previous_values,
)
from assayline.operators.skew import (
    build_hot_key_predicate,
    join_lookup,
    prefilter_by_keys,
)
from assayline.operators.validation import get_valid_rows
from assayline.reports.leaderboards import compute_trailing_top_users
from assayline.schemas import DOUBLE, LONG, SILVER, STRING, schema
from assayline.sources import export
from tests.helpers import (
    append_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    session_settings,
    transaction,
    collect_values,
)

KEY_VALUE_SCHEMA = schema(key=STRING, value=DOUBLE)


def create_key_value_df(spark, **groups):
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    return create_df(spark, KEY_VALUE_SCHEMA, rows)


def generate_log_uniform_values(count):
    rng = Random(count)
    return [rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 3) for _ in range(count)]


@pytest.mark.usefixtures("skew_paths")
def test_only_keys_above_the_threshold_are_hot(spark):
    df = create_key_value_df(spark, hot=[1.0] * 13, cold=[1.0] * 12)
    assert set(
        collect_values(df.filter(build_hot_key_predicate(df, ["key"])), "key")
    ) == {"hot"}


@pytest.mark.usefixtures("skew_paths")
def test_many_hot_keys_are_flagged_with_broadcast_hash_join(spark):
    key = F.when(F.col("id") < 13 * 25_000, F.col("id") % 25_000).otherwise(F.col("id"))
    df = spark.range(13 * 25_000 + 1000).select(F.nullif(key, F.lit(0)).alias("key"))
    is_hot = build_hot_key_predicate(df, ["key"])
    cold_keys = collect_values(df.filter(~is_hot), "key")
    assert None not in cold_keys and min(cold_keys) >= 25_000 and len(cold_keys) > 950
    for result_df in (df.filter(is_hot), df.filter(~is_hot), df.select(is_hot)):
        plan = get_physical_plan(result_df)
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("skew_paths")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_key_value_df(
        spark,
        hot=generate_log_uniform_values(50),
        unknown=generate_log_uniform_values(20),
        cold=[1.0],
    )
    lookup_df = create_key_value_df(spark, hot=[7.0, 8.0], cold=[9.0], idle=[0.0]).toDF(
        "key", "found"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    join_nodes = [
        line for line in get_physical_plan(joined_df).splitlines() if "Join" in line
    ]
    (lookup_join,) = [line for line in join_nodes if "_hot_hash" not in line]
    assert "Broadcast" not in lookup_join and "_salt" in lookup_join
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("skew_paths")
def test_salted_join_distributes_identical_rows_across_partitions(spark):
    df = spark.range(6400, numPartitions=64).select(F.lit("hot").alias("key"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(df, create_key_value_df(spark, hot=[1.0]), ["key"])
        rows_per_partition = collect_values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_partition) == 6400
    assert max(rows_per_partition) < 3200


@pytest.mark.usefixtures("skew_paths")
def test_running_sums_accumulate_across_buckets(spark):
    groups = {
        "hot": generate_log_uniform_values(300),
        "cold": generate_log_uniform_values(5),
    }
    df = create_key_value_df(spark, **groups).withColumn("one", F.lit(1))
    bucket = F.when(build_hot_key_predicate(df, ["key"]), magnitude_bucket("value"))
    running_sums_df = with_running_sums(df, ["key"], ["value"], bucket, ["one"])
    assert collect_rows(
        running_sums_df, "key", "value", "running_one", "group_one"
    ) == [
        (key, value, position, len(groups[key]))
        for key in sorted(groups)
        for position, value in enumerate(sorted(groups[key]), start=1)
    ]


@pytest.mark.parametrize("size", [3, 200])
def test_previous_values_are_found_across_range_partitions(spark, size):
    groups = {
        "a": generate_log_uniform_values(size),
        "b": generate_log_uniform_values(size + 1),
        "cold": [1.0, 2.0],
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lagged_df = with_previous_values(
            create_key_value_df(spark, **groups),
            ["key"],
            ["value"],
            F.col("key") != "cold",
        )
    assert collect_rows(lagged_df) == [
        (key, value, previous)
        for key, values in groups.items()
        for previous, value in pairwise([None, *sorted(values)])
    ]


def test_order_statistics_handle_ties(spark):
    values = sorted(
        generate_log_uniform_values(200) + [0.0] * 50 + [1000.0, 1000.01, 1000.02]
    )
    positions = {f"at_{n}": F.lit(n) for n in (1, 100, 125, 252)} | {
        "last": F.col("row_count")
    }
    stats_df = select_order_statistics(
        create_key_value_df(spark, group=values), ["key"], "value", positions
    )
    assert collect_rows(stats_df) == [
        ("group", 253, *[values[n] for n in (0, 99, 124, 251, 252)])
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain_nodes = Random(3).sample(range(200), 200)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
        (7, 7),
    ]
    components_df = connected_components(
        create_df(spark, schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges])
    )
    expected_components = [range(200), range(300, 303), [*range(500, 600), 999]]
    assert collect_rows(components_df) == [
        (node, min(nodes)) for nodes in expected_components for node in nodes
    ]


def test_dedup_and_top_users_apply_partial_limits_before_shuffle(spark, sample_dir):
    bronze_df = export.read_table(spark, sample_dir, export.BRONZE)
    deduplicated_df = dedup.get_earliest_versions(get_valid_rows(bronze_df))
    plan = get_physical_plan(gold.top_users(gold.user_totals(deduplicated_df)))
    assert "row_number(), 1, Partial" in plan
    assert "10, Partial" in plan
    assert "Python" not in plan


def test_trailing_leaderboard_partitions_scale_with_row_count_and_window_length(spark):
    def get_partition_count(row_count, window_days):
        silver_df = spark.range(row_count).select(
            F.date_from_unix_date((F.col("id") % 90).cast("int")).alias("event_date"),
            F.lit("USD").alias("currency"),
            F.col("id").cast("string").alias("user_id"),
            F.lit(1.0).alias("amount"),
        )
        plan = get_physical_plan(compute_trailing_top_users(silver_df, window_days))
        (count,) = re.findall(r"user_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
        return int(count)

    assert (
        get_partition_count(600_000_000, 7)
        == get_partition_count(100_000_000, 42)
        == 6 * get_partition_count(100_000_000, 7)
    )


def test_decoding_avoids_shuffle_and_parses_fields_once(spark, sample_dir):
    plan = get_physical_plan(
        decode_messages(export.read_table(spark, sample_dir, export.TOPIC))
    )
    assert "Exchange" not in plan
    assert plan.count("from_json(StructField") == 1


@pytest.mark.usefixtures("skew_paths")
def test_stored_ids_are_prefiltered_before_shuffle_when_batch_is_too_large_to_broadcast(
    spark, sample_dir
):
    stored_df = export.read_table(spark, sample_dir, export.SILVER)
    existing_ids = collect_values(stored_df)[::20]
    incoming_df = create_df(
        spark, SILVER, map(transaction, [*existing_ids, *map(str, range(2000))])
    )
    candidates_df = prefilter_by_keys(stored_df, incoming_df).select("transaction_id")
    stored_side_plan, _, _ = get_physical_plan(candidates_df).partition(
        "BroadcastExchange"
    )
    assert (
        "ReadSchema: struct<transaction_id:string>" in stored_side_plan
        and "Exchange" not in stored_side_plan
    )
    candidate_ids = set(collect_values(candidates_df))
    assert set(existing_ids) <= candidate_ids and len(candidate_ids) < 1.2 * len(
        existing_ids
    )


def test_read_partitions_reads_only_requested_dates(lake):
    append_rows(lake.silver, transaction("a"), transaction("b", "2024-01-02"))
    (path,) = lake.silver.read_partitions(["2024-01-02", "2024-01-03"]).inputFiles()
    assert "event_date=2024-01-02" in path
