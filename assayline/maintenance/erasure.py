"""User data erasure for right-to-be-forgotten requests."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.operators import gold
from assayline.operators.skew import join_lookup
from assayline.session import cached, materialize, run_concurrently
from assayline.sources.changes import StagedChange, begin_change
from assayline.sources.lake import Lake
from assayline.sources.tables import NULL_PARTITION, Table

ALL_CURRENCIES = "*"

_REPORT_KEY = ["layer", "partition_value", "currency"]


def erase_users(lake: Lake, requests: DataFrame) -> DataFrame:
    """Delete each requested ``user_id`` from the row-level layers and recompute daily Gold.

    IDs are matched after trimming spaces; null and empty IDs are ignored. Only affected partitions
    are rewritten, in a single staged change, so the next run completes an interrupted one.

    Returns ``removed_rows`` and ``kept_rows`` per affected partition. The report also includes the
    recomputed user count, total and top users for each affected Gold date and currency.
    """
    layers = {
        "BRONZE": lake.bronze,
        "QUARANTINE": lake.quarantine,
        "LATE_ROWS": lake.late_rows,
        "SILVER": lake.silver,
    }
    with begin_change(lake.silver) as change:
        ids = requests.select(F.trim("user_id").alias("erased")).filter(
            F.col("erased") != ""
        )
        ids = change.materialize(ids.distinct())
        matched_dfs = [
            _join_erasure_ids(table.read(), ids, "left_semi").select(
                *_partition_labels(name, table), "currency"
            )
            for name, table in layers.items()
        ]
        removed_counts = _union_all(matched_dfs).groupBy(*_REPORT_KEY).count()
        removed_counts = materialize(
            removed_counts.withColumnRenamed("count", "removed_rows"), "erased"
        )
        # Collects only one value per partition directory.
        affected_partitions = dict(
            removed_counts.groupBy("layer")
            .agg(F.collect_set("partition_value"))
            .collect()
        )
        staging_tasks = [
            partial(_stage_layer_erasure, lake, change, layers[name], partitions, ids)
            for name, partitions in affected_partitions.items()
        ]
        run_concurrently(lake.spark, *staging_tasks)
    return _build_erasure_report(lake, layers, affected_partitions, removed_counts)


def _partition_labels(layer: str, table: Table) -> list[Column]:
    return [
        F.lit(layer).alias("layer"),
        table.partition_name().alias("partition_value"),
    ]


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), dfs)


def _join_erasure_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return join_lookup(df.withColumn("erased", F.trim("user_id")), ids, ["erased"], how)


def _stage_layer_erasure(
    lake: Lake,
    change: StagedChange,
    table: Table,
    partitions: list[str],
    ids: DataFrame,
) -> None:
    retained_rows = _join_erasure_ids(
        table.read_partitions(partitions), ids, "left_anti"
    )
    change.replace(table, retained_rows, partitions)
    if table is lake.silver:
        with cached(gold.user_totals(retained_rows)) as totals:
            top_users = gold.top_users(totals, lake.settings.leaderboard_depth)
            change.replace(
                lake.aggregates_daily, gold.aggregate_user_totals(totals), partitions
            )
            change.replace(lake.top_users_daily, top_users, partitions)


def _build_erasure_report(
    lake: Lake,
    layers: dict[str, Table],
    affected_partitions: dict[str, list[str]],
    removed_counts: DataFrame,
) -> DataFrame:
    """Join the removed row counts with post-erasure metrics from the stored tables."""
    all_currencies = F.lit(ALL_CURRENCIES).alias("currency")
    retained_dfs = [
        table.read_partitions(affected_partitions.get(name, [])).select(
            *_partition_labels(name, table), all_currencies
        )
        for name, table in layers.items()
    ]
    retained_counts = (
        _union_all(retained_dfs)
        .groupBy(*_REPORT_KEY)
        .agg(F.count("*").alias("kept_rows"))
    )
    layer_report = (
        removed_counts.groupBy("layer", "partition_value", all_currencies)
        .agg(F.sum("removed_rows").alias("removed_rows"))
        .join(retained_counts, _REPORT_KEY, "left")
    )

    dates = affected_partitions.get("SILVER", [])
    gold_keys = [*_partition_labels("GOLD", lake.silver), "currency"]
    gold_metrics = lake.aggregates_daily.read_partitions(dates).select(
        *gold_keys,
        F.col("tx_count").alias("kept_rows"),
        "distinct_users",
        "total_amount"
    )
    ranked_user_ids = F.sort_array(F.collect_list(F.struct("rank", "user_id")))[
        "user_id"
    ]
    grouped_top_users = lake.top_users_daily.read_partitions(dates).groupBy(*gold_keys)
    gold_report = (
        removed_counts.filter(F.col("layer") == "SILVER")
        .withColumn("layer", F.lit("GOLD"))
        .join(gold_metrics, _REPORT_KEY, "left")
        .join(
            grouped_top_users.agg(
                F.array_join(ranked_user_ids, ",").alias("top_users")
            ),
            _REPORT_KEY,
            "left",
        )
        .fillna({"distinct_users": 0, "total_amount": 0.0, "top_users": ""})
    )
    return (
        layer_report.unionByName(gold_report, allowMissingColumns=True)
        .fillna(0, "kept_rows")
        .replace(NULL_PARTITION, "NONE", "partition_value")
    )
