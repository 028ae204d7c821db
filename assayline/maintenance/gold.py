"""Full rebuilds, incremental refreshes, consolidation and audits of the daily Gold tables."""

from collections.abc import Callable, Collection
from functools import partial
from operator import sub

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import sum_or_zero
from assayline.functions.money import (
    add_cents,
    apply_per_part,
    is_finite,
    sum_cents,
    to_amount,
)
from assayline.operators import gold
from assayline.schemas import DATE, DOUBLE, LONG, STRING, schema
from assayline.session import cached, run_concurrently
from assayline.sources.lake import Lake
from assayline.sources.tables import Table

CONSOLIDATED_SCHEMA = schema(
    event_date=DATE,
    currency=STRING,
    total_amount=DOUBLE,
    tx_count=LONG,
    avg_amount=DOUBLE,
    spoiled_tx_count=LONG,
    partial_rows=LONG,
    repeated_rows=LONG,
)


def rebuild_gold(lake: Lake, transactions: DataFrame) -> None:
    """Overwrite both daily tables with aggregates computed from ``transactions``."""
    _write_daily_gold_tables(lake, transactions, Table.overwrite)


def refresh_gold(lake: Lake, transactions: DataFrame) -> None:
    """Overwrite the date partitions in ``transactions``, which must contain all their rows."""
    _write_daily_gold_tables(lake, transactions, Table.overwrite_partitions)


def refresh_dates(lake: Lake, dates: Collection[str]) -> None:
    """Recompute the given dates from Silver, clearing any date that has no rows left."""
    replace_dates = partial(Table.replace_partitions, partitions=dates)
    _write_daily_gold_tables(lake, lake.silver.read_partitions(dates), replace_dates)


def refresh_for_additions(lake: Lake, additions: DataFrame) -> DataFrame:
    """Refresh Gold for rows about to be appended to Silver, and report the changes.

    Only the dates in ``additions`` are read and written. Returns the old and new metrics for
    each date and currency with added rows.
    """
    dates = lake.silver.partitions_of(additions)
    existing_rows = lake.silver.read_partitions(dates)
    new_rows = lake.silver.conform(additions)
    refresh_gold(lake, existing_rows.union(new_rows))

    is_old = F.col("is_old")
    old_metrics = (
        existing_rows.withColumn("is_old", F.lit(True))
        .union(new_rows.withColumn("is_old", F.lit(False)))
        .groupBy(*gold.DAILY_KEYS)
        .agg(
            F.count_if(is_old).alias("old_tx_count"),
            to_amount(sum_cents("amount", where=is_old)).alias("old_total_amount"),
        )
    )
    new_metrics = lake.aggregates_daily.read_partitions(dates).select(
        *gold.DAILY_KEYS, "tx_count", "total_amount", "distinct_users"
    )
    has_new_rows = F.col("tx_count") > F.col("old_tx_count")
    return old_metrics.join(new_metrics, list(gold.DAILY_KEYS)).filter(has_new_rows)


def consolidate(lake: Lake, partials: DataFrame) -> Table:
    """Merge ``partials`` into one row per date and currency and overwrite the consolidated table."""
    table = lake.gold_summary("aggregates_consolidated", CONSOLIDATED_SCHEMA)
    table.overwrite(gold.consolidate_partials(partials))
    return table


def audit_gold(sharded_gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare sharded daily Gold with Silver and return the mismatched dates and currencies.

    ``finding`` is the first match among MISSING (no Gold row), ORPHANED (no Silver row),
    DOUBLED (multiple rows in a shard) and STALE (metrics differ, or a total is not finite).
    """
    shard_totals = sharded_gold.groupBy(*gold.DAILY_KEYS, "shard_id").agg(
        F.count("*").alias("gold_rows"),
        F.sum("tx_count").alias("gold_tx_count"),
        sum_cents("total_amount").alias("gold_cents"),
        F.count_if(~is_finite("total_amount")).alias("spoiled_rows"),
    )
    silver_totals = silver.groupBy(*gold.DAILY_KEYS).agg(
        F.count("*").alias("silver_tx_count"), sum_cents("amount").alias("silver_cents")
    )
    count_columns = ("silver_tx_count", "gold_rows", "gold_tx_count", "spoiled_rows")
    daily_totals = (
        shard_totals.unionByName(silver_totals, allowMissingColumns=True)
        .groupBy(*gold.DAILY_KEYS)
        .agg(
            *[sum_or_zero(name).alias(name) for name in count_columns],
            *[add_cents(name).alias(name) for name in ("silver_cents", "gold_cents")],
            F.max("gold_rows").alias("most_in_a_shard"),
        )
    )
    is_stale = (
        (F.col("gold_tx_count") != F.col("silver_tx_count"))
        | (to_amount(apply_per_part(sub, "gold_cents", "silver_cents")) != 0)
        | (F.col("spoiled_rows") > 0)
    )
    finding = (
        F.when(F.col("gold_rows") == 0, "MISSING")
        .when(F.col("silver_tx_count") == 0, "ORPHANED")
        .when(F.col("most_in_a_shard") > 1, "DOUBLED")
        .when(is_stale, "STALE")
    )
    return daily_totals.filter(finding.isNotNull()).select(
        *gold.DAILY_KEYS,
        finding.alias("finding"),
        "silver_tx_count",
        to_amount("silver_cents").alias("silver_amount"),
        "gold_rows",
        "gold_tx_count",
        to_amount("gold_cents").alias("gold_amount"),
    )


def leaderboard_summary(lake: Lake) -> DataFrame:
    """Return the daily top users with daily totals and counts from the per-batch tables.

    ``partial_rows`` counts the batches with rows for the date and currency, and
    ``batch_listings`` counts those in which the user was a top user.
    """
    daily_keys = list(gold.DAILY_KEYS)
    user_daily_keys = [*gold.DAILY_KEYS, "user_id"]
    totals = lake.aggregates_daily.read().select(
        *daily_keys,
        F.col("tx_count").alias("day_tx_count"),
        F.col("total_amount").alias("day_amount"),
    )
    batch_counts = (
        lake.aggregates_per_batch.read()
        .groupBy(daily_keys)
        .agg(F.count("*").alias("partial_rows"))
    )
    grouped_top_users = lake.top_users_per_batch.read().groupBy(user_daily_keys)
    return (
        lake.top_users_daily.read()
        .join(totals, daily_keys)
        .join(batch_counts, daily_keys, "left")
        .join(
            grouped_top_users.agg(F.count("*").alias("batch_listings")),
            user_daily_keys,
            "left",
        )
        .fillna(0, ["partial_rows", "batch_listings"])
    )


def _write_daily_gold_tables(
    lake: Lake, transactions: DataFrame, write: Callable[[Table, DataFrame], None]
) -> None:
    top_n = lake.settings.leaderboard_depth
    with cached(gold.user_totals(transactions)) as totals:
        run_concurrently(
            lake.spark,
            lambda: write(lake.aggregates_daily, gold.aggregate_user_totals(totals)),
            lambda: write(lake.top_users_daily, gold.top_users(totals, top_n)),
        )
