"""Gold aggregates: totals and leaderboards per date and currency.

Both derive from one table of per-user totals, so the transactions are shuffled once, and skewed
users or dates are pre-aggregated within each input partition. Currencies are never mixed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import ColumnOrName, sum_or_zero
from assayline.functions.money import (
    add_cents,
    is_finite,
    mean_amount,
    sum_cents,
    to_amount,
)
from assayline.schemas import GOLD_PARTIALS
from assayline.settings import DEFAULT_TOP_N

DAILY_KEYS = ("event_date", "currency")
PER_BATCH_KEYS = ("batch_id", *DAILY_KEYS)


def user_totals(
    transactions: DataFrame, keys: Sequence[ColumnOrName] = DAILY_KEYS
) -> DataFrame:
    """Compute each user's ``cents``, ``tx_count`` and ``finite_count`` per group."""
    return transactions.groupBy(*keys, "user_id").agg(
        sum_cents("amount").alias("cents"),
        F.count("*").alias("tx_count"),
        F.count_if(is_finite("amount")).alias("finite_count"),
    )


def sum_columns(*names: str) -> list[Column]:
    """Build a sum expression for each totals column, aliased to its original name."""
    return [
        (add_cents(name) if name == "cents" else F.sum(name)).alias(name)
        for name in names
    ]


def aggregate_user_totals(
    totals: DataFrame, keys: Sequence[str] = DAILY_KEYS
) -> DataFrame:
    """Roll up per-user totals to one row per group.

    ``unique_users`` counts transactions with a non-null user id, for compatibility with existing
    Gold tables and their consumers. ``distinct_users`` is the distinct user count.
    """
    metric_cols = (
        "total_amount",
        "tx_count",
        "avg_amount",
        "unique_users",
        "distinct_users",
    )
    return with_amount_metrics(sum_by_group(totals, keys)).select(*keys, *metric_cols)


def sum_by_group(totals: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Compute the counts for :func:`aggregate_user_totals`, plus ``cents`` and ``finite_count``."""
    return totals.groupBy(*keys).agg(
        *sum_columns("cents", "tx_count", "finite_count"),
        sum_or_zero(F.when(F.isnotnull("user_id"), F.col("tx_count"))).alias(
            "unique_users"
        ),
        F.count("user_id").alias("distinct_users"),
    )


def with_amount_metrics(sums: DataFrame) -> DataFrame:
    """Add ``total_amount`` and ``avg_amount`` to the result of :func:`sum_by_group`."""
    mean = mean_amount("cents", "finite_count")
    return sums.withColumns({"total_amount": to_amount("cents"), "avg_amount": mean})


def leaders(
    totals: DataFrame, top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = DAILY_KEYS
) -> DataFrame:
    """Return the user totals in the ``top_n`` dense ranks of each group, with their ``rank``.

    Ties are kept, so a group can have more than ``top_n`` rows. Spark applies the rank limit
    within each input partition before the shuffle, so no task processes a whole group.
    """
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc("cents")))
    return totals.withColumn("rank", rank).filter(F.col("rank") <= top_n)


def top_users(
    totals: DataFrame, top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = DAILY_KEYS
) -> DataFrame:
    """Return each group's leaderboard in the published schema."""
    return leaders(totals, top_n, keys).select(
        *keys, "user_id", to_amount("cents").alias("amount_sum"), "tx_count", "rank"
    )


def consolidate_partials(partials: DataFrame) -> DataFrame:
    """Merge per-batch partial aggregates into one row per date and currency.

    Identical rows come from retried appends and are deduplicated. If a row's total is NaN or
    infinite, its transactions are counted but excluded from the total and the mean.
    """
    is_non_finite = ~is_finite("total_amount")
    valid_tx_count = F.col("tx_count") - F.col("spoiled_tx_count")
    return (
        partials.groupBy(*GOLD_PARTIALS.names)
        .agg(F.count("*").alias("copies"))
        .groupBy(*DAILY_KEYS)
        .agg(
            sum_cents("total_amount").alias("cents"),
            F.sum("tx_count").alias("tx_count"),
            sum_or_zero(F.when(is_non_finite, F.col("tx_count"))).alias(
                "spoiled_tx_count"
            ),
            F.count("*").alias("partial_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
        .select(
            *DAILY_KEYS,
            to_amount("cents").alias("total_amount"),
            "tx_count",
            mean_amount("cents", valid_tx_count).alias("avg_amount"),
            "spoiled_tx_count",
            "partial_rows",
            "repeated_rows",
        )
    )
