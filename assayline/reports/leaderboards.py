"""User rankings beyond the daily top 10. All use dense ranking, so equal totals share a rank."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.money import add_cents, to_amount
from assayline.operators import gold
from assayline.operators.ordering import magnitude_bucket, with_running_sums
from assayline.operators.skew import build_hot_key_predicate, join_materialized_lookup
from assayline.session import materialize
from assayline.settings import DEFAULT_TOP_N

TRAILING_DAYS = 7

# Approximate maximum number of exploded daily totals that one task aggregates and ranks.
_EXPLODED_ROWS_PER_TASK = 1_000_000


def compute_daily_ranks(silver: DataFrame) -> DataFrame:
    """Compute each user's daily volume, rank, previous-day rank and volume share per currency.

    Each (date, currency) group is ranked in one window partition, unless it has too many users
    for a single task.
    """
    totals = materialize(gold.user_totals(silver).drop("finite_count"), "user-totals")
    is_hot = build_hot_key_predicate(totals, gold.DAILY_KEYS)
    rank_window = Window.partitionBy(*gold.DAILY_KEYS).orderBy(F.desc("cents"))
    day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = totals.filter(~is_hot).withColumns(
        {
            "rank": F.dense_rank().over(rank_window),
            "group_volume": add_cents("cents", day_window),
        }
    )
    hot_totals = totals.filter(is_hot)
    if not hot_totals.isEmpty():
        ranked = ranked.unionByName(_rank_in_buckets(hot_totals))

    user_window = Window.partitionBy("currency", "user_id").orderBy(
        F.unix_date("event_date")
    )
    return ranked.select(
        *gold.DAILY_KEYS,
        "user_id",
        to_amount("cents").alias("amount_sum"),
        "tx_count",
        "rank",
        F.max("rank").over(user_window.rangeBetween(-1, -1)).alias("previous_rank"),
        F.try_divide(to_amount("cents"), to_amount("group_volume")).alias(
            "volume_share"
        ),
    )


def _rank_in_buckets(totals: DataFrame) -> DataFrame:
    """Add ``rank`` and ``group_volume``, sorting each distinct total only once."""
    distinct_totals = totals.groupBy(*gold.DAILY_KEYS, "cents").agg(
        F.lit(1).alias("step"), add_cents("cents").alias("volume")
    )
    bucket = -magnitude_bucket(to_amount("cents"))
    ranks = with_running_sums(
        distinct_totals, gold.DAILY_KEYS, [F.desc("cents")], bucket, ["step", "volume"]
    ).select(
        *gold.DAILY_KEYS,
        "cents",
        F.col("running_step").cast("int").alias("rank"),
        "group_volume",
    )
    return join_materialized_lookup(totals, ranks, [*gold.DAILY_KEYS, "cents"])


def compute_trailing_top_users(
    silver: DataFrame, days: int = TRAILING_DAYS, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the top users over the trailing ``days`` days for each date and currency with data."""
    window_end_dates = F.sequence("event_date", F.date_add("event_date", days - 1))
    # Repartition by user first so daily totals are exploded and re-aggregated without another
    # shuffle. Spark would size the partitions before the explode, so derive the partition count
    # from an upper bound on the exploded row count.
    parallelism = silver.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(silver.count() * days / _EXPLODED_ROWS_PER_TASK), parallelism
    )
    trailing_totals = (
        gold.user_totals(silver)
        .repartition(num_partitions, "currency", "user_id")
        .withColumn("event_date", F.explode(window_end_dates))
        .groupBy(*gold.DAILY_KEYS, "user_id")
        .agg(add_cents("cents").alias("cents"), F.sum("tx_count").alias("tx_count"))
    )
    observed_keys = silver.select(*gold.DAILY_KEYS).distinct()
    return gold.top_users(trailing_totals, top_n).join(
        observed_keys, list(gold.DAILY_KEYS)
    )


def find_streaks(silver: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Find each user's streaks of two or more consecutive days on a currency's leaderboard."""
    user_window = Window.partitionBy("currency", "user_id").orderBy("event_date")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_key = F.date_sub("event_date", F.row_number().over(user_window))
    return (
        gold.leaders(gold.user_totals(silver), top_n)
        .withColumn("run", streak_key)
        .groupBy("currency", "user_id", "run")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.min("rank").alias("best_rank"),
            to_amount(add_cents("cents")).alias("amount_sum"),
        )
        .filter(F.col("streak_days") > 1)
        .drop("run")
    )
