"""Transaction-level risk signals: velocity features, double charges and amount outliers."""

from datetime import timedelta
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.money import apply_per_part, cents, is_finite, to_amount
from assayline.functions.times import seconds_between
from assayline.operators.activity import with_recent_activity
from assayline.operators.ordering import (
    magnitude_bucket,
    with_running_sums,
    with_previous_values,
)
from assayline.operators.skew import build_hot_key_predicate, join_materialized_lookup

DOUBLE_CHARGE_GAP = timedelta(seconds=60)
OUTLIER_FACTOR = 10
OUTLIER_MIN_HISTORY = 10


def compute_velocity_features(silver: DataFrame) -> DataFrame:
    """Compute the user's activity in the hour and the day preceding each transaction."""
    transactions = silver.select(
        "transaction_id", "user_id", "event_ts_utc", "currency", "amount"
    )
    return with_recent_activity(transactions).drop("currency", "amount")


def find_double_charges(
    silver: DataFrame, max_gap: timedelta = DOUBLE_CHARGE_GAP
) -> DataFrame:
    """Find transactions that repeat the same user, currency and amount within ``max_gap``."""
    charge_keys = ["user_id", "currency", "amount"]
    order_by = ["event_ts_utc", "transaction_id"]
    transactions = silver.filter(is_finite("amount")).select(*charge_keys, *order_by)
    return (
        with_previous_values(
            transactions,
            charge_keys,
            order_by,
            is_hot=build_hot_key_predicate(silver, ["user_id"]),
        )
        .filter(F.col("previous_event_ts_utc") >= F.col("event_ts_utc") - max_gap)
        .select(
            "transaction_id",
            "previous_transaction_id",
            *charge_keys,
            "event_ts_utc",
            seconds_between("previous_event_ts_utc", "event_ts_utc").alias(
                "gap_seconds"
            ),
        )
    )


def find_amount_outliers(
    silver: DataFrame,
    factor: int = OUTLIER_FACTOR,
    min_history: int = OUTLIER_MIN_HISTORY,
) -> DataFrame:
    """Find transactions above ``factor`` times the user's exact median amount in that currency."""
    group_keys = ["user_id", "currency"]
    transactions = silver.filter(is_finite("amount")).select(
        "transaction_id", *group_keys, cents("amount").alias("cents")
    )
    bucket = F.when(
        build_hot_key_predicate(transactions, group_keys),
        magnitude_bucket(to_amount("cents")),
    )
    ranked = with_running_sums(
        transactions.groupBy(*group_keys, "cents").count(),
        group_keys,
        ["cents"],
        bucket,
        ["count"],
    )

    # The two middle values, which may be equal, are those with at most half of the rows on
    # either side. Their sum is twice the median and still a whole number of cents.
    group_count = F.col("group_count")
    running_count = F.col("running_count")
    is_middle = (2 * (running_count - F.col("count")) <= group_count) & (
        2 * (group_count - running_count) <= group_count
    )
    middle_cents = F.when(is_middle, F.col("cents"))
    twice_median = F.col("twice_median")
    medians = (
        ranked.filter(group_count >= min_history)
        .groupBy(*group_keys, group_count.alias("history_count"))
        .agg(
            apply_per_part(add, F.min(middle_cents), F.max(middle_cents)).alias(
                "twice_median"
            ),
            F.max("cents").alias("cents"),
        )
    )

    margin = apply_per_part(
        lambda value, doubled_median: 2 * value - factor * doubled_median,
        "cents",
        twice_median,
    )
    amount = to_amount("cents")
    median = to_amount(twice_median) / 2
    is_outlier = (median > 0) & (to_amount(margin) > 0)
    return (
        join_materialized_lookup(
            transactions, medians.filter(is_outlier).drop("cents"), group_keys
        )
        .filter(is_outlier)
        .select(
            "transaction_id",
            *group_keys,
            amount.alias("amount"),
            median.alias("median_amount"),
            (amount / median).alias("times_median"),
            "history_count",
        )
    )
