"""User reports: rolling active users, cohort retention and linked accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import sum_or_zero
from assayline.functions.times import period_start
from assayline.operators.calendar import get_date_bounds
from assayline.operators.components import connected_components
from assayline.operators.skew import join_materialized_lookup
from assayline.operators.validation import is_blank
from assayline.session import materialize

ACTIVITY_DAYS = (1, 7, 30)


def count_rolling_active_users(silver: DataFrame) -> DataFrame:
    """Count new users and rolling 1-, 7- and 30-day active users for every calendar day.

    On each date, only a user's most recent active day counts. This turns rolling distinct counts
    into plain sums, so activity can be aggregated before it is exploded across dates.
    """
    first_day, last_day = get_date_bounds(silver)
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next = F.datediff(F.lead("event_date").over(user_window), "event_date")
    activity_counts = (
        silver.select("user_id", "event_date")
        .distinct()
        .select(
            "event_date",
            F.lag("event_date").over(user_window).isNull().alias("is_first"),
            F.least(days_to_next, F.lit(max(ACTIVITY_DAYS))).alias("days_as_latest"),
        )
        .groupBy("event_date", "is_first", "days_as_latest")
        .count()
    )

    age, user_count = F.col("age"), F.col("count")
    exploded_activity = activity_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("days_as_latest") - 1))
    ).withColumn("event_date", F.date_add("event_date", age))
    date_spine = silver.sparkSession.range(1).select(
        F.explode(F.sequence(first_day, last_day)).alias("event_date")
    )
    return (
        exploded_activity.filter(F.col("event_date") <= last_day)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            sum_or_zero(F.when(F.col("is_first") & (age == 0), user_count)).alias(
                "new_users"
            ),
            *[
                sum_or_zero(F.when(age < days, user_count)).alias(f"active_{days}d")
                for days in ACTIVITY_DAYS
            ],
        )
    )


def compute_cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    last_week = period_start(get_date_bounds(silver)[1], "WEEK")
    active_counts = (
        silver.select("user_id", period_start("event_date", "WEEK").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .count()
    )
    # Build one map per cohort, from calendar week to active user count.
    counts_by_week = F.map_from_entries(F.collect_list(F.struct("week", "count")))
    weeks = F.sequence("cohort_week", last_week, F.expr("INTERVAL 7 DAYS"))
    cohort_users = F.try_element_at("by_week", F.col("cohort_week"))
    active_users = F.coalesce(F.try_element_at("by_week", F.col("week")), F.lit(0))
    return (
        active_counts.groupBy("cohort_week")
        .agg(counts_by_week.alias("by_week"))
        .select("*", F.posexplode(weeks).alias("week_number", "week"))
        .select(
            "cohort_week",
            "week_number",
            cohort_users.alias("cohort_users"),
            active_users.alias("active_users"),
            (active_users / cohort_users).alias("retention"),
        )
    )


def find_linked_groups(bronze: DataFrame) -> DataFrame:
    """Find the connected components of users linked by shared transaction ids.

    Each user is linked only to the transaction's lowest user id, so the edge count grows linearly
    rather than quadratically. ``group_id`` is the lowest user id in the component.
    """
    transaction_users = bronze.select(
        *[F.trim(name).alias(name) for name in ("transaction_id", "user_id")]
    ).filter(~is_blank("transaction_id") & ~is_blank("user_id"))
    shared_transactions = (
        transaction_users.groupBy("transaction_id")
        .agg(
            F.min("user_id").alias("lowest_user"),
            F.max("user_id").alias("highest_user"),
        )
        .filter(F.col("lowest_user") != F.col("highest_user"))
        .drop("highest_user")
    )
    edges = materialize(
        join_materialized_lookup(
            transaction_users, shared_transactions, ["transaction_id"]
        ).distinct(),
        "shared",
    )

    members = connected_components(edges.select("user_id", "lowest_user"))
    members = members.toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    shared_id_counts = edges.groupBy("user_id").agg(F.count("*").alias("shared_ids"))
    return (
        join_materialized_lookup(members, group_sizes, ["group_id"])
        .join(shared_id_counts, "user_id")
        .select("user_id", "group_id", "group_size", "shared_ids")
    )
