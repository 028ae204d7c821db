"""Churn risk scoring: the probability that a user is about to stop transacting."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import floor_div
from assayline.functions.times import to_micros, micros_between
from assayline.models.logistic import fit_logistic_regression
from assayline.session import materialize

IDLE_DAYS = 14
TRAINING_SNAPSHOTS = 4

_DAYS_BETWEEN_SNAPSHOTS = 7


def score_churn_risk(
    silver: DataFrame,
    cutoff: datetime,
    idle_days: int = IDLE_DAYS,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Score each user seen before ``cutoff`` on the risk of inactivity for the next ``idle_days``.

    Trains on the latest ``training_snapshots`` weekly snapshots whose labels are known at
    ``cutoff``. Each snapshot covers every user's full history up to its date, so this limits the
    training rows per user, not the input data. Rows at or after ``cutoff`` are not read.
    """
    training_offsets = [
        idle_days + n * _DAYS_BETWEEN_SNAPSHOTS for n in range(training_snapshots)
    ]
    snapshots = materialize(
        _build_snapshots(silver, cutoff, [0, *training_offsets], idle_days), "churn"
    )
    is_current = F.col("days_back") == 0
    score = fit_logistic_regression(
        snapshots.filter(~is_current), _build_features(idle_days), F.col("went_idle")
    )
    return snapshots.filter(is_current).select(
        "user_id", "tx_count", "last_ts", score.alias("churn_score")
    )


def _build_snapshots(
    silver: DataFrame, cutoff: datetime, days_back: list[int], idle_days: int
) -> DataFrame:
    """Build labeled point-in-time user snapshots at each ``days_back`` offset from ``cutoff``."""
    days_before_cutoff = floor_div(
        micros_between("event_ts_utc", F.lit(cutoff)) - 1, to_micros(timedelta(1))
    )
    daily_activity = (
        silver.filter(F.col("event_ts_utc") < F.lit(cutoff))
        .groupBy("user_id", days_before_cutoff.alias("days_before_split"))
        .agg(F.count("*").alias("rows"), F.max("event_ts_utc").alias("last_ts"))
        .repartition("user_id")
    )
    age_days = F.col("days_before_split") - F.col("days_back")
    is_before_snapshot = age_days >= 0
    return (
        daily_activity.withColumn("days_back", F.explode(F.lit(days_back)))
        .groupBy("user_id", "days_back")
        .agg(
            F.sum(F.when(is_before_snapshot, F.col("rows"))).alias("tx_count"),
            F.max(F.when(is_before_snapshot, F.col("last_ts"))).alias("last_ts"),
            F.count_if(is_before_snapshot).alias("active_days"),
            F.count_if(is_before_snapshot & (age_days < idle_days)).alias(
                "recent_days"
            ),
            F.min(F.when(is_before_snapshot, age_days)).alias("silent_days"),
            F.max(F.when(is_before_snapshot, age_days)).alias("tenure_days"),
            (F.count_if(age_days.between(-idle_days, -1)) == 0).alias("went_idle"),
        )
        .filter(F.col("active_days") > 0)
    )


def _build_features(idle_days: int) -> dict[str, Column]:
    """Build recency and frequency features to distinguish churned users from infrequent ones."""
    recency_days = F.col("silent_days")
    active_day_rate = F.col("active_days") / (
        F.col("tenure_days") - recency_days + _DAYS_BETWEEN_SNAPSHOTS
    )
    return {
        "silence": F.log1p(recency_days),
        "long_silence": F.least(recency_days / idle_days, F.lit(2.0)),
        "missed_visits": F.log1p(active_day_rate * recency_days),
        "idle_by_habit": F.exp(-active_day_rate * idle_days),
        "activity": F.log("active_days"),
        "recent_activity": F.log1p("recent_days"),
        "intensity": F.log(F.col("tx_count") / F.col("active_days")),
    }
