"""Chargeback risk scoring for transactions."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.money import log_amount
from assayline.models.logistic import fit_logistic_regression
from assayline.operators.activity import with_recent_activity
from assayline.operators.skew import join_lookup
from assayline.reports.volumes import with_disputed
from assayline.session import materialize

# Prior weight, in transactions, for shrinking a user's mean log amount towards the currency mean.
_PRIOR_ROWS = 2


def score_chargeback_risk(
    silver: DataFrame, chargebacks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on data known before ``cutoff`` and score every transaction at or after it.

    Features cover the amount, time of day and the user's recent velocity. A score never depends on
    later transactions or on chargebacks reported at or after ``cutoff``. Because recent disputes
    are not all reported yet, scores rank transactions but underestimate chargeback probability.
    """
    is_training = F.col("event_ts_utc") < F.lit(cutoff)
    df = silver.select(
        "transaction_id", "user_id", "event_ts_utc", "currency", "amount"
    )
    df = _with_baseline_amounts(with_recent_activity(df), silver.filter(is_training))
    df = with_disputed(df, chargebacks.filter(F.col("reported_at") < F.lit(cutoff)))

    features = _build_features()
    examples = df.select(
        "transaction_id",
        "user_id",
        "event_ts_utc",
        "disputed",
        *[expr.alias(name) for name, expr in features.items()],
    )
    examples = materialize(examples, "risk-features")
    feature_columns = {name: F.col(name) for name in features}
    score = fit_logistic_regression(
        examples.filter(is_training), feature_columns, F.col("disputed")
    )
    return examples.filter(~is_training).select(
        "transaction_id", "user_id", score.alias("risk_score")
    )


def _with_baseline_amounts(df: DataFrame, history: DataFrame) -> DataFrame:
    log_amt = log_amount("amount")
    user_stats = history.groupBy("user_id", "currency").agg(
        F.count(log_amt).alias("user_rows"), F.sum(log_amt).alias("user_sum")
    )
    user_stats = materialize(user_stats, "usual-amounts")
    currency_means = user_stats.groupBy("currency").agg(
        F.try_divide(F.sum("user_sum"), F.sum("user_rows")).alias("currency_mean")
    )
    df = join_lookup(df, user_stats, ["user_id", "currency"], "left")
    # Safe to broadcast because Silver contains only the allowed currencies.
    df = df.join(F.broadcast(currency_means), "currency", "left")
    return df.fillna(0, ["user_rows", "user_sum"])


def _build_features() -> dict[str, Column]:
    log_amt = log_amount("amount")
    currency_mean = F.col("currency_mean")
    smoothed_user_mean = (F.col("user_sum") + _PRIOR_ROWS * currency_mean) / (
        F.col("user_rows") + _PRIOR_ROWS
    )
    time_of_day_angle = (
        2 * math.pi * (F.hour("event_ts_utc") + F.minute("event_ts_utc") / 60) / 24
    )
    gap_seconds = F.coalesce("seconds_since_previous", F.lit(math.inf))
    return {
        "above_currency": F.coalesce(log_amt - currency_mean, F.lit(0.0)),
        "above_user": F.coalesce(log_amt - smoothed_user_mean, F.lit(0.0)),
        "day_sin": F.sin(time_of_day_angle),
        "day_cos": F.cos(time_of_day_angle),
        "half_day_sin": F.sin(2 * time_of_day_angle),
        "half_day_cos": F.cos(2 * time_of_day_angle),
        "haste": F.exp(-gap_seconds / 120),
        "last_hour": F.log1p("count_1h"),
        "last_day": F.log1p("count_24h"),
        "burst": F.col("count_1h") / (F.col("count_24h") + 1),
    }
