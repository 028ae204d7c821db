"""Week-ahead forecasts of hourly transaction counts per currency."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import floor_div
from assayline.functions.times import to_micros, micros_between
from assayline.session import materialize

HALF_LIFE_WEEKS = 8

_HOUR = timedelta(hours=1)
_WEEK_HOURS = 7 * 24

# Smoothing pseudo-count: a seasonal adjustment gets 50% weight at this many transactions.
_CREDIBLE_ROWS = 100

# Minimum number of full weeks needed for a reliable trend estimate.
_TREND_WEEKS = 4


def forecast_week(
    silver: DataFrame, start: datetime, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return forecasts for the 168 hours from ``start``, along with the actual counts so far.

    Each forecast is the weekly level, extrapolated from the historical trend, times the hour's
    seasonal share of the week. All rows before ``start`` contribute, with weights that decay
    exponentially with a half-life of ``half_life_weeks``.
    """
    hour = F.col("hour")
    counts = materialize(_compute_hourly_counts(silver, start), "hourly-counts")
    history = counts.filter(hour < 0).withColumn("week", floor_div(hour, _WEEK_HOURS))
    weight = F.pow(2.0, F.col("week") / half_life_weeks)
    return (
        _estimate_weekly_seasonality(history, weight)
        .join(_estimate_weekly_levels(history, weight), "currency")
        .join(counts, ["currency", "hour"], "left")
        .select(
            "currency",
            (F.lit(start) + F.lit(_HOUR) * hour).alias("hour_start"),
            F.zeroifnull("count").alias("actual_count"),
            (F.col("level") * F.col("share")).alias("forecast_count"),
        )
    )


def _compute_hourly_counts(silver: DataFrame, start: datetime) -> DataFrame:
    """Count transactions per currency and hour offset from ``start``, omitting empty hours."""
    hour = floor_div(micros_between(F.lit(start), "event_ts_utc"), to_micros(_HOUR))
    return (
        silver.filter(F.col("event_ts_utc") < F.lit(start + _WEEK_HOURS * _HOUR))
        .groupBy("currency", hour.alias("hour"))
        .count()
    )


def _estimate_weekly_levels(history: DataFrame, weight: Column) -> DataFrame:
    """Estimate each currency's total for week 0, ignoring days before its first transaction."""
    week = F.col("week")
    row_count = F.zeroifnull("rows")
    observed_hours = F.least(
        (week + 1) * _WEEK_HOURS - F.col("launch"), F.lit(_WEEK_HOURS)
    )
    weekly_counts = history.groupBy("currency", "week").agg(
        F.sum("count").alias("rows")
    )
    all_weeks = (
        history.groupBy("currency")
        .agg(
            F.min(floor_div("hour", 24) * 24).alias("launch"),
            F.min("week").alias("week"),
        )
        .withColumn("week", F.explode(F.sequence(week, F.lit(-1))))
        .join(weekly_counts, ["currency", "week"], "left")
    )
    is_full_week = observed_hours == _WEEK_HOURS

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(is_full_week, weight * value)),
            F.sum(F.when(is_full_week, weight)),
        )

    covariance = weighted_mean(week * row_count) - weighted_mean(week) * weighted_mean(
        row_count
    )
    slope = F.try_divide(
        covariance, weighted_mean(week * week) - weighted_mean(week) ** 2
    )
    trend_level = F.greatest(
        weighted_mean(row_count) - slope * weighted_mean(week), F.lit(0.0)
    )
    average_level = F.sum(row_count) / F.sum(observed_hours) * _WEEK_HOURS
    level = F.when(F.count_if(is_full_week) >= _TREND_WEEKS, trend_level).otherwise(
        average_level
    )
    return all_weeks.groupBy("currency").agg(level.alias("level"))


def _estimate_weekly_seasonality(history: DataFrame, weight: Column) -> DataFrame:
    """Estimate each hour's share of weekly volume.

    Starts from the hour-of-day profile, then applies day-of-week and hour-of-week adjustments.
    Both are smoothed so that they have less effect when transaction counts are low.
    """

    def window_sum(column: str, *keys: Column) -> Column:
        return F.sum(column).over(Window.partitionBy("currency", *keys))

    def adjust_expected(observed: Column, expected: Column) -> Column:
        return (
            F.col("expected")
            * (observed + _CREDIBLE_ROWS)
            / (expected + _CREDIBLE_ROWS)
        )

    weekday = floor_div("hour", 24)
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(_WEEK_HOURS - 1))).alias("hour")
    zero_counts = (
        history.select("currency")
        .distinct()
        .select("*", all_hours, F.lit(0.0).alias("seen"))
    )
    weighted_counts = history.select(
        "currency", F.pmod("hour", F.lit(_WEEK_HOURS)), weight * F.col("count")
    )
    return (
        zero_counts.union(weighted_counts)
        .groupBy("currency", "hour")
        .agg(F.sum("seen").alias("seen"))
        .repartition("currency")
        .withColumn("expected", window_sum("seen", F.col("hour") % 24) / 7)
        .withColumn(
            "expected",
            adjust_expected(
                window_sum("seen", weekday), window_sum("expected", weekday)
            ),
        )
        .withColumn("expected", adjust_expected(F.col("seen"), F.col("expected")))
        .select(
            "currency",
            "hour",
            F.try_divide("expected", window_sum("expected")).alias("share"),
        )
        .fillna(0.0, "share")
    )
