"""Plans that report on volumes, rankings, users and amounts."""

from pyspark.sql import DataFrame, SparkSession

from assayline.plans.workspace import open_lake
from assayline.reports import distributions, leaderboards, statements, users, volumes
from assayline.session import Scratch
from assayline.sources.export import CHARGEBACKS, FX_RATES, SILVER, read_table


def user_daily_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily volume and rank per currency, with the previous day's rank."""
    return leaderboards.compute_daily_ranks(read_table(spark, data_dir, SILVER))


def top_users_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users over the trailing seven-day window ending on each date."""
    return leaderboards.compute_trailing_top_users(read_table(spark, data_dir, SILVER))


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's streaks of consecutive days in the daily top 10."""
    return leaderboards.find_streaks(read_table(spark, data_dir, SILVER))


def gold_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and exact distinct user counts by week, month and quarter."""
    return volumes.compute_period_rollup(read_table(spark, data_dir, SILVER))


def gold_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per currency with moving average and month-to-date total."""
    return volumes.compute_daily_trend(read_table(spark, data_dir, SILVER))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and restated values of daily metrics that changed after daily close."""
    return volumes.find_restatements(read_table(spark, data_dir, SILVER))


def daily_volume_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's total and top-user volume in USD, using as-of exchange rates."""
    return volumes.compute_usd_volume(
        read_table(spark, data_dir, SILVER), read_table(spark, data_dir, FX_RATES)
    )


def chargeback_rates_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly dispute rate and the volume net of disputes."""
    return volumes.compute_weekly_dispute_rates(
        read_table(spark, data_dir, SILVER), read_table(spark, data_dir, CHARGEBACKS)
    )


def chargeback_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's dispute rate after 7, 14, 30 and 45 days, so weeks are comparable."""
    return volumes.compute_dispute_maturity(
        read_table(spark, data_dir, SILVER), read_table(spark, data_dir, CHARGEBACKS)
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of new users and daily, weekly and monthly active users for each day."""
    return users.count_rolling_active_users(read_table(spark, data_dir, SILVER))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort that still transacts in later weeks."""
    return users.compute_cohort_retention(read_table(spark, data_dir, SILVER))


def amount_percentiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily amount percentiles per currency."""
    return distributions.compute_daily_percentiles(read_table(spark, data_dir, SILVER))


def amount_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in the amount distribution against each currency's first week."""
    return distributions.compute_weekly_drift(read_table(spark, data_dir, SILVER))


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each month's volume is among the top users."""
    return distributions.compute_monthly_concentration(
        read_table(spark, data_dir, SILVER)
    )


def amount_limits_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected amount range per currency, excluding outliers by sigma clipping."""
    return distributions.compute_sigma_clipped_limits(
        read_table(spark, data_dir, SILVER)
    )


def user_monthly_statements(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return each account's monthly payments and reversals, with running balances."""
    lake = open_lake(spark, data_dir, work_dir, SILVER)
    table = lake.gold_table(
        "statements", statements.STATEMENT_LINES_SCHEMA, "month_start"
    )
    postings = statements.postings(
        lake.silver.read(), read_table(spark, data_dir, CHARGEBACKS)
    )
    with Scratch(spark, "postings") as scratch:
        table.overwrite(statements.build_statement_lines(scratch.store(postings)))
    return table.read()
