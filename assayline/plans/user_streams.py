"""Plans that stream from Silver to incrementally update user-level tables."""

from pyspark.sql import DataFrame, SparkSession

from assayline.plans.workspace import open_lake
from assayline.sources.export import QUARANTINE, SILVER
from assayline.streaming.anomaly_scores import (
    get_anomaly_scores_table,
    start_anomaly_scores,
)
from assayline.streaming.daily_limits import get_breaches_table, start_daily_limits
from assayline.streaming.queries import run_jobs
from assayline.streaming.reject_recovery import recoveries_table, start_reject_recovery
from assayline.streaming.sessions import sessions_table, start_sessions
from assayline.streaming.user_totals import start_user_totals, user_totals_table
from assayline.streaming.velocity_alerts import (
    start_velocity_alerts,
    velocity_alerts_table,
)


def stream_user_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return lifetime totals and the latest transaction for each user and currency."""
    lake = open_lake(spark, data_dir, work_dir, SILVER)
    run_jobs(lake, start_user_totals)
    return user_totals_table(lake).read()


def stream_user_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's transactions with a 30-minute inactivity gap."""
    lake = open_lake(spark, data_dir, work_dir, SILVER)
    run_jobs(lake, start_sessions)
    return sessions_table(lake).read().drop("currencies", "end_date")


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the ten-minute sliding windows in which a user made five or more transactions."""
    lake = open_lake(spark, data_dir, work_dir, SILVER)
    run_jobs(lake, start_velocity_alerts)
    return velocity_alerts_table(lake).read().drop("window_date")


def stream_daily_limit_breaches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the first transaction to breach the daily limit for each user, currency and date."""
    lake = open_lake(spark, data_dir, work_dir, SILVER)
    run_jobs(lake, start_daily_limits)
    return get_breaches_table(lake).read()


def stream_reject_recovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each rejection and whether its transaction was accepted within the next 24 hours."""
    lake = open_lake(spark, data_dir, work_dir, SILVER, QUARANTINE)
    run_jobs(lake, start_reject_recovery)
    return recoveries_table(lake).read().drop("arrival_date")


def stream_anomaly_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each transaction's amount, hour and velocity against the user's history on arrival."""
    lake = open_lake(spark, data_dir, work_dir, SILVER)
    run_jobs(lake, start_anomaly_scores)
    return get_anomaly_scores_table(lake).read()
