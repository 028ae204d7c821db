"""Plans that populate or repair the Gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.maintenance.gold import (
    audit_gold,
    consolidate,
    rebuild_gold,
    refresh_for_additions,
)
from assayline.maintenance.silver import find_missing_from_silver
from assayline.operators.dedup import get_earliest_versions
from assayline.operators.gold import DAILY_KEYS
from assayline.operators.validation import get_valid_rows
from assayline.plans.workspace import open_lake
from assayline.sources.export import (
    BRONZE,
    GOLD_DAILY_STORED,
    GOLD_PARTIALS,
    SILVER,
    read_table,
)
from assayline.sources.lake import Lake
from assayline.streaming.gold import start_gold
from assayline.streaming.queries import run_jobs


def gold_aggregates_daily(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream Silver and return complete totals per date and currency, including late rows."""
    return _run_gold_stream(spark, data_dir, work_dir, "daily").aggregates_daily.read()


def gold_top_users_daily(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream Silver and return the top 10 users per date and currency across all batches."""
    return _run_gold_stream(spark, data_dir, work_dir, "daily").top_users_daily.read()


def gold_aggregates_per_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream Silver and return totals per batch, date and currency."""
    return _run_gold_stream(
        spark, data_dir, work_dir, "per_batch"
    ).aggregates_per_batch.read()


def gold_top_users_per_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream Silver and return the top 10 users per batch, date and currency."""
    return _run_gold_stream(
        spark, data_dir, work_dir, "per_batch"
    ).top_users_per_batch.read()


def gold_backfill_from_bronze(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild both daily tables from raw Bronze; return the totals with the top user's volume."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE)
    rebuild_gold(
        lake,
        get_earliest_versions(get_valid_rows(lake.bronze.read(), lake.settings.rules)),
    )
    top_user_amount = F.max("amount_sum").alias("top_user_amount")
    top_amounts_df = (
        lake.top_users_daily.read().groupBy(*DAILY_KEYS).agg(top_user_amount)
    )
    return (
        lake.aggregates_daily.read()
        .drop("unique_users")
        .join(top_amounts_df, list(DAILY_KEYS))
    )


def gold_refresh_touched_dates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the Gold dates affected by the Bronze backlog; return the old and new metrics.

    The first run in a ``work_dir`` builds Gold from Silver before refreshing it.
    """
    lake = open_lake(spark, data_dir, work_dir, BRONZE, SILVER)
    if not (lake.aggregates_daily.has_data() and lake.top_users_daily.has_data()):
        rebuild_gold(lake, lake.silver.read())
    return refresh_for_additions(
        lake, find_missing_from_silver(lake, lake.bronze.read())
    )


def gold_consolidate_partials(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge legacy partial aggregates into one row per date and currency; write and return them."""
    lake = open_lake(spark, data_dir, work_dir)
    return consolidate(lake, read_table(spark, data_dir, GOLD_PARTIALS)).read()


def gold_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily Gold against Silver to find missing, orphaned, duplicated or stale rows."""
    gold_df = read_table(spark, data_dir, GOLD_DAILY_STORED)
    return audit_gold(gold_df, read_table(spark, data_dir, SILVER))


def _run_gold_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None, mode: str
) -> Lake:
    lake = open_lake(spark, data_dir, work_dir, SILVER, gold_mode=mode)
    run_jobs(lake, start_gold)
    return lake
