"""Streaming and batch plans that populate Silver and quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.maintenance import silver as maintenance
from assayline.maintenance.reconciliation import reconcile
from assayline.operators import validation
from assayline.operators.lateness import with_id_lost
from assayline.plans.workspace import load_once, open_lake
from assayline.schemas import ARRIVAL, CLEAN_TRANSACTION, TRANSACTION
from assayline.session import run_concurrently
from assayline.settings import DEFAULT_CURRENCIES, ValidationRules
from assayline.sources.export import BRONZE, QUARANTINE, SILVER, read_table
from assayline.streaming.hourly_volume import hourly_volume_table
from assayline.streaming.queries import run_jobs
from assayline.streaming.silver import (
    read_batch_outcomes,
    start_quarantine,
    start_silver,
)

SOUTH_AMERICAN_RULES = ValidationRules(
    " ars, usd,,BRL ", source_timezone="America/Argentina/Buenos_Aires"
)
WIDENED_RULES = ValidationRules((*DEFAULT_CURRENCIES, "GBP", "BRL"), legacy_times=True)

_VALUES = ("user_id", "amount", "currency", "event_ts_utc")


def bronze_to_silver(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream Bronze into Silver and return the valid, deduplicated rows, excluding late data."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE)
    run_jobs(lake, start_silver)
    return lake.silver.read().select(*CLEAN_TRANSACTION.names)


def bronze_to_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream every rejected row into quarantine, with its first failed rule and its payload."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE)
    run_jobs(lake, start_quarantine)
    return lake.quarantine.read().drop(*ARRIVAL.names)


def silver_batch_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the Silver job and return row counts by batch and outcome."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE)
    run_jobs(lake, start_silver)
    return read_batch_outcomes(lake)


def silver_bounded_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the Silver job, expiring an ID's dedup state once the watermark is two hours past it."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE, dedup_scope="bounded")
    run_jobs(lake, start_silver)
    return lake.silver.read().select("batch_id", "transaction_id", *_VALUES)


def late_rows_capture(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the Silver job and return the late rows, flagging IDs that are missing from Silver."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE)
    run_jobs(lake, start_silver)
    late_df = with_id_lost(lake.late_rows.read(), lake.silver.read())
    return late_df.select(
        "batch_id", "transaction_id", *_VALUES, "cutoff_ts", "id_lost"
    )


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the Silver job and return the volume per currency for each finalized hourly window."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE, hourly_volume=True)
    run_jobs(lake, start_silver)
    return hourly_volume_table(lake).read().drop("event_date")


def layer_reconciliation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the Silver job, reconcile its output against Bronze, and return the control totals."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE)
    run_jobs(lake, start_silver)
    return reconcile(lake)


def silver_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver and quarantine from all of Bronze, late rows included, and return Silver."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE)
    maintenance.backfill_silver(lake)
    return lake.silver.read().select(*CLEAN_TRANSACTION.names)


def silver_regional_settings(
    spark: SparkSession, data_dir: str, rules: ValidationRules = SOUTH_AMERICAN_RULES
) -> DataFrame:
    """Validate Bronze with a regional time zone and currencies; return valid and invalid rows."""
    valid_df, invalid_df = validation.split(read_table(spark, data_dir, BRONZE), rules)
    combined_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return combined_df.select(
        *TRANSACTION.names, "event_ts_utc", "validation_reason", "event_date"
    )


def strict_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the quarantine job in strict mode and return the rows that fail only strict rules."""
    lake = open_lake(
        spark, data_dir, work_dir, BRONZE, rules=ValidationRules(strict=True)
    )
    run_jobs(lake, start_quarantine)
    is_strict_failure = F.col("validation_reason").isin(*validation.STRICT_REASONS)
    rejected_df = lake.quarantine.read().filter(is_strict_failure)
    return rejected_df.select(
        "transaction_id", *_VALUES, "ingested_at", "validation_reason"
    )


def silver_merge_backlog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge Bronze into a copy of Silver and return the result, flagging this run's inserts."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE)
    load_once(lake.silver, data_dir, SILVER)
    inserted_df = maintenance.merge_backlog(lake, lake.bronze.read())
    insert_flags_df = inserted_df.select(
        "transaction_id", F.lit(True).alias("inserted")
    )
    merged_df = lake.silver.read().select(*CLEAN_TRANSACTION.names)
    in_affected_partition = lake.silver.in_partitions(
        lake.silver.partitions_of(inserted_df)
    )
    return (
        merged_df.filter(in_affected_partition)
        .join(insert_flags_df, "transaction_id", "left")
        .unionByName(merged_df.filter(~in_affected_partition), allowMissingColumns=True)
        .fillna(False, "inserted")
    )


def silver_upsert_corrections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert Bronze into a copy of Silver as corrections, and return the inserts and updates."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE)
    load_once(lake.silver, data_dir, SILVER)
    change_feed_df = maintenance.upsert_corrections(lake, lake.bronze.read())
    return change_feed_df.select(
        "transaction_id", "change_type", *_VALUES, "old_amount", "old_event_date"
    )


def silver_repair_partitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Move mispartitioned rows in a copy of Silver to their UTC date partition and return them."""
    lake = open_lake(spark, data_dir, work_dir)
    load_once(lake.silver, data_dir, SILVER)
    moved_df = maintenance.repair_partitions(lake)
    return moved_df.select(
        "transaction_id", "event_ts_utc", "old_event_date", "event_date"
    )


def quarantine_reprocess(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: ValidationRules = WIDENED_RULES,
) -> DataFrame:
    """Revalidate a copy of quarantine with relaxed rules and return the rows promoted to Silver."""
    lake = open_lake(spark, data_dir, work_dir, rules=rules)
    run_concurrently(
        spark,
        lambda: load_once(lake.silver, data_dir, SILVER),
        lambda: load_once(lake.quarantine, data_dir, QUARANTINE),
    )
    return maintenance.reprocess_quarantine(lake).select(*CLEAN_TRANSACTION.names)
