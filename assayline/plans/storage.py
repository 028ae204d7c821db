"""Plans for layer inspection, user erasure and data retention."""

import sys
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assayline.maintenance import erasure, inspection, retention
from assayline.maintenance.gold import rebuild_gold
from assayline.plans.workspace import load_once, open_lake
from assayline.session import configure_session, run_concurrently
from assayline.settings import Settings
from assayline.sources import export
from assayline.sources.tables import Table

LAYERS = (
    export.TOPIC,
    export.BRONZE,
    export.SILVER,
    export.QUARANTINE,
    export.GOLD_PARTIALS,
)
RETENTION_RUN_DATE = date(2024, 4, 1)


def layer_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each layer's schema and ten rows to stderr; return row counts per partition."""
    configure_session(spark)
    layers = {
        name: spark.read.parquet(export.get_table_path(data_dir, name))
        for name in LAYERS
    }
    for name, layer_df in layers.items():
        print(inspection.describe_layer(name, layer_df), file=sys.stderr)
    return inspection.summarize_partitions(layers)


def silver_erase_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply erasure requests to copies of all layers; summarize the deleted and retained rows."""
    lake = open_lake(
        spark, data_dir, work_dir, bronze_partition_column="ingestion_date"
    )
    # Load Silver first: this completes any interrupted erasure, which spans all tables.
    load_once(lake.silver, data_dir, export.SILVER)
    load_tasks = [
        partial(load_once, lake.bronze, data_dir, export.BRONZE),
        partial(load_once, lake.quarantine, data_dir, export.QUARANTINE),
    ]
    if not (lake.aggregates_daily.has_data() and lake.top_users_daily.has_data()):
        load_tasks.append(partial(rebuild_gold, lake, lake.silver.read()))
    run_concurrently(spark, *load_tasks)
    return erasure.erase_users(
        lake, export.read_table(spark, data_dir, export.ERASURE_REQUESTS)
    )


def layer_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: date = RETENTION_RUN_DATE,
    period: timedelta = Settings.retention,
) -> DataFrame:
    """Archive expired rows from copies of Silver and quarantine; return monthly control totals."""
    lake = open_lake(spark, data_dir, work_dir)

    def load_and_archive(table: Table, name: str) -> None:
        load_once(table, data_dir, name)
        retention.apply_retention(table, run_date, period)

    run_concurrently(
        spark,
        partial(load_and_archive, lake.silver, export.SILVER),
        partial(load_and_archive, lake.quarantine, export.QUARANTINE),
    )
    silver_totals_df = retention.compute_monthly_totals("SILVER", lake.silver)
    return silver_totals_df.union(
        retention.compute_monthly_totals("QUARANTINE", lake.quarantine)
    )
