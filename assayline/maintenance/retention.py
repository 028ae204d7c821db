"""Data retention: move expired rows from a live table to its monthly archive."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.money import sum_cents, to_amount
from assayline.schemas import DATE, schema
from assayline.sources.changes import begin_change
from assayline.sources.rewrites import RewriteEffect
from assayline.sources.tables import Table


def get_archive_table(live_table: Table) -> Table:
    """Return a live table's archive, which has the same columns and is partitioned by month."""
    archive_schema = schema(live_table.schema, month_start=DATE)
    path = f"{live_table.path.rstrip('/')}_archive"
    return replace(
        live_table,
        path=path,
        schema=archive_schema,
        partition_by="month_start",
        followed=False,
    )


def apply_retention(live_table: Table, run_date: date, retention: timedelta) -> None:
    """Archive the rows dated more than ``retention`` before ``run_date``.

    Rows without an event date use their ingestion date. Rows are archived before they are deleted
    from the live table, and the next run completes an interrupted one. Partitions without expired
    rows are not rewritten, and those within the retention period are pruned from the scan.
    """
    cutoff_date = run_date - retention
    is_expired = (_row_date() < cutoff_date).eqNullSafe(True)
    partition_filter = F.isnull("event_date") | (F.col("event_date") < cutoff_date)
    with begin_change(live_table) as change:
        partitions = live_table.partitions_of(
            live_table.read().filter(partition_filter & is_expired)
        )
        if partitions:
            df = live_table.read_partitions(partitions).withColumn(
                "month_start", _month()
            )
            change.append(get_archive_table(live_table), df.filter(is_expired))
            change.replace(
                live_table,
                df.filter(~is_expired),
                partitions,
                effect=RewriteEffect.ARCHIVES,
            )


def compute_monthly_totals(layer: str, live_table: Table) -> DataFrame:
    """Compute monthly control totals for a live table and its archive."""
    archived = (
        get_archive_table(live_table)
        .read()
        .drop("month_start")
        .withColumn("store", F.lit("ARCHIVE"))
    )
    return (
        archived.union(live_table.read().withColumn("store", F.lit("LIVE")))
        .groupBy(F.lit(layer).alias("layer"), "store", _month().alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
            F.min(_row_date()).alias("first_date"),
            F.max(_row_date()).alias("last_date"),
            to_amount(sum_cents("amount")).alias("amount_checksum"),
        )
    )


def _row_date() -> Column:
    return F.coalesce("event_date", F.to_date("ingested_at"))


def _month() -> Column:
    return F.trunc(_row_date(), "month")
