"""Compact the small files produced by streaming writes into fewer, larger files."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.columns import ceil_div
from assayline.functions.money import sum_cents, to_amount
from assayline.maintenance.inspection import (
    list_data_files,
    summarize_files_per_partition,
)
from assayline.session import materialize
from assayline.sources.changes import begin_change
from assayline.sources.rewrites import RewriteEffect
from assayline.sources.tables import Table


def compact(table: Table, target_file_bytes: int) -> DataFrame:
    """Rewrite each partition that has more files than it needs at the target file size.

    Rows, schema and partitioning are preserved, and partitions that are already compact are
    skipped. Returns ``files_before`` and ``files_after`` for every partition.
    """
    partition_col = table.partition_by
    with begin_change(table) as change:
        before = materialize(
            summarize_files_per_partition(list_data_files(table)), "files-before"
        )
        target_file_count = ceil_div("total_bytes", target_file_bytes)
        fragmented = before.filter(F.col("file_count") > target_file_count)
        # Collects only one entry per partition directory.
        file_counts = dict(
            fragmented.select(table.partition_name(), target_file_count).collect()
        )
        if file_counts:
            stored_table = _with_stored_schema(table)
            df = stored_table.read_partitions(file_counts)
            change.replace(
                stored_table, df, file_counts, file_counts, RewriteEffect.KEEPS
            )

    after = (
        list_data_files(table)
        .groupBy(partition_col)
        .agg(F.count("*").alias("files_after"))
    )
    return before.join(
        after, before[partition_col].eqNullSafe(after[partition_col])
    ).select(
        before[partition_col], F.col("file_count").alias("files_before"), "files_after"
    )


def control_totals(transactions: DataFrame) -> DataFrame:
    """Compute per-date totals that rewrites must preserve: row count, distinct ids and amount sum."""
    return transactions.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        to_amount(sum_cents("amount")).alias("amount_checksum"),
    )


def _with_stored_schema(table: Table) -> Table:
    """Return the table with the columns found in its files, which another writer may have changed."""
    stored_df = (
        table.spark.read.format(table.format)
        .option("mergeSchema", True)
        .load(table.path)
    )
    declared_fields = [
        field for field in table.schema if field.name in stored_df.columns
    ]
    extra_fields = [
        field for field in stored_df.schema if field.name not in table.schema.names
    ]
    return replace(table, schema=StructType(declared_fields + extra_fields))
