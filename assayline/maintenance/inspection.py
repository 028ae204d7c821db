"""Schema-agnostic inspection of a stored layer's columns, rows, partitions and files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.sources.lake import Lake
from assayline.sources.tables import Table

# Candidate partition columns, in order of preference.
PARTITION_COLUMNS = ("event_date", "ingestion_date")

PREVIEW_ROWS = 10


def partition_column(layer: DataFrame) -> str | None:
    return next((name for name in PARTITION_COLUMNS if name in layer.columns), None)


def describe_layer(name: str, layer: DataFrame) -> str:
    """Format a layer's schema, up to ten arbitrary untruncated rows, and its partition column."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    column = partition_column(layer)
    lines = [
        f"== {name} ==",
        "Columns:",
        *[f"  {field}: {dtype}" for field, dtype in layer.dtypes],
        "Preview:",
        *[f"  {row[0]}" for row in layer.select(row_json).take(PREVIEW_ROWS)],
        (
            f"Partition column: {column}"
            if column
            else "This layer has no partition column."
        ),
    ]
    return "\n".join(lines)


def summarize_partitions(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count each layer's rows per partition value, numbered in ascending order with nulls first.

    A layer without a partition column produces a single row.
    """
    layer_window = Window.partitionBy("layer")
    return reduce(
        DataFrame.unionByName, map(_count_rows_per_partition, layers, layers.values())
    ).select(
        "layer",
        F.row_number().over(layer_window.orderBy("partition_value")).alias("position"),
        "partition_column",
        "partition_value",
        F.col("count").alias("row_count"),
        F.sum("count").over(layer_window).alias("layer_rows"),
    )


def _count_rows_per_partition(name: str, layer: DataFrame) -> DataFrame:
    column = partition_column(layer)
    if column:
        counts = layer.groupBy(
            F.col(column).cast("date").alias("partition_value")
        ).count()
    else:
        counts = (
            layer.groupBy()
            .count()
            .withColumn("partition_value", F.lit(None).cast("date"))
        )
    labels = {"layer": F.lit(name), "partition_column": F.lit(column).cast("string")}
    return counts.withColumns(labels)


def list_data_files(layer: Table) -> DataFrame:
    """List each non-empty data file with its path, partition, size and row count.

    Executors read this from the file footers, so no columns are decoded. Log, checksum and
    marker files are never included.
    """
    df = layer.read()
    path = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    if not layer.has_data():
        path = F.lit(None).cast("string")
        size = F.lit(None).cast("long")
    return df.groupBy(
        path.alias("file_path"), *layer.partition_columns, size.alias("file_bytes")
    ).agg(F.count("*").alias("row_count"))


def summarize_files_per_partition(listing: DataFrame) -> DataFrame:
    """Aggregate a file listing by partition to reveal small files and partition skew."""
    partition_columns = listing.drop("file_path", "file_bytes", "row_count").columns
    return listing.groupBy(*partition_columns).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_bytes").alias("total_bytes"),
        F.min("file_bytes").alias("smallest_file_bytes"),
    )


def save_file_inventory(lake: Lake, name: str, layer: Table) -> DataFrame:
    """Save a layer's file listing to ``monitoring/files/<name>`` and summarize it by partition."""
    listing = list_data_files(layer)
    inventory_table = lake.table(
        f"monitoring/files/{name}", listing.schema, partition_by=None
    )
    inventory_table.overwrite(listing)
    return summarize_files_per_partition(inventory_table.read())
