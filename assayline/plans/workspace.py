"""Helpers for setting up a lake that uses exported tables as inputs."""

from dataclasses import replace

from pyspark.sql import SparkSession

from assayline.session import new_scratch_path
from assayline.settings import Settings
from assayline.sources import export
from assayline.sources.changes import begin_change
from assayline.sources.files import Location
from assayline.sources.lake import Lake
from assayline.sources.tables import Table


def open_lake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    *inputs: str,
    **settings: object
) -> Lake:
    """Return a lake in ``work_dir`` that reads the ``inputs`` layers directly from the export."""
    input_settings = {}
    for name in inputs:
        path = export.get_table_path(data_dir, name)
        if not Location(spark, path).exists():
            raise FileNotFoundError(path)
        input_settings |= {
            export.TOPIC: {"topic": path, "topic_format": "parquet"},
            export.BRONZE: {
                "bronze_path": path,
                "bronze_partition_column": "ingestion_date",
            },
            export.SILVER: {"silver_path": path},
            export.QUARANTINE: {"quarantine_path": path},
        }[name]
    data_root = str(work_dir or new_scratch_path(spark, "lake"))
    return Lake(spark, Settings(data_root, **input_settings | settings))


def load_once(table: Table, data_dir: str, name: str) -> None:
    """Seed ``table`` from the export if it is empty, so a job can modify its own copy."""
    with begin_change(table) as change:
        if not table.has_data():
            source_df = export.read_table(table.spark, data_dir, name)
            change.append(replace(table, schema=source_df.schema), source_df)
