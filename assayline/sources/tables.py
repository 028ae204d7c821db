"""Table abstraction covering location, schema, partitioning, reads and writes."""

from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import TypeVar

import numpy as np
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from assayline.session import run_concurrently
from assayline.sources.files import Location
from assayline.sources.rewrites import RewriteEffect, RewriteLog

# Partitions are identified by their string value, as it appears in the directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default, file streams ignore files over a week older than the newest, e.g. after a restore.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}

_SUMMARY_WRITERS = 8

# A micro-batch reads only a few files, and a file can be split across tasks only by row group.
_STREAM_SOURCE_ROW_GROUP_BYTES = 8 * 2**20

_Reader = TypeVar("_Reader", DataFrameReader, DataStreamReader)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def expand_date_partitions(
    dates: Collection[str], before: int = 0, after: int = 0
) -> set[str]:
    """Expand each date partition to a range from ``before`` days earlier to ``after`` days later."""
    # Unlike Python, NumPy supports dates outside the years 1-9999, which unset clocks can produce.
    day_offsets = range(-before, after + 1)
    return {str(np.datetime64(day) + offset) for day in dates for offset in day_offsets}


def repartition_by_group(
    df: DataFrame, group_col: Column, task_counts: Mapping[str, int]
) -> DataFrame:
    """Distribute each group's rows evenly across its own tasks, as sized by ``task_counts``."""
    counts = list(task_counts.values())
    group_index = F.array_position(F.lit(list(task_counts)), group_col).cast("int")
    first_task = F.element_at(F.lit([0, *accumulate(counts)]), group_index)
    offset = F.pmod(F.xxhash64(*df.columns), F.element_at(F.lit(counts), group_index))
    return df.repartitionById(sum(counts), (first_task + offset).cast("int"))


@dataclass(frozen=True)
class Table:
    """A Parquet or Delta table. Reading one that was never written returns an empty DataFrame.

    Attributes:
        summary: The table has only a few rows per partition, regardless of input size.
        followed: The table is a streaming source and logs its rewrites for downstream streams.
        spread: Write directly from the upstream tasks without a shuffle. Suitable for writes that
            touch few partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = "event_date"
    format: str = "parquet"
    summary: bool = False
    followed: bool = False
    spread: bool = False

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def has_data(self) -> bool:
        location = self.location
        return location.is_file() or bool(location.data_names())

    def has_sink_log(self) -> bool:
        """Return whether Spark's file sink manages the table. If so, readers see only logged files."""
        return (self.location / "_spark_metadata").exists()

    def read(self) -> DataFrame:
        if not self.has_data():
            return create_empty_df(self.spark, self.schema)
        return self._declared(self._reader(self.spark.read).load(self.path))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        if not partitions:
            return create_empty_df(self.spark, self.schema)
        listed_partitions = self._partition_folders()
        if not listed_partitions:
            return self.read().filter(self.in_partitions(partitions))
        paths = [
            self._folder(value)
            for value in sorted(set(listed_partitions) & set(partitions))
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self._reader(self.spark.read).option("basePath", self.path)
        return reader.load(paths).select(*self.schema.names)

    def stream(self, predicate: Column | None = None, **options: object) -> DataFrame:
        """Stream rows appended to the table, starting with its existing rows."""
        location, path = self.location, self.path
        if location.is_file():
            # A file stream accepts a directory or a glob pattern, but not a single file path.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        elif not location.exists():
            self._create()
        df = (
            self._reader(self.spark.readStream)
            .options(**UNLIMITED_FILE_AGE_OPTIONS, **options)
            .load(path)
        )
        return self._declared(df if predicate is None else df.filter(predicate))

    def partitions(self) -> list[str]:
        """Return the table's partition values."""
        if not self.has_data():
            return []
        return self._partition_folders() or self.partitions_of(self.read())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``, one short string per partition."""
        return sorted(
            row[0] for row in df.select(self.partition_name()).distinct().collect()
        )

    def partition_name(self) -> Column:
        """Return each row's partition value as a string column."""
        return F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in ``partitions`` and allows partition pruning."""
        return F.expr(self._partition_filter(partitions))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match the table schema."""
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def append(self, df: DataFrame, **options: object) -> None:
        self._writer(df).mode("append").options(**options).save(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Raise ``ValueError`` if its directory has unrelated entries."""
        unexpected_names = [
            name
            for name in self.location.data_names()
            if not name.startswith((f"{self.partition_by}=", "part-"))
        ]
        if unexpected_names:
            raise ValueError(
                f"{self.path} doesn't look like this table: it holds {unexpected_names[0]}"
            )
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        with self._rewriting(None, RewriteEffect.CHANGES):
            writer.mode("overwrite").save(self.path)

    def overwrite_partitions(
        self, df: DataFrame, file_counts: Mapping[str, int] | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``file_counts`` sets the number of output files for each of these partitions.
        """
        writer = self._writer(df, file_counts).option(
            "partitionOverwriteMode", "dynamic"
        )
        # Delta streams skip commits with dataChange=false, which change only the file layout.
        writer.option("dataChange", not file_counts).mode("overwrite").save(self.path)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        file_counts: Mapping[str, int] | None = None,
        effect: RewriteEffect = RewriteEffect.CHANGES,
    ) -> None:
        """Like :meth:`overwrite_partitions`, but also truncate ``partitions`` absent from ``df``."""
        to_truncate = (set(partitions) & set(self.partitions())) - set(
            self.partitions_of(df)
        )
        with self._rewriting(partitions, effect):
            self.overwrite_partitions(df, file_counts)
            run_concurrently(
                self.spark, *[partial(self._vacate, value) for value in to_truncate]
            )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends through the format's native exactly-once sink."""
        writer = stream_df.select(*self.schema.names).writeStream.format(self.format)
        return writer.partitionBy(*self.partition_columns).option("path", self.path)

    def _rewriting(
        self, partitions: Collection[str] | None, effect: RewriteEffect
    ) -> AbstractContextManager[None]:
        """Log the ``with`` block as a rewrite of ``partitions``, or of the whole table if ``None``."""
        if not (self.followed and self.format == "parquet" and self.has_data()):
            return nullcontext()

        def list_files() -> DataFrame:
            if not self.has_data():
                return create_empty_df(self.spark, StructType().add("path", "string"))
            df = self.read() if partitions is None else self.read_partitions(partitions)
            return df.select(F.col("_metadata.file_path").alias("path")).distinct()

        return RewriteLog(self.location).recording(
            partitions or self.partitions(), effect, list_files
        )

    def _vacate(self, partition_value: str) -> None:
        empty_df = create_empty_df(self.spark, self.schema)
        if self.format == "delta":
            writer = self._writer(empty_df).mode("overwrite")
            writer.option(
                "replaceWhere", self._partition_filter([partition_value])
            ).save(self.path)
        else:
            empty_df.drop(self.partition_by).write.mode("overwrite").parquet(
                self._folder(partition_value)
            )

    def _declared(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns, filling any that another writer omitted with nulls."""
        missing_fields = [
            field for field in self.schema if field.name not in df.columns
        ]
        for field in missing_fields:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
        return df.select(*self.schema.names)

    def _create(self) -> None:
        if self.format == "delta":
            self.append(create_empty_df(self.spark, self.schema))
        else:
            self.location.make_folder()

    def _folder(self, partition_value: str) -> str:
        return f"{self.path}/{self.partition_by}={partition_value}"

    def _partition_folders(self) -> list[str]:
        """List partition values from directory names, unless a log defines the table's contents."""
        if self.format != "parquet" or self.has_sink_log():
            return []
        prefix = f"{self.partition_by}="
        names = self.location.names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _partition_filter(self, partitions: Collection[str]) -> str:
        sql_type = self.schema[self.partition_by].dataType.simpleString()
        values = [
            f"CAST('{value}' AS {sql_type})"
            for value in partitions
            if value != NULL_PARTITION
        ]
        predicates = [
            f"`{self.partition_by}` IN ({', '.join(values)})" if values else "FALSE"
        ]
        if NULL_PARTITION in partitions:
            predicates.append(f"`{self.partition_by}` IS NULL")
        return " OR ".join(predicates)

    def _reader(self, reader: _Reader) -> _Reader:
        if self.format == "delta":
            return reader.format("delta")
        # Spark returns the partition column last. Declaring it last keeps a stream's columns
        # aligned when the first partition appears only after the stream has started.
        fields = sorted(self.schema, key=lambda field: field.name == self.partition_by)
        return reader.format("parquet").schema(StructType(fields))

    def _writer(
        self, df: DataFrame, file_counts: Mapping[str, int] | None = None
    ) -> DataFrameWriter:
        df = self.conform(df)
        if file_counts:
            df = repartition_by_group(df, self.partition_name(), file_counts)
        elif self.summary:
            # File creation dominates the cost, so parallelize it across multiple tasks.
            df = df.repartition(_SUMMARY_WRITERS, self.partition_by)
        elif not self.spread:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", *self.partition_columns)
        writer = df.write.format(self.format).partitionBy(*self.partition_columns)
        if self.followed and not file_counts:
            writer = writer.option("parquet.block.size", _STREAM_SOURCE_ROW_GROUP_BYTES)
        return writer
