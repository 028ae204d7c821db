"""Spark session configuration and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from assayline.sources.files import OwnedFolder

_REQUIRED_SETTINGS = {
    # Use UTC for dates, hours and timestamp strings without an offset, regardless of host time zone.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Without this, a small cached result still uses one task per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # IDs and timestamps have high cardinality; attempting dictionary encoding doubles caching cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Session settings required by the Delta Lake documentation, in addition to the package.
_DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

_MAX_THREADS = 16


def require_delta(spark: SparkSession) -> None:
    """Raise ``ValueError`` if the session lacks the Delta Lake extension or catalog."""
    missing = [
        f"--conf {name}={value}"
        for name, value in _DELTA_SETTINGS.items()
        if value not in (spark.conf.get(name, None) or "")
    ]
    if missing:
        raise ValueError(
            "the table format delta needs a session started with the package io.delta:delta-spark"
            f" and {' '.join(missing)}"
        )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings that the library relies on."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(app_name: str) -> SparkSession:
    """Get or create a configured session. ``spark-submit`` sets the master and resources."""
    return configure_session(SparkSession.builder.appName(app_name).getOrCreate())


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="assayline-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/assayline/{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back.

    This truncates the lineage. The result survives executor loss, and each reuse costs only a
    columnar scan. The files are not cleaned up; use ``Scratch`` for intermediate results.
    """
    return _materialize_to_parquet(frame, new_scratch_path(frame.sparkSession, label))


class Scratch:
    """Temporary storage for materialized DataFrames, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = OwnedFolder(spark, new_scratch_path(spark, label))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def store(self, frame: DataFrame) -> DataFrame:
        return _materialize_to_parquet(frame, f"{self._folder.path}/{uuid.uuid4().hex}")

    def release(self) -> None:
        self._folder.discard()


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently so a small one doesn't leave the cluster idle.

    Waits for all actions to finish before returning or raising the first error.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
