"""A monitoring table with one row for every micro-batch of a lake's streaming jobs."""

import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from assayline.functions.columns import sum_or_zero
from assayline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from assayline.sources.changes import staging
from assayline.sources.lake import Lake
from assayline.sources.tables import Table
from assayline.streaming.queries import ARRIVALS_OBSERVATION, query_name_suffix
from assayline.streaming.silver import ACCEPTED, LATE

log = logging.getLogger(__name__)

PROGRESS = schema(
    job=STRING,
    epoch=LONG,
    run_id=STRING,
    started_at=TIMESTAMP,
    duration_ms=LONG,
    input_rows=LONG,
    rows_per_second=DOUBLE,
    backlog_seconds=DOUBLE,
    backlog_offsets=LONG,
    cutoff_ts=TIMESTAMP,
    late_rows=LONG,
    state_rows=LONG,
    state_bytes=LONG,
)

_NO_WATERMARK = "1970-01-01T00:00:00.000Z"
_FLUSH_INTERVAL_SECONDS = 120


def progress_table(lake: Lake) -> Table:
    return lake.table("monitoring/stream_progress", PROGRESS, "job")


def build_progress_record(job_name: str, progress: dict) -> dict:
    """Convert a Spark progress report to a monitoring table row.

    ``backlog_seconds`` is how long the oldest row had been waiting when the micro-batch started.
    ``backlog_offsets`` is the maximum offset lag across partitions; only Kafka reports it.
    """
    started_at = datetime.fromisoformat(progress["timestamp"])
    oldest_ms = (
        progress.get("observedMetrics", {})
        .get(ARRIVALS_OBSERVATION, {})
        .get("oldest_millis")
    )
    offset_lag = progress["sources"][0].get("metrics", {}).get("maxOffsetsBehindLatest")
    watermark = progress.get("eventTime", {}).get("watermark")
    operators = progress["stateOperators"]

    def sum_state_metric(metric: str) -> int | None:
        return sum(operator[metric] for operator in operators) if operators else None

    return {
        "job": job_name,
        "epoch": progress["batchId"],
        "run_id": progress["runId"],
        "started_at": progress["timestamp"],
        "duration_ms": progress["batchDuration"],
        "input_rows": progress["numInputRows"],
        "rows_per_second": progress["numInputRows"]
        * 1000
        / max(progress["batchDuration"], 1),
        "backlog_seconds": (
            0.0
            if oldest_ms is None
            else max(started_at.timestamp() - oldest_ms / 1000, 0.0)
        ),
        "backlog_offsets": None if offset_lag is None else int(offset_lag),
        "cutoff_ts": None if watermark == _NO_WATERMARK else watermark,
        "late_rows": sum_state_metric("numRowsDroppedByWatermark"),
        "state_rows": sum_state_metric("numRowsTotal"),
        "state_bytes": sum_state_metric("memoryUsedBytes"),
    }


class ProgressRecorder(StreamingQueryListener):
    """A listener that appends the progress of a lake's queries to its monitoring table."""

    def __init__(self, lake: Lake) -> None:
        self._table = progress_table(lake)
        self._suffix = query_name_suffix(lake)
        self._running = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        if (event.name or "").endswith(self._suffix):
            with self._changed:
                self._running.add(event.runId)

    def onQueryProgress(self, event) -> None:
        if event.progress.runId in self._running:
            job_name = event.progress.name.removesuffix(self._suffix)
            record = json.dumps(
                build_progress_record(job_name, json.loads(event.progress.json))
            )
            row = F.inline(F.array(F.from_json(F.lit(record), PROGRESS)))
            # Staging lets jobs in other processes append to the same table concurrently.
            with staging(self._table.location / "_incoming") as change:
                change.append(
                    self._table, self._table.spark.range(0, 1, 1, 1).select(row)
                )

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def flush(self) -> None:
        """Wait for pending events from terminated queries, which Spark delivers asynchronously."""
        with self._changed:
            if not self._changed.wait_for(
                lambda: not self._running, _FLUSH_INTERVAL_SECONDS
            ):
                log.warning(
                    "the progress of %d queries may be incomplete", len(self._running)
                )


@contextmanager
def recording_progress(lake: Lake) -> Iterator[None]:
    """Record the progress of the lake's queries that start and end within the block."""
    recorder = ProgressRecorder(lake)
    lake.spark.streams.addListener(recorder)
    try:
        yield
    finally:
        recorder.flush()
        lake.spark.streams.removeListener(recorder)


def build_progress_report(lake: Lake) -> DataFrame:
    """Return the monitoring table enriched with the Silver job's batch metrics.

    That job handles late data itself, so its cutoff, late row count and deduplication state size
    come from its own batch metrics.
    """
    progress = progress_table(lake).read()

    def count_rows(outcome: str) -> Column:
        return sum_or_zero(F.when(F.col("outcome") == outcome, F.col("row_count")))

    is_global_dedup = F.lit(lake.settings.dedup_scope == "global")
    cumulative_accepted = F.sum("accepted").over(
        Window.partitionBy("job").orderBy("epoch")
    )
    silver_metrics = (
        lake.batch_metrics.read()
        .groupBy(F.lit("silver").alias("job"), "epoch")
        .agg(
            F.max("cutoff_ts").alias("own_cutoff_ts"),
            count_rows(LATE).alias("own_late_rows"),
            count_rows(ACCEPTED).alias("accepted"),
        )
        .withColumn("own_state_rows", F.when(is_global_dedup, cumulative_accepted))
    )
    coalesced_columns = {
        name: F.coalesce(name, f"own_{name}")
        for name in ("cutoff_ts", "late_rows", "state_rows")
    }
    return (
        progress.join(silver_metrics, ["job", "epoch"], "left")
        .withColumns(coalesced_columns)
        .select(*progress.columns)
    )
