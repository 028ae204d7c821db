"""Helpers for starting streaming queries and awaiting their termination."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assayline.sources.lake import Lake

Job = Callable[[Lake], list[StreamingQuery]]

ARRIVALS_OBSERVATION = "arrivals"

_POLL_INTERVAL_SECONDS = 1
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_query(
    lake: Lake, writer: DataStreamWriter, name: str, checkpoint: str
) -> StreamingQuery:
    """Start a query. Without a trigger interval, it processes all available data and stops."""
    interval = lake.settings.trigger_interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.queryName(f"{name}{query_name_suffix(lake)}").trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def query_name_suffix(lake: Lake) -> str:
    """Return a suffix that keeps query names unique across lakes in the same session."""
    return f"_{uuid.uuid5(uuid.NAMESPACE_URL, lake.settings.data_root).hex[:12]}"


def observe_arrivals(stream: DataFrame, arrival_col: str) -> DataFrame:
    """Report each micro-batch's earliest arrival time as an observed metric in query progress."""
    return stream.observe(
        ARRIVALS_OBSERVATION, F.unix_millis(F.min(arrival_col)).alias("oldest_millis")
    )


def configure_state_store(spark: SparkSession) -> None:
    """Store operator state in RocksDB rather than on the heap, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)


def run_jobs(lake: Lake, *jobs: Job) -> None:
    """Run dependent jobs, listed from upstream to downstream.

    With a trigger interval, they run concurrently until one fails. Otherwise they run sequentially,
    each catching up before the next starts, so a single call processes every row end to end.
    """
    groups = [jobs] if lake.settings.trigger_interval else [[job] for job in jobs]
    for group in groups:
        await_queries(query for job in group for query in job(lake))


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = []
    try:
        for query in queries:
            running.append(query)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
