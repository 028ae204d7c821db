"""Ingest the topic into Bronze: one row per message, valid or not, without a shuffle."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.operators.messages import decode_messages, get_committed_offsets
from assayline.schemas import MESSAGE_VERSIONS
from assayline.settings import Settings
from assayline.sources.lake import Lake
from assayline.sources.topic import EARLIEST, format_starting_offsets
from assayline.streaming.queries import observe_arrivals, run_jobs, start_query


def start_bronze(lake: Lake) -> list[StreamingQuery]:
    """Append the topic's messages to Bronze.

    The message version can be upgraded between runs on the same checkpoint. Existing files are
    not rewritten and return null for the new columns.
    """
    checkpoint = lake.checkpoint("bronze")
    messages = observe_arrivals(lake.topic.stream(checkpoint), "broker_ts")
    writer = lake.bronze.sink(build_bronze_rows(messages, lake.settings))
    return [start_query(lake, writer, "bronze", checkpoint)]


def build_bronze_rows(messages: DataFrame, settings: Settings) -> DataFrame:
    """Decode messages and add ingestion metadata.

    In a live stream, ``batch_id`` is the micro-batch's trigger time, which Spark stores in the
    checkpoint. For archive replays, ``batch_by="broker_date"`` treats each day as one batch, so
    lateness is based on when messages were sent rather than when they are read.
    """
    if settings.batch_by == "broker_date":
        ingested_at = F.col("broker_ts")
        batch_id = F.unix_date(F.to_date(ingested_at)).cast("long")
    else:
        ingested_at = F.current_timestamp()
        batch_id = F.unix_millis(ingested_at)
    return decode_messages(
        messages, MESSAGE_VERSIONS[settings.message_version]
    ).withColumns(
        {
            "batch_id": batch_id,
            "ingested_at": ingested_at,
            "ingestion_date": F.to_date(ingested_at),
        }
    )


def resume_from_commits(
    lake: Lake, commits: DataFrame, partition_count: int = 0
) -> None:
    """Resume from another consumer's committed offsets, catch up, and save the new offsets.

    A partition starts at its earliest message if it has no committed offset or that offset is no
    longer retained. Reruns append only new messages. Kafka requires a starting offset for every
    partition, so pass ``partition_count`` if some partitions have no commits.
    """
    # Safe to collect: one row per topic partition.
    committed_offsets = dict(get_committed_offsets(commits).collect())
    start_offsets = dict.fromkeys(range(partition_count), EARLIEST) | committed_offsets
    offsets_json = format_starting_offsets(lake.settings.topic, start_offsets)
    settings = replace(
        lake.settings, starting_offsets=offsets_json, trigger_interval=None
    )
    run_jobs(Lake(lake.spark, settings), start_bronze)

    ingested_offsets = lake.bronze.read().select(
        "partition_id", F.col("msg_offset") + 1
    )
    next_offsets = (
        get_committed_offsets(commits)
        .union(ingested_offsets)
        .groupBy("partition_id")
        .agg(F.max("next_offset").alias("next_offset"))
    )
    lake.positions.append(
        next_offsets.withColumn("committed_at", F.current_timestamp())
    )
