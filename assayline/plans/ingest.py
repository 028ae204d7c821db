"""Plans that consume from or publish to a topic."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.messages import (
    decode_leniently,
    decode_messages,
    encode_messages,
)
from assayline.plans.workspace import open_lake
from assayline.schemas import TRANSACTION
from assayline.session import new_scratch_path
from assayline.settings import Settings
from assayline.sources.export import OFFSET_COMMITS, SILVER, TOPIC, read_table
from assayline.sources.lake import Lake
from assayline.streaming.bronze import resume_from_commits, start_bronze
from assayline.streaming.gold import start_gold
from assayline.streaming.monitor import build_progress_report, recording_progress
from assayline.streaming.queries import run_jobs
from assayline.streaming.silver import start_silver

WIDER_SCHEMA_FROM = datetime(2024, 4, 7, tzinfo=UTC)

_ADDRESS = ("partition_id", "msg_offset")


def topic_to_bronze(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into Bronze and return one decoded row per message, valid or not."""
    lake = open_lake(spark, data_dir, work_dir, TOPIC)
    run_jobs(lake, start_bronze)
    return lake.bronze.read().select(*TRANSACTION.names, "event_ts", "event_date")


def bronze_resume_from_offsets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume ingestion from a stopped consumer's committed offsets; return the decoded messages."""
    lake = open_lake(spark, data_dir, work_dir, TOPIC)
    resume_from_commits(lake, read_table(spark, data_dir, OFFSET_COMMITS))
    return lake.bronze.read().select(
        *_ADDRESS, *TRANSACTION.names, "event_ts", "event_date"
    )


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, widened_at: datetime = WIDER_SCHEMA_FROM
) -> DataFrame:
    """Replay the topic into Bronze, restarting ingestion with the v2 schema at ``widened_at``.

    Returns all Bronze rows. The new columns are null for rows ingested before the restart.
    """
    messages_df = read_table(spark, data_dir, TOPIC)
    v1_lake = _create_lake_with_temp_topic(spark, "parquet")
    v1_lake.topic.publish(messages_df.filter(F.col("broker_ts") < widened_at))
    run_jobs(v1_lake, start_bronze)

    v2_lake = Lake(spark, replace(v1_lake.settings, message_version=2))
    v2_lake.topic.publish(messages_df.filter(F.col("broker_ts") >= widened_at))
    run_jobs(v2_lake, start_bronze)
    added_columns = ("channel", "merchant_id", "device_os")
    return v2_lake.bronze.read().select(*_ADDRESS, *TRANSACTION.names, *added_columns)


def topic_to_gold(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all three stages with one batch per broker date and return the daily aggregates."""
    lake = open_lake(spark, data_dir, work_dir, TOPIC, batch_by="broker_date")
    run_jobs(lake, start_bronze, start_silver, start_gold)
    return lake.aggregates_daily.read().drop("unique_users")


def stream_progress_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all three stages with progress monitoring; return metrics for every micro-batch so far.

    The metrics are throughput, duration, backlog, watermark, late rows and state size.
    """
    lake = open_lake(
        spark, data_dir, work_dir, TOPIC, batch_by="broker_date", dedup_store="state"
    )
    with recording_progress(lake):
        run_jobs(lake, start_bronze, start_silver, start_gold)
    return build_progress_report(lake)


def lenient_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message as JSON, falling back to raw text and then hexadecimal."""
    return decode_leniently(read_table(spark, data_dir, TOPIC))


def silver_replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver to a new file-based topic and return each body with its decoded fields."""
    topic = _create_lake_with_temp_topic(spark, "text").topic
    topic.publish(encode_messages(read_table(spark, data_dir, SILVER)))
    published_df = topic.read().withColumn("text", F.col("body").cast("string"))
    return decode_messages(published_df).select(
        *TRANSACTION.names, F.col("text").alias("body")
    )


def _create_lake_with_temp_topic(spark: SparkSession, topic_format: str) -> Lake:
    root = new_scratch_path(spark, "replay")
    return Lake(spark, Settings(root, topic=f"{root}/topic", topic_format=topic_format))
