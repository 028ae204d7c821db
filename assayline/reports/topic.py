"""Topic health reports: message field usage, missing offsets and consumer lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import floor_div
from assayline.functions.json_text import json_type, parse_object_as_map, decode_utf8
from assayline.functions.times import time_slot
from assayline.operators.messages import get_committed_offsets
from assayline.operators.skew import join_lookup
from assayline.schemas import TRANSACTION
from assayline.session import materialize

_OFFSETS_PER_BLOCK = 100_000


def field_usage(messages: DataFrame) -> DataFrame:
    """Count the top-level fields of JSON object messages by date, field name and JSON type."""
    parsed = messages.select("broker_ts", decode_utf8("body").alias("text")).select(
        "broker_ts", parse_object_as_map("text").alias("entries")
    )
    # Count each message once: at its first field, or at its only row if it is an empty object.
    is_first_entry = F.col("is_object") & (F.coalesce("pos", F.lit(0)) == 0)
    field_counts = (
        parsed.withColumn("is_object", F.isnotnull("entries"))
        .select("broker_ts", "is_object", F.posexplode_outer("entries"))
        .groupBy(
            F.to_date("broker_ts").alias("broker_date"),
            F.col("key").alias("field_name"),
            json_type("value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("broker_ts").alias("first_seen"),
            F.count_if(is_first_entry).alias("opened"),
        )
    )
    field_counts = materialize(field_counts, "field-usage")

    object_counts = field_counts.groupBy("broker_date").agg(
        F.sum("opened").alias("objects")
    )
    field_window = Window.partitionBy("field_name", "json_type")
    return join_lookup(
        field_counts.filter(F.isnotnull("field_name")), object_counts, ["broker_date"]
    ).select(
        "broker_date",
        "field_name",
        "json_type",
        "message_count",
        (F.col("message_count") / F.col("objects")).alias("message_share"),
        F.col("field_name").isin(TRANSACTION.names).alias("declared"),
        F.min("first_seen").over(field_window).alias("first_seen"),
    )


def find_missing_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find offset ranges that a consumer would skip because they are missing from the topic.

    A HOLE is a gap between two messages. An EXPIRED range runs from the committed offset to the
    partition's first message. Partitions are sorted in blocks of offsets, and only the first
    message of each block is then compared across blocks.
    """
    offset = F.col("msg_offset")
    previous_offset = F.col("previous")
    block_window = Window.partitionBy("partition_id", "block").orderBy(offset)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_candidates = (
        messages.select("partition_id", offset, "broker_ts")
        .withColumn("block", floor_div(offset, _OFFSETS_PER_BLOCK))
        .withColumn("previous", F.lag(offset).over(block_window))
        .withColumn("block_end", F.max(offset).over(full_block_window))
        .filter(previous_offset.isNull() | (offset > previous_offset + 1))
    )
    gap_candidates = materialize(gap_candidates, "offset-breaks")

    partition_window = Window.partitionBy("partition_id").orderBy("block")
    block_starts = (
        gap_candidates.filter(previous_offset.isNull())
        .withColumn("previous", F.lag("block_end").over(partition_window))
        .join(get_committed_offsets(commits), "partition_id", "left")
    )
    first_missing = F.coalesce(previous_offset + 1, "next_offset")
    return (
        block_starts.unionByName(
            gap_candidates.filter(previous_offset.isNotNull()), allowMissingColumns=True
        )
        .filter(first_missing < offset)
        .select(
            "partition_id",
            first_missing.alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - first_missing).alias("missing_count"),
            F.when(previous_offset.isNull(), "EXPIRED").otherwise("HOLE").alias("kind"),
            F.col("broker_ts").alias("resumed_at"),
        )
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the consumer lag, in offsets, for each partition at each commit.

    ``end_offset`` is one past the highest offset at commit time, or null if the topic has no
    message that old. The running maximum is computed in one-minute buckets and carried forward.
    """
    message_events = messages.select(
        "partition_id",
        F.col("broker_ts").alias("time"),
        (F.col("msg_offset") + 1).alias("end"),
    )
    commit_events = commits.select(
        "partition_id", F.col("committed_at").alias("time"), "next_offset"
    )
    minute = time_slot("time", timedelta(minutes=1)).alias("minute")
    events = message_events.unionByName(commit_events, allowMissingColumns=True).select(
        "*", minute
    )

    partition_window = Window.partitionBy("partition_id").orderBy("minute")
    prior_minutes_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_end_offsets = (
        events.groupBy("partition_id", "minute")
        .agg(F.max("end").alias("carried"))
        .withColumn("carried", F.max("carried").over(prior_minutes_window))
    )
    minute_window = Window.partitionBy("partition_id", "minute").orderBy("time")
    end_offset = F.greatest("end", "carried")
    return (
        events.groupBy("partition_id", "minute", "time")
        .agg(F.max("end").alias("end"), F.max("next_offset").alias("next_offset"))
        .withColumn("end", F.max("end").over(minute_window))
        .filter(F.isnotnull("next_offset"))
        .join(prior_end_offsets, ["partition_id", "minute"])
        .select(
            "partition_id",
            F.col("time").alias("committed_at"),
            "next_offset",
            end_offset.alias("end_offset"),
            (end_offset - F.least(end_offset, "next_offset")).alias("lag_offsets"),
        )
    )
