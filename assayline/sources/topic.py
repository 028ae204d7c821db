"""Message topic sources: Kafka, a Parquet archive of Kafka records, or a directory of JSON lines.

All formats are read with the ``schemas.MESSAGES`` schema.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline import schemas
from assayline.settings import Settings
from assayline.sources.files import Location
from assayline.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, Table

# Kafka's sentinel values for a partition's earliest and latest offsets.
EARLIEST = -2
LATEST = -1


class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings

    def connection_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.settings.bootstrap_servers,
            "kafka.security.protocol": self.settings.security_protocol,
        }

    def reader_options(self) -> dict[str, str]:
        # Offsets deleted by the retention policy must not fail ingestion.
        return self.connection_options() | {
            "subscribe": self.settings.topic,
            "failOnDataLoss": "false",
        }

    def stream_options(self) -> dict[str, str]:
        options = self.reader_options() | {
            "startingOffsets": self.settings.starting_offsets
        }
        return options | _get_rate_limit_options(self.settings, "maxOffsetsPerTrigger")

    def read(self) -> DataFrame:
        return kafka_records_to_messages(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, checkpoint: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.stream_options())
        return kafka_records_to_messages(reader.load())

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(F.col("body").alias("value")).write.format("kafka")
        writer.options(topic=self.settings.topic, **self.connection_options()).save()


class ArchivedTopic:
    """A Parquet table with one row per topic record."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.settings = settings
        self.table = Table(spark, settings.topic, schemas.MESSAGES, partition_by=None)

    def read(self) -> DataFrame:
        return self.table.read()

    def stream(self, checkpoint: str) -> DataFrame:
        messages = self.table.stream(
            **_get_rate_limit_options(self.settings, "maxFilesPerTrigger")
        )
        start_offsets = self._starts(Location(self.table.spark, checkpoint))
        if not start_offsets:
            return messages
        offset_map = F.from_json(F.lit(json.dumps(start_offsets)), "map<string,bigint>")
        start_offset = F.try_element_at(
            offset_map, F.col("partition_id").cast("string")
        )
        return messages.filter(
            F.coalesce(F.col("msg_offset") >= start_offset, F.lit(True))
        )

    def publish(self, messages: DataFrame) -> None:
        """Append records. They must include partitions and offsets, as no broker assigns them."""
        missing = set(schemas.MESSAGES.names) - set(messages.columns)
        if missing:
            raise ValueError(
                f"records for an archived topic need the columns {sorted(missing)}"
            )
        self.table.append(messages)

    def _starts(self, checkpoint: Location) -> dict[str, int]:
        """Return starting offsets by partition. As in Kafka, a checkpoint's first run pins them."""
        offsets_file = checkpoint / "start_offsets.json"
        if not offsets_file.exists():
            offsets_file.write_text(
                json.dumps(self._resolve(self.settings.starting_offsets))
            )
        return json.loads(offsets_file.read_text())

    def _resolve(self, starting_offsets: str) -> dict[str, int]:
        if starting_offsets == "earliest":
            return {}
        if starting_offsets == "latest":
            return self._ends()
        (requested_offsets,) = json.loads(starting_offsets).values()
        end_offsets = self._ends() if LATEST in requested_offsets.values() else {}
        return {
            partition: (
                end_offsets.get(partition, EARLIEST) if offset == LATEST else offset
            )
            for partition, offset in requested_offsets.items()
        }

    def _ends(self) -> dict[str, int]:
        end_offsets = self.read().groupBy("partition_id").agg(F.max("msg_offset") + 1)
        return {str(partition): offset for partition, offset in end_offsets.collect()}


class MessageFolder:
    """A directory of text files with one message per line. Messages have no offsets."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings

    def read(self) -> DataFrame:
        return self._as_messages(self.spark.read.text(self.settings.topic))

    def stream(self, checkpoint: str) -> DataFrame:
        Location(self.spark, self.settings.topic).make_folder()
        reader = self.spark.readStream.options(
            **_get_rate_limit_options(self.settings, "maxFilesPerTrigger")
        )
        return self._as_messages(
            reader.options(**UNLIMITED_FILE_AGE_OPTIONS).text(self.settings.topic)
        )

    def publish(self, messages: DataFrame) -> None:
        lines = messages.select(F.col("body").cast("string"))
        lines.write.mode("append").text(self.settings.topic)

    @staticmethod
    def _as_messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            F.lit(None).cast("long").alias("partition_id"),
            F.lit(None).cast("long").alias("msg_offset"),
            F.col("_metadata.file_modification_time").alias("broker_ts"),
            F.col("value").cast("binary").alias("body"),
        )


Topic = KafkaTopic | ArchivedTopic | MessageFolder


def open_topic(spark: SparkSession, settings: Settings) -> Topic:
    """Return the topic source for the configured ``topic_format``."""
    topic_classes = {
        "kafka": KafkaTopic,
        "parquet": ArchivedTopic,
        "text": MessageFolder,
    }
    return topic_classes[settings.topic_format](spark, settings)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the message schema. Record keys are ignored."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("body"),
    )


def format_starting_offsets(topic: str, offsets: Mapping[int, int]) -> str:
    """Format per-partition offsets as a Kafka-style ``starting_offsets`` JSON string."""
    return json.dumps(
        {topic: {str(partition): offset for partition, offset in offsets.items()}}
    )


def _get_rate_limit_options(settings: Settings, option: str) -> dict[str, str]:
    return {option: str(settings.max_per_trigger)} if settings.max_per_trigger else {}
