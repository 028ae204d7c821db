"""Serialization and deserialization of message bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.json_text import (
    is_json,
    extract_object_fields,
    parse_object,
    decode_utf8,
)
from assayline.functions.times import parse_iso_time
from assayline.schemas import TRANSACTION

_WHITE_SPACE = " \t\r\n"

# User ids that round-trip losslessly as a 64-bit JSON integer.
_INTEGER_ID_PATTERN = r"\A[1-9][0-9]{0,17}\z"


def decode_messages(
    messages: DataFrame, body_schema: StructType = TRANSACTION
) -> DataFrame:
    """Replace ``body`` with the fields of ``body_schema``, the event time and the event date.

    Every message produces one row. A body that is not a JSON object produces nulls, which
    validation later quarantines. A type mismatch in one field does not affect the others.
    """
    envelope_cols = [name for name in messages.columns if name != "body"]
    return (
        messages.withColumn("body", decode_utf8("body"))
        .withColumn("_parsed", parse_object("body", body_schema))
        .select(*envelope_cols, *extract_object_fields("_parsed", "body", body_schema))
        .withColumn("event_ts", parse_iso_time("timestamp"))
        .withColumn("event_date", F.to_date("event_ts"))
    )


def decode_leniently(messages: DataFrame) -> DataFrame:
    """Decode and classify arbitrary messages without a schema.

    ``kind`` is NO_BODY, NOT_UTF8, MALFORMED, OBJECT, ARRAY or SCALAR. ``parsed`` holds well-formed
    JSON in its original formatting. ``raw_text`` holds malformed text verbatim and non-UTF-8 bytes
    in hexadecimal.
    """
    trimmed = F.btrim("text", F.lit(_WHITE_SPACE))
    kind = F.col("kind")
    return (
        messages.withColumn("text", decode_utf8("body"))
        .withColumn(
            "kind",
            F.when(F.col("body").isNull(), "NO_BODY")
            .when(F.col("text").isNull(), "NOT_UTF8")
            .when(~is_json("text"), "MALFORMED")
            .when(trimmed.startswith("{"), "OBJECT")
            .when(trimmed.startswith("["), "ARRAY")
            .otherwise("SCALAR"),
        )
        .select(
            "partition_id",
            "msg_offset",
            "kind",
            F.when(kind != "MALFORMED", trimmed).alias("parsed"),
            F.when(kind == "MALFORMED", F.col("text"))
            .when(kind == "NOT_UTF8", F.hex("body"))
            .alias("raw_text"),
            F.octet_length("body").cast("long").alias("body_bytes"),
        )
    )


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Encode each transaction as a single-line JSON ``body`` that decodes to the same five fields.

    As on the live topic, a user id is encoded as a number whenever the conversion is lossless.
    """

    def build_body(user_id: Column) -> Column:
        fields = {name: F.col(name) for name in TRANSACTION.names} | {
            "user_id": user_id
        }
        return F.to_json(
            F.struct(*[value.alias(name) for name, value in fields.items()])
        )

    user_id = F.col("user_id")
    return transactions.select(
        F.when(user_id.rlike(_INTEGER_ID_PATTERN), build_body(user_id.try_cast("long")))
        .otherwise(build_body(user_id))
        .alias("body")
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's last committed ``next_offset``, even if an earlier one was higher."""
    latest = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy("partition_id").agg(
        latest["next_offset"].alias("next_offset")
    )
