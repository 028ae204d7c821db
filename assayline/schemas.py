"""Schemas for messages, medallion layers and external feeds. All fields are nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# A monetary amount; see ``functions.money`` for its two components.
CENTS = schema(oversized=DOUBLE, exact=DecimalType(38, 0))

TRANSACTION = schema(
    transaction_id=STRING,
    user_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    timestamp=STRING,
)

# Newer producers also send the payment's origin. Bronze flattens device.os to device_os.
TRANSACTION_WITH_ORIGIN = schema(
    TRANSACTION, channel=STRING, merchant_id=LONG, device=schema(os=STRING)
)

MESSAGE_VERSIONS = {1: TRANSACTION, 2: TRANSACTION_WITH_ORIGIN}

# batch_id identifies the commit that ingested a row and increases monotonically.
ARRIVAL = schema(batch_id=LONG, ingested_at=TIMESTAMP)

MESSAGES = schema(partition_id=LONG, msg_offset=LONG, broker_ts=TIMESTAMP, body=BINARY)

OFFSET_COMMITS = schema(partition_id=LONG, next_offset=LONG, committed_at=TIMESTAMP)


def get_leaf_fields(message_schema: StructType) -> dict[tuple[str, ...], DataType]:
    """Recursively map the path of every leaf field in a message schema to its data type."""
    leaves = {}
    for field in message_schema:
        if isinstance(field.dataType, StructType):
            for path, dtype in get_leaf_fields(field.dataType).items():
                leaves[(field.name, *path)] = dtype
        else:
            leaves[(field.name,)] = field.dataType
    return leaves


def build_bronze_schema(message_schema: StructType = TRANSACTION) -> StructType:
    """Build the Bronze schema by flattening ``message_schema`` and adding metadata columns."""
    return schema(
        schema(
            **{
                "_".join(path): dtype
                for path, dtype in get_leaf_fields(message_schema).items()
            }
        ),
        schema(event_ts=TIMESTAMP, event_date=DATE, partition_id=LONG, msg_offset=LONG),
        ARRIVAL,
        ingestion_date=DATE,
    )


CLEAN_TRANSACTION = schema(TRANSACTION, event_ts_utc=TIMESTAMP, event_date=DATE)

SILVER = schema(CLEAN_TRANSACTION, ARRIVAL)

QUARANTINE = schema(
    TRANSACTION,
    schema(
        event_ts_utc=TIMESTAMP,
        validation_reason=STRING,
        raw_payload=STRING,
        event_date=DATE,
    ),
    ARRIVAL,
)

LATE_ROWS = schema(SILVER, cutoff_ts=TIMESTAMP)

BATCH_METRICS = schema(
    epoch=LONG, batch_id=LONG, cutoff_ts=TIMESTAMP, outcome=STRING, row_count=LONG
)

GOLD_PARTIALS = schema(
    event_date=DATE,
    currency=STRING,
    total_amount=DOUBLE,
    tx_count=LONG,
    avg_amount=DOUBLE,
    unique_users=LONG,
)

GOLD_DAILY_STORED = schema(schema(shard_id=LONG), GOLD_PARTIALS, written_at=TIMESTAMP)

AGGREGATES_DAILY = schema(GOLD_PARTIALS, distinct_users=LONG)

TOP_USERS_DAILY = schema(
    event_date=DATE,
    currency=STRING,
    user_id=STRING,
    amount_sum=DOUBLE,
    tx_count=LONG,
    rank=INT,
)

AGGREGATES_PER_BATCH = schema(schema(batch_id=LONG), GOLD_PARTIALS)

TOP_USERS_PER_BATCH = schema(schema(batch_id=LONG), TOP_USERS_DAILY)

CHARGEBACKS = schema(
    chargeback_id=LONG, transaction_id=STRING, reported_at=TIMESTAMP, reason=STRING
)

ERASURE_REQUESTS = schema(user_id=STRING, requested_at=TIMESTAMP)

FX_RATES = schema(currency=STRING, quoted_at=TIMESTAMP, usd_rate=DOUBLE)
