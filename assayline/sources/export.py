"""Read export directories, which store each input table as ``<name>.parquet`` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from assayline import schemas
from assayline.session import configure_session

TOPIC = "topic_messages"
OFFSET_COMMITS = "offset_commits"
BRONZE = "bronze_transactions"
SILVER = "silver_transactions"
QUARANTINE = "quarantine_transactions"
GOLD_PARTIALS = "gold_partials"
GOLD_DAILY_STORED = "gold_daily_stored"
ERASURE_REQUESTS = "erasure_requests"
CHARGEBACKS = "chargebacks"
FX_RATES = "fx_rates"

SCHEMAS = {
    TOPIC: schemas.MESSAGES,
    OFFSET_COMMITS: schemas.OFFSET_COMMITS,
    BRONZE: schemas.schema(
        schemas.TRANSACTION, schemas.ARRIVAL, ingestion_date=schemas.DATE
    ),
    SILVER: schemas.SILVER,
    QUARANTINE: schemas.QUARANTINE,
    GOLD_PARTIALS: schemas.GOLD_PARTIALS,
    GOLD_DAILY_STORED: schemas.GOLD_DAILY_STORED,
    ERASURE_REQUESTS: schemas.ERASURE_REQUESTS,
    CHARGEBACKS: schemas.CHARGEBACKS,
    FX_RATES: schemas.FX_RATES,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` in an export directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(get_table_path(data_dir, table_name))
    )
