"""Plans that report on data quality and feed health."""

from pyspark.sql import DataFrame, SparkSession

from assayline.reports import quality, timeliness, topic
from assayline.sources.export import (
    BRONZE,
    OFFSET_COMMITS,
    QUARANTINE,
    SILVER,
    TOPIC,
    read_table,
)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew and length per Bronze column and ingestion date."""
    return quality.profile_columns(read_table(spark, data_dir, BRONZE))


def rule_failure_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's Bronze rows by all the validation rules they fail, not only the first."""
    return quality.count_rule_overlap(read_table(spark, data_dir, BRONZE))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose valid duplicates in Bronze have conflicting values."""
    return quality.find_conflicting_duplicates(read_table(spark, data_dir, BRONZE))


def silver_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver rows with invalid amounts, wrong partitions, or untrimmed or duplicate IDs."""
    return quality.find_integrity_issues(read_table(spark, data_dir, SILVER))


def reject_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rejection rate per reason, flagging rates that have doubled."""
    return quality.compute_reject_rates(
        read_table(spark, data_dir, QUARANTINE), read_table(spark, data_dir, SILVER)
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 rejected payloads per reason."""
    return quality.sample_payloads(read_table(spark, data_dir, QUARANTINE))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send each day, including undeclared ones."""
    return topic.field_usage(read_table(spark, data_dir, TOPIC))


def topic_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that ingestion would silently skip."""
    return topic.find_missing_offsets(
        read_table(spark, data_dir, TOPIC), read_table(spark, data_dir, OFFSET_COMMITS)
    )


def topic_reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag per partition at each offset commit."""
    return topic.compute_consumer_lag(
        read_table(spark, data_dir, TOPIC), read_table(spark, data_dir, OFFSET_COMMITS)
    )


def ingest_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of event-to-ingestion lag per ingestion hour."""
    return timeliness.compute_hourly_lag(read_table(spark, data_dir, SILVER))


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and transactions that watermark delays from 10 minutes to a day would drop."""
    return timeliness.evaluate_watermark_delays(read_table(spark, data_dir, BRONZE))


def dedup_horizon_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate transactions that deduplication TTLs from 1 to 72 hours would miss."""
    return timeliness.evaluate_dedup_ttls(read_table(spark, data_dir, BRONZE))


def sender_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical lag in hours per timestamp format to detect producers using local time."""
    return timeliness.estimate_clock_offsets(read_table(spark, data_dir, BRONZE))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than 30 minutes, with the number of rows each one delayed."""
    return timeliness.outages(
        read_table(spark, data_dir, SILVER), read_table(spark, data_dir, QUARANTINE)
    )
