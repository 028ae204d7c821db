"""Clean transactions and validate them against an ordered list of rules."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.money import is_finite
from assayline.functions.times import parse_iso_time, parse_legacy_time
from assayline.schemas import TRANSACTION
from assayline.settings import ValidationRules

STRICT_REASONS = ("AMOUNT_NOT_FINITE", "TIMESTAMP_IN_FUTURE")

# How far event time may be ahead of ingestion time in strict mode.
MAX_CLOCK_SKEW = timedelta(hours=2)


def is_blank(column_name: str) -> Column:
    """Check whether a string column is null or empty."""
    return F.coalesce(F.col(column_name), F.lit("")) == ""


def build_rejection_conditions(
    rules: ValidationRules = ValidationRules(),
) -> dict[str, Column]:
    """Map each rejection reason, in priority order, to its condition on a cleaned row.

    A row fails a rule if the condition is true; false and null both pass. A NaN amount passes the
    standard rules because Spark orders it above every number.
    """
    conditions = {
        "MISSING_TRANSACTION_ID": is_blank("transaction_id"),
        "MISSING_USER_ID": is_blank("user_id"),
        "AMOUNT_NULL": F.isnull("amount"),
        "AMOUNT_NON_POSITIVE": F.col("amount") <= 0,
        "CURRENCY_INVALID": ~F.col("currency").isin(*rules.currencies).eqNullSafe(True),
        "TIMESTAMP_INVALID": F.isnull("event_ts_utc"),
    }
    if rules.strict:
        is_future = F.col("event_ts_utc") > F.col("ingested_at") + MAX_CLOCK_SKEW
        conditions.update(zip(STRICT_REASONS, (~is_finite("amount"), is_future)))
    return conditions


def clean(
    transactions: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Trim spaces from the IDs and currency, uppercase the currency and add ``event_ts_utc``."""
    return transactions.withColumns(
        {
            "transaction_id": F.trim("transaction_id"),
            "user_id": F.trim("user_id"),
            "currency": F.upper(F.trim("currency")),
            "event_ts_utc": _parse_event_time_utc(rules),
        }
    )


def validate_transactions(
    transactions: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Clean every row and add ``validation_reason`` (null if it is valid) and ``event_date``.

    Valid rows derive ``event_date`` from the UTC event time. Rejected rows derive it from the
    source timestamp, without converting from the source time zone.
    """
    reasons = [
        F.when(condition, reason)
        for reason, condition in build_rejection_conditions(rules).items()
    ]
    validated_df = clean(transactions, rules).withColumn(
        "validation_reason", F.coalesce(*reasons)
    )
    event_ts = F.col("event_ts_utc")
    if rules.source_timezone != "UTC":
        event_ts = F.when(F.isnull("validation_reason"), event_ts).otherwise(
            _parse_source_time(rules)
        )
    return validated_df.withColumn("event_date", F.to_date(event_ts))


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping ``validation_reason``."""
    return validated_df.filter(F.isnull("validation_reason")).drop("validation_reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows, with the five transaction fields as JSON in ``raw_payload``."""
    payload = F.to_json(F.struct(*TRANSACTION.names), {"ignoreNullFields": "true"})
    return validated_df.filter(F.isnotnull("validation_reason")).withColumn(
        "raw_payload", payload
    )


def split(
    transactions: DataFrame, rules: ValidationRules = ValidationRules()
) -> tuple[DataFrame, DataFrame]:
    """Split a table or stream into valid and rejected rows. Each row is in exactly one output."""
    validated_df = validate_transactions(transactions, rules)
    return filter_valid(validated_df), filter_rejected(validated_df)


def get_valid_rows(
    transactions: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Return the cleaned rows that pass every rule, with ``event_date`` added."""
    return filter_valid(validate_transactions(transactions, rules))


def _parse_source_time(rules: ValidationRules) -> Column:
    iso_ts = parse_iso_time("timestamp")
    return (
        F.coalesce(iso_ts, parse_legacy_time("timestamp"))
        if rules.legacy_times
        else iso_ts
    )


def _parse_event_time_utc(rules: ValidationRules) -> Column:
    if rules.source_timezone == "UTC":
        return _parse_source_time(rules)
    return F.to_utc_timestamp(_parse_source_time(rules), rules.source_timezone)
