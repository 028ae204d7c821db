"""Data quality reports: column profiles, rejections, integrity and conflicting duplicates."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import sum_or_zero
from assayline.functions.money import is_finite
from assayline.operators.skew import join_materialized_lookup
from assayline.operators.validation import (
    clean,
    build_rejection_conditions,
    get_valid_rows,
)
from assayline.schemas import STRING, TRANSACTION
from assayline.settings import ValidationRules

BASELINE_DAYS = 7
SAMPLE_SIZE = 25

_WHITE_SPACE = " \t\r\n"


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew and length for each raw field per ingestion date.

    All metrics are derived from value counts computed in a single scan.
    """

    def build_unpivot_struct(name: str) -> Column:
        is_text = TRANSACTION[name].dataType == STRING
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if is_text else F.lit(None)).cast("string").alias("text"),
            (F.lit(None) if is_text else F.col(name)).cast("double").alias("number"),
        )

    value_count = F.col("count")
    is_null = F.isnull("text") & F.isnull("number")
    return (
        bronze.select(
            "ingestion_date",
            F.inline(F.array(*map(build_unpivot_struct, TRANSACTION.names))),
        )
        .groupBy("ingestion_date", "column_name", "text", "number")
        .count()
        .groupBy("ingestion_date", "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            sum_or_zero(F.when(is_null, value_count)).alias("null_count"),
            sum_or_zero(F.when(F.trim("text") == "", value_count)).alias("blank_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(value_count)).alias("top_value_rows"),
            F.max(F.char_length("text")).alias("max_length"),
        )
    )


def count_rule_overlap(
    bronze: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Count rows per ingestion date and combination of failed rules (NONE if all pass)."""
    reasons = [
        F.when(failed, reason)
        for reason, failed in build_rejection_conditions(rules).items()
    ]
    daily_row_count = F.sum("row_count").over(Window.partitionBy("ingestion_date"))
    return (
        clean(bronze, rules)
        .groupBy("ingestion_date", F.concat_ws(",", *reasons).alias("failed_rules"))
        .agg(F.count("*").alias("row_count"))
        .replace("", "NONE", "failed_rules")
        .withColumn("row_share", F.col("row_count") / daily_row_count)
    )


def find_conflicting_duplicates(
    bronze: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Find transactions whose valid duplicates conflict, and flag the fields that differ."""
    compared_columns = {
        "user": "user_id",
        "amount": "amount",
        "currency": "currency",
        "time": "event_ts_utc",
    }
    return (
        get_valid_rows(bronze, rules)
        .groupBy("transaction_id", *compared_columns.values())
        .agg(
            F.count("*").alias("copies"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copy_count"),
            F.count("*").alias("version_count"),
            *[
                (F.min(column) != F.max(column)).alias(f"{label}_differs")
                for label, column in compared_columns.items()
            ],
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(F.col("version_count") > 1)
    )


def find_integrity_issues(silver: DataFrame) -> DataFrame:
    """Find valid Silver rows that distort Gold, returning one row per transaction and finding.

    The findings are AMOUNT_NOT_FINITE, WRONG_PARTITION, PADDED_ID (an id with leading or trailing
    whitespace) and TWIN_ID (a duplicate transaction id, ignoring padding and ASCII case).
    """

    def trim_whitespace(name: str) -> Column:
        return F.btrim(name, F.lit(_WHITE_SPACE))

    trimmed_id = trim_whitespace("transaction_id")
    is_ascii = F.octet_length("transaction_id") == F.char_length("transaction_id")
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    normalized_id = F.when(is_ascii, F.lower(trimmed_id)).otherwise(
        F.translate(trimmed_id, string.ascii_uppercase, string.ascii_lowercase)
    )
    transactions = silver.select(
        "transaction_id",
        "user_id",
        "amount",
        "event_ts_utc",
        "event_date",
        normalized_id.alias("folded"),
    )
    duplicate_ids = transactions.groupBy("folded").count().filter(F.col("count") > 1)

    checks = {
        "AMOUNT_NOT_FINITE": ~is_finite("amount"),
        "WRONG_PARTITION": F.col("event_date") != F.to_date("event_ts_utc"),
        "PADDED_ID": (trimmed_id != F.col("transaction_id"))
        | (trim_whitespace("user_id") != F.col("user_id")),
        "TWIN_ID": F.isnotnull("count"),
    }
    findings = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    return join_materialized_lookup(
        transactions, duplicate_ids, ["folded"], "left"
    ).select(
        "transaction_id", F.explode(findings).alias("finding"), "user_id", "event_date"
    )


def compute_reject_rates(quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute daily reject rates per reason, flagging any over twice the preceding week's rate."""
    arrivals = quarantine.select("ingested_at", "validation_reason").unionByName(
        silver.select("ingested_at"), allowMissingColumns=True
    )
    counts = arrivals.groupBy(
        F.to_date("ingested_at").alias("day"), "validation_reason"
    ).count()

    # Each count contributes to its own day (age 0) and to the baselines of the following days.
    is_same_day = F.col("age") == 0
    day_window = Window.partitionBy("arrival_date")
    totals = (
        counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
        .groupBy(F.date_add("day", "age").alias("arrival_date"), "validation_reason")
        .agg(
            sum_or_zero(F.when(is_same_day, F.col("count"))).alias("rejected_rows"),
            sum_or_zero(F.when(~is_same_day, F.col("count"))).alias("rejected_before"),
        )
        .withColumn("day_rows", F.sum("rejected_rows").over(day_window))
        .withColumn("rows_before", F.sum("rejected_before").over(day_window))
    )

    def multiply_exact(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    is_spike = multiply_exact("rejected_rows", "rows_before") > 2 * multiply_exact(
        "rejected_before", "day_rows"
    )
    return totals.filter(
        F.isnotnull("validation_reason") & (F.col("rejected_rows") > 0)
    ).select(
        "arrival_date",
        "validation_reason",
        "rejected_rows",
        "day_rows",
        F.try_divide("rejected_rows", "day_rows").alias("reject_rate"),
        F.try_divide("rejected_before", "rows_before").alias("baseline_rate"),
        is_spike.alias("spike"),
    )


def sample_payloads(quarantine: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the ``sample_size`` distinct payloads with the lowest SHA-256 digests per reason.

    The sample is deterministic, regardless of row order or duplicate rows.
    """
    payloads = quarantine.groupBy("validation_reason", "raw_payload").agg(
        F.count("*").alias("copy_count")
    )
    digest_window = Window.partitionBy("validation_reason").orderBy(
        F.sha2("raw_payload", 256)
    )
    sampled = payloads.withColumn(
        "sample_position", F.row_number().over(digest_window)
    ).filter(F.col("sample_position") <= sample_size)
    payload_counts = payloads.groupBy("validation_reason").agg(
        F.count("*").alias("reason_payloads")
    )
    return sampled.join(payload_counts, "validation_reason").select(
        "validation_reason",
        "sample_position",
        "raw_payload",
        "copy_count",
        "reason_payloads",
    )
