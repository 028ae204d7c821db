"""Reconciliation of Bronze row counts and amounts with downstream tables using control totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.money import add_cents, apply_per_part, sum_cents, to_amount
from assayline.operators import dedup, lateness
from assayline.operators.skew import join_materialized_lookup
from assayline.operators.validation import validate_transactions, filter_valid
from assayline.session import cached, materialize
from assayline.settings import ValidationRules
from assayline.sources.lake import Lake

_RECONCILIATION_KEY = ("batch_id", "currency", "fate")
_MAX_REPORTED_MISMATCHES = 10


class ReconciliationError(Exception):
    """Raised when the stored tables don't match the control totals computed from Bronze."""


def reconcile(lake: Lake) -> DataFrame:
    """Check Silver and quarantine against each row's expected outcome, derived from Bronze alone.

    The outcome (``fate``) is SILVER, QUARANTINE, LATE or DUPLICATE. Returns ``row_count`` and
    ``amount_sum`` per batch, currency and outcome, which add up to the Bronze totals. Run this
    after the Silver job has caught up using its default deduplication.

    Raises:
        ReconciliationError: If a count or sum in either table differs from the expected value.
    """
    rules = lake.settings.rules
    expected = _compute_expected_totals(lake)
    actual = _compute_totals(
        lake.silver.read().withColumn("fate", F.lit("SILVER")), rules
    ).union(
        _compute_totals(
            lake.quarantine.read().withColumn("fate", F.lit("QUARANTINE")), rules
        )
    )
    differences = _diff_totals(
        expected.filter(F.col("fate").isin("SILVER", "QUARANTINE")), actual
    )
    mismatches = differences.orderBy(*_RECONCILIATION_KEY).take(
        _MAX_REPORTED_MISMATCHES
    )
    if mismatches:
        details = "; ".join(
            f"{row.fate} lacks {row.row_count} rows and {row.cents.exact} cents"
            f" of batch {row.batch_id} in {row.currency}"
            for row in mismatches
        )
        raise ReconciliationError(details)
    return expected.select(
        *_RECONCILIATION_KEY, "row_count", to_amount("cents").alias("amount_sum")
    )


def _compute_expected_totals(lake: Lake) -> DataFrame:
    rules = lake.settings.rules
    columns = [*lake.silver.schema.names, "validation_reason"]
    with cached(
        validate_transactions(lake.bronze.read(), rules).select(*columns)
    ) as validated:
        high_water_marks = lateness.compute_high_water_marks(filter_valid(validated))
        watermarks = lateness.compute_watermarks(
            high_water_marks, lake.settings.lateness
        )
        classified = join_materialized_lookup(
            validated, watermarks, ["batch_id"], "left"
        ).withColumn(
            "fate",
            F.when(F.isnotnull("validation_reason"), "QUARANTINE")
            .when(lateness.is_late(), "LATE")
            .otherwise("DUPLICATE"),
        )
        # All valid, on-time rows start as DUPLICATE; the first arrivals' totals then move to SILVER.
        deduped_totals = _compute_totals(
            dedup.get_first_arrivals(classified.filter(F.col("fate") == "DUPLICATE")),
            rules,
        )
        totals = _diff_totals(_compute_totals(classified, rules), deduped_totals)
        totals = totals.union(deduped_totals.withColumn("fate", F.lit("SILVER")))
        return materialize(totals, "control-totals")


def _compute_totals(df: DataFrame, rules: ValidationRules) -> DataFrame:
    currency = F.col("currency")
    currency_group = F.when(currency.isin(*rules.currencies), currency).otherwise(
        "OTHER"
    )
    return (
        df.withColumn("currency", currency_group)
        .groupBy(*_RECONCILIATION_KEY)
        .agg(F.count("*").alias("row_count"), sum_cents("amount").alias("cents"))
    )


def _diff_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Subtract the ``right`` totals from ``left`` and return the nonzero differences."""
    negated = right.select(
        *_RECONCILIATION_KEY, -F.col("row_count"), apply_per_part(F.negate, "cents")
    )
    # Oversized amounts are summed as doubles, so allow for floating-point error.
    tolerance = F.sum(F.abs("cents.oversized")) * 1e-9
    amount_differs = (F.col("cents.exact") != 0) | (
        F.abs("cents.oversized") > F.col("rounding")
    )
    return (
        left.union(negated)
        .groupBy(*_RECONCILIATION_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            add_cents("cents").alias("cents"),
            tolerance.alias("rounding"),
        )
        .filter((F.col("row_count") != 0) | amount_differs)
        .drop("rounding")
    )
