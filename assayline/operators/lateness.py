"""Late data handling: a batch drops rows at or before the watermark set by earlier batches.

A batch's watermark depends only on ``batch_id`` and the event times. Replaying the same batches
therefore drops the same rows, regardless of how they are grouped into micro-batches.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.operators.skew import join_materialized_lookup, prefilter_by_keys
from assayline.schemas import LONG, TIMESTAMP, schema

HIGH_WATER_MARK_SCHEMA = schema(
    batch_id=LONG, newest_before=TIMESTAMP, newest_through=TIMESTAMP
)


def compute_high_water_marks(valid_df: DataFrame) -> DataFrame:
    """Compute the running max event time per batch, both excluding and including that batch."""
    # An unpartitioned window is safe here because there is only one row per batch.
    window = Window.orderBy("batch_id")
    max_ts = F.max("newest")
    return (
        valid_df.groupBy("batch_id")
        .agg(F.max("event_ts_utc").alias("newest"))
        .select(
            "batch_id",
            max_ts.over(window.rowsBetween(Window.unboundedPreceding, -1)).alias(
                "newest_before"
            ),
            max_ts.over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(
                "newest_through"
            ),
        )
    )


def compute_watermarks(high_water_marks: DataFrame, delay: timedelta) -> DataFrame:
    """Compute each batch's ``cutoff_ts``, which is null if no earlier batch had a valid row."""
    return high_water_marks.select(
        "batch_id", (F.col("newest_before") - delay).alias("cutoff_ts")
    )


def is_late() -> Column:
    """Return whether a row's event time is at or before its watermark. Never null."""
    return (F.col("event_ts_utc") <= F.col("cutoff_ts")).eqNullSafe(True)


def with_id_lost(late_rows: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``id_lost`` to late rows: true if the transaction id is missing from Silver."""
    silver_ids = (
        prefilter_by_keys(silver, late_rows).select("transaction_id").distinct()
    )
    lookup = silver_ids.withColumn("id_lost", F.lit(False))
    return join_materialized_lookup(
        late_rows, lookup, ["transaction_id"], "left"
    ).fillna(True, "id_lost")
