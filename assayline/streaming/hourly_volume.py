"""Hourly volume per currency, emitted once the lateness cutoff reaches the end of the hour.

This is an optional output of the Silver job, because only that job tracks the cutoff. If another
writer delivers a batch in parts, a later part can still contain rows for a finalized hour. These
are appended as an extra aggregate row, so an hour's rows always sum to what Silver accepted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.money import add_cents, sum_cents, to_amount
from assayline.schemas import CENTS, DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from assayline.sources.lake import Lake
from assayline.sources.tables import Table
from assayline.streaming.epochs import Epoch

HOURLY_VOLUME = schema(
    hour_start=TIMESTAMP,
    currency=STRING,
    tx_count=LONG,
    total_amount=DOUBLE,
    event_date=DATE,
)

# Hourly windows that were open at the start of an epoch or updated by it, with its final cutoff.
_RECENT_HOURS = schema(
    hour_start=TIMESTAMP,
    currency=STRING,
    tx_count=LONG,
    cents=CENTS,
    cutoff_ts=TIMESTAMP,
)


def hourly_volume_table(lake: Lake) -> Table:
    return lake.gold_summary("volume_hourly", HOURLY_VOLUME)


def stage_finalized_hours(
    lake: Lake, accepted: DataFrame, next_cutoff: Column, epoch: Epoch
) -> None:
    """Add accepted rows to the open hourly windows and emit those that end by ``next_cutoff``."""
    previous_state = epoch.recall("hours", _RECENT_HOURS)
    hour_end = F.col("hour_start") + timedelta(hours=1)

    batch_totals = accepted.groupBy(
        F.date_trunc("hour", "event_ts_utc").alias("hour_start"), "currency"
    ).agg(F.count("*").alias("tx_count"), sum_cents("amount").alias("cents"))
    totals = (
        batch_totals.unionByName(
            previous_state.filter(hour_end > F.col("cutoff_ts")).drop("cutoff_ts")
        )
        .groupBy("hour_start", "currency")
        .agg(F.sum("tx_count").alias("tx_count"), add_cents("cents").alias("cents"))
        .withColumn("cutoff_ts", next_cutoff)
    )

    finalized = epoch.remember("hours", _RECENT_HOURS, totals).filter(
        hour_end <= F.col("cutoff_ts")
    )
    output_columns = {
        "total_amount": to_amount("cents"),
        "event_date": F.to_date("hour_start"),
    }
    epoch.append(hourly_volume_table(lake), finalized.withColumns(output_columns))
