"""Alerts for users who make many transactions within a sliding ten-minute window.

Rows are counted no matter how late they arrive, so a state store could never evict a window. The
counts are kept in a date-partitioned table instead, and each micro-batch recomputes only the
affected users and dates.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.times import slot_start, time_slot
from assayline.operators.skew import prefilter_by_keys
from assayline.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from assayline.sources.lake import Lake
from assayline.sources.tables import Table, expand_date_partitions
from assayline.streaming.epochs import Epoch, EpochJob

MIN_TRANSACTIONS = 5
WINDOW_MINUTES = 10
SLIDE_MINUTES = 5

VELOCITY_ALERTS = schema(
    user_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    tx_count=LONG,
    currency_count=LONG,
    window_date=DATE,
)

_SLOT_COUNTS = schema(
    user_id=STRING, currency=STRING, slot_start=TIMESTAMP, tx_count=LONG, slot_date=DATE
)


def velocity_alerts_table(lake: Lake) -> Table:
    return lake.gold_table("velocity_alerts", VELOCITY_ALERTS, "window_date")


def start_velocity_alerts(
    lake: Lake, min_transactions: int = MIN_TRANSACTIONS
) -> list[StreamingQuery]:
    """Maintain one alert per user and window with at least ``min_transactions`` transactions."""
    job = EpochJob(lake, "velocity_alerts")
    transactions = job.follow(lake.silver).select("user_id", "currency", "event_ts_utc")
    stage_fn = partial(_stage_batch, lake, min_transactions)
    return [job.start(transactions, stage_fn)]


def _stage_batch(
    lake: Lake, min_transactions: int, batch: DataFrame, epoch: Epoch
) -> None:
    slots_table = lake.table("state/velocity_slots", _SLOT_COUNTS, "slot_date")
    alerts_table = velocity_alerts_table(lake)

    new_counts = epoch.append(slots_table, _count_by_slot(batch)).read()
    dates = alerts_table.partitions_of(
        _with_windows(new_counts.select("slot_start").distinct())
    )
    # A window that starts just before midnight extends into the next day's partition.
    existing_counts = slots_table.read_partitions(
        expand_date_partitions(dates, after=1)
    )
    counts = new_counts.union(
        prefilter_by_keys(existing_counts, new_counts, ["user_id"])
    )
    # Even a hot user has few count rows, so shuffle once by user before expanding into windows.
    updated_alerts = (
        _with_windows(counts.repartition("user_id"))
        .filter(alerts_table.in_partitions(dates))
        .groupBy("user_id", "window_start", "window_end", "window_date")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.count_distinct("currency").alias("currency_count"),
        )
        .filter(F.col("tx_count") >= min_transactions)
    )
    existing_alerts = prefilter_by_keys(
        alerts_table.read_partitions(dates), new_counts, ["user_id"]
    )
    epoch.revise(alerts_table, existing_alerts, updated_alerts)


def _count_by_slot(transactions: DataFrame) -> DataFrame:
    slot_duration = timedelta(minutes=SLIDE_MINUTES)
    start = slot_start(time_slot("event_ts_utc", slot_duration), slot_duration)
    return (
        transactions.groupBy("user_id", "currency", start.alias("slot_start"))
        .agg(F.count("*").alias("tx_count"))
        .withColumn("slot_date", F.to_date("slot_start"))
    )


def _with_windows(counts: DataFrame) -> DataFrame:
    window = F.window(
        "slot_start", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
    )
    return counts.withColumn("window", window).withColumns(
        {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "window_date": F.to_date("window.start"),
        }
    )
