"""Sessionize each user's transactions. A gap of more than 30 minutes starts a new session.

The sessions table also serves as the job's state. It is partitioned by session end date, because
a new row cannot affect a session that ended more than the session gap before it. Each micro-batch
merges sessions only for the users it contains, and rewrites only the partitions that change.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from assayline.functions.times import time_slot
from assayline.operators.skew import prefilter_by_keys
from assayline.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from assayline.session import cached
from assayline.sources.lake import Lake
from assayline.sources.tables import Table
from assayline.streaming.epochs import Epoch, EpochJob

SESSION_GAP = timedelta(minutes=30)

SESSIONS = schema(
    user_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    tx_count=LONG,
    currency_count=LONG,
    currencies=ArrayType(STRING),
    end_date=DATE,
)


def sessions_table(lake: Lake) -> Table:
    return lake.gold_table("user_sessions", SESSIONS, "end_date")


def start_sessions(lake: Lake) -> list[StreamingQuery]:
    """Keep the sessions table up to date. A late row may extend a session or merge two."""
    job = EpochJob(lake, "sessions")
    transactions = job.follow(lake.silver).select("user_id", "currency", "event_ts_utc")
    return [job.start(transactions, partial(_stage_batch, sessions_table(lake)))]


def build_partial_sessions(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate transactions into partial sessions by user, currency and time slot.

    A slot is as long as the session gap, so its rows always belong to the same session. Even for
    a hot user, this leaves at most 48 rows per day and currency to sort.
    """
    slot = time_slot("event_ts_utc", SESSION_GAP).alias("slot")
    return (
        transactions.groupBy("user_id", "currency", slot)
        .agg(
            F.min("event_ts_utc").alias("session_start"),
            F.max("event_ts_utc").alias("session_end"),
            F.count("*").alias("tx_count"),
        )
        .withColumn("currencies", F.array("currency"))
        .drop("currency", "slot")
    )


def merge_sessions(partials: DataFrame) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    currencies = F.sort_array(F.array_distinct(F.flatten(F.collect_set("currencies"))))
    return (
        partials.withColumn(
            "opens", F.col("session_start") > max_prev_end + SESSION_GAP
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("tx_count").alias("tx_count"),
            currencies.alias("currencies"),
        )
        .withColumns(
            {
                "currency_count": F.size("currencies"),
                "end_date": F.to_date("session_end"),
            }
        )
        .drop("session")
    )


def _stage_batch(sessions: Table, batch: DataFrame, epoch: Epoch) -> None:
    with cached(build_partial_sessions(batch)) as partials:
        min_date_expr = F.to_date(F.min("session_start") - SESSION_GAP).cast("string")
        min_date = partials.agg(min_date_expr).first()[0]
        if min_date is None:
            return
        dates = [date for date in sessions.partitions() if date >= min_date]
        existing_df = prefilter_by_keys(
            sessions.read_partitions(dates), partials, ["user_id"]
        )
        with cached(existing_df):
            merged_df = merge_sessions(
                existing_df.select(*partials.columns).union(partials)
            )
            epoch.revise(sessions, existing_df, merged_df)
