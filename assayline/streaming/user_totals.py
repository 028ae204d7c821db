"""Lifetime totals and the latest transaction per user and currency."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.money import sum_cents, to_amount
from assayline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from assayline.sources.lake import Lake
from assayline.sources.user_tables import UserTable
from assayline.streaming.epochs import Epoch, EpochJob
from assayline.streaming.queries import configure_state_store

_KEY_COLUMNS = ("user_id", "currency")

USER_TOTALS = schema(
    user_id=STRING,
    currency=STRING,
    tx_count=LONG,
    amount_sum=DOUBLE,
    active_days=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    last_transaction_id=STRING,
)


def user_totals_table(lake: Lake) -> UserTable:
    return UserTable(lake, "user_totals", USER_TOTALS, _KEY_COLUMNS)


def compute_lifetime_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame into lifetime totals per user and currency.

    The state for each key grows only with its number of active days.
    """
    latest = F.max(F.struct("event_ts_utc", "transaction_id"))
    return transactions.groupBy(*_KEY_COLUMNS).agg(
        F.count("*").alias("tx_count"),
        to_amount(sum_cents("amount")).alias("amount_sum"),
        F.size(F.collect_set("event_date")).cast("long").alias("active_days"),
        F.min("event_ts_utc").alias("first_ts"),
        latest["event_ts_utc"].alias("last_ts"),
        latest["transaction_id"].alias("last_transaction_id"),
    )


def start_user_totals(lake: Lake) -> list[StreamingQuery]:
    """Aggregate Silver in the state store and upsert the totals that each micro-batch changes."""
    job = EpochJob(lake, "user_totals")
    configure_state_store(lake.spark)
    totals = compute_lifetime_totals(job.follow(lake.silver))
    stage_fn = partial(_stage_batch, user_totals_table(lake))
    return [job.start(totals, stage_fn, output_mode="update", cache=True)]


def _stage_batch(table: UserTable, changed: DataFrame, epoch: Epoch) -> None:
    table.upsert(epoch, changed, epoch.number)
