"""Alert on the first transaction that takes a user's daily volume over the limit."""

from collections.abc import Mapping
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.money import (
    add_cents,
    apply_per_part,
    cents,
    is_finite,
    sum_cents,
    to_amount,
)
from assayline.operators.dedup import deduplicate_by_key
from assayline.operators.ordering import with_running_sums, with_range_bucket
from assayline.operators.skew import join_lookup, prefilter_by_keys
from assayline.schemas import CENTS, DATE, DOUBLE, LONG, STRING, schema
from assayline.sources.lake import Lake
from assayline.sources.tables import Table
from assayline.streaming.epochs import Epoch, EpochJob

# Daily limits in units of each currency.
DEFAULT_LIMIT = 5_000
LIMITS_BY_CURRENCY = {"ARS": 5_000_000}

_USER_DAY_SCHEMA = schema(event_date=DATE, currency=STRING, user_id=STRING)
_USER_DAY_KEYS = _USER_DAY_SCHEMA.names
_ARRIVAL_ORDER = ("batch_id", "ingested_at", "transaction_id")

BREACHES_SCHEMA = schema(
    _USER_DAY_SCHEMA,
    transaction_id=STRING,
    batch_id=LONG,
    running_amount=DOUBLE,
    running_count=LONG,
)

# Per-micro-batch increments to each user's daily totals.
_SPENDING_SCHEMA = schema(
    _USER_DAY_SCHEMA, cents=CENTS, positive_cents=CENTS, count=LONG
)


def get_breaches_table(lake: Lake) -> Table:
    return lake.gold_table("daily_limit_breaches", BREACHES_SCHEMA)


def start_daily_limits(
    lake: Lake,
    limits: Mapping[str, int] = LIMITS_BY_CURRENCY,
    default_limit: int = DEFAULT_LIMIT,
) -> list[StreamingQuery]:
    """Append at most one alert per user, day and currency, processing rows in arrival order."""
    job = EpochJob(lake, "daily_limits")
    currency_limits = [
        F.when(F.col("currency") == code, limit) for code, limit in limits.items()
    ]
    limit = F.coalesce(*currency_limits, F.lit(default_limit))
    transactions = job.follow(lake.silver).filter(is_finite("amount"))
    transactions = transactions.select(*_USER_DAY_KEYS, *_ARRIVAL_ORDER, "amount")
    stage_fn = partial(_stage_batch, lake, limit)
    return [job.start(transactions, stage_fn, cache=True)]


def _stage_batch(lake: Lake, limit: Column, batch: DataFrame, epoch: Epoch) -> None:
    spending = lake.table("state/daily_spending", _SPENDING_SCHEMA)
    breaches = get_breaches_table(lake)
    batch_totals = batch.groupBy(*_USER_DAY_KEYS).agg(
        sum_cents("amount").alias("cents"),
        sum_cents("amount", where=F.col("amount") > 0).alias("positive_cents"),
        F.count("*").alias("count"),
    )
    staged = epoch.append(spending, batch_totals)
    dates = staged.partitions()
    opening_totals = (
        prefilter_by_keys(
            spending.read_partitions(dates), staged.read(), _USER_DAY_KEYS
        )
        .groupBy(*_USER_DAY_KEYS)
        .agg(
            add_cents("cents").alias("opening_cents"),
            F.sum("count").alias("opening_count"),
        )
    )
    prior_breaches = prefilter_by_keys(
        breaches.read_partitions(dates), staged.read(), _USER_DAY_KEYS
    )

    # Only the few groups that could exceed their limit need their rows sorted.
    candidates = (
        staged.read()
        .join(opening_totals, _USER_DAY_KEYS, "left")
        .fillna(0, "opening_count")
        .withColumn("opening_cents", apply_per_part(F.zeroifnull, "opening_cents"))
        .filter(
            to_amount(apply_per_part(add, "opening_cents", "positive_cents")) > limit
        )
        .join(prior_breaches, _USER_DAY_KEYS, "left_anti")
        .select(*opening_totals.columns)
    )
    df = join_lookup(batch, epoch.materialize(candidates), _USER_DAY_KEYS)
    df = df.withColumns({"cents": cents("amount"), "count": F.lit(1)})
    df = epoch.materialize(with_range_bucket(df, [*_USER_DAY_KEYS, *_ARRIVAL_ORDER]))

    running_amount = to_amount(apply_per_part(add, "opening_cents", "running_cents"))
    over_limit = (
        with_running_sums(
            df, _USER_DAY_KEYS, _ARRIVAL_ORDER, F.col("band"), ["cents", "count"]
        )
        .filter(running_amount > limit)
        .withColumn("running_amount", running_amount)
        .withColumn("running_count", F.col("opening_count") + F.col("running_count"))
    )
    epoch.append(
        breaches, deduplicate_by_key(over_limit, _USER_DAY_KEYS, ["running_count"])
    )
