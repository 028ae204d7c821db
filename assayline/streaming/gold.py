"""Silver to Gold: one query keeps both the aggregates and the leaderboards up to date."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.money import to_amount
from assayline.operators import gold
from assayline.operators.skew import prefilter_by_keys
from assayline.schemas import CENTS, DATE, LONG, STRING, schema
from assayline.session import cached, run_concurrently
from assayline.sources.lake import Lake
from assayline.sources.tables import Table
from assayline.streaming.epochs import Epoch, EpochJob
from assayline.streaming.queries import observe_arrivals

_SUMS = schema(
    event_date=DATE, currency=STRING, cents=CENTS, tx_count=LONG, finite_count=LONG
)
_DAYS = schema(_SUMS, unique_users=LONG, distinct_users=LONG)

# Per-micro-batch increments to each user's daily totals.
_USER_DAYS = schema(_SUMS, user_id=STRING)
_USER_DAY = (*gold.DAILY_KEYS, "user_id")


def start_gold(lake: Lake) -> list[StreamingQuery]:
    """Stream Silver to Gold in one ``gold_mode`` or in ``both``. Late rows are never dropped.

    ``daily`` adds each micro-batch to running totals and upserts the affected dates. Each Silver
    row is read once, and is reprocessed only if a repair rewrites its date partition.

    ``per_batch`` appends each batch's own aggregates. Its totals can be summed across batches, but
    its leaderboards cannot. A null ``batch_id`` defaults to the micro-batch ID.
    """
    builders_by_mode = {"daily": [_prepare_daily], "per_batch": [_prepare_per_batch]}
    builders_by_mode["both"] = builders_by_mode["daily"] + builders_by_mode["per_batch"]
    # Prepare all queries first, so that none starts if one cannot stream from Silver.
    start_fns = [builder(lake) for builder in builders_by_mode[lake.settings.gold_mode]]
    return [start_fn() for start_fn in start_fns]


def _prepare_daily(lake: Lake) -> Callable[[], StreamingQuery]:
    job = EpochJob(lake, "gold", f"{lake.checkpoint('gold')}/daily_totals")
    df = _with_arrival_metrics(
        job.follow(lake.silver, can_start_over=True), *_USER_DAY, "amount"
    )
    user_days = Table(lake.spark, f"{job.checkpoint.path}/user_days", _USER_DAYS)
    return partial(
        job.start, df, partial(_stage_days, lake, user_days, job.starts_over())
    )


def _prepare_per_batch(lake: Lake) -> Callable[[], StreamingQuery]:
    job = EpochJob(lake, "gold_per_batch", f"{lake.checkpoint('gold')}/per_batch")
    df = _with_arrival_metrics(
        job.follow(lake.silver), "batch_id", *_USER_DAY, "amount"
    )
    return partial(job.start, df, partial(_stage_partials, lake))


def _with_arrival_metrics(silver: DataFrame, *columns: str) -> DataFrame:
    return observe_arrivals(
        silver.select(*columns, "ingested_at"), "ingested_at"
    ).select(*columns)


def _stage_partials(lake: Lake, batch: DataFrame, epoch: Epoch) -> None:
    top_n = lake.settings.leaderboard_depth
    batch = batch.fillna(epoch.number, "batch_id")
    with cached(gold.user_totals(batch, gold.PER_BATCH_KEYS)) as totals:
        if totals.count():
            aggregates = gold.aggregate_user_totals(totals, gold.PER_BATCH_KEYS)
            top_users = gold.top_users(totals, top_n, gold.PER_BATCH_KEYS)
            run_concurrently(
                lake.spark,
                lambda: epoch.append(lake.aggregates_per_batch, aggregates),
                lambda: epoch.append(lake.top_users_per_batch, top_users),
            )


def _stage_days(
    lake: Lake,
    user_days: Table,
    rewrites: Mapping[str, list[str]],
    batch: DataFrame,
    epoch: Epoch,
) -> None:
    reset_dates = {
        date
        for name in epoch.first_seen("rewrites", rewrites)
        for date in rewrites[name]
    }
    is_reset_date = user_days.in_partitions(reset_dates).eqNullSafe(True)

    with cached(gold.user_totals(batch)) as batch_totals:
        min_amounts = batch_totals.groupBy(user_days.partition_name()).agg(
            F.min(to_amount("cents"))
        )
        min_amount_by_date = dict(min_amounts.collect())
        dates = {*min_amount_by_date, *reset_dates}
        incremental_dates = (dates - reset_dates) & set(user_days.partitions())
        has_decrease = any(min_amount_by_date[date] < 0 for date in incremental_dates)
        totals = _get_top_user_candidates(
            lake, user_days, batch_totals, incremental_dates, has_decrease, epoch
        )

        def stage_aggregates() -> None:
            increments = gold.sum_by_group(batch_totals).drop("distinct_users")
            new_user_count = F.count_if(F.col("is_new") & F.isnotnull("user_id"))
            new_users = totals.groupBy(*gold.DAILY_KEYS).agg(
                new_user_count.alias("distinct_users")
            )
            daily_totals = (
                epoch.recall("days", _DAYS)
                .filter(~is_reset_date)
                .unionByName(increments, allowMissingColumns=True)
                .unionByName(new_users, allowMissingColumns=True)
                .groupBy(*gold.DAILY_KEYS)
                .agg(*gold.sum_columns(*_DAYS.names[2:]))
            )
            updated = epoch.remember("days", _DAYS, daily_totals).filter(
                user_days.in_partitions(dates)
            )
            epoch.replace(
                lake.aggregates_daily, gold.with_amount_metrics(updated), dates
            )

        def stage_state() -> None:
            if reset_dates:
                epoch.replace(
                    user_days, batch_totals.filter(is_reset_date), reset_dates
                )
            epoch.append(user_days, batch_totals.filter(~is_reset_date))

        top_users = gold.top_users(totals, lake.settings.leaderboard_depth)
        stage_top_users = partial(epoch.replace, lake.top_users_daily, top_users, dates)
        run_concurrently(lake.spark, stage_aggregates, stage_top_users, stage_state)


def _get_top_user_candidates(
    lake: Lake,
    user_days: Table,
    batch_totals: DataFrame,
    incremental_dates: Collection[str],
    has_decrease: bool,
    epoch: Epoch,
) -> DataFrame:
    """Return updated daily totals for the users who could appear on the leaderboard.

    Candidates are the current top users and the users in this micro-batch. Any other user can move
    up only if a total has decreased, which requires a negative amount. ``is_new`` flags users seen
    for the first time that day.
    """
    batch_totals = batch_totals.withColumn("is_new", F.lit(True))
    if not incremental_dates:
        return batch_totals
    history = user_days.read_partitions(incremental_dates)
    if not has_decrease:
        top_users = lake.top_users_daily.read_partitions(incremental_dates).select(
            *_USER_DAY
        )
        history = prefilter_by_keys(
            history, top_users.union(batch_totals.select(*_USER_DAY)), _USER_DAY
        )
    totals = (
        batch_totals.unionByName(history.withColumn("is_new", F.lit(False)))
        .groupBy(*_USER_DAY)
        .agg(*gold.sum_columns(*_SUMS.names[2:]), F.every("is_new").alias("is_new"))
    )
    return epoch.materialize(totals)
