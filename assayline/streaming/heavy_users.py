"""Detect weekly heavy hitters using state that does not grow with the number of users."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.times import period_start
from assayline.schemas import DATE, LONG, STRING, schema
from assayline.sources.lake import Lake
from assayline.sources.tables import Table
from assayline.streaming.epochs import Epoch, EpochJob

# A frequent-items sketch of this size has a count error below 0.1% of a week's rows, so a 0.75%
# threshold reports every user with at least 1% of the rows and none with less than 0.5%.
_TRACKED_USERS = 3_000
_MIN_REPORTED_SHARE = 0.0075

# At most this many users can each account for 0.5% of the rows.
_MAX_CANDIDATE_USERS = 200

HEAVY_USERS = schema(
    week_start=DATE, user_id=STRING, approx_tx_count=LONG, week_rows=LONG
)


def heavy_users_table(lake: Lake) -> Table:
    return lake.gold_summary("heavy_users_weekly", HEAVY_USERS, "week_start")


def start_heavy_users(lake: Lake) -> list[StreamingQuery]:
    """Maintain one sketch per week in the state store and overwrite the weeks with new rows."""
    job = EpochJob(lake, "heavy_users")
    top_users = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(_MAX_CANDIDATE_USERS),
        F.lit(_TRACKED_USERS),
    )
    weeks = (
        job.follow(lake.silver)
        .groupBy(period_start("event_date", "WEEK").alias("week_start"))
        .agg(F.count("*").alias("week_rows"), top_users.alias("leaders"))
    )
    stage_fn = partial(_stage_batch, heavy_users_table(lake))
    return [job.start(weeks, stage_fn, output_mode="update", cache=True)]


def _stage_batch(table: Table, weeks: DataFrame, epoch: Epoch) -> None:
    heavy_users = weeks.select(
        "week_start",
        "week_rows",
        F.inline("leaders").alias("user_id", "approx_tx_count"),
    ).filter(F.col("approx_tx_count") >= _MIN_REPORTED_SHARE * F.col("week_rows"))
    epoch.replace(table, heavy_users, table.partitions_of(weeks))
