"""Track which rejected transactions were resubmitted and accepted within a day.

A stream-stream join would need a watermark to emit rejections that are never recovered, and would
then drop rows from the lagging stream. Instead, both sides are stored partitioned by arrival date,
and each micro-batch rejoins only its own transaction IDs in the partitions it can affect.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.times import seconds_between
from assayline.operators.skew import join_lookup, prefilter_by_keys
from assayline.operators.validation import is_blank
from assayline.schemas import BOOLEAN, DATE, DOUBLE, STRING, TIMESTAMP, schema
from assayline.sources.lake import Lake
from assayline.sources.tables import Table, expand_date_partitions
from assayline.streaming.epochs import Epoch, EpochJob

RECOVERY_WINDOW_DAYS = 1

_REJECTION = schema(
    transaction_id=STRING, validation_reason=STRING, rejected_at=TIMESTAMP
)
_ACCEPTANCES = schema(transaction_id=STRING, accepted_at=TIMESTAMP, arrival_date=DATE)

RECOVERIES = schema(
    _REJECTION,
    recovered=BOOLEAN,
    accepted_at=TIMESTAMP,
    wait_seconds=DOUBLE,
    arrival_date=DATE,
)


def recoveries_table(lake: Lake) -> Table:
    return lake.gold_table("reject_recoveries", RECOVERIES, "arrival_date")


def start_reject_recovery(lake: Lake) -> list[StreamingQuery]:
    """Maintain one outcome per rejection. Pending rejections are reported as not recovered."""
    job = EpochJob(lake, "reject_recovery")
    accepted = job.follow(lake.silver).select("transaction_id", "ingested_at")
    rejected = job.follow(lake.quarantine).select(
        *accepted.columns, "validation_reason"
    )
    transactions = (
        rejected.unionByName(accepted, allowMissingColumns=True)
        .filter(~is_blank("transaction_id"))
        .withColumn("arrival_date", F.to_date("ingested_at"))
    )
    return [job.start(transactions, partial(_stage_batch, lake), cache=True)]


def _stage_batch(lake: Lake, batch: DataFrame, epoch: Epoch) -> None:
    acceptances = lake.table("state/acceptances", _ACCEPTANCES, "arrival_date")
    recoveries = recoveries_table(lake)
    is_rejected = F.isnotnull("validation_reason")

    accepted = batch.filter(~is_rejected).withColumnRenamed(
        "ingested_at", "accepted_at"
    )
    staged_acceptances = epoch.append(acceptances, accepted)
    rejected = batch.filter(is_rejected).withColumnRenamed("ingested_at", "rejected_at")
    rejected = epoch.materialize(rejected)
    dates = {
        *recoveries.partitions_of(rejected),
        *expand_date_partitions(
            staged_acceptances.partitions(), before=RECOVERY_WINDOW_DAYS
        ),
    }

    prior_outcomes = prefilter_by_keys(recoveries.read_partitions(dates), batch)
    rejections = rejected.union(prior_outcomes.select(*rejected.columns))
    prior_acceptances = acceptances.read_partitions(
        expand_date_partitions(dates, after=RECOVERY_WINDOW_DAYS)
    )
    # The sets stay small: an ID appears in Silver once, or a few times with bounded deduplication.
    accepted_times = (
        prefilter_by_keys(
            staged_acceptances.read().union(prior_acceptances), rejections
        )
        .groupBy("transaction_id")
        .agg(F.collect_set("accepted_at").alias("times"))
    )
    joined = join_lookup(
        rejections, epoch.materialize(accepted_times), ["transaction_id"], "left"
    )
    epoch.revise(
        recoveries, prior_outcomes, _compute_recovery_outcomes(joined).distinct()
    )


def _compute_recovery_outcomes(rejections: DataFrame) -> DataFrame:
    rejected_at = F.col("rejected_at")
    deadline = rejected_at + timedelta(days=RECOVERY_WINDOW_DAYS)
    times_in_window = F.filter("times", lambda ts: ts.between(rejected_at, deadline))
    return (
        rejections.withColumn("accepted_at", F.array_min(times_in_window))
        .withColumn("recovered", F.isnotnull("accepted_at"))
        .withColumn("wait_seconds", seconds_between(rejected_at, "accepted_at"))
        .drop("times")
    )
