"""Bronze to Silver: validate, quarantine, drop late rows and deduplicate transactions."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.operators import dedup, lateness
from assayline.operators.skew import join_lookup, prefilter_by_keys
from assayline.operators.validation import (
    validate_transactions,
    filter_valid,
    filter_rejected,
)
from assayline.schemas import (
    ARRIVAL,
    LONG,
    SILVER,
    STRING,
    TIMESTAMP,
    TRANSACTION,
    schema,
)
from assayline.session import cached, run_concurrently
from assayline.sources.changes import recover_pending_changes
from assayline.sources.lake import Lake
from assayline.sources.tables import Table, create_empty_df
from assayline.streaming.epochs import Epoch, EpochJob
from assayline.streaming.hourly_volume import stage_finalized_hours
from assayline.streaming.queries import (
    await_queries,
    configure_state_store,
    observe_arrivals,
)

log = logging.getLogger(__name__)

ACCEPTED = "ACCEPTED"
DUPLICATE = "DUPLICATE"
LATE = "LATE"

BLOCKS = schema(transaction_id=STRING, blocked_until=TIMESTAMP)
_REACHED = schema(epoch=LONG)

# Maximum number of metric rows logged per micro-batch. The metrics table stores all of them.
_LOGGED_METRICS = 100


def start_silver(lake: Lake) -> list[StreamingQuery]:
    """Start the Silver job with the deduplication backend selected by ``dedup_store``.

    One query reads Bronze and commits its outputs and their metrics together. Both backends
    produce the same rows, determined only by the input batches.

    With ``table``, each micro-batch scans Silver's IDs, so it also sees rows written by a backfill
    or a merge. With ``state``, a second query tracks the IDs in Spark's state store, so the cost
    of a micro-batch does not grow with history. Bounded deduplication needs neither backend, since
    it retains only the last few hours of IDs.
    """
    recover_pending_changes(lake.silver)
    job = EpochJob(lake, "silver", _checkpoint_path(lake))
    query = job.start(
        _read_classified_stream(lake, job), partial(_stage_batch, lake), cache=True
    )
    if not _uses_state_store(lake):
        return [query]
    if not lake.settings.trigger_interval:
        await_queries([query])
    return [query, _start_id_store(lake)]


def start_quarantine(lake: Lake) -> list[StreamingQuery]:
    """Stream only the rejected rows and their counts. The full Silver job already does this."""
    job = EpochJob(lake, "quarantine", f"{lake.checkpoint('silver')}/quarantine")
    return [
        job.start(_read_classified_stream(lake, job), partial(_stage_rejected, lake))
    ]


def read_batch_outcomes(lake: Lake) -> DataFrame:
    """Return row counts by batch and outcome: accepted, late, duplicate or a rejection reason."""
    metrics = lake.batch_metrics.read()
    counts = metrics.groupBy("batch_id", "outcome").agg(
        F.sum("row_count").alias("row_count")
    )
    return counts.filter(F.col("row_count") != 0)


def _checkpoint_path(lake: Lake) -> str:
    return f"{lake.checkpoint('silver')}/{lake.settings.dedup_store}_{lake.settings.dedup_scope}"


def _read_classified_stream(lake: Lake, job: EpochJob) -> DataFrame:
    bronze_df = job.follow(lake.bronze).select(*TRANSACTION.names, *ARRIVAL.names)
    # Bronze files from other writers lack the arrival columns; default to the micro-batch time.
    now = F.current_timestamp()
    arrival_columns = {
        "batch_id": F.coalesce("batch_id", F.unix_millis(now)),
        "ingested_at": F.coalesce("ingested_at", now),
    }
    observed_df = observe_arrivals(
        bronze_df.withColumns(arrival_columns), "ingested_at"
    )
    return validate_transactions(observed_df, lake.settings.rules)


def _uses_state_store(lake: Lake) -> bool:
    return (
        lake.settings.dedup_store == "state" and lake.settings.dedup_scope == "global"
    )


def _candidates_table(lake: Lake) -> Table:
    """Return the table that holds the first on-time record per transaction ID in each epoch.

    The metrics count these records as duplicates until they are accepted into Silver.
    """
    path = f"{_checkpoint_path(lake)}/candidates"
    return Table(lake.spark, path, schema(SILVER, epoch=LONG), "epoch", spread=True)


def _start_id_store(lake: Lake) -> StreamingQuery:
    configure_state_store(lake.spark)
    job = EpochJob(lake, "silver_ids", f"{lake.checkpoint('silver')}/ids")
    ids = job.follow(_candidates_table(lake)).select(
        "transaction_id", "epoch", "ingested_at"
    )
    unseen = observe_arrivals(ids, "ingested_at").dropDuplicates(["transaction_id"])
    return job.start(unseen, partial(_stage_new_records, lake), cache=True)


def _stage_new_records(lake: Lake, unseen: DataFrame, epoch: Epoch) -> None:
    """Stage the first arrival of each new ID for Silver and adjust the metrics.

    ``dropDuplicates`` keeps an arbitrary row per ID, so the first arrival is looked up in the
    candidates table.
    """
    (start,) = epoch.recall("reached", _REACHED).first() or (0,)
    (end,) = epoch.remember(
        "reached", _REACHED, unseen.agg(F.max("epoch").alias("epoch"))
    ).first()
    candidates = _candidates_table(lake).read_partitions(
        [str(n) for n in range(start, end + 1)]
    )
    accepted_df = dedup.get_first_arrivals(
        candidates.join(unseen, "transaction_id", "left_semi")
    )
    with cached(accepted_df):
        epoch.append(lake.silver, accepted_df)
        counts = (
            accepted_df.select("epoch", "batch_id", _acceptance_adjustment())
            .groupBy("epoch", "batch_id", "outcome")
            .agg(F.sum("rows").alias("row_count"), F.lit(None).alias("cutoff_ts"))
        )
        epoch.append(lake.batch_metrics, counts)


def _stage_rejected(lake: Lake, classified: DataFrame, epoch: Epoch) -> None:
    rejected_df = epoch.append(lake.quarantine, filter_rejected(classified)).read()
    _stage_metrics(lake, _count_rows(rejected_df, F.col("validation_reason")), epoch)


def _stage_batch(lake: Lake, classified: DataFrame, epoch: Epoch) -> None:
    high_water_marks = _advance_high_water_marks(filter_valid(classified), epoch)
    watermarks = lateness.compute_watermarks(high_water_marks, lake.settings.lateness)
    watermarked_df = join_lookup(classified, watermarks, ["batch_id"], "left")
    run_concurrently(
        lake.spark,
        lambda: _stage_on_time(lake, watermarked_df, high_water_marks, epoch),
        lambda: epoch.append(lake.quarantine, filter_rejected(classified)),
        lambda: epoch.append(
            lake.late_rows, filter_valid(watermarked_df).filter(lateness.is_late())
        ),
    )


def _stage_on_time(
    lake: Lake, watermarked_df: DataFrame, high_water_marks: DataFrame, epoch: Epoch
) -> None:
    on_time_df = filter_valid(watermarked_df).filter(~lateness.is_late())
    if lake.settings.dedup_scope == "bounded":
        accepted_df = _accept_with_windowed_dedup(
            lake, on_time_df, _next_cutoff(lake, high_water_marks), epoch
        )
    elif _uses_state_store(lake):
        candidates = dedup.get_first_arrivals(on_time_df).withColumn(
            "epoch", F.lit(epoch.number)
        )
        epoch.append(_candidates_table(lake), candidates)
        accepted_df = create_empty_df(lake.spark, SILVER)
    else:
        accepted_df = _accept_new_records(lake, on_time_df, epoch)
    if lake.settings.hourly_volume:
        stage_finalized_hours(
            lake, accepted_df, _next_cutoff(lake, high_water_marks), epoch
        )
    _stage_metrics(lake, _count_outcomes(watermarked_df, accepted_df), epoch)


def _stage_metrics(lake: Lake, counts: DataFrame, epoch: Epoch) -> None:
    metrics = epoch.append(
        lake.batch_metrics, counts.withColumn("epoch", F.lit(epoch.number))
    )
    if log.isEnabledFor(logging.INFO):
        for row in metrics.read().orderBy("batch_id", "outcome").take(_LOGGED_METRICS):
            log.info("batch %d: %d rows %s", row.batch_id, row.row_count, row.outcome)


def _advance_high_water_marks(valid_df: DataFrame, epoch: Epoch) -> DataFrame:
    """Compute and save the new batches' high-water marks, continuing from the previous ones.

    The last two are carried over so that a batch which spans micro-batches keeps its cutoff.
    """
    previous_marks = (
        epoch.recall("marks", lateness.HIGH_WATER_MARK_SCHEMA)
        .orderBy(F.desc("batch_id"))
        .limit(2)
        .select("batch_id", F.col("newest_through").alias("event_ts_utc"))
    )
    event_times = valid_df.select(*previous_marks.columns).union(previous_marks)
    return epoch.remember(
        "marks",
        lateness.HIGH_WATER_MARK_SCHEMA,
        lateness.compute_high_water_marks(event_times),
    )


def _next_cutoff(lake: Lake, high_water_marks: DataFrame) -> Column:
    """Return the next batch's lateness cutoff as a constant column."""
    max_event_micros = high_water_marks.agg(
        F.unix_micros(F.max("newest_through"))
    ).first()[0]
    return (
        F.timestamp_micros(F.lit(max_event_micros).cast("long"))
        - lake.settings.lateness
    )


def _accept_new_records(lake: Lake, on_time_df: DataFrame, epoch: Epoch) -> DataFrame:
    deduped_df = dedup.get_first_arrivals(on_time_df)
    if lake.silver.has_data():
        deduped_df = dedup.exclude_known_ids(
            deduped_df, prefilter_by_keys(lake.silver.read(), on_time_df)
        )
    return epoch.append(lake.silver, deduped_df).read()


def _accept_with_windowed_dedup(
    lake: Lake, on_time_df: DataFrame, next_cutoff: Column, epoch: Epoch
) -> DataFrame:
    ttl = lake.settings.dedup_hold
    dedup_state = epoch.recall("blocks", BLOCKS)
    accepted_df = epoch.append(
        lake.silver, dedup.deduplicate_with_ttl(on_time_df, dedup_state, ttl)
    ).read()
    unexpired_state = (
        dedup_state.union(
            accepted_df.select("transaction_id", F.col("event_ts_utc") + ttl)
        )
        .filter(F.col("blocked_until") > next_cutoff)
        .groupBy("transaction_id")
        .agg(F.max("blocked_until").alias("blocked_until"))
    )
    epoch.remember("blocks", BLOCKS, unexpired_state)
    return accepted_df


def _count_rows(rows: DataFrame, outcome: Column) -> DataFrame:
    counts = rows.groupBy("batch_id", outcome.alias("outcome")).agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn("cutoff_ts", F.lit(None))


def _count_outcomes(watermarked_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Count rows by batch and outcome. Valid on-time rows count as duplicates unless accepted."""
    outcome = F.coalesce(
        "validation_reason", F.when(lateness.is_late(), LATE), F.lit(DUPLICATE)
    )
    outcomes = watermarked_df.select(
        "batch_id", "cutoff_ts", outcome.alias("outcome"), F.lit(1).alias("rows")
    )
    return (
        outcomes.unionByName(
            accepted_df.select("batch_id", _acceptance_adjustment()),
            allowMissingColumns=True,
        )
        .groupBy("batch_id", "outcome")
        .agg(F.sum("rows").alias("row_count"), F.max("cutoff_ts").alias("cutoff_ts"))
        .filter(F.col("row_count") > 0)
    )


def _acceptance_adjustment() -> Column:
    """Emit two (``outcome``, ``rows``) deltas that reclassify one duplicate as accepted."""

    def make_delta(outcome: str, rows: int) -> Column:
        return F.struct(F.lit(outcome).alias("outcome"), F.lit(rows).alias("rows"))

    return F.inline(F.array(make_delta(ACCEPTED, 1), make_delta(DUPLICATE, -1)))
