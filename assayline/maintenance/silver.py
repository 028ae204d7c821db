"""Idempotent batch operations on Silver. None of them drops late-arriving rows."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators import dedup
from assayline.operators.skew import prefilter_by_keys
from assayline.operators.validation import split, get_valid_rows
from assayline.schemas import ARRIVAL, TRANSACTION
from assayline.session import materialize, run_concurrently
from assayline.sources.changes import StagedChange, begin_change
from assayline.sources.lake import Lake
from assayline.sources.tables import Table

# A re-sent transaction is a correction if any of these differ. Timestamp formatting is ignored.
_COMPARED_COLUMNS = ("user_id", "amount", "currency", "event_ts_utc")


def backfill_silver(lake: Lake) -> None:
    """Rebuild Silver and quarantine from all of Bronze."""
    if not lake.bronze.location.exists():
        raise FileNotFoundError(f"there is no Bronze layer at {lake.bronze.path}")
    valid, invalid = split(lake.bronze.read(), lake.settings.rules)
    run_concurrently(
        lake.spark,
        lambda: lake.silver.overwrite(dedup.get_earliest_versions(valid)),
        lambda: lake.quarantine.overwrite(invalid),
    )


def find_missing_from_silver(lake: Lake, backlog: DataFrame) -> DataFrame:
    """Return the earliest valid version of each ``backlog`` transaction missing from Silver."""
    earliest = dedup.get_earliest_versions(get_valid_rows(backlog, lake.settings.rules))
    earliest = materialize(lake.silver.conform(earliest), "backlog")
    existing_rows = prefilter_by_keys(lake.silver.read(), earliest)
    return materialize(dedup.exclude_known_ids(earliest, existing_rows), "missing")


def merge_backlog(lake: Lake, backlog: DataFrame) -> DataFrame:
    """Insert and return the transactions missing from Silver. Existing rows are never updated."""
    with begin_change(lake.silver) as change:
        missing = find_missing_from_silver(lake, backlog)
        change.append(lake.silver, missing)
    return missing


def upsert_corrections(lake: Lake, corrections: DataFrame) -> DataFrame:
    """Upsert each transaction's last valid arrival into Silver and return the change feed.

    The feed contains the new rows with ``change_type`` (INSERT or UPDATE), ``old_amount`` and
    ``old_event_date``.
    """
    silver = lake.silver
    with begin_change(silver) as change:
        latest = dedup.get_last_arrivals(
            get_valid_rows(corrections, lake.settings.rules)
        )
        latest = materialize(silver.conform(latest), "resent")
        change_feed = materialize(_changes(silver.read(), latest), "changes")
        _stage_replacements(change, silver, change_feed)
    return change_feed


def repair_partitions(lake: Lake) -> DataFrame:
    """Move misplaced rows to their UTC date partition and return them with ``old_event_date``."""
    utc_date = F.to_date("event_ts_utc")
    with begin_change(lake.silver) as change:
        misplaced = lake.silver.read().filter(F.col("event_date") != utc_date)
        date_columns = {"old_event_date": F.col("event_date"), "event_date": utc_date}
        repaired = materialize(misplaced.withColumns(date_columns), "misplaced")
        _stage_replacements(change, lake.silver, repaired)
    return repaired


def reprocess_quarantine(lake: Lake) -> DataFrame:
    """Revalidate quarantined rows against the current rules and return those added to Silver.

    Invalid rows stay in quarantine with an updated reason. Valid rows are removed from it,
    even if their transaction already exists in Silver.
    """
    quarantine = lake.quarantine
    with begin_change(lake.silver) as change:
        quarantined = quarantine.read().select(*TRANSACTION.names, *ARRIVAL.names)
        released = find_missing_from_silver(lake, quarantined)
        change.append(lake.silver, released)
        _, still_invalid = split(quarantined, lake.settings.rules)
        change.replace(quarantine, still_invalid, quarantine.partitions())
    return released


def _stage_replacements(
    change: StagedChange, silver: Table, upserts: DataFrame
) -> None:
    """Stage ``upserts``. A row with an ``old_event_date`` replaces the same ID's row on that date.

    Only partitions containing replaced rows are rewritten. Rows for other partitions are appended.
    """
    outdated_keys = upserts.select(
        "transaction_id", F.col("old_event_date").alias("event_date")
    ).dropna()
    affected_partitions = silver.partitions_of(outdated_keys)
    in_affected_partition = silver.in_partitions(affected_partitions)
    if affected_partitions:
        retained_rows = silver.read_partitions(affected_partitions).join(
            outdated_keys, outdated_keys.columns, "left_anti"
        )
        merged_rows = retained_rows.unionByName(
            silver.conform(upserts.filter(in_affected_partition))
        )
        change.replace(silver, merged_rows, affected_partitions)
    change.append(silver, upserts.filter(~in_affected_partition))


def _changes(existing_rows: DataFrame, latest: DataFrame) -> DataFrame:
    old_values = prefilter_by_keys(existing_rows, latest).select(
        "transaction_id",
        *[
            F.col(name).alias(f"old_{name}")
            for name in (*_COMPARED_COLUMNS, "event_date")
        ],
    )
    is_unchanged = reduce(
        and_,
        [F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in _COMPARED_COLUMNS],
    )
    change_type = F.when(F.isnull("old_event_date"), "INSERT").otherwise("UPDATE")
    return (
        latest.join(old_values, "transaction_id", "left")
        .filter(~is_unchanged)
        .withColumn("change_type", change_type)
    )
