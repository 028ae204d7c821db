"""Deterministic transaction deduplication, independent of input row order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import ColumnOrName

# Sort columns that rank the versions of a transaction, in ascending order.
VERSION_ORDER = ("event_ts_utc", "user_id", "amount", "currency", "timestamp")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark applies the limit within each input partition before the shuffle, so a key that is stuck
    in a retry loop shuffles one row per partition rather than all its duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def get_earliest_versions(valid_df: DataFrame) -> DataFrame:
    """Return the version of each transaction with the earliest event time."""
    return deduplicate_by_key(
        valid_df, ["transaction_id"], [*VERSION_ORDER, "batch_id", "ingested_at"]
    )


def get_first_arrivals(valid_df: DataFrame) -> DataFrame:
    """Return each transaction's earliest version from the first batch that contains it."""
    return deduplicate_by_key(
        valid_df, ["transaction_id"], ["batch_id", *VERSION_ORDER, "ingested_at"]
    )


def get_last_arrivals(valid_df: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each transaction."""
    order_by = [F.desc(name) for name in ("ingested_at", *VERSION_ORDER, "batch_id")]
    return deduplicate_by_key(valid_df, ["transaction_id"], order_by)


def exclude_known_ids(df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the rows of a deduplicated ``df`` whose transaction id is not in ``known_df``."""
    return df.join(known_df.select("transaction_id"), "transaction_id", "left_anti")


def deduplicate_with_ttl(
    on_time_df: DataFrame, state_df: DataFrame, ttl: timedelta
) -> DataFrame:
    """Deduplicate transactions using per-id state that expires after ``ttl``.

    A retained row suppresses duplicates in later batches whose ``cutoff_ts`` is before its event
    time plus ``ttl``. ``state_df`` provides ``blocked_until`` for the ids retained before
    ``on_time_df`` begins. Each id's history has at most one row per batch, regardless of how many
    duplicates it has.
    """
    histories = collect_arrival_histories(on_time_df).join(
        state_df, "transaction_id", "left"
    )
    return histories.select(
        "transaction_id", F.inline(deduplicate_history(ttl, F.col("blocked_until")))
    )


def collect_arrival_histories(on_time_df: DataFrame) -> DataFrame:
    """Collect each id's earliest version per batch into a ``history`` array sorted by batch."""
    candidates = deduplicate_by_key(
        on_time_df, ["transaction_id", "batch_id"], [*VERSION_ORDER, "ingested_at"]
    )
    value_cols = [
        name
        for name in on_time_df.columns
        if name not in ("transaction_id", "batch_id")
    ]
    return candidates.groupBy("transaction_id").agg(
        F.sort_array(F.collect_list(F.struct("batch_id", *value_cols))).alias("history")
    )


def deduplicate_history(ttl: timedelta, blocked_until: Column | None = None) -> Column:
    """Return the elements of ``history`` that :func:`deduplicate_with_ttl` retains."""

    def build_state(retained_rows: Column, blocked_until: Column) -> Column:
        return F.struct(
            retained_rows.alias("kept"), blocked_until.alias("blocked_until")
        )

    def update_state(acc: Column, row: Column) -> Column:
        next_state = build_state(
            F.concat(acc["kept"], F.array(row)), row["event_ts_utc"] + ttl
        )
        is_expired = (row["cutoff_ts"] >= acc["blocked_until"]).eqNullSafe(True)
        is_duplicate = acc["blocked_until"].isNotNull() & ~is_expired
        return F.when(is_duplicate, acc).otherwise(next_state)

    initial_state = build_state(
        F.slice("history", 1, 0), F.lit(blocked_until).cast("timestamp")
    )
    return F.aggregate("history", initial_state, update_state)["kept"]
