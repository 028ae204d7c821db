import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from assayline.maintenance.reconciliation import ReconciliationError, reconcile
from assayline.schemas import TRANSACTION
from assayline.sources import changes
from assayline.streaming import silver
from assayline.streaming.hourly_volume import hourly_volume_table
from assayline.streaming.queries import run_jobs
from assayline.streaming.silver import read_batch_outcomes, start_silver
from tests.helpers import (
    SimulatedCrash,
    add_parquet_file,
    data_files,
    append_rows,
    failing,
    create_df,
    parse_naive_utc,
    collect_rows,
    session_settings,
    transaction,
    collect_values,
)


def run_batch(lake, batch_id, *rows):
    append_rows(lake.bronze, *[row | {"batch_id": batch_id} for row in rows])
    run_jobs(lake, start_silver)


@pytest.mark.parametrize("store", ["table", "state"])
@pytest.mark.parametrize(
    ("scope", "expected"),
    [("global", ["a", "b", "c", "ok"]), ("bounded", ["a", "a", "b", "c", "ok"])],
)
def test_late_rows_and_duplicates_across_restarts(make_lake, store, scope, expected):
    lake = make_lake(dedup_store=store, dedup_scope=scope)
    row_a = transaction("a", "10:00")
    run_batch(
        lake, 1, row_a, row_a, transaction("b", "12:00"), transaction("c", amount=None)
    )
    run_batch(lake, 2, transaction("c", "20:00"))
    event_times = {"late": "09:00", "edge": "18:00", "ok": "18:01", "a": "20:30"}
    run_batch(
        lake,
        3,
        *[transaction(tx_id, event_time) for tx_id, event_time in event_times.items()],
    )

    assert collect_values(lake.silver.read()) == expected
    assert len(data_files(lake.silver)) == 3
    assert collect_values(lake.quarantine.read()) == ["c"]
    assert {(1, "ACCEPTED", 2), (1, "AMOUNT_NULL", 1)} <= set(
        collect_rows(read_batch_outcomes(lake))
    )


def test_invalid_and_late_rows_do_not_update_dedup_state_or_cutoff(lake, caplog):
    append_rows(
        lake.bronze,
        transaction("first", "12:00", batch_id=1),
        transaction("t", "2042-01-01", batch_id=1, currency="GBP"),
        transaction("t", "10:00", batch_id=2),
        transaction("t", "10:01", batch_id=3),
        transaction("t", "10:00:01", batch_id=4),
    )
    with caplog.at_level(logging.INFO, "assayline"):
        run_jobs(lake, start_silver)

    assert collect_rows(lake.silver.read(), "transaction_id", "batch_id") == [
        ("first", 1),
        ("t", 3),
    ]
    assert collect_rows(lake.late_rows.read(), "batch_id", "cutoff_ts") == [
        (2, parse_naive_utc("10:00"))
    ]
    assert "batch 4: 1 rows DUPLICATE" in caplog.messages


def test_batch_spanning_micro_batches_keeps_cutoff_and_appends_hourly_volume(make_lake):
    lake = make_lake(hourly_volume=True)
    append_rows(lake.bronze, transaction("a", "10:00", batch_id=1))
    run_batch(lake, 2, transaction("b", "20:00"))
    run_batch(lake, 2, transaction("c", "10:30"), transaction("late", "08:00"))

    assert collect_values(lake.silver.read()) == ["a", "b", "c"]
    assert collect_rows(read_batch_outcomes(lake)) == [
        (1, "ACCEPTED", 1),
        (2, "ACCEPTED", 2),
        (2, "LATE", 1),
    ]
    hourly_df = hourly_volume_table(lake).read()
    assert (
        collect_rows(hourly_df, "hour_start", "tx_count")
        == [(parse_naive_utc("10:00"), 1)] * 2
    )


def test_state_store_keeps_first_occurrence_and_records_every_outcome(make_lake):
    lake = make_lake(dedup_store="state")
    first_batch = [
        transaction("a", "12:00", amount=2.0),
        transaction("a", "12:30"),
        transaction(None),
    ]
    with failing(silver, "_start_id_store"), pytest.raises(SimulatedCrash):
        run_batch(lake, 1, *first_batch)
    run_batch(lake, 2, transaction("a", "11:00"), transaction("b", "10:30"))
    run_batch(lake, 3, transaction("a", "13:00"), transaction("b", "13:00", amount=3.0))

    accepted_rows = collect_rows(
        lake.silver.read(), "transaction_id", "amount", "batch_id"
    )
    assert accepted_rows == [("a", 2.0, 1), ("b", 3.0, 3)]
    assert collect_rows(read_batch_outcomes(lake)) == [
        (1, "ACCEPTED", 1),
        (1, "DUPLICATE", 1),
        (1, "MISSING_TRANSACTION_ID", 1),
        (2, "DUPLICATE", 1),
        (2, "LATE", 1),
        (3, "ACCEPTED", 1),
        (3, "DUPLICATE", 1),
    ]


def test_large_micro_batch_is_staged_for_state_store_by_multiple_tasks(
    spark, make_lake
):
    lake = make_lake(dedup_store="state")
    ids = sorted(f"t{number}" for number in range(2000))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_batch(lake, 1, *map(transaction, ids * 2))

    files = Path(lake.checkpoint("silver")).rglob("candidates/epoch=0/*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == len(ids) and max(row_counts) < len(ids) / 4
    assert collect_values(lake.silver.read()) == ids


def test_streaming_source_file_is_splittable_across_tasks(spark, lake):
    ids_df = spark.range(400_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("id")
    )
    df = ids_df.crossJoin(create_df(spark, lake.silver.schema, [transaction("t")]))
    lake.silver.append(df.withColumn("transaction_id", F.col("id")))

    assert len(data_files(lake.silver)) == 1
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        rows_per_partition = collect_values(
            lake.silver.read().groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_partition) == 400_000 and max(rows_per_partition) < 200_000


def test_bounded_deduplication_evicts_expired_ids(spark, make_lake):
    lake = make_lake(dedup_scope="bounded")
    event_times = {"gone": "10:00", "kept": "10:01", "newest": "14:00"}
    run_batch(
        lake,
        1,
        *[transaction(tx_id, event_time) for tx_id, event_time in event_times.items()],
    )

    (state_path,) = Path(lake.checkpoint("silver")).rglob("state/blocks")
    assert collect_values(spark.read.parquet(str(state_path))) == ["kept", "newest"]


@pytest.mark.parametrize(
    ("module", "function", "after_calls"),
    [(silver, "_stage_metrics", 0), (changes, "_move_data", 2)],
    ids=["while staging", "while publishing"],
)
def test_retried_micro_batch_writes_rows_exactly_once(
    lake, module, function, after_calls
):
    append_rows(
        lake.bronze,
        transaction("a", "20:00", batch_id=1),
        transaction("a", "20:00", batch_id=2),
        transaction("late", batch_id=2),
        transaction(None, batch_id=2),
    )
    with failing(module, function, after_calls), pytest.raises(StreamingQueryException):
        run_jobs(lake, start_silver)
    run_jobs(lake, start_silver)

    assert collect_values(lake.silver.read()) == ["a"]
    assert collect_values(lake.late_rows.read()) == ["late"]
    assert collect_values(lake.quarantine.read()) == [None]
    assert collect_rows(read_batch_outcomes(lake)) == [
        (1, "ACCEPTED", 1),
        (2, "DUPLICATE", 1),
        (2, "LATE", 1),
        (2, "MISSING_TRANSACTION_ID", 1),
    ]


def test_externally_written_bronze_requires_only_transaction_fields(lake):
    partition_dir = f"{lake.bronze.path}/event_date=2024-01-01"
    for row in (transaction("a", "20:00"), transaction("late", "10:00")):
        add_parquet_file(partition_dir, TRANSACTION, [row])
        run_jobs(lake, start_silver)

    assert collect_values(lake.silver.read()) == ["a"]
    assert collect_values(lake.late_rows.read()) == ["late"]


def test_reconciliation_fails_when_silver_has_not_caught_up(lake):
    run_batch(lake, 1, transaction("a"))
    append_rows(lake.bronze, transaction("b", batch_id=2))
    with pytest.raises(
        ReconciliationError, match="SILVER lacks 1 rows and 1000 cents of batch 2"
    ):
        reconcile(lake)
