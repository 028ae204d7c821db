import math
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from assayline.maintenance.compaction import compact
from assayline.operators import gold
from assayline.schemas import CLEAN_TRANSACTION, SILVER
from assayline.sources import changes
from assayline.streaming.gold import start_gold
from assayline.streaming.queries import run_jobs
from tests.helpers import (
    add_parquet_file,
    data_files,
    append_rows,
    failing,
    create_df,
    collect_rows,
    transaction,
    collect_values,
)

METRIC_COLUMNS = ("total_amount", "tx_count", "avg_amount", "unique_users")
LEADERBOARD_COLUMNS = ("user_id", "amount_sum", "rank")


def make_payment(user_id, amount, batch_id=0, time="10:00"):
    transaction_id = f"{user_id}-{amount}"
    return transaction(
        transaction_id, time, user_id=user_id, amount=amount, batch_id=batch_id
    )


FIRST_BATCH = [make_payment("u1", 60.0), make_payment("u2", 50.0)]
SECOND_BATCH = [make_payment("u2", 40.0, 1), make_payment("u2", 5.0, 1)]


def test_ties_share_rank_and_can_exceed_leaderboard_depth(spark):
    amounts = [100, 90, 80, 70, 60, 50, 40, 30, 20, 0.3, 0.2]
    rows = [make_payment(f"u{n}", float(amount)) for n, amount in enumerate(amounts)]
    split_payments = [make_payment("split", 0.1), make_payment("split", 0.2)]
    leaderboard_df = gold.top_users(
        gold.user_totals(create_df(spark, SILVER, rows + split_payments))
    )
    assert collect_values(leaderboard_df, "rank") == [*range(1, 11), 10]


def test_non_finite_amounts_are_counted_but_not_summed(spark):
    rows = [
        make_payment("u1", 4.0),
        make_payment("u1", math.inf),
        make_payment("u2", math.nan, time="2024-02-01"),
    ]
    metrics_df = gold.aggregate_user_totals(
        gold.user_totals(create_df(spark, SILVER, rows))
    )
    assert collect_rows(metrics_df, *METRIC_COLUMNS) == [
        (0.0, 1, None, 1),
        (4.0, 2, 4.0, 2),
    ]


def test_daily_mode_overwrites_only_affected_partitions(make_lake):
    lake = make_lake(leaderboard_depth=1)
    append_rows(lake.silver, *FIRST_BATCH, make_payment("u3", 1.0, time="2024-03-01"))
    run_jobs(lake, start_gold)
    files_before = data_files(lake.top_users_daily)
    append_rows(lake.silver, *SECOND_BATCH)
    run_jobs(lake, start_gold)

    assert collect_rows(
        lake.aggregates_daily.read(), *METRIC_COLUMNS, "distinct_users"
    ) == [
        (1.0, 1, 1.0, 1, 1),
        (155.0, 4, 38.75, 4, 2),
    ]
    assert collect_rows(lake.top_users_daily.read(), *LEADERBOARD_COLUMNS) == [
        ("u2", 95.0, 1),
        ("u3", 1.0, 1),
    ]
    (unchanged_file,) = files_before & data_files(lake.top_users_daily)
    assert unchanged_file.startswith("event_date=2024-03-01/")


def test_daily_mode_does_not_double_count_after_retry_or_compaction(lake):
    append_rows(lake.silver, *FIRST_BATCH)
    append_rows(lake.silver, *SECOND_BATCH)
    with failing(changes, "_move_data", 1), pytest.raises(StreamingQueryException):
        run_jobs(lake, start_gold)
    run_jobs(lake, start_gold)
    compact(lake.silver, lake.settings.target_file_bytes)
    run_jobs(lake, start_gold)

    assert collect_rows(lake.aggregates_daily.read(), *METRIC_COLUMNS) == [
        (155.0, 4, 38.75, 4)
    ]
    assert collect_rows(lake.top_users_daily.read(), *LEADERBOARD_COLUMNS) == [
        ("u1", 60.0, 2),
        ("u2", 95.0, 1),
    ]


def test_per_batch_mode_appends_each_batch_once(make_lake):
    lake = make_lake(gold_mode="per_batch", leaderboard_depth=1)
    append_rows(lake.silver, *FIRST_BATCH)
    run_jobs(lake, start_gold)
    append_rows(lake.silver, *SECOND_BATCH)
    with failing(changes, "_move_data", 2), pytest.raises(StreamingQueryException):
        run_jobs(lake, start_gold)
    run_jobs(lake, start_gold)

    assert collect_rows(
        lake.aggregates_per_batch.read(), "batch_id", *METRIC_COLUMNS
    ) == [
        (0, 110.0, 2, 55.0, 2),
        (1, 45.0, 2, 22.5, 2),
    ]
    assert collect_rows(lake.top_users_per_batch.read(), *LEADERBOARD_COLUMNS) == [
        ("u1", 60.0, 1),
        ("u2", 45.0, 1),
    ]


@pytest.mark.parametrize("mode", ["daily", "per_batch"])
def test_empty_batch_writes_nothing(make_lake, tmp_path, mode):
    lake = make_lake(gold_mode=mode, gold_path=str(tmp_path / "gold"))
    add_parquet_file(lake.silver.path, SILVER, [])
    run_jobs(lake, start_gold)
    assert not (tmp_path / "gold").exists()


def test_daily_mode_reads_incrementally_and_handles_decreasing_totals(make_lake):
    lake = make_lake(leaderboard_depth=1)
    append_rows(lake.silver, *FIRST_BATCH)
    run_jobs(lake, start_gold)
    for file_name in data_files(lake.silver):
        Path(lake.silver.path, file_name).write_text("made up: no longer Parquet")
    append_rows(lake.silver, make_payment("u3", 1.0))
    run_jobs(lake, start_gold)
    assert collect_rows(lake.top_users_daily.read(), *LEADERBOARD_COLUMNS) == [
        ("u1", 60.0, 1)
    ]

    append_rows(lake.silver, make_payment("u1", -55.0))
    run_jobs(lake, start_gold)
    assert collect_rows(lake.top_users_daily.read(), *LEADERBOARD_COLUMNS) == [
        ("u2", 50.0, 1)
    ]
    assert collect_rows(
        lake.aggregates_daily.read(), "total_amount", "distinct_users"
    ) == [(56.0, 3)]


def test_both_modes_support_source_without_ingestion_metadata(spark, make_lake):
    lake = make_lake(gold_mode="both")
    for batch in (FIRST_BATCH, SECOND_BATCH):
        file_schema = StructType(CLEAN_TRANSACTION.fields[:-1])
        add_parquet_file(
            f"{lake.silver.path}/event_date=2024-01-01", file_schema, batch
        )
        run_jobs(lake, start_gold)
    assert collect_rows(lake.aggregates_per_batch.read(), "batch_id", "tx_count") == [
        (0, 2),
        (1, 2),
    ]
    assert collect_values(lake.aggregates_daily.read(), "tx_count") == [4]
    compact(lake.silver, lake.settings.target_file_bytes)
    assert spark.read.parquet(lake.silver.path).columns == CLEAN_TRANSACTION.names


def test_delta_format_requires_delta_enabled_session(make_lake):
    with pytest.raises(ValueError, match="--conf spark.sql.extensions=io.delta"):
        make_lake(table_format="delta")
