"""Tests for streaming from tables with rewritten files or old file modification times."""

import os
import time
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from assayline.maintenance.compaction import compact
from assayline.maintenance.retention import apply_retention
from assayline.maintenance.silver import backfill_silver, upsert_corrections
from assayline.schemas import SILVER
from assayline.sources.rewrites import TableRewrittenError
from assayline.sources.tables import Table
from assayline.streaming.bronze import start_bronze
from assayline.streaming.gold import start_gold
from assayline.streaming.queries import run_jobs
from assayline.streaming.reject_recovery import start_reject_recovery
from assayline.streaming.sessions import sessions_table, start_sessions
from assayline.streaming.silver import start_silver
from assayline.streaming.user_totals import start_user_totals, user_totals_table
from tests.helpers import (
    SimulatedCrash,
    append_rows,
    failing,
    create_df,
    make_json_body,
    collect_rows,
    transaction,
    collect_values,
)

LARGE_FILE_BYTES = 2**27


def write_two_small_files(lake):
    append_rows(lake.silver, transaction("a"))
    append_rows(lake.silver, transaction("b"))


def list_gold_files(lake):
    return set(Path(lake.settings.data_root, "gold").rglob("*.parquet"))


def test_compaction_does_not_affect_caught_up_jobs(make_lake):
    lake = make_lake(gold_mode="both")
    jobs = (start_gold, start_user_totals, start_sessions, start_reject_recovery)
    write_two_small_files(lake)
    run_jobs(lake, *jobs)
    files_before = list_gold_files(lake)
    compact(lake.silver, LARGE_FILE_BYTES)
    run_jobs(lake, *jobs)
    assert list_gold_files(lake) == files_before

    append_rows(lake.silver, transaction("c"))
    run_jobs(lake, start_user_totals)
    compact(lake.silver, LARGE_FILE_BYTES)
    run_jobs(lake, start_user_totals)
    assert collect_rows(user_totals_table(lake).read(), "tx_count", "amount_sum") == [
        (3, 30.0)
    ]
    with pytest.raises(TableRewrittenError, match="files it had not read"):
        run_jobs(lake, start_sessions)


def test_new_job_reads_compacted_table_but_fails_on_interrupted_compaction(lake):
    write_two_small_files(lake)
    with failing(Table, "overwrite_partitions"), pytest.raises(SimulatedCrash):
        compact(lake.silver, LARGE_FILE_BYTES)
    with pytest.raises(TableRewrittenError, match="interrupted"):
        run_jobs(lake, start_sessions)
    compact(lake.silver, LARGE_FILE_BYTES)
    run_jobs(lake, start_sessions)
    apply_retention(lake.silver, date(2025, 1, 1), timedelta(days=45))
    run_jobs(lake, start_sessions)
    assert collect_values(sessions_table(lake).read(), "tx_count") == [2]


def test_daily_gold_recomputes_changed_dates_and_per_batch_gold_fails(spark, make_lake):
    lake = make_lake()
    per_batch_lake = make_lake(gold_mode="per_batch")
    append_rows(
        lake.silver, transaction("a"), transaction("b"), transaction("c", "2024-01-02")
    )
    run_jobs(make_lake(gold_mode="both"), start_gold)

    append_rows(lake.silver, transaction("unread", user_id="2"))
    upsert_corrections(
        lake, create_df(spark, SILVER, [transaction("a", amount=1.0), transaction("c")])
    )
    run_jobs(lake, start_gold)
    assert collect_rows(
        lake.aggregates_daily.read(), "total_amount", "distinct_users"
    ) == [(31.0, 2)]
    with pytest.raises(TableRewrittenError, match="changed rows"):
        run_jobs(per_batch_lake, start_gold)

    append_rows(lake.bronze, transaction("only"))
    backfill_silver(lake)
    append_rows(lake.silver, transaction("later"))
    run_jobs(lake, start_gold)
    assert collect_rows(lake.top_users_daily.read(), "user_id", "amount_sum") == [
        ("1001", 20.0)
    ]


def test_running_job_fails_when_source_table_is_rewritten(make_lake):
    lake = make_lake(gold_mode="per_batch", trigger_interval="200 milliseconds")
    write_two_small_files(lake)
    (query,) = start_gold(lake)
    try:
        query.processAllAvailable()
        compact(lake.silver, LARGE_FILE_BYTES)
        with pytest.raises(StreamingQueryException, match="is being rewritten"):
            query.awaitTermination(60)
    finally:
        query.stop()
    run_jobs(make_lake(gold_mode="per_batch"), start_gold)
    assert collect_values(lake.aggregates_per_batch.read(), "tx_count") == [2]


def test_file_with_month_old_mtime_is_processed_by_every_stage(make_lake, tmp_path):
    lake = make_lake(topic_format="text")
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic/new.json").write_bytes(make_json_body(transaction("new")))
    run_jobs(lake, start_bronze, start_silver, start_gold)

    existing_paths = set(tmp_path.rglob("*"))
    old_mtime = time.time() - 30 * 86_400
    (tmp_path / "topic/restored.json").write_bytes(
        make_json_body(transaction("restored"))
    )
    for job in (start_bronze, start_silver, start_gold):
        for path in set(tmp_path.rglob("*")) - existing_paths:
            os.utime(path, (old_mtime, old_mtime))
        run_jobs(lake, job)
    assert collect_values(lake.aggregates_daily.read(), "tx_count") == [2]
