"""Tests for concurrent streaming jobs, failure propagation and progress monitoring."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from assayline.cli import JOBS
from assayline.plans.ingest import stream_progress_monitor
from assayline.sources.export import TOPIC, read_table
from assayline.streaming import gold
from assayline.streaming.bronze import start_bronze
from assayline.streaming.monitor import build_progress_report, recording_progress
from assayline.streaming.queries import run_jobs
from assayline.streaming.silver import start_quarantine, start_silver
from tests.helpers import (
    append_rows,
    failing,
    make_json_body,
    make_message,
    parse_naive_utc,
    collect_rows,
    transaction,
)

STAGES = (start_bronze, start_silver, gold.start_gold)


def publish(lake, offset, row):
    append_rows(lake.topic.table, make_message(offset, make_json_body(row)))


def test_stages_started_on_empty_tables_discover_new_partitions(make_lake):
    lake = make_lake(trigger_interval="200 milliseconds")
    queries = [query for start_stage in STAGES for query in start_stage(lake)]
    try:
        for offset, day in enumerate(["2024-01-01", "2024-01-02"]):
            publish(lake, offset, transaction(day, day))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    assert (
        collect_rows(lake.aggregates_daily.read(), "currency", "total_amount")
        == [("USD", 10.0)] * 2
    )
    (retained_epoch_dir,) = Path(lake.checkpoint("silver")).glob("*/epochs/*")
    assert retained_epoch_dir.name.startswith("1-")


def test_one_failing_job_stops_the_others(spark, make_lake):
    lake = make_lake(trigger_interval="200 milliseconds")
    append_rows(lake.silver, transaction("a"))
    with failing(gold, "_stage_days"), pytest.raises(StreamingQueryException):
        run_jobs(lake, *STAGES)
    assert spark.streams.active == []


def test_monitor_reports_cutoff_and_state_rows_for_table_deduplication(lake):
    with recording_progress(lake):
        for offset, event_time in enumerate(["20:00", "10:00"]):
            publish(lake, offset, transaction(event_time, event_time))
            run_jobs(lake, start_bronze, start_silver)

    columns = ("job", "epoch", "input_rows", "cutoff_ts", "late_rows", "state_rows")
    assert collect_rows(build_progress_report(lake), *columns) == [
        ("bronze", 0, 1, None, None, None),
        ("bronze", 1, 1, None, None, None),
        ("silver", 0, 1, None, 0, 1),
        ("silver", 1, 1, parse_naive_utc("18:00"), 1, 1),
    ]


def test_monitor_reports_replay_progress_for_all_stages(spark, awkward_dir):
    progress_df = stream_progress_monitor(spark, awkward_dir).filter(
        F.col("input_rows") > 0
    )

    def collect_job_metric(job, column):
        return [
            value
            for _, value in collect_rows(
                progress_df.filter(F.col("job") == job), "epoch", column
            )
        ]

    assert (
        sum(collect_job_metric("bronze", "input_rows"))
        == read_table(spark, awkward_dir, TOPIC).count()
    )
    assert collect_job_metric("silver", "input_rows") == collect_job_metric(
        "bronze", "input_rows"
    )
    assert collect_job_metric("silver_ids", "state_rows") == collect_job_metric(
        "gold", "input_rows"
    )
    assert collect_job_metric("silver", "cutoff_ts") == [
        parse_naive_utc("2024-04-05 23:00")
    ]
    for metrics in collect_rows(
        progress_df, "duration_ms", "rows_per_second", "backlog_seconds"
    ):
        assert min(metrics) > 0


def test_every_job_reports_input_row_count(lake):
    append_rows(
        lake.topic.table,
        *[make_message(n, make_json_body(transaction(str(n)))) for n in range(7)]
    )
    with recording_progress(lake):
        run_jobs(lake, *JOBS.values(), start_quarantine)
    input_counts = collect_rows(build_progress_report(lake), "job", "input_rows")
    assert len(input_counts) == len(JOBS) + 1 and input_counts == [
        (job, 7) for job, _ in input_counts
    ]
