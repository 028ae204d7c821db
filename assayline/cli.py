"""Command-line interface. Settings are read from the environment variables listed in the README."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from assayline.maintenance import erasure, inspection, retention, silver
from assayline.maintenance.compaction import compact
from assayline.maintenance.gold import rebuild_gold, refresh_dates
from assayline.maintenance.reconciliation import reconcile
from assayline.operators.messages import (
    decode_leniently,
    encode_messages,
    get_committed_offsets,
)
from assayline.plans.catalog import PLANS
from assayline.schemas import ERASURE_REQUESTS, OFFSET_COMMITS
from assayline.session import build_session
from assayline.settings import Settings
from assayline.sources.lake import Lake
from assayline.streaming.anomaly_scores import start_anomaly_scores
from assayline.streaming.bronze import resume_from_commits, start_bronze
from assayline.streaming.daily_limits import start_daily_limits
from assayline.streaming.gold import start_gold
from assayline.streaming.heavy_users import start_heavy_users
from assayline.streaming.monitor import build_progress_report, recording_progress
from assayline.streaming.queries import run_jobs
from assayline.streaming.reject_recovery import start_reject_recovery
from assayline.streaming.sessions import start_sessions
from assayline.streaming.silver import start_silver
from assayline.streaming.user_totals import start_user_totals
from assayline.streaming.velocity_alerts import start_velocity_alerts

# Streaming jobs, ordered from upstream to downstream.
JOBS = {
    "bronze": start_bronze,
    "silver": start_silver,
    "gold": start_gold,
    "user-totals": start_user_totals,
    "sessions": start_sessions,
    "velocity-alerts": start_velocity_alerts,
    "daily-limits": start_daily_limits,
    "reject-recovery": start_reject_recovery,
    "heavy-users": start_heavy_users,
    "anomaly-scores": start_anomaly_scores,
}

TABLES = (
    "bronze",
    "silver",
    "quarantine",
    "late_rows",
    "aggregates_daily",
    "top_users_daily",
    "aggregates_per_batch",
    "top_users_per_batch",
)

DEFAULT_TRIGGER_INTERVAL = "1 minute"

Command = Callable[[Lake, argparse.Namespace], DataFrame | None]


def main(
    argv: Sequence[str] | None = None, environ: Mapping[str, str] = os.environ
) -> None:
    """Run a command, then display its result DataFrame or write it to Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_env(environ)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("assayline").setLevel(logging.INFO)

    result_df = args.command(Lake(build_session(settings.app_name), settings), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)


def _run_streaming_jobs(lake: Lake, args: argparse.Namespace) -> None:
    """Run streaming jobs until one fails or, with --once, until all have caught up."""
    interval = (
        None
        if args.once
        else lake.settings.trigger_interval or DEFAULT_TRIGGER_INTERVAL
    )
    lake = Lake(lake.spark, replace(lake.settings, trigger_interval=interval))
    with recording_progress(lake) if args.monitor else nullcontext():
        run_jobs(lake, *[job for name, job in JOBS.items() if name in args.jobs])


def _resume_ingestion(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Resume ingestion from another consumer's offsets, catch up and commit the new offsets."""
    commits_df = lake.spark.read.schema(OFFSET_COMMITS).parquet(args.commits)
    resume_from_commits(lake, commits_df, args.partitions)
    return get_committed_offsets(lake.positions.read()).orderBy("partition_id")


def _show_progress(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show the latest micro-batches of the jobs that ran with --monitor."""
    return build_progress_report(lake).orderBy("started_at", ascending=False)


def _backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild Silver, quarantine and the daily Gold tables from the full Bronze table."""
    silver.backfill_silver(lake)
    rebuild_gold(lake, lake.silver.read())


def _merge(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Insert missing transactions into Silver from Bronze or the late rows table."""
    return silver.merge_backlog(lake, getattr(lake, args.source).read())


def _apply_corrections(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Upsert the latest-arriving Bronze records into Silver and refresh affected Gold dates."""
    return _refresh_affected_gold(
        lake, silver.upsert_corrections(lake, lake.bronze.read())
    )


def _repair_partitions(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Move Silver rows to their correct UTC date partition and refresh affected Gold dates."""
    return _refresh_affected_gold(lake, silver.repair_partitions(lake))


def _refresh_affected_gold(lake: Lake, changed_df: DataFrame) -> DataFrame:
    dates_df = (
        changed_df.select("event_date")
        .union(changed_df.select("old_event_date"))
        .dropna()
    )
    refresh_dates(lake, lake.silver.partitions_of(dates_df))
    return changed_df


def _reprocess(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Revalidate quarantined rows against the current rules and move valid ones to Silver."""
    return silver.reprocess_quarantine(lake)


def _reconcile(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Reconcile Silver and quarantine against Bronze, and fail on a mismatch."""
    return reconcile(lake).orderBy("batch_id", "currency", "fate")


def _compact(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Compact a table's small files into larger ones."""
    table = getattr(lake, args.table)
    return compact(table, lake.settings.target_file_bytes).orderBy(table.partition_by)


def _erase_users(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Delete the rows of users who requested erasure and recompute the daily Gold tables."""
    requests_df = lake.spark.read.schema(ERASURE_REQUESTS).parquet(args.requests)
    return erasure.erase_users(lake, requests_df).orderBy(
        "layer", "partition_value", "currency"
    )


def _archive(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Move rows older than the retention period to the table's monthly archive."""
    table = getattr(lake, args.table)
    retention.apply_retention(table, args.run_date, lake.settings.retention)
    return retention.compute_monthly_totals(args.table.upper(), table).orderBy(
        "month_start", "store"
    )


def _inspect(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show a table's schema, ten sample rows and the row count per partition."""
    table = getattr(lake, args.table)
    layer_df = (
        lake.spark.read.format(table.format)
        .option("mergeSchema", True)
        .load(table.path)
    )
    print(inspection.describe_layer(args.table, layer_df))
    return inspection.summarize_partitions({args.table: layer_df}).orderBy("position")


def _files(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Save an inventory of a table's data files and show a summary per partition."""
    table = getattr(lake, args.table)
    return inspection.save_file_inventory(lake, args.table, table).orderBy(
        table.partition_by
    )


def _preview_topic(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show the topic's messages as JSON, raw text or hexadecimal."""
    return decode_leniently(lake.topic.read())


def _replay(lake: Lake, args: argparse.Namespace) -> None:
    """Publish all Silver rows as messages for another environment to ingest."""
    target_topic = Lake(lake.spark, replace(lake.settings, topic=args.topic)).topic
    target_topic.publish(encode_messages(lake.silver.read()))


def _run_plan(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a predefined report or job on a directory of exported tables."""
    plan = PLANS[args.name]
    if args.work_dir is None:
        return plan(lake.spark, args.data_dir)
    if "work_dir" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{args.name} keeps nothing between runs and takes no --work-dir"
        )
    return plan(lake.spark, args.data_dir, work_dir=args.work_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assayline", description=__doc__)
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    stream = add_command("stream", _run_streaming_jobs)
    stream.add_argument("jobs", nargs="+", choices=JOBS)
    stream.add_argument("--once", action="store_true", help="catch up, then stop")
    stream.add_argument(
        "--monitor", action="store_true", help="record each micro-batch"
    )
    resume = add_command("resume", _resume_ingestion)
    resume.add_argument("commits", help="a Parquet table of saved offsets")
    resume.add_argument(
        "--partitions", type=int, default=0, help="partitions of the Kafka topic"
    )
    add_command("progress", _show_progress)
    add_command("backfill", _backfill)
    add_command("merge", _merge).add_argument("source", choices=("bronze", "late_rows"))
    add_command("correct", _apply_corrections)
    add_command("repair", _repair_partitions)
    add_command("reprocess", _reprocess)
    add_command("reconcile", _reconcile)
    add_command("compact", _compact).add_argument("table", choices=TABLES[1:])
    add_command("erase", _erase_users).add_argument(
        "requests", help="a Parquet table with a column user_id"
    )
    archive = add_command("archive", _archive)
    archive.add_argument("table", choices=("silver", "quarantine"))
    archive.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    add_command("inspect", _inspect).add_argument("table", choices=TABLES)
    add_command("files", _files).add_argument("table", choices=TABLES)
    add_command("peek", _preview_topic)
    add_command("replay", _replay).add_argument(
        "topic", help="the topic or message folder to publish to"
    )
    plan = add_command("plan", _run_plan)
    plan.add_argument("name", choices=PLANS, metavar="name", help="one of: %(choices)s")
    plan.add_argument("data_dir", help="the folder that holds <table>.parquet")
    plan.add_argument(
        "--work-dir", help="where the plan keeps its tables and checkpoints"
    )
    return parser
