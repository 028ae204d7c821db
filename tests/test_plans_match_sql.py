"""Tests that every plan with an exact result matches its DuckDB reference query."""

from importlib import import_module
from importlib.util import find_spec
from random import Random

import pytest

from assayline.plans.catalog import PLANS
from assayline.sources.export import BRONZE, OFFSET_COMMITS, QUARANTINE, SILVER, TOPIC
from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_matches_sql, write_export


def get_sql_statement(plan_name: str) -> str | None:
    module = f"{PLANS[plan_name].__module__}_sql"
    return (
        getattr(import_module(module), plan_name.upper(), None)
        if find_spec(module)
        else None
    )


def whole_batches(rows: list[dict], column: str = "batch_id") -> list[list[dict]]:
    """Split rows into three chunks of consecutive batches, keeping each batch intact."""
    batches = sorted({row[column] for row in rows})
    chunk_by_batch = {
        batch: 3 * position // len(batches) for position, batch in enumerate(batches)
    }
    return [
        [row for row in rows if chunk_by_batch[row[column]] == chunk]
        for chunk in range(3)
    ]


def whole_days(rows: list[dict]) -> list[list[dict]]:
    return whole_batches(rows, "broker_ts")


def any_order(rows: list[dict]) -> list[list[dict]]:
    shuffled = Random(0).sample(rows, len(rows))
    return [shuffled[chunk::3] for chunk in range(3)]


PLANS_WITH_SQL = [name for name in PLANS if get_sql_statement(name)]

# Maps each streaming plan to its source tables and the input chunking strategy it supports.
STREAMING_CASES = {
    "topic_to_bronze": ([TOPIC], any_order),
    "bronze_resume_from_offsets": ([TOPIC], whole_days),
    "topic_to_gold": ([TOPIC], whole_days),
    "bronze_to_silver": ([BRONZE], whole_batches),
    "silver_batch_metrics": ([BRONZE], whole_batches),
    "silver_bounded_dedup": ([BRONZE], whole_batches),
    "late_rows_capture": ([BRONZE], whole_batches),
    "stream_hourly_volume": ([BRONZE], whole_batches),
    "gold_aggregates_daily": ([SILVER], any_order),
    "gold_top_users_daily": ([SILVER], any_order),
    "gold_aggregates_per_batch": ([SILVER], whole_batches),
    "gold_top_users_per_batch": ([SILVER], whole_batches),
    "stream_user_totals": ([SILVER], any_order),
    "stream_user_sessions": ([SILVER], any_order),
    "stream_velocity_alerts": ([SILVER], any_order),
    "stream_daily_limit_breaches": ([SILVER], whole_batches),
    "stream_reject_recovery": ([SILVER, QUARANTINE], any_order),
}


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        PLANS[name](spark, sample_dir), sample_dir, get_sql_statement(name)
    )


@pytest.mark.usefixtures("skew_paths")
@pytest.mark.parametrize(
    "name", [name for name in PLANS_WITH_SQL if name not in STREAMING_CASES]
)
def test_plan_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_dir, name):
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), awkward_dir, get_sql_statement(name)
    )


@pytest.mark.usefixtures("skew_paths")
@pytest.mark.parametrize("name", STREAMING_CASES)
def test_streaming_plan_matches_sql_across_restarts(spark, tmp_path, name):
    source_tables, split_rows = STREAMING_CASES[name]
    tables = generate_edge_case_tables()
    data_dir = write_export(
        tmp_path / "export", {OFFSET_COMMITS: tables[OFFSET_COMMITS]}
    )

    for chunks in zip(*[split_rows(tables[table]) for table in source_tables]):
        write_export(tmp_path / "export", dict(zip(source_tables, chunks)))
        result_df = PLANS[name](spark, data_dir, work_dir=str(tmp_path / "work"))

    assert_matches_sql(result_df, data_dir, get_sql_statement(name))
