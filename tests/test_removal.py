"""Tests for table contents after user erasure and retention, including crash recovery."""

from datetime import date, timedelta

import pytest

from assayline.maintenance.erasure import erase_users
from assayline.maintenance.gold import rebuild_gold
from assayline.maintenance.retention import apply_retention, get_archive_table
from assayline.schemas import ERASURE_REQUESTS
from assayline.sources.tables import Table
from tests.helpers import (
    SimulatedCrash,
    data_files,
    append_rows,
    failing,
    create_df,
    collect_rows,
    transaction,
    collect_values,
)


def test_erasure_recovers_from_crash_and_is_idempotent(spark, lake):
    rows_to_keep = [transaction("a"), transaction("b", "2024-01-03", user_id="7\t")]
    rows_to_erase = [
        transaction("c", user_id=" 7"),
        transaction("d", "2024-01-02", user_id="7"),
    ]
    layers = (lake.bronze, lake.quarantine, lake.late_rows, lake.silver)
    for table in layers:
        append_rows(table, *rows_to_keep, *rows_to_erase)
    rebuild_gold(lake, lake.silver.read())
    tables = (*layers, lake.aggregates_daily, lake.top_users_daily)
    files_before = list(map(data_files, tables))
    requests_df = create_df(
        spark,
        ERASURE_REQUESTS,
        [{"user_id": user_id} for user_id in ("7 ", "7", "", None)],
    )

    with failing(Table, "overwrite_partitions", 3), pytest.raises(SimulatedCrash):
        erase_users(lake, requests_df)
    assert erase_users(lake, requests_df).isEmpty()

    assert [collect_values(table.read()) for table in layers] == [["a", "b"]] * 4
    assert (
        collect_rows(lake.aggregates_daily.read(), "tx_count", "total_amount")
        == [(1, 10.0)] * 2
    )
    assert collect_values(lake.top_users_daily.read(), "user_id") == ["1001", "7\t"]
    for table, files in zip(tables, files_before):
        (unchanged_file,) = files & data_files(table)
        assert "2024-01-03" in unchanged_file


def test_retention_extends_monthly_archive_and_recovers_from_crash(lake):
    source_table = lake.quarantine
    retention_period = timedelta(days=10)
    days = {"first": "2024-01-01", "edge": "2024-01-02", "future": "2042-01-01"}
    null_date_rows = [
        transaction(f"undated {name}", day, event_date=None)
        for name, day in days.items()
    ]
    append_rows(source_table, *map(transaction, days, days.values()), *null_date_rows)
    rows_before = collect_rows(source_table.read())
    files_before = data_files(source_table)

    with failing(Table, "overwrite_partitions"), pytest.raises(SimulatedCrash):
        apply_retention(source_table, date(2024, 1, 12), retention_period)
    assert collect_values(get_archive_table(source_table).read()) == [
        "first",
        "undated first",
    ]
    assert collect_rows(source_table.read()) == rows_before

    apply_retention(source_table, date(2024, 1, 13), retention_period)
    assert collect_values(source_table.read()) == ["future", "undated future"]
    assert (
        collect_rows(
            source_table.read().union(
                get_archive_table(source_table).read().drop("month_start")
            )
        )
        == rows_before
    )
    assert len(files_before & data_files(source_table)) == 1
