import math

import pytest
from pyspark.errors import StreamingQueryException

from assayline.sources import changes
from assayline.streaming.daily_limits import get_breaches_table, start_daily_limits
from assayline.streaming.queries import run_jobs
from assayline.streaming.reject_recovery import recoveries_table, start_reject_recovery
from assayline.streaming.sessions import sessions_table, start_sessions
from assayline.streaming.user_totals import start_user_totals, user_totals_table
from assayline.streaming.velocity_alerts import (
    start_velocity_alerts,
    velocity_alerts_table,
)
from tests.helpers import (
    data_files,
    append_rows,
    failing,
    parse_naive_utc,
    collect_rows,
    transaction,
)


def follow(lake, job, *rows):
    append_rows(lake.silver, *rows)
    run_jobs(lake, job)


def run_stream_with_retry(lake, job, *rows):
    with failing(changes, "_move_data"), pytest.raises(StreamingQueryException):
        follow(lake, job, *rows)
    run_jobs(lake, job)


def test_late_row_merges_two_sessions_and_removes_stale_rows(lake):
    columns = ("session_start", "session_end", "tx_count", "currency_count")
    follow(
        lake,
        start_sessions,
        transaction("a", "23:30"),
        transaction("c", "2024-01-02 00:30"),
    )
    assert len(collect_rows(sessions_table(lake).read(), *columns)) == 2

    run_stream_with_retry(
        lake, start_sessions, transaction("b", "2024-01-02", currency="EUR")
    )
    assert collect_rows(sessions_table(lake).read(), *columns) == [
        (parse_naive_utc("23:30"), parse_naive_utc("2024-01-02 00:30"), 3, 2)
    ]


def test_late_rows_trigger_velocity_alert_for_window_spanning_midnight(lake):
    follow(
        lake,
        start_velocity_alerts,
        *[transaction(tx_id, "2024-01-02 00:04:59") for tx_id in "abc"],
    )
    follow(
        lake, start_velocity_alerts, *[transaction(tx_id, "23:55") for tx_id in "de"]
    )
    alerts_df = velocity_alerts_table(lake).read()
    assert collect_rows(alerts_df, "window_start", "tx_count") == [
        (parse_naive_utc("23:55"), 5)
    ]


def test_out_of_order_row_updates_totals_but_not_latest_transaction(lake):
    follow(lake, start_user_totals, transaction("new", "2024-01-05"))
    run_stream_with_retry(lake, start_user_totals, transaction("old"))
    assert collect_rows(user_totals_table(lake).read()) == [
        (
            "1001",
            "USD",
            2,
            20.0,
            2,
            parse_naive_utc("10:00"),
            parse_naive_utc("2024-01-05"),
            "new",
        )
    ]


def test_breach_is_recorded_once_when_daily_limit_is_strictly_exceeded(lake):
    amounts = {"at-limit": 5000.0, "over": 0.01, "further": 9000.0}
    for batch_id, (tx_id, amount) in enumerate(amounts.items()):
        infinite_row = transaction(f"a-{tx_id}", amount=math.inf, batch_id=batch_id)
        finite_row = transaction(tx_id, amount=amount, batch_id=batch_id)
        follow(lake, start_daily_limits, infinite_row, finite_row)

    columns = ("transaction_id", "running_amount", "running_count")
    assert collect_rows(get_breaches_table(lake).read(), *columns) == [
        ("over", 5000.01, 2)
    ]


def test_rejected_row_is_recovered_regardless_of_arrival_order(lake):
    def make_rejected_row(tx_id):
        return transaction(tx_id, "10:00", validation_reason="AMOUNT_NULL")

    append_rows(
        lake.quarantine, make_rejected_row("waits"), make_rejected_row("too-slow")
    )
    follow(lake, start_reject_recovery, transaction("ahead", "2024-01-02 10:00"))
    append_rows(lake.quarantine, make_rejected_row("ahead"), make_rejected_row("waits"))
    out_of_window_row = transaction("too-slow", "2024-01-02 10:00:00.000001")
    follow(
        lake, start_reject_recovery, transaction("waits", "10:00"), out_of_window_row
    )

    columns = ("transaction_id", "recovered", "wait_seconds")
    assert collect_rows(recoveries_table(lake).read(), *columns) == [
        ("ahead", True, 86_400.0),
        ("too-slow", False, None),
        ("waits", True, 0.0),
    ]


def test_silver_only_batch_recovers_row_rejected_on_previous_day(lake):
    append_rows(
        lake.quarantine, transaction("a", "23:00", validation_reason="AMOUNT_NULL")
    )
    run_jobs(lake, start_reject_recovery)
    follow(lake, start_reject_recovery, transaction("a", "2024-01-02 01:00"))
    assert collect_rows(recoveries_table(lake).read(), "recovered", "wait_seconds") == [
        (True, 7200.0)
    ]


def test_amount_overflowing_decimal_breaches_daily_limit(lake):
    follow(lake, start_daily_limits, transaction("a", amount=1e26))
    assert collect_rows(get_breaches_table(lake).read(), "running_amount") == [(1e26,)]


def test_new_users_do_not_rewrite_files_until_bucket_compaction_is_due(make_lake):
    lake = make_lake(user_buckets=1, user_fold_epochs=3)
    totals = user_totals_table(lake)
    follow(lake, start_user_totals, transaction("a"))
    files_before = data_files(totals.table)
    follow(
        lake,
        start_user_totals,
        *[transaction(str(n), user_id=str(n)) for n in range(100)],
    )
    assert files_before < data_files(totals.table)

    follow(lake, start_user_totals, transaction("b"))
    assert collect_rows(totals.table.read(), "tx_count") == [(1,)] * 100 + [(2,)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (start_sessions, sessions_table),
        (start_velocity_alerts, velocity_alerts_table),
        (start_reject_recovery, recoveries_table),
    ],
)
def test_late_row_for_another_user_does_not_rewrite_files(lake, job, table):
    rows = [
        transaction(f"{day}-{n}", f"2024-01-0{day} 10:00")
        for day in (1, 2)
        for n in range(5)
    ]
    append_rows(
        lake.quarantine, *[row | {"validation_reason": "AMOUNT_NULL"} for row in rows]
    )
    follow(lake, job, *rows)
    files_before = data_files(table(lake))
    follow(lake, job, transaction("late", user_id="other"))
    assert files_before and files_before <= data_files(table(lake))
