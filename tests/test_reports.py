"""Tests that check reports against hand-calculated results."""

from datetime import date

import pytest

from assayline import schemas
from assayline.operators import gold
from assayline.operators.activity import with_recent_activity
from assayline.reports import distributions, risk, timeliness, topic, volumes
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    make_message,
    collect_rows,
    transaction,
)


def test_reports_include_amounts_that_overflow_decimal(spark):
    baseline_rows = [transaction(f"t{n}", "09:00") for n in range(40)]
    extra_rows = [
        transaction("huge", amount=1e26),
        transaction("next", "11:00", user_id="other"),
    ]
    silver_df = create_df(
        spark,
        schemas.SILVER,
        [*baseline_rows, *extra_rows, transaction("last", "12:00")],
    )

    totals_df = gold.user_totals(silver_df)
    assert_same_rows(
        collect_rows(gold.aggregate_user_totals(totals_df), "total_amount"), [(1e26,)]
    )
    assert collect_rows(gold.top_users(totals_df), "user_id", "rank") == [
        ("1001", 1),
        ("other", 2),
    ]
    assert collect_rows(
        risk.find_amount_outliers(silver_df), "transaction_id", "amount"
    ) == [("huge", 1e26)]
    assert collect_rows(
        distributions.compute_monthly_concentration(silver_df), "users_for_half"
    ) == [(1,)]
    assert max(collect_rows(with_recent_activity(silver_df), "amount_24h")) == (1e26,)


def test_consumer_lag_uses_log_end_offset_at_commit_time(spark):
    messages = [
        make_message(0, b"", time="10:00"),
        make_message(7, b"", time="10:05:30"),
    ]
    commits = [
        {"partition_id": 0, "next_offset": offset, "committed_at": at(time)}
        for offset, time in [
            (0, "09:59"),
            (1, "10:05:29"),
            (3, "10:05:30"),
            (8, "11:00"),
        ]
    ]
    lag_df = topic.compute_consumer_lag(
        create_df(spark, schemas.MESSAGES, messages),
        create_df(spark, schemas.OFFSET_COMMITS, commits),
    )
    assert [row[2:] for row in collect_rows(lag_df)] == [
        (0, None, None),
        (1, 1, 0),
        (3, 8, 5),
        (8, 8, 0),
    ]


def test_dedup_ttl_report_expires_state_by_event_time_and_ignores_late_duplicates(
    spark,
):
    rows = [
        transaction(tx_id, "10:00", batch_id=1)
        for tx_id in ("again", "late", "once", "once")
    ]
    rows.append(transaction("moves the cutoff to 13:00", "15:00", batch_id=2))
    rows += [
        transaction("again", "15:00", batch_id=3),
        transaction("late", "10:00", batch_id=3),
    ]
    report_df = timeliness.evaluate_dedup_ttls(
        create_df(spark, schemas.SILVER, rows), horizons=[3, 4]
    )
    assert collect_rows(report_df) == [(3, 1, 1, 1.0), (4, 1, 0, 0.0)]


def test_estimates_clock_offsets_from_ingestion_lag_in_whole_hours(spark):
    def make_row(event_time, ingest_time):
        return transaction(
            "t", timestamp=f"2024-01-01T{event_time}", ingested_at=at(ingest_time)
        )

    rows = [make_row("07:00:00", time) for time in ("09:30", "10:29", "10:30")]
    rows += [make_row("07:00:00-03:00", "10:01"), make_row("10:00:00Z", "10:01")]
    assert collect_rows(
        timeliness.estimate_clock_offsets(create_df(spark, schemas.SILVER, rows))
    ) == [
        ("USD", "LOCAL", 3, 3, pytest.approx(2 / 3)),
        ("USD", "OFFSET", 1, 0, 1.0),
        ("USD", "UTC", 1, 0, 1.0),
    ]


def test_dispute_maturity_uses_earliest_report(spark):
    silver_df = create_df(spark, schemas.SILVER, map(transaction, "abcd"))
    chargebacks = [
        ("a", "2024-01-08"),
        ("a", "2024-01-12"),
        ("b", "2024-01-09"),
        ("x", "2024-01-15"),
    ]
    rows = [
        {"transaction_id": tx_id, "reported_at": at(day)} for tx_id, day in chargebacks
    ]
    maturity_df = volumes.compute_dispute_maturity(
        silver_df, create_df(spark, schemas.CHARGEBACKS, rows), [7, 14]
    )
    week_start = date(2024, 1, 1)
    assert collect_rows(maturity_df) == [
        (week_start, 7, 4, 1, 0.25, True),
        (week_start, 14, 4, 2, 0.5, False),
    ]
