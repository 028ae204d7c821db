"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assayline.operators import sketches
from assayline.plans import estimates, estimates_sql
from assayline.streaming.heavy_users import heavy_users_table, start_heavy_users
from assayline.streaming.queries import run_jobs
from tests.helpers import (
    at,
    append_rows,
    collect_rows,
    fetch_sql_rows,
    transaction,
    collect_values,
)


def test_approx_distinct_users_within_error_bound(spark, each_dir):
    exact = fetch_sql_rows(each_dir, estimates_sql.EXACT_DISTINCT_USERS)
    estimated = collect_rows(estimates.approx_distinct_users(spark, each_dir))
    assert estimated == [
        (*key, pytest.approx(users, rel=0.05, abs=2)) for *key, users in exact
    ]


def test_approx_distinct_users_when_cardinality_exceeds_sketch_size(spark):
    silver_df = spark.range(900_000).select(
        F.date_add(F.lit(at("10:00").date()), (F.col("id") % 7).cast("int")).alias(
            "event_date"
        ),
        F.lit("USD").alias("currency"),
        (F.col("id") % 500_000).cast("string").alias("user_id"),
    )
    weekly_df = sketches.estimate_distinct_users(
        sketches.build_daily_user_sketches(silver_df), ["WEEK"]
    )
    assert collect_values(weekly_df, "approx_users") == [
        pytest.approx(500_000, rel=0.02)
    ]


def test_approx_quantiles_within_rank_error_bound(spark, each_dir):
    groups = fetch_sql_rows(each_dir, estimates_sql.SORTED_MONTHLY_AMOUNTS)
    amounts_by_group = {
        (month, currency): amounts for month, currency, amounts in groups
    }
    quantiles = collect_rows(estimates.approx_amount_quantiles(spark, each_dir))

    assert len(quantiles) == 6 * len(groups)
    for month, currency, pct, count, amount in quantiles:
        amounts, tolerance = amounts_by_group[month, currency], 0.001 * count + 1
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_approx_heavy_users_within_error_bound(spark, each_dir):
    reported = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_heavy_users(spark, each_dir))
    }
    for week, user, count, weekly_total in fetch_sql_rows(
        each_dir, estimates_sql.WEEKLY_ROWS_PER_USER
    ):
        if metrics := reported.pop((week, user), None):
            assert count >= 0.005 * weekly_total
            assert metrics == (
                pytest.approx(count, abs=0.001 * weekly_total),
                weekly_total,
            )
        else:
            assert count < 0.01 * weekly_total
    assert not reported


def test_heavy_users_when_cardinality_exceeds_sketch_size(lake):
    counts = Counter()
    # Only "steady" reaches 1% of all rows. "burst" reaches 1% only within the first batch.
    for batch_index, burst_count in enumerate([250, 0, 0]):
        users = (
            [f"{batch_index}-{n}" for n in range(20_000)]
            + ["steady"] * 205
            + ["burst"] * burst_count
        )
        counts.update(users)
        row = transaction("t")
        append_rows(lake.silver, *[row | {"user_id": user} for user in users])
        run_jobs(lake, start_heavy_users)

    total = counts.total()
    assert collect_rows(heavy_users_table(lake).read().drop("week_start")) == [
        ("steady", pytest.approx(counts["steady"], abs=0.001 * total), total)
    ]


def test_approx_seen_ids_has_no_false_negatives_and_few_false_positives(
    spark, each_dir
):
    exact = fetch_sql_rows(each_dir, estimates_sql.EXACT_SEEN_IDS)
    estimated = collect_rows(estimates.approx_seen_ids(spark, each_dir))

    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    confusion_matrix = Counter(
        (seen, maybe_seen) for (*_, seen), (*_, maybe_seen) in zip(exact, estimated)
    )
    assert confusion_matrix[True, True] > 0 and confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.005 * confusion_matrix[False, False] + 2


def test_large_bloom_filter_meets_size_and_error_bounds(spark, lake):
    def make_ids(start, end):
        return spark.range(start, end).select(
            F.col("id").cast("string").alias("transaction_id")
        )

    filter_table = lake.table("filter", sketches.BLOOM_FILTER_SCHEMA, partition_by=None)
    filter_table.overwrite(sketches.build_bloom_filter(make_ids(0, 300_000)))

    assert (
        sum(path.stat().st_size for path in Path(filter_table.path).iterdir())
        < 3 * 300_000
    )
    assert (
        sketches.probe_bloom_filter(make_ids(0, 300_000), filter_table.read())
        .filter("NOT maybe_seen")
        .isEmpty()
    )
    assert (
        sketches.probe_bloom_filter(make_ids(-100_000, 0), filter_table.read())
        .filter("maybe_seen")
        .count()
        < 300
    )
