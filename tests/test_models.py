"""Tests that evaluate models on holdout periods or against reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assayline.models.chargebacks import score_chargeback_risk
from assayline.models.churn import score_churn_risk
from assayline.models.forecast import forecast_week
from assayline.models.segments import FEATURES, segment_users
from assayline.plans import predictions
from assayline.plans.business import amount_limits_clipped
from assayline.plans.predictions_sql import SEGMENT_FEATURES
from assayline.plans.user_streams import stream_anomaly_scores
from assayline.reports.distributions import compute_sigma_clipped_limits
from assayline.schemas import SILVER
from assayline.sources import export
from assayline.streaming.anomaly_scores import (
    get_anomaly_scores_table,
    start_anomaly_scores,
)
from assayline.streaming.queries import run_jobs
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    append_rows,
    create_df,
    collect_rows,
    fetch_sql_rows,
    transaction,
    collect_values,
)

HOUR = timedelta(hours=1)


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def dispute_auc(data_dir, scored):
    disputed_ids = {
        row[0]
        for row in fetch_sql_rows(data_dir, "SELECT transaction_id FROM chargebacks")
    }
    ids, scores = zip(*scored)
    return area_under_roc(
        scores, [transaction_id in disputed_ids for transaction_id in ids]
    )


@pytest.fixture
def silver(spark, sample_dir):
    return export.read_table(spark, sample_dir, export.SILVER)


def test_risk_scores_predict_disputes_without_data_leakage(spark, sample_dir, silver):
    split = predictions.RISK_SPLIT
    columns = ("transaction_id", "risk_score")
    scored = collect_rows(
        predictions.chargeback_risk_scores(spark, sample_dir), *columns
    )

    assert [row[0] for row in scored] == collect_values(
        silver.where(F.col("event_ts_utc") >= split)
    )
    assert all(0 <= score <= 1 for _, score in scored)
    assert dispute_auc(sample_dir, scored) >= 0.70

    chargebacks_df = export.read_table(spark, sample_dir, export.CHARGEBACKS)
    first_week_df = score_chargeback_risk(
        silver.where(F.col("event_ts_utc") < split + timedelta(days=7)),
        chargebacks_df.where(F.col("reported_at") < split),
        split,
    )
    full_data_scores = dict(scored)
    for transaction_id, score in collect_rows(first_week_df, *columns):
        assert score == pytest.approx(full_data_scores[transaction_id], abs=1e-9)


@pytest.mark.parametrize(
    "split", ["2020-01-01", "2024-01-02"], ids=["no history", "some history"]
)
def test_risk_scores_cover_all_edge_case_rows(spark, awkward_dir, split):
    silver_df = export.read_table(spark, awkward_dir, export.SILVER)
    chargebacks_df = export.read_table(spark, awkward_dir, export.CHARGEBACKS)
    scores = collect_values(
        score_chargeback_risk(silver_df, chargebacks_df, at(split)), "risk_score"
    )
    assert len(scores) == silver_df.where(F.col("event_ts_utc") >= at(split)).count()
    assert all(0 <= score <= 1 for score in scores)


def test_churn_scores_predict_inactive_users_without_data_leakage(
    spark, sample_dir, silver
):
    split = predictions.CHURN_SPLIT
    event_ts = F.col("event_ts_utc")
    history_df = silver.where(event_ts < split)
    holdout_df = silver.where(event_ts >= split)
    active_users = set(
        collect_values(
            holdout_df.where(event_ts < split + timedelta(days=14)), "user_id"
        )
    )
    scored = collect_rows(predictions.user_churn_scores(spark, sample_dir))

    expected_stats = collect_rows(
        history_df.groupBy("user_id").agg(F.count("*"), F.max(event_ts))
    )
    assert [row[:3] for row in scored] == expected_stats
    scores = [row[3] for row in scored]
    churn_labels = [row[0] not in active_users for row in scored]
    assert area_under_roc(scores, churn_labels) >= 0.80
    assert np.mean(scores) == pytest.approx(np.mean(churn_labels), abs=0.10)
    assert [
        row[3] for row in collect_rows(score_churn_risk(history_df, split))
    ] == pytest.approx(scores, abs=1e-9)


def test_forecast_beats_naive_baselines_without_data_leakage(spark, sample_dir, silver):
    start = predictions.FORECAST_START
    counts = Counter(
        collect_rows(silver.select("currency", F.date_trunc("hour", "event_ts_utc")))
    )
    forecast = collect_rows(predictions.hourly_volume_forecast(spark, sample_dir))

    assert len(forecast) == 3 * 168
    squared_errors = np.zeros(3)
    for currency, hour, actual, predicted in forecast:
        assert actual == counts[currency, hour] and predicted >= 0
        same_hour = start.replace(hour=hour.hour, tzinfo=None)
        hourly_mean = np.mean(
            [counts[currency, same_hour - 24 * days * HOUR] for days in range(1, 85)]
        )
        squared_errors += (
            np.array([predicted, counts[currency, hour - 168 * HOUR], hourly_mean])
            - actual
        ) ** 2
    assert squared_errors[0] < min(squared_errors[1:])

    history_only_forecast = collect_rows(
        forecast_week(silver.where(F.col("event_ts_utc") < start), start)
    )
    assert [row[3] for row in history_only_forecast] == pytest.approx(
        [row[3] for row in forecast]
    )


def test_forecast_for_new_dormant_and_future_currencies(spark):
    event_times = {
        "NEW": "2023-12-31 10:00",
        "OLD": "2020-01-01",
        "FUTURE": "2024-01-02",
    }
    rows = [
        transaction(code, time, currency=code) for code, time in event_times.items()
    ]
    forecast_df = forecast_week(create_df(spark, SILVER, rows), at("2024-01-01"))
    totals_df = forecast_df.groupBy("currency").agg(
        F.count("forecast_count"), F.sum("forecast_count")
    )
    assert_same_rows(collect_rows(totals_df), [("NEW", 168, 7.0), ("OLD", 168, 0.0)])


def test_forecast_uses_full_history(spark):
    rows = [
        transaction("new", "2023-12-31 10:00"),
        transaction("old", "2023-06-04 03:00"),
    ]
    forecast_df = forecast_week(create_df(spark, SILVER, rows), at("2024-01-01"))
    hours = collect_values(forecast_df.where("forecast_count > 0"), "hour_start")
    assert {hour.hour for hour in hours} == {3, 10}


def test_segments_use_expected_features_and_form_compact_clusters(spark, sample_dir):
    users_df = predictions.user_segments(spark, sample_dir)
    assert_matches_sql(users_df.drop("segment"), sample_dir, SEGMENT_FEATURES)

    matrix = np.array(collect_rows(users_df, *FEATURES, "segment"))
    points, segments = matrix[:, :3], matrix[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 4])
def test_segments_separate_user_groups_when_only_one_feature_varies(spark, kinds):
    rows = [
        transaction("t", user_id=f"{group}-{user_index}")
        for group in range(kinds)
        for user_index in range(3)
        for _ in range(group + 1)
    ]
    segments = collect_rows(
        segment_users(create_df(spark, SILVER, rows)), "user_id", "segment"
    )
    assert segments == [
        (f"{group}-{user_index}", group)
        for group in range(kinds)
        for user_index in range(3)
    ]


def clip(amounts):
    inliers, iterations = np.log(amounts), 0
    while (outlier_mask := abs(inliers - inliers.mean()) > 3 * inliers.std()).any():
        inliers, iterations = inliers[~outlier_mask], iterations + 1
    limits = [
        math.exp(inliers.mean() + sigmas * inliers.std()) for sigmas in (0, -3, 3)
    ]
    return (*limits, len(inliers), len(amounts) - len(inliers), iterations)


def test_sigma_clipped_limits_match_numpy_reference(spark, each_dir):
    amounts_by_currency = defaultdict(list)
    silver_df = export.read_table(spark, each_dir, export.SILVER)
    for currency, amount in collect_rows(silver_df, "currency", "amount"):
        if 0 < amount < math.inf:
            amounts_by_currency[currency].append(amount)
    expected = [
        (currency, *clip(amounts)) for currency, amounts in amounts_by_currency.items()
    ]
    assert_same_rows(collect_rows(amount_limits_clipped(spark, each_dir)), expected)


def test_sigma_clipping_keeps_constant_and_boundary_values(spark):
    amounts = {
        "SAME": [0.7] * 7,
        "EDGE": [3.0] * 9 + [70.0],
        "OVER": [3.0] * 10 + [70.0],
    }
    rows = [
        transaction("t", currency=code, amount=x)
        for code, xs in amounts.items()
        for x in xs
    ]
    limits_df = compute_sigma_clipped_limits(create_df(spark, SILVER, rows))
    assert collect_rows(limits_df, "currency", "removed_count") == [
        ("EDGE", 0),
        ("OVER", 1),
        ("SAME", 0),
    ]


def test_anomaly_scores_detect_unusual_amount_hour_or_velocity(lake):
    baseline_rows = [
        transaction(
            f"usual-{day}",
            f"2024-01-{day:02d} 13:00",
            amount=10.0 + day % 3,
            batch_id=day,
        )
        for day in range(1, 29)
    ]
    new_rows = [
        transaction("normal", "2024-02-01 13:00"),
        transaction("huge", "2024-02-02 13:00", amount=1000.0),
        transaction("nan", "2024-02-03 13:00", amount=math.nan),
        transaction("night", "2024-02-04 03:00"),
        transaction("stranger", "2024-02-04 03:00", user_id="new", amount=1000.0),
        *[transaction(f"burst-{n}", f"2024-02-05 13:0{n}") for n in range(6)],
    ]
    append_rows(
        lake.silver, *baseline_rows, *[row | {"batch_id": 99} for row in new_rows]
    )
    run_jobs(lake, start_anomaly_scores)

    scores_df = get_anomaly_scores_table(lake).read()
    burst_ids = [f"burst-{n}" for n in range(6)]
    assert collect_values(scores_df.where("is_anomaly")) == [*burst_ids, "huge", "nan"]
    assert collect_values(scores_df.where("hour_score > 2")) == ["night"]


def test_anomaly_scores_do_not_depend_on_restarts(spark, lake, awkward_dir):
    rows = generate_edge_case_tables()[export.SILVER]
    median_batch_id = sorted(row["batch_id"] for row in rows)[len(rows) // 2]
    for is_early in (True, False):
        append_rows(
            lake.silver,
            *[row for row in rows if (row["batch_id"] < median_batch_id) == is_early],
        )
        run_jobs(lake, start_anomaly_scores)

    single_run_rows = collect_rows(stream_anomaly_scores(spark, awkward_dir))
    assert len(single_run_rows) == len(rows)
    assert_same_rows(
        collect_rows(get_anomaly_scores_table(lake).read()), single_run_rows
    )


def test_anomaly_scores_find_disputes_without_labels(spark, sample_dir):
    scored = collect_rows(
        stream_anomaly_scores(spark, sample_dir), "transaction_id", "anomaly_score"
    )
    assert dispute_auc(sample_dir, scored) >= 0.65
