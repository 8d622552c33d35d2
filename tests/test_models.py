"""Tests that evaluate models against held-out data and simple baselines, and check for data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    event,
    facts,
    make_staged_df,
    table,
    collect_tuples,
)
from tollbook.functions import utc
from tollbook.models import anomalies, churn, clusters, forecast, jobs, type_repair
from tollbook.sources.dataset import read_table


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(is_positive) - n_pos)
    )


def events_before(spark, data_dir, day):
    return read_table(spark, data_dir, "usage_facts").where(
        col("event_start_time") < utc.instant(utc.midnight(day))
    )


def test_churn_scores_beat_recency_baseline_and_are_calibrated(spark, large_dir):
    sql = """
        SELECT customer_id, max(event_start_time) < '2024-07-01' AS churned,
               -epoch(max(event_start_time) FILTER (event_start_time < '2024-07-01')) AS silence
        FROM usage_facts WHERE event_start_time >= '2024-05-02' AND event_start_time < '2024-08-30'
        GROUP BY customer_id HAVING silence NOT NULL ORDER BY customer_id"""
    customer_ids, labels, recency_scores = zip(
        *collect_tuples(run_duckdb_query(large_dir, sql)), strict=True
    )
    scored_ids, churned, probabilities = zip(
        *sorted(collect_tuples(jobs.churn_scores(spark, large_dir))), strict=True
    )
    assert (scored_ids, churned) == (customer_ids, labels)
    assert 0 <= min(probabilities) <= max(probabilities) <= 1
    assert area_under_curve(probabilities, labels) > area_under_curve(
        recency_scores, labels
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.03)


def test_churn_scores_ignore_events_on_or_after_scoring_date(spark, sample_dir):
    history_only_df = churn.score_churn(
        events_before(spark, sample_dir, jobs.CHURN_SCORING_DATE),
        jobs.CHURN_SCORING_DATE,
    )
    assert_same_rows(
        collect_tuples(history_only_df.drop("churned")),
        collect_tuples(jobs.churn_scores(spark, sample_dir).drop("churned")),
    )


def test_churn_score_defaults_to_half_without_training_data(spark):
    assert collect_tuples(
        churn.score_churn(facts(spark, event(1, "2024-06-30")), date(2024, 7, 1))
    ) == [(1, True, 0.5)]


@pytest.mark.parametrize("dataset", ["large", "sample", "awkward"])
def test_clusters_converge_and_beat_dominant_service_baseline(spark, request, dataset):
    result_pdf = (
        jobs.customer_clusters(spark, request.getfixturevalue(f"{dataset}_dir"))
        .toArrow()
        .to_pandas()
    )
    shares = result_pdf[list(clusters.SHARE_COLUMNS)]
    labels = result_pdf["cluster_id"]

    def compute_inertia(assignments):
        return (
            ((shares - shares.groupby(assignments).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = shares.groupby(labels).mean()
    nearest_centroid = (
        ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert np.allclose(shares.sum(axis=1), 1)
    assert set(labels) == set(range(5))
    assert compute_inertia(labels) < compute_inertia(shares.idxmax(axis=1))
    assert np.mean(centroids.index[nearest_centroid] == labels) >= 0.95


def test_each_distinct_service_mix_gets_own_cluster_when_fewer_than_k(spark):
    services = {
        1: ["SMS"],
        2: ["SMS", "SMS"],
        3: ["DATA", "VOICE"],
        4: ["VOICE"],
        5: ["VOICE", "DATA"],
    }
    events = [
        event(customer_id, service=name, plan=n)
        for customer_id, names in services.items()
        for n, name in enumerate(names)
    ]
    labels = dict(
        collect_tuples(
            clusters.cluster_by_service_mix(facts(spark, *events)),
            "customer_id",
            "cluster_id",
        )
    )
    assert (
        labels[1] == labels[2]
        and labels[3] == labels[5]
        and len(set(labels.values())) == 3
    )


@pytest.mark.parametrize("dataset", ["large", "sample"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(f"{dataset}_dir")
    sql = "SELECT event_type, event_start_time::DATE, count(*) FROM usage_facts GROUP BY ALL"
    counts = {
        (service, day): count
        for service, day, count in collect_tuples(run_duckdb_query(data_dir, sql))
    }
    origin = jobs.FORECAST_ORIGIN
    expected = [
        (
            service,
            origin + timedelta(n),
            *(counts.get((service, origin + timedelta(d)), 0) for d in (n, n % 7 - 7)),
        )
        for service in {service for service, day in counts if day < origin}
        for n in range(14)
    ]
    rows = collect_tuples(jobs.daily_usage_forecast(spark, data_dir))
    assert sorted(row[:4] for row in rows) == sorted(expected)
    actual, naive, predicted = np.array([row[2:] for row in rows]).T
    assert (predicted >= 0).all()
    assert abs(predicted - actual).sum() < abs(naive - actual).sum()


def test_forecast_ignores_events_on_or_after_origin(spark, sample_dir):
    history_only_df = forecast.forecast_daily_events(
        events_before(spark, sample_dir, jobs.FORECAST_ORIGIN), jobs.FORECAST_ORIGIN
    )
    full_data_df = jobs.daily_usage_forecast(spark, sample_dir)
    assert_same_rows(
        collect_tuples(history_only_df.drop("actual_events")),
        collect_tuples(full_data_df.drop("actual_events")),
    )


def test_forecast_preserves_weekly_seasonality_despite_outage(spark):
    days = [at("2024-01-01") + timedelta(n) for n in range(56) if n != 50]
    events = [
        event(n, day) for day in days for n in range(2 if day.weekday() >= 5 else 6)
    ]
    retired_service_event = event(time="2020-01-01", service="FAX")
    forecast_df = forecast.forecast_daily_events(
        facts(spark, *events, retired_service_event), date(2024, 2, 26), horizon_days=7
    )
    assert [row[-1] for row in sorted(collect_tuples(forecast_df))] == [0] * 7 + [
        6
    ] * 5 + [2] * 2


def test_forecast_uses_old_history_but_ignores_long_gaps(spark):
    def forecast_monday(*extra_events):
        days = [at("2024-08-05") + timedelta(n) for n in range(7)]
        events_df = facts(
            spark, *(event(n, day) for day in days for n in range(4)), *extra_events
        )
        return (
            forecast.forecast_daily_events(
                events_df, date(2024, 8, 12), 1, level_days=7
            )
            .first()
            .forecast_events
        )

    last_years_mondays = [
        event(n, at("2023-12-25") - timedelta(weeks=week))
        for week in range(10)
        for n in range(9)
    ]
    assert (
        forecast_monday()
        == pytest.approx(4)
        == forecast_monday(event(time="2000-01-03"))
    )
    assert forecast_monday(*last_years_mondays) > 5


def test_churn_model_trains_on_history_of_any_age(spark):
    old_retained_events = [
        event(1, at("2022-01-01") + timedelta(days)) for days in range(0, 300, 10)
    ]
    scores_df = churn.score_churn(
        facts(spark, event(2, "2024-06-30"), *old_retained_events), date(2024, 7, 1)
    )
    assert scores_df.first().churn_probability != 0.5


def test_clustering_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="still changing"):
        clusters.cluster_by_service_mix(
            read_table(spark, sample_dir, "usage_facts"), max_passes=1
        )


def test_type_prediction_is_accurate_on_held_out_rows(spark, sample_dir):
    sql = "SELECT row_id, event_type FROM usage_staged WHERE event_type IS NULL OR received_at >= '2024-08-18'"
    rows = collect_tuples(jobs.missing_type_inference(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in rows], collect_tuples(run_duckdb_query(sample_dir, sql))
    )
    assert all(predicted is not None for _, _, predicted in rows)
    assert (
        np.mean(
            [actual == predicted for _, actual, predicted in rows if actual is not None]
        )
        > 0.9
    )


def test_type_prediction_handles_null_features_and_does_not_leak_label(spark):
    train_rows = [
        event(n, service="SMS", charge="0.05", duration=1.0) for n in range(5)
    ] + [event(n) for n in range(3)]
    patterns = type_repair.learn_patterns(make_staged_df(spark, {1: train_rows}))
    test_df = make_staged_df(
        spark,
        {2: [event(None, None, None, None, None, duration=None), event(service="SMS")]},
    )
    predictions_df = type_repair.predict_types(test_df, patterns)
    assert sorted(collect_tuples(predictions_df, "row_id", "predicted_type")) == [
        (2000, "SMS"),
        (2001, "VOICE"),
    ]


def test_review_queue_ranks_injected_fraud_and_excludes_steady_heavy_user(spark):
    rng = random.Random(3)

    def make_events(customer_id, day, count, hour=12, **overrides):
        start = at("2024-03-01") + timedelta(day, hours=hour)
        return [
            event(customer_id, start + timedelta(seconds=n), **overrides)
            for n in range(count)
        ]

    normal_events = [
        row
        for c in range(30)
        for day in range(30)
        for row in make_events(c, day, rng.randint(1, 3) + 60 * (c == 0))
    ]
    fraud_cases = {
        (1, "spend"): make_events(1, 31, 1, charge="900"),
        (2, "night_use"): make_events(2, 31, 8, hour=2, charge="0.2"),
        (3, "service_mix"): make_events(3, 31, 8, service="ROAMING", charge="0.2"),
        (4, "volume"): make_events(4, 31, 80, charge="0"),
    }
    subscribers_df = table(spark, "subscribers", [(0, None, "telemetry", *[None] * 5)])
    events_df = facts(
        spark, *normal_events, *(row for rows in fraud_cases.values() for row in rows)
    )
    queue_df = anomalies.build_review_queue(
        anomalies.score_customer_days(events_df, subscribers_df)
    )
    ranked_rows = sorted(
        collect_tuples(
            queue_df, "review_rank", "anomaly_score", "customer_id", "main_signal"
        )
    )
    assert {row[2:] for row in ranked_rows} == fraud_cases.keys()
    assert [row[0] for row in sorted(ranked_rows, key=lambda row: -row[1])] == [
        1,
        2,
        3,
        4,
    ]


def test_service_shift_or_hour_shift_alone_is_flagged_for_review(spark):
    def make_events(customer_id, day, hour=12, service="DATA"):
        return [
            event(
                customer_id, at("2024-03-01") + timedelta(day, n, hours=hour), service
            )
            for n in range(3)
        ]

    rng = random.Random(4)
    steady_events = [
        row
        for customer_id in (1, 2)
        for day in range(30)
        for row in make_events(customer_id, day)
    ]
    services = ["DATA", "VOICE", "SMS"]
    usage_specs = [
        (c, n, rng.randrange(6, 24), rng.choice(services))
        for c in range(3, 20)
        for n in range(30)
    ]
    random_events = [row for spec in usage_specs for row in make_events(*spec)]
    events_df = facts(
        spark,
        *steady_events,
        *random_events,
        *make_events(1, 30, service="VOICE"),
        *make_events(2, 30, hour=22),
    )
    queue_df = anomalies.build_review_queue(
        anomalies.score_customer_days(events_df, table(spark, "subscribers", []))
    )
    assert sorted(
        collect_tuples(queue_df, "customer_id", "event_date", "main_signal")
    ) == [
        (1, date(2024, 3, 31), "service_shift"),
        (2, date(2024, 3, 31), "hour_shift"),
    ]
