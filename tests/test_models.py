"""Test the ML models for accuracy on holdout periods and for data leakage from those periods."""

from datetime import date, timedelta

import numpy as np
import pytest

from tallyloom.plans.actors.forecast import forecast_ratings
from tallyloom.plans.actors.model import aggregate_actor_years
from tallyloom.plans.events.model import filter_events_through
from tallyloom.plans.hosts.forecast import forecast_hits
from tallyloom.plans.hosts.model import HOST_METRIC_ARRAYS, HITS, host_days
from tallyloom.plans.hosts.tables import HOST_ARRAYS
from tallyloom.plans.users.learning import (
    cluster_users_by_activity,
    predict_return_probabilities,
)
from tallyloom.plans.users.model import DATE_LIST_COLUMN, build_user_date_lists
from tallyloom.plans.users.sql import ACTIVITY, USER_ACTIVITY_BITMASK
from tallyloom.registry import QUERIES
from tallyloom.sources.raw import read_raw
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql

DAY = date(2023, 1, 31)
USER_LIST_SCHEMA = f"user_id string, {DATE_LIST_COLUMN} array<date>"

EXPECTED_RATINGS_SQL = """
SELECT actor, actorid, arg_max(mean, year) FILTER (year < 1978) AS last_rating,
       max(mean) FILTER (year = 1978) AS actual_rating
FROM (SELECT actor, actorid, year, avg(rating) AS mean FROM actor_films GROUP BY ALL)
WHERE actor IS NOT NULL AND actorid IS NOT NULL AND mean IS NOT NULL
GROUP BY ALL HAVING last_rating IS NOT NULL
"""
EXPECTED_HITS_SQL = """
SELECT host, date, count(*) FILTER (event_time::DATE = date) AS actual_hits,
       count(*) FILTER (event_time::DATE = date - 7) AS last_week_hits
FROM web_events JOIN (
    SELECT host, DATE '2023-02-01' + unnest(range(7))::INT AS date FROM web_events
    WHERE event_time < '2023-02-01' GROUP BY host
) USING (host) GROUP BY ALL
"""
EXPECTED_RETURNS_SQL = f"""{ACTIVITY}
SELECT user_id, count(*) FILTER (day BETWEEN '2023-01-02' AND '2023-01-31')::INT AS active_days,
       bool_or(day BETWEEN '2023-02-01' AND '2023-02-07') AS returned
FROM active GROUP BY user_id HAVING min(day) <= '2023-01-31'
"""


def compute_roc_auc(scores, labels):
    ranks, n_positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def test_rating_forecast_beats_last_rating_baseline_without_leakage(spark, data_dir):
    result_df = QUERIES["actor_rating_forecast"](spark, data_dir)
    assert_same_rows(
        result_df.drop("predicted_rating"), run_sql(data_dir, EXPECTED_RATINGS_SQL)
    )
    pdf = result_df.toPandas()
    assert pdf.predicted_rating.between(1, 10).all()
    mse = (
        pdf[["predicted_rating", "last_rating"]]
        .sub(pdf.actual_rating, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_rating < mse.last_rating

    train_df = aggregate_actor_years(
        read_raw(spark, data_dir, "actor_films").where("year < 1978")
    )
    no_holdout_df = forecast_ratings(train_df, 1978)
    assert_same_rows(
        no_holdout_df.drop("actual_rating"), result_df.drop("actual_rating")
    )


def test_rating_forecast_falls_back_to_career_mean_without_training_data(spark):
    credits_df = make_df(
        spark, "actor_films", [("Ann", "a1", "One", 1970, 1, r) for r in (6.0, 8.0)]
    )
    forecast_df = forecast_ratings(aggregate_actor_years(credits_df), 1978)
    assert collect_sorted_rows(forecast_df) == [
        ("Ann", "a1", 7.0, None, pytest.approx(7.0))
    ]


def test_hit_forecast_beats_last_week_baseline_without_leakage(spark, data_dir):
    result_df = QUERIES["host_hits_forecast"](spark, data_dir)
    assert_same_rows(
        result_df.drop("forecast_hits"), run_sql(data_dir, EXPECTED_HITS_SQL)
    )
    pdf = result_df.toPandas()
    assert np.isfinite(pdf.forecast_hits).all() and (pdf.forecast_hits >= 0).all()
    abs_errors = (
        pdf[["forecast_hits", "last_week_hits"]]
        .sub(pdf.actual_hits, axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.forecast_hits <= 0.95 * abs_errors.last_week_hits

    train_df = filter_events_through(read_raw(spark, data_dir, "web_events"), DAY)
    no_holdout_df = forecast_hits(
        HOST_METRIC_ARRAYS.backfill(host_days(train_df, HITS), DAY), DAY
    )
    assert_same_rows(no_holdout_df.drop("actual_hits"), result_df.drop("actual_hits"))


def test_hit_forecast_learns_weekly_seasonality_despite_outlier(spark):
    weekly_hits = [50, 60, 70, 80, 90, 10, 0]
    history = weekly_hits * 4
    history[23] = 5000
    arrays_df = make_df(
        spark, HOST_ARRAYS.columns, [("a.test", DAY - timedelta(27), HITS, history)]
    )
    forecast = [row[-1] for row in collect_sorted_rows(forecast_hits(arrays_df, DAY))]
    assert forecast == pytest.approx(weekly_hits)


def test_hit_forecast_uses_older_history_with_lower_weight(spark):
    def forecast_next_day(history):
        row = ("a.test", DAY - timedelta(len(history) - 1), HITS, history)
        return collect_sorted_rows(
            forecast_hits(make_df(spark, HOST_ARRAYS.columns, [row]), DAY)
        )[0][-1]

    last_four_weeks = [20] * 14 + [10] * 14
    assert (
        10
        < forecast_next_day([0] * 28 + last_four_weeks)
        < forecast_next_day([90] * 28 + last_four_weeks)
        < 20
    )


def test_return_model_meets_baseline_auc_and_is_calibrated_without_leakage(
    spark, sample_dir
):
    result_df = QUERIES["user_return_model"](spark, sample_dir)
    assert_same_rows(
        result_df.drop("probability"), run_sql(sample_dir, EXPECTED_RETURNS_SQL)
    )
    pdf = result_df.toPandas()
    baseline_auc = compute_roc_auc(pdf.active_days, pdf.returned)
    assert compute_roc_auc(pdf.probability, pdf.returned) >= baseline_auc
    assert pdf.probability.mean() == pytest.approx(pdf.returned.mean(), abs=0.1)

    train_df = filter_events_through(read_raw(spark, sample_dir, "web_events"), DAY)
    no_holdout_df = predict_return_probabilities(
        build_user_date_lists(train_df, read_raw(spark, sample_dir, "devices")), DAY
    )
    assert_same_rows(no_holdout_df.drop("returned"), result_df.drop("returned"))


def test_return_model_handles_edge_cases_and_missing_training_data(spark, odd_dir):
    result_df = QUERIES["user_return_model"](spark, odd_dir)
    assert_same_rows(
        result_df.drop("probability"), run_sql(odd_dir, EXPECTED_RETURNS_SQL)
    )
    assert result_df.toPandas().probability.between(0, 1).all()
    new_user_df = make_df(spark, USER_LIST_SCHEMA, [("1", [DAY])])
    assert collect_sorted_rows(predict_return_probabilities(new_user_df, DAY)) == [
        ("1", 1, False, 0.5)
    ]


def test_clustering_converges_and_is_no_worse_than_binning_by_active_days(
    spark, data_dir
):
    result_df = QUERIES["user_activity_segments"](spark, data_dir)
    patterns_sql = (
        f"SELECT user_id, datelist_bits[:30] AS pattern FROM ({USER_ACTIVITY_BITMASK})"
    )
    expected = run_sql(data_dir, f"{patterns_sql} WHERE datelist_int > 0")
    assert_same_rows(result_df.select("user_id", "pattern"), expected)

    pdf = result_df.toPandas()
    points = np.array([[int(digit) for digit in pattern] for pattern in pdf.pattern])

    def compute_centroid_distances(labels):
        """Return each point's squared distance to its assigned and its nearest centroid."""
        clusters, cluster_index = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in clusters]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(points)), cluster_index], distances.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(
        pdf.segment.to_numpy()
    )
    baseline_distances, _ = compute_centroid_distances(
        np.digitize(points.sum(axis=1), [3, 7, 15])
    )
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert pdf.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert assigned_distances.sum() <= baseline_distances.sum() + 1e-6
    assert np.isclose(assigned_distances, nearest_distances).mean() >= 0.99


def test_clustering_fits_exactly_with_fewer_patterns_than_clusters(spark):
    date_lists = [
        ("1", [DAY]),
        ("2", [DAY]),
        ("3", [DAY - timedelta(1)]),
        ("4", [date(2020, 1, 1)]),
    ]
    user1, user2, user3 = collect_sorted_rows(
        cluster_users_by_activity(make_df(spark, USER_LIST_SCHEMA, date_lists), DAY)
    )
    assert user1[2] == user2[2] != user3[2]
    assert user1[3] == user2[3] == user3[3] == 0
