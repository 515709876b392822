"""Tests for model accuracy on the held-out day, data leakage and fallbacks for insufficient training data."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from holdshort.plans.models.circling import detect_circling
from holdshort.plans.models.congestion import fit_weights, forecast_scores
from holdshort.plans.models.evaluation import last_day
from holdshort.plans.models.landing import predict_landing_times
from holdshort.plans.models.phases import FEATURE_SCALES, find_phases
from tests.builders import (
    CLIMBING,
    DESCENDING,
    PARKED,
    at,
    make_df,
    make_observations,
    make_report,
)
from tests.compare import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def test_from(inputs):
    return last_day(inputs.table("position_reports"), "ts")


def test_circling_detector_is_accurate_without_test_day_labels(inputs, test_from):
    labels_df = inputs.table("holding_labels")
    train_labels_df = labels_df.join(
        inputs.reports.where(col("ts") < test_from), "seq", "left_semi"
    )
    predictions_df = detect_circling(
        inputs.observations, train_labels_df, test_from
    ).predictions.drop("circling")
    candidates_df = inputs.observations.where(
        col("is_holding") & (col("ts") >= test_from)
    )
    assert to_sorted_rows(predictions_df, "seq") == to_sorted_rows(
        candidates_df.select("seq").distinct()
    )
    labelled_pdf = predictions_df.join(labels_df, "seq").toPandas()
    assert labelled_pdf.probability.between(0, 1).all()
    assert (labelled_pdf.predicted == labelled_pdf.circling).groupby(
        labelled_pdf.circling
    ).mean().mean() >= 0.9


def test_circling_probability_defaults_to_half_with_single_class_labels(spark):
    observations_df = make_observations(
        spark, [make_report(-10), make_report(10, None, callsign=None, heading=None)]
    )
    result = detect_circling(
        observations_df, make_df(spark, [(0, True)], "holding_labels"), at(0)
    )
    assert to_sorted_rows(result.predictions, "seq", "probability", "predicted") == [
        (1, 0.5, True)
    ]


def test_circling_detector_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    observations_df = make_observations(
        spark, [make_report(-20), make_report(-10), make_report(10)]
    )
    result = detect_circling(
        observations_df,
        make_df(spark, [(0, True), (1, False)], "holding_labels"),
        at(0),
    )
    assert to_sorted_rows(result.predictions, "seq") == [(2,)]


def test_landing_time_model_outperforms_median_baseline(inputs, test_from):
    result = predict_landing_times(inputs.observations, test_from)
    predictions_pdf = result.predictions.toPandas()
    assert (
        predictions_pdf.seq.is_unique
        and predictions_pdf.predicted_s.between(0, 1800).all()
    )
    median_error = (
        (predictions_pdf.predicted_s - predictions_pdf.actual_s).abs().median()
    )
    assert median_error == pytest.approx(result.quality["median_error_s"], abs=1)
    assert median_error <= result.quality["baseline_median_error_s"] / 4


def test_landing_time_defaults_to_15_minutes_without_training_data(spark):
    observations_df = make_observations(
        spark, [make_report(0, velocity=None, **DESCENDING), make_report(100, **PARKED)]
    )
    assert to_sorted_rows(
        predict_landing_times(observations_df, at(0)).predictions
    ) == [(0, "LOWW", 100.0, 900.0)]


def test_forecast_outperforms_persistence_baseline_without_leakage(inputs):
    metrics_df = inputs.table("stored_metrics")
    result = forecast_scores(metrics_df)
    pdf = result.predictions.toPandas()
    assert (pdf.forecast >= 0).all()
    assert math.dist(pdf.forecast, pdf.actual) <= 0.9 * math.dist(
        pdf.congestion_score, pdf.actual
    )

    up_to_cutoff = col("window_start") <= last_day(
        metrics_df, "window_start"
    ) + timedelta(hours=21)
    perturbed_df = metrics_df.withColumn(
        "congestion_score", when(up_to_cutoff, col("congestion_score")).otherwise(999.0)
    )
    expected_df, actual_df = (
        run.predictions.where(up_to_cutoff).drop("actual")
        for run in (result, forecast_scores(perturbed_df))
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_forecast_defaults_to_current_score_without_history(spark):
    scores = {0: 4.0, 60: 5.0, 120: math.nan, 900: 6.0, 1020: 7.0}
    rows = [("LOWW", at(second), score) for second, score in scores.items()]
    metrics_df = make_df(
        spark,
        rows,
        "airport_icao string, window_start timestamp, congestion_score double",
    )
    assert to_sorted_rows(
        forecast_scores(metrics_df).predictions, "forecast", "actual"
    ) == [(4.0, 6.0), (5.0, 0.0)]


def test_fitted_weights_match_numpy_ridge_regression(inputs):
    feature_cols = ["inbound_count", "outbound_count", "holding_count", "runway_load"]
    metrics_pdf = inputs.table("stored_metrics").toPandas()
    targets_pdf = metrics_pdf.assign(
        window_start=metrics_pdf.window_start - timedelta(minutes=10),
        target=metrics_pdf.holding_count,
    )
    train_pdf = metrics_pdf.merge(
        targets_pdf[["airport_icao", "window_start", "target"]]
    ).dropna(subset=[*feature_cols, "target"])
    expected = []
    for airport_icao, group in train_pdf.groupby("airport_icao"):
        design_matrix = np.column_stack([group[feature_cols], np.ones(len(group))])
        weights = np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(5)]), np.append(group.target, np.zeros(5))
        )[0]
        rmse = np.sqrt(np.mean((design_matrix @ weights - group.target) ** 2))
        expected.append(
            (airport_icao, len(group), *map(pytest.approx, (*weights, rmse)))
        )
    assert to_sorted_rows(fit_weights(inputs.table("stored_metrics"))) == expected


def test_phase_centroids_converge_and_explain_most_variance(inputs):
    scales = np.array(list(FEATURE_SCALES.values()))
    airborne_pdf = inputs.observations.where("NOT on_ground").distinct().toPandas()
    phases_pdf = find_phases(inputs.observations).toPandas().sort_values("cluster")
    points, centroids = (
        pdf[list(FEATURE_SCALES)].to_numpy() / scales
        for pdf in (airborne_pdf, phases_pdf)
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert (
        phases_pdf.cluster.tolist() == [1, 2, 3, 4, 5, 6]
        and phases_pdf.altitude_m.is_monotonic_increasing
    )
    assert phases_pdf.reports.tolist() == np.bincount(labels).tolist()
    assert (
        phases_pdf.holding_reports.tolist()
        == np.bincount(labels, airborne_pdf.is_holding).tolist()
    )
    assert all(
        math.dist(centroid, points[labels == n].mean(axis=0)) <= 0.05
        for n, centroid in enumerate(centroids)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_distinct_points_become_centroids_when_fewer_than_k(spark):
    reports = [make_report(0, altitude=100.1)] * 3 + [
        make_report(1, **CLIMBING),
        make_report(2, **PARKED),
    ]
    phases = to_sorted_rows(
        find_phases(make_observations(spark, reports)),
        "cluster",
        "altitude_m",
        "reports",
    )
    assert phases == [(1, pytest.approx(100.1), 3), (2, 3000.0, 1)]
    assert find_phases(make_observations(spark, reports[-1:])).isEmpty()
