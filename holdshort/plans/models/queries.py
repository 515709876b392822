"""Queries that train a model and return its predictions or parameters. Evaluation metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.plans.inputs import Inputs
from holdshort.plans.models.circling import detect_circling
from holdshort.plans.models.congestion import fit_weights, forecast_scores
from holdshort.plans.models.evaluation import last_day
from holdshort.plans.models.landing import predict_landing_times
from holdshort.plans.models.phases import find_phases


def learn_holding_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a circling classifier on labelled reports and apply it to the last day's holding reports."""
    inputs = Inputs(spark, data_dir)
    test_start = last_day(inputs.table("position_reports"), "ts")
    return detect_circling(
        inputs.observations, inputs.table("holding_labels"), test_start
    ).predictions.drop("circling")


def predict_time_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time to landing for each descending aircraft on the last day."""
    inputs = Inputs(spark, data_dir)
    return predict_landing_times(
        inputs.observations, last_day(inputs.table("position_reports"), "ts")
    ).predictions


def forecast_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's congestion score fifteen minutes ahead, over the last stored day."""
    return forecast_scores(Inputs(spark, data_dir).table("stored_metrics")).predictions


def fit_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit score weights by regressing the holding count ten minutes ahead on the current counts."""
    return fit_weights(Inputs(spark, data_dir).table("stored_metrics"))


def cluster_flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flight states near airports into six phases to validate the manually chosen thresholds."""
    return find_phases(Inputs(spark, data_dir).observations)
