"""Trend queries on the stored metrics."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.plans.trends import series
from holdshort.plans.trends.comovement import compute_correlations
from holdshort.sources.datasets import read_table


def severity_band_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes each airport spent in each severity band per day."""
    return series.compute_band_minutes(read_table(spark, data_dir, "stored_metrics"))


def congestion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's periods of continuous congestion, with their duration and peak."""
    return series.find_congestion_spells(read_table(spark, data_dir, "stored_metrics"))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute period per airport and day."""
    return series.find_peak_periods(read_table(spark, data_dir, "stored_metrics"))


def rolling_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled time series per airport, with a moving average and day-over-day change."""
    return series.build_gap_filled_series(read_table(spark, data_dir, "stored_metrics"))


def congestion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows that score far above the airport's baseline for that hour of day."""
    return series.detect_anomalies(read_table(spark, data_dir, "stored_metrics"))


def airport_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the hourly congestion of airports within 1000 km of each other."""
    return compute_correlations(
        read_table(spark, data_dir, "stored_metrics"),
        read_table(spark, data_dir, "airports"),
    )
