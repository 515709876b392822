"""Queries on traffic volume and geographic distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdshort.plans.inputs import Inputs, create_scratch_store
from holdshort.plans.traffic import volumes
from holdshort.plans.traffic.catchments import (
    compare_radii,
    summarize_untracked_traffic,
)


def radius_sensitivity(
    spark: SparkSession, data_dir: str, radii_km: Sequence[int] = (10, 20, 35, 50, 80)
) -> DataFrame:
    """Compare each airport's congestion across several radii to help tune the radius setting."""
    inputs = Inputs(spark, data_dir)
    return compare_radii(inputs.reports, inputs.airports, radii_km)


def untracked_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untracked airports with traffic and measure how much is attributed to nearby tracked airports."""
    inputs = Inputs(spark, data_dir)
    return summarize_untracked_traffic(inputs.reports, inputs.airports)


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all air traffic, including en-route traffic, by hour on a quarter-degree grid."""
    return volumes.compute_density_grid(Inputs(spark, data_dir).reports)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily distinct aircraft per airport, per country and overall."""
    inputs = Inputs(spark, data_dir)
    return volumes.compute_daily_rollup(inputs.observations, inputs.airports)


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per airport and day, then estimate distinct aircraft from the sketches."""
    store = create_scratch_store(spark)
    volumes.write_daily_sketches(store, Inputs(spark, data_dir).observations)
    return volumes.estimate_distinct_aircraft(store.read(volumes.DAILY_SKETCHES))


def approx_approach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical altitude and speed of descending aircraft by distance from each airport."""
    return volumes.estimate_approach_profile(Inputs(spark, data_dir).observations)
