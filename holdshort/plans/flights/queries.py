"""Queries about the flights in the archive."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.operators import tracking
from holdshort.operators.scoring import window_metrics
from holdshort.plans.flights.approaches import match_routes
from holdshort.plans.flights.encounters import find_nearest_neighbours
from holdshort.plans.flights.legs import (
    resample_positions,
    rebuild_legs,
    aggregate_route_traffic,
)
from holdshort.plans.flights.movements import (
    compute_hourly_throughput,
    compute_turnarounds,
)
from holdshort.plans.flights.network import rank_airports, propagate_peak_congestion
from holdshort.plans.flights.terminal import (
    compute_additional_times,
    detect_go_arounds,
    infer_runway_directions,
)
from holdshort.plans.inputs import Inputs


def runway_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect actual landings and takeoffs, which the per-minute counts do not capture."""
    return tracking.runway_movements(Inputs(spark, data_dir).observations)


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual hourly landings and takeoffs with the dashboard counts."""
    return compute_hourly_throughput(Inputs(spark, data_dir).observations)


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time on the ground between each landing and the aircraft's next takeoff."""
    return compute_turnarounds(
        runway_movements(spark, data_dir),
        Inputs(spark, data_dir).table("aircraft_metadata"),
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild flights from position reports, with origin, destination and distance flown."""
    inputs = Inputs(spark, data_dir)
    return rebuild_legs(inputs.reports, inputs.airports)


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per route: flight count, aircraft count and typical duration."""
    return aggregate_route_traffic(flight_legs(spark, data_dir))


def route_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by their PageRank in the route network."""
    return rank_airports(flight_legs(spark, data_dir))


def congestion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how soon peak congestion could propagate to other airports through observed flights."""
    return propagate_peak_congestion(
        window_metrics(Inputs(spark, data_dir).observations),
        flight_legs(spark, data_dir),
    )


def discover_approach_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster arrival tracks into each airport's common approach routes and flag outliers."""
    inputs = Inputs(spark, data_dir)
    return match_routes(inputs.observations, inputs.airports)


def terminal_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each approach and taxi-out delay in minutes, relative to the airport's unimpeded time."""
    return compute_additional_times(Inputs(spark, data_dir).terminal_observations)


def runways_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airport's runway direction per hour from headings, and flag the changes."""
    return infer_runway_directions(Inputs(spark, data_dir).terminal_observations)


def go_arounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approaches that were aborted below 500 m and retried, with the minutes lost."""
    return detect_go_arounds(Inputs(spark, data_dir).terminal_observations)


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when an aircraft near an airport was within 5 km horizontally and 300 m vertically of another."""
    return find_nearest_neighbours(Inputs(spark, data_dir).observations)


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every flight to a common 15-second grid, interpolating across missed polls."""
    return resample_positions(Inputs(spark, data_dir).reports)
