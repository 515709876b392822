"""Data quality queries for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.plans.inputs import Inputs
from holdshort.plans.quality.addresses import (
    find_heavy_hitters,
    summarize_position_jumps,
)
from holdshort.plans.quality.feeds import summarize_lateness_by_minute, detect_outages
from holdshort.plans.quality.tracks import split_tracks, find_changed_windows


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages to help choose a watermark delay."""
    return summarize_lateness_by_minute(Inputs(spark, data_dir).table("state_vectors"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a poller received no data, such as after hitting the rate limit."""
    return detect_outages(Inputs(spark, data_dir).table("poll_snapshots"))


def implausible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with position jumps, caused by bad position data or multiple aircraft sharing an address."""
    return summarize_position_jumps(Inputs(spark, data_dir).reports)


def approx_heavy_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses without keeping a count for every aircraft."""
    return find_heavy_hitters(Inputs(spark, data_dir).reports)


def split_shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report with a default, shared or missing address to a single aircraft's track."""
    return split_tracks(Inputs(spark, data_dir).reports)


def shared_address_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the windows whose aircraft count or score changes when shared addresses are split into tracks."""
    inputs = Inputs(spark, data_dir)
    return find_changed_windows(split_tracks(inputs.reports), inputs.observations)
