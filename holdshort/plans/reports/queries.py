"""Queries that expose each pipeline stage from raw feeds to congestion metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from holdshort.functions.geo import BoundingBox
from holdshort.functions.numeric import round_exact
from holdshort.operators.observations import flatten_location
from holdshort.operators.scoring import window_metrics
from holdshort.operators.spatial import AirportIndex, filter_boxes
from holdshort.plans.inputs import Inputs
from holdshort.sources import messages, snapshots
from holdshort.sources.alpine import ALPINE_BOX
from holdshort.sources.datasets import read_table

# Switzerland, the Alps and the contiguous United States.
REGIONS = (
    BoundingBox(45.8389, 47.8229, 5.9962, 10.5226),
    ALPINE_BOX,
    BoundingBox(24.396308, 49.384358, -124.848974, -66.885444),
)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response bodies of successful polls into typed, nested position records."""
    return snapshots.unpack(
        snapshots.deduplicate_successful_polls(
            read_table(spark, data_dir, "poll_snapshots")
        )
    )


def parse_state_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON position messages into ten typed fields, dropping malformed messages."""
    return messages.parse(read_table(spark, data_dir, "state_vectors"))


def filter_bounding_boxes(
    spark: SparkSession, data_dir: str, boxes: Sequence[BoundingBox] = REGIONS
) -> DataFrame:
    """Filter archived reports to those inside any bounding box, tagging each with the first matching box."""
    reports = flatten_location(read_table(spark, data_dir, "position_reports"))
    return filter_boxes(
        reports.select("seq", "ts", "id", "latitude", "longitude"), boxes
    )


def normalize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the identifier, altitude and motion fields of archived reports that have a position."""
    return Inputs(spark, data_dir).reports


def enrich_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign archived reports to their nearest tracked airport and add aircraft activity flags."""
    return Inputs(spark, data_dir).observations


def airport_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity counts and congestion scores per airport and minute from each aircraft's latest report."""
    return window_metrics(Inputs(spark, data_dir).observations)


def nearest_airport_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest airport for each report, among all airports whose radius covers its position."""
    inputs = Inputs(spark, data_dir)
    positions = inputs.reports.select("seq", "latitude", "longitude").distinct()
    assigned = AirportIndex.worldwide(inputs.airports).nearest(
        positions, keep_uncovered=True
    )
    distance = round_exact(col("airport_km"), 2).alias("distance_km")
    return assigned.select(
        "seq", "airport_icao", distance, zeroifnull("covering").alias("covering")
    )
