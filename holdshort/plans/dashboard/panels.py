"""Transformations that build the seven dashboard panels from the congestion job's output tables.

Aircraft type and operator are joined here, after the freshness filter, rather than in the stream: the
registry is large, and only a few aircraft are displayed at any time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collate, desc, rank, rint, row_number

from holdshort.functions.bands import HOLDING_BANDS, RUNWAY_BANDS, SCORE_BANDS
from holdshort.functions.times import MINUTE, floor_time
from holdshort.operators.ordering import with_row_number
from holdshort.settings import DEFAULTS

# Minimum holding duration to display. A single level-flight report near an airport is usually a fly-by.
MIN_DISPLAY_MINUTES = 1
_IDENTITY_COLUMNS = ("airport", "callsign", "type", "operator", "icao24")


def latest_window(metrics: DataFrame) -> DataFrame:
    """Return the rows of the latest window across all airports, omitting airports with no activity in it.

    Spark applies the rank limit before the shuffle, so each task emits at most one row per airport.
    """
    recency_rank = rank().over(Window.orderBy(desc("window_start")))
    return metrics.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def busiest_airports(metrics: DataFrame, airports: DataFrame) -> DataFrame:
    """Rank airports by descending congestion score in the latest window and add a colour band."""
    return _with_airport_names(latest_window(metrics), airports).select(
        _airport_rank(desc("congestion_score")),
        "airport",
        "congestion_score",
        SCORE_BANDS.label(col("congestion_score")).alias("band"),
    )


def arrivals_departures(metrics: DataFrame, airports: DataFrame) -> DataFrame:
    """Return arrival and departure counts for the latest window, numbered in airport name order."""
    latest_metrics = _with_airport_names(latest_window(metrics), airports)
    return latest_metrics.select(
        _airport_rank(_alphabetical_sort_key()), "airport", "arrivals", "departures"
    )


def runway_load(metrics: DataFrame, airports: DataFrame) -> DataFrame:
    """Rank airports with a positive runway load in the latest window, highest first, and add a colour band."""
    return _with_airport_names(
        latest_window(metrics).filter(col("runway_load") > 0), airports
    ).select(
        _airport_rank(desc("runway_load")),
        "airport",
        "runway_load",
        RUNWAY_BANDS.label(col("runway_load")).alias("band"),
    )


def congestion_heatmap(metrics: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the latest window's congestion scores with airport coordinates."""
    latest_metrics = latest_window(metrics).join(
        airports, col("airport_icao") == col("icao_code")
    )
    return latest_metrics.select("name", "latitude", "longitude", "congestion_score")


def mean_scores_by_name(history: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute mean ``congestion`` per minute (``time``) and airport name (``metric``)."""
    return (
        _with_airport_names(history, airports)
        .groupBy(floor_time("ts", MINUTE).alias("time"), col("airport").alias("metric"))
        .agg(avg("congestion_score").alias("congestion"))
    )


def congestion_over_time(
    history: DataFrame, airports: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return one time series per airport name from ``start`` to ``end`` inclusive. Gaps are not filled."""
    return mean_scores_by_name(
        history.filter(col("ts").between(start, end)), airports
    ).orderBy("time", "metric")


def inbound_overview(
    inbound: DataFrame,
    airports: DataFrame,
    metadata: DataFrame,
    now: datetime,
    freshness: timedelta = DEFAULTS.freshness,
) -> DataFrame:
    """Return aircraft inbound at ``now``, sorted by airport name and distance."""
    recent_aircraft = _get_recent_aircraft(inbound, airports, metadata, now - freshness)
    panel_df = recent_aircraft.orderBy(
        _alphabetical_sort_key(), "distance_km", "icao24", "airport_icao"
    ).select(
        *_IDENTITY_COLUMNS,
        rint("altitude_m").alias("altitude_m"),
        rint("velocity_ms").alias("velocity_ms"),
        F.round("distance_km", 1).alias("distance_km"),
        "on_ground",
    )
    return with_row_number(panel_df)


def holding_overview(
    holding: DataFrame,
    airports: DataFrame,
    metadata: DataFrame,
    now: datetime,
    freshness: timedelta = DEFAULTS.freshness,
) -> DataFrame:
    """Return aircraft that have been holding for at least a minute at ``now``, longest first."""
    eligible_aircraft = holding.filter(
        col("holding_duration_min") >= MIN_DISPLAY_MINUTES
    )
    recent_aircraft = _get_recent_aircraft(
        eligible_aircraft, airports, metadata, now - freshness
    )
    minutes = F.round("holding_duration_min", 1)
    panel_df = recent_aircraft.orderBy(
        desc("holding_duration_min"), "icao24", "airport_icao"
    ).select(
        *_IDENTITY_COLUMNS,
        rint("altitude_m").alias("altitude_m"),
        minutes.alias("holding_min"),
        HOLDING_BANDS.label(minutes).alias("band"),
    )
    return with_row_number(panel_df)


def _with_airport_names(df: DataFrame, airports: DataFrame) -> DataFrame:
    airport_names = airports.select(
        col("icao_code").alias("airport_icao"), col("name").alias("airport")
    )
    return df.join(airport_names, "airport_icao")


def _get_recent_aircraft(
    aircraft: DataFrame, airports: DataFrame, metadata: DataFrame, seen_after: datetime
) -> DataFrame:
    details = metadata.select(
        "icao24", col("typecode").alias("type"), col("operatoricao").alias("operator")
    )
    return _with_airport_names(
        aircraft.filter(col("last_seen") > seen_after), airports
    ).join(details, "icao24", "left")


def _alphabetical_sort_key() -> Column:
    """Apply Unicode collation so accented and lower-case airport names sort with their base letter."""
    return collate("airport", "UNICODE")


def _airport_rank(order: Column) -> Column:
    """Assign row numbers within a single time window, which has at most one row per airport."""
    return row_number().over(Window.orderBy(order, "airport_icao")).alias("row_no")
