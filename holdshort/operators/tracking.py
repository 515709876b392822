"""Per-aircraft tracking: latest inbound reports, holding episodes, landings and takeoffs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, isnull, lag, when

from holdshort.functions.times import (
    floor_time,
    micros,
    micros_between,
    minutes_between,
)
from holdshort.operators.ordering import (
    EVENT_ORDER,
    latest_per_key,
    replicate_to_slices,
    get_slice_duration,
)
from holdshort.operators.sessions import SessionSpec
from holdshort.settings import DEFAULTS

VISIT_KEY = ("icao24", "airport_icao")
FLIGHT_KEY = ("icao24", "callsign", "airport_icao")
# Columns required to detect landings and takeoffs.
MOVEMENT_COLUMNS = ("seq", "ts", *FLIGHT_KEY, "on_ground")
# 270 degrees, in tenths: more than any fly-by turn, and reached within the first lap of a holding pattern.
CIRCLING_TENTHS = 2700
# Maximum time between two reports for a ground/air transition to count as a movement.
MOVEMENT_GAP = timedelta(minutes=3)
# How long before touchdown an aircraft is considered to be on approach for that landing.
APPROACH_TIME = timedelta(minutes=30)
# After a longer inactivity gap, the same address and callsign are treated as a new flight.
FLIGHT_GAP = timedelta(minutes=30)
_MAX_REPLICAS_PER_EVENT = 10


def latest_inbound(observations_df: DataFrame) -> DataFrame:
    """Return the latest inbound observation per aircraft and airport, with its timestamp as ``last_seen``."""
    inbound_df = observations_df.filter("is_inbound").select(
        *VISIT_KEY,
        "callsign",
        "latitude",
        "longitude",
        "altitude_m",
        "velocity_ms",
        "heading",
        "on_ground",
        "distance_km",
        col("ts").alias("last_seen"),
        "seq",
    )
    return latest_per_key(inbound_df, VISIT_KEY, ("last_seen", "seq"))


def holding_session_spec(gap: timedelta = DEFAULTS.holding_gap) -> SessionSpec:
    """Return the spec for sessionizing holding observations into episodes."""
    return SessionSpec(VISIT_KEY, gap, columns=("callsign", "altitude_m"))


def sessions_to_episodes(sessions_df: DataFrame) -> DataFrame:
    """Convert holding sessions to the holding table schema, taking detail columns from the last report."""
    return sessions_df.select(
        "*",
        col("first.ts").alias("holding_since"),
        col("last.ts").alias("last_seen"),
        minutes_between("first.ts", "last.ts").alias("holding_duration_min"),
        "last.*",
    ).drop("first", "last", "ts", "seq")


def episode_times(
    observations_df: DataFrame, gap: timedelta = DEFAULTS.holding_gap
) -> DataFrame:
    """Return each episode's start, end and duration. Duplicates cannot affect these, so no deduplication shuffle is needed."""
    return sessions_to_episodes(
        SessionSpec(VISIT_KEY, gap).of(observations_df.filter("is_holding"))
    ).drop("reports")


def holding_episodes(
    observations_df: DataFrame, gap: timedelta = DEFAULTS.holding_gap
) -> DataFrame:
    """Return every holding episode with its ``reports`` count. Non-holding observations do not end an episode."""
    holding_df = observations_df.filter("is_holding").select(
        *VISIT_KEY, "ts", "seq", "callsign", "altitude_m"
    )
    return sessions_to_episodes(
        holding_session_spec(gap).of(holding_df.distinct())
    ).select(
        *VISIT_KEY,
        "holding_since",
        "last_seen",
        "holding_duration_min",
        "reports",
        "callsign",
        "altitude_m",
    )


def latest_episodes(
    observations_df: DataFrame, gap: timedelta = DEFAULTS.holding_gap
) -> DataFrame:
    """Return the latest holding episode per aircraft and airport."""
    episodes_df = sessions_to_episodes(
        holding_session_spec(gap).of(observations_df.filter("is_holding"))
    )
    return latest_per_key(episodes_df.drop("reports"), VISIT_KEY, ("last_seen",))


def runway_movements(observations_df: DataFrame) -> DataFrame:
    """Detect landings and takeoffs: observations where a flight transitions between ground and air.

    A duplicate sorts next to its original and never creates a transition, so no deduplication shuffle is needed.
    """
    flights_df = observations_df.filter(col("callsign").isNotNull()).select(
        *MOVEMENT_COLUMNS
    )
    slice_window = Window.partitionBy(*FLIGHT_KEY, "slice").orderBy(*EVENT_ORDER)
    is_transition = col("on_ground") != lag("on_ground").over(slice_window)
    within_gap = micros_between(lag("ts").over(slice_window), "ts") <= micros(
        MOVEMENT_GAP
    )
    movement_type = when(col("on_ground"), "landing").otherwise("takeoff")
    return (
        replicate_to_slices(
            flights_df, "ts", max(get_slice_duration(), MOVEMENT_GAP), back=MOVEMENT_GAP
        )
        .withColumn("moves", is_transition & within_gap)
        .filter("moves AND NOT lent")
        .select("seq", "ts", *FLIGHT_KEY, movement_type.alias("movement"))
    )


def landings(observations_df: DataFrame) -> DataFrame:
    """Return the runway movements that are landings."""
    return (
        runway_movements(observations_df)
        .filter(col("movement") == "landing")
        .drop("movement")
    )


def with_next_event(
    df: DataFrame,
    events_df: DataFrame,
    output_col: str,
    tolerance: timedelta = APPROACH_TIME,
) -> DataFrame:
    """Add the timestamp of the flight's first event strictly after each row, or null if none is within ``tolerance``."""
    slice_duration = max(get_slice_duration(), tolerance / _MAX_REPLICAS_PER_EVENT)
    # Of the events replicated to an earlier slice, only the earliest can match a row in that slice.
    candidate_events_df = (
        replicate_to_slices(events_df, "ts", slice_duration, ahead=tolerance)
        .groupBy(*FLIGHT_KEY, "slice", when(~col("lent"), col("ts")))
        .agg(F.min("ts").alias("ts"))
        .select(*FLIGHT_KEY, "slice", "ts", col("ts").alias(output_col))
    )
    timeline_df = df.withColumn("slice", floor_time("ts", slice_duration)).unionByName(
        candidate_events_df, allowMissingColumns=True
    )
    # In descending time order, a row sorts before an event with the same timestamp, which excludes exact matches.
    descending_window = Window.partitionBy(*FLIGHT_KEY, "slice").orderBy(
        desc("ts"), asc_nulls_first(output_col)
    )
    matched_df = timeline_df.withColumn(
        "_next",
        F.min(output_col).over(
            descending_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    within_tolerance = micros_between("ts", "_next") <= micros(tolerance)
    return matched_df.filter(isnull(output_col)).select(
        *df.columns, when(within_tolerance, col("_next")).alias(output_col)
    )
