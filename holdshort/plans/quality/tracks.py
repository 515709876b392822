"""Split reports with a default, shared or missing address into per-aircraft tracks.

Each report is assigned to a track by the strongest evidence available:

1. ``address``: a report without an address is matched to the only aircraft using its callsign at that time.
2. ``callsign``: reports with the same address and callsign form a track if the trajectory is plausible.
3. ``motion``: any other report is matched to a track by dead reckoning.

An unmatched report has the evidence ``none`` and starts a new track.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    upper,
    when,
)

from holdshort.functions.geo import EARTH_RADIUS_KM, dead_reckon_km
from holdshort.functions.times import floor_time, seconds_between, shift_time
from holdshort.operators.joins import LookupTable
from holdshort.operators.observations import UNKNOWN_ADDRESS
from holdshort.operators.scoring import (
    FLAG_COLUMNS,
    WINDOW_KEY,
    count_activity,
    latest_sightings,
)
from holdshort.operators.sessions import SessionSpec
from holdshort.operators.spatial import Pairs, dense_ranks, pairs_within
from holdshort.operators.tracking import FLIGHT_GAP
from holdshort.plans.quality.addresses import is_jump, summarize_position_jumps
from holdshort.settings import DEFAULTS, Settings
from holdshort.workspace import materialize

MISSING_ADDRESSES = (UNKNOWN_ADDRESS, "")
# Placeholder addresses sent by transponders that have not been configured.
DEFAULT_ADDRESSES = ("000000", "000001", "ffffff")
# Position outliers cause occasional jumps; multiple aircraft sharing an identifier cause frequent ones.
SHARED_MIN_JUMPS = 10
SHARED_MIN_JUMP_RATIO = 0.2
# A callsign is unique only among active flights, so it identifies an aircraft for about this long.
_CALLSIGN_PERIOD = timedelta(minutes=10)

# Reports are projected to common timestamps at this interval. Two projections match if they are
# well within the aircraft separation minima: 5.5 km horizontally or 300 m vertically.
_PROJECTION_INTERVAL = timedelta(seconds=45)
_MATCH_DISTANCE_KM = 2.0
_MATCH_HEIGHT_M = 150.0
# Those minima do not apply on the ground. There, the match tolerance is the position error
# plus a fraction of the distance travelled, since taxiing aircraft turn and stop.
_TAXI_SPEED_MS = 30.0
_FIX_ERROR_KM = 0.15
_ROLLED_SHARE = 0.5
_GROUND_MATCH_DISTANCE_KM = 0.4
_MATCH_KEY = ("icao24", "instant", "on_apron")
_AXES = ("x", "y", "z")
_RANK_COLUMNS = ("unnamed", "micros", "seq")
# Projections beyond this bound come from invalid speeds or altitudes and are excluded from matching.
_MAX_CELL_INDEX = 1e9
# Enough for a chain of 2^40 reports.
_MAX_HOPS = 40


def split_tracks(reports: DataFrame) -> DataFrame:
    """Return one row per normalised report with a shared address, with its ``track_id`` and ``evidence``.

    A track matched to a real address uses that address as its ID. Other IDs combine the shared address
    with the ``seq`` of the track's first report, so track IDs can replace addresses without collisions.
    """
    flagged = _mark_shared(reports).withColumn("flight", upper("callsign"))
    by_callsign = materialize(
        _assign_tracks_by_callsign(materialize(flagged.filter("is_shared").distinct()))
    )
    no_address = col("icao24").isin(*MISSING_ADDRESSES)
    unshared = flagged.filter("NOT is_shared").withColumn("track_id", col("icao24"))
    senders = unshared.unionByName(
        by_callsign.filter(~no_address), allowMissingColumns=True
    )
    shared = by_callsign.filter(~no_address).unionByName(
        materialize(_match_unaddressed_reports(by_callsign.filter(no_address), senders))
    )

    new_track_id = concat_ws("/", "icao24", "seq")
    roots = shared.select(
        col("seq").alias("parent"),
        coalesce("track_id", new_track_id).alias("continued"),
    )
    links = _resolve_roots(materialize(_build_motion_links(shared))).join(
        roots, "parent"
    )
    return shared.join(links, "seq", "left").select(
        "seq",
        "ts",
        "icao24",
        "callsign",
        coalesce("track_id", "continued", new_track_id).alias("track_id"),
        coalesce("evidence", when(isnotnull("continued"), "motion"), lit("none")).alias(
            "evidence"
        ),
    )


def replace_addresses_with_track_ids(df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Replace shared addresses with track IDs so that operations keyed on ``icao24`` treat each aircraft separately."""
    joined = df.join(tracks.select("seq", "track_id"), "seq", "left")
    return joined.withColumn("icao24", coalesce("track_id", "icao24")).select(
        *df.columns
    )


def find_changed_windows(
    tracks: DataFrame, observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the windows whose aircraft count or score differs between reported addresses and separated tracks."""
    flags = materialize(
        observations.select(
            "seq", "ts", "airport_icao", "icao24", *FLAG_COLUMNS
        ).distinct()
    )

    def score_windows(df: DataFrame, prefix: str) -> DataFrame:
        return count_activity(
            latest_sightings(df, settings.window), list(WINDOW_KEY), settings.weights
        ).select(
            *WINDOW_KEY,
            col("aircraft").alias(f"{prefix}_aircraft"),
            col("congestion_score").alias(f"{prefix}_score"),
        )

    separated = score_windows(
        replace_addresses_with_track_ids(flags, tracks), "separated"
    )
    comparison = score_windows(flags, "reported").join(separated, list(WINDOW_KEY))
    return comparison.filter(
        "reported_aircraft <> separated_aircraft OR reported_score <> separated_score"
    )


def _looks_shared(jump_count: Column, report_count: Column) -> Column:
    return (jump_count >= SHARED_MIN_JUMPS) & (
        jump_count >= report_count * SHARED_MIN_JUMP_RATIO
    )


def _mark_shared(reports: DataFrame) -> DataFrame:
    """Add ``is_shared``: true if the address is missing, is a known default or has frequent position jumps."""
    is_placeholder = col("icao24").isin(*MISSING_ADDRESSES, *DEFAULT_ADDRESSES)
    shared_addresses = summarize_position_jumps(reports.filter(~is_placeholder)).filter(
        _looks_shared(col("jumps"), col("reports"))
    )
    joined = LookupTable(
        materialize(shared_addresses.select("icao24", "jumps")), "icao24"
    ).left_join(reports, col("seq"))
    return joined.withColumn("is_shared", is_placeholder | isnotnull("jumps")).drop(
        "jumps"
    )


def _assign_tracks_by_callsign(shared: DataFrame) -> DataFrame:
    """Sessionize by address and ``flight``, adding ``track_id`` and ``evidence`` where the trajectory is plausible."""
    flight_key = ["icao24", "flight"]
    step_metrics = {
        "jumps": lambda previous, current: is_jump(previous, current).cast("int")
    }
    session_spec = SessionSpec(
        flight_key, FLIGHT_GAP, ("latitude", "longitude"), step_metrics
    )
    session_window = Window.partitionBy(*flight_key, "session_start")
    is_plausible = ~_looks_shared(
        F.sum("jumps").over(session_window), F.sum("reports").over(session_window)
    )
    track_id = concat_ws("/", "icao24", F.min("first").over(session_window)["seq"])
    spans = session_spec.link(session_spec.spans(shared.filter(isnotnull("flight"))))
    return (
        shared.withColumn("slice", session_spec.slice())
        .join(
            spans.select(
                *flight_key, "slice", when(is_plausible, track_id).alias("track_id")
            ),
            [*flight_key, "slice"],
            "left",
        )
        .select(
            *shared.columns,
            "track_id",
            when(isnotnull("track_id"), "callsign").alias("evidence"),
        )
    )


def _match_unaddressed_reports(unaddressed: DataFrame, senders: DataFrame) -> DataFrame:
    """Match each report without an address to a track if exactly one was using its callsign around that time."""
    period = floor_time("ts", _CALLSIGN_PERIOD)
    nearby_periods = array(
        *(shift_time(period, offset * _CALLSIGN_PERIOD) for offset in (-1, 0, 1))
    )
    sender_lookup = (
        senders.select("flight", "track_id", period.alias("ts"))
        .distinct()
        .withColumn("period", explode(nearby_periods))
        .groupBy("flight", "period")
        .agg(
            when(F.min("track_id") == F.max("track_id"), F.min("track_id")).alias(
                "sender"
            )
        )
    )
    updated_cols = {
        "track_id": coalesce("sender", "track_id"),
        "evidence": when(isnotnull("sender"), "address").otherwise(col("evidence")),
    }
    joined = unaddressed.withColumn("period", period).join(
        sender_lookup, ["flight", "period"], "left"
    )
    return joined.withColumns(updated_cols).select(*unaddressed.columns)


def _build_motion_links(reports: DataFrame) -> DataFrame:
    """Link each report without a track to the nearest matching ``parent`` report that has a track or is earlier.

    An aircraft has only one position at a time, so a parent matches only the nearest report for each ``ts``.
    At the parent's own ``ts``, that is the parent itself or a duplicate of it.
    """
    projections = materialize(_project_positions(reports))
    schema = "seq bigint, apart double, parent_unnamed boolean, parent_micros bigint, parent_seq bigint"
    candidates = pairs_within(
        projections,
        _MATCH_KEY,
        dict.fromkeys(_AXES, 1.0),
        _find_nearest_parents,
        schema,
        "micros",
    )
    nearest = F.min(struct("apart", *(f"parent_{name}" for name in _RANK_COLUMNS)))
    return candidates.groupBy("seq").agg(nearest["parent_seq"].alias("parent"))


def _find_nearest_parents(projections: pa.Table, pairs: Pairs) -> pa.Table:
    """Find the nearest eligible parent in the group for each projection without a track; ties go to the lower rank."""
    values = {
        name: projections[name].to_numpy()
        for name in (*_AXES, *_RANK_COLUMNS, "moved_km", "on_apron", "taxiing")
    }
    sort_keys = np.column_stack(
        [dense_ranks(projections[name]) for name in _RANK_COLUMNS]
    )
    _, index_by_rank, rank = np.unique(
        sort_keys, axis=0, return_index=True, return_inverse=True
    )
    rank = rank.ravel()
    in_search_grid = values["on_apron"] == values["taxiing"]

    best_distance = np.full(len(rank), np.inf)
    best_rank = np.zeros_like(rank)
    for parent, child in pairs:
        distance = np.sqrt(
            sum((values[axis][child] - values[axis][parent]) ** 2 for axis in _AXES)
        )
        ground_tolerance_km = _FIX_ERROR_KM + _ROLLED_SHARE * (
            values["moved_km"][child] + values["moved_km"][parent]
        )
        tolerance = np.where(
            values["on_apron"][child],
            np.minimum(1.0, ground_tolerance_km / _GROUND_MATCH_DISTANCE_KM),
            1.0,
        )
        is_match = in_search_grid[child] & (distance <= tolerance)
        # Projections are indexed in time order, so pairs with the same parent and child timestamp are contiguous.
        is_run_start = (np.diff(parent, prepend=-1) != 0) | (
            np.diff(values["micros"][child], prepend=0) != 0
        )
        run_min_distance = np.minimum.reduceat(
            np.where(is_match, distance, np.inf), np.flatnonzero(is_run_start)
        )
        is_eligible = is_match & (
            distance == run_min_distance[np.cumsum(is_run_start) - 1]
        )
        is_eligible &= values["unnamed"][child] & (rank[parent] < rank[child])
        parent, child, distance = (
            parent[is_eligible],
            child[is_eligible],
            distance[is_eligible],
        )
        best_rank[child[distance < best_distance[child]]] = len(rank)
        np.minimum.at(best_distance, child, distance)
        np.minimum.at(
            best_rank,
            child,
            np.where(distance == best_distance[child], rank[parent], len(rank)),
        )

    linked = np.flatnonzero(best_distance < np.inf)
    parent_cols = {
        f"parent_{name}": projections[name].take(index_by_rank[best_rank[linked]])
        for name in _RANK_COLUMNS
    }
    return pa.table(
        {
            "seq": projections["seq"].take(linked),
            "apart": best_distance[linked],
            **parent_cols,
        }
    )


def _project_positions(reports: DataFrame) -> DataFrame:
    """Dead-reckon each report to the previous and next projection timestamps, in units of the match distance.

    Altitude is scaled so that the match height equals the match distance, letting one Euclidean distance
    test both. Ground reports are also projected onto the finer ``on_apron`` grid, which ignores altitude.
    ``taxiing`` aircraft search only that grid for parents, and parked aircraft appear only in that grid.
    """
    interval_start = floor_time("ts", _PROJECTION_INTERVAL)
    offset_s = seconds_between("ts", "instant")
    displacement_km = col("velocity") * offset_s / 1000
    position = dead_reckon_km(
        col("latitude"), col("longitude"), col("heading"), displacement_km
    )
    scaled_altitude = (col("altitude") + col("vert_rate") * offset_s) / _MATCH_HEIGHT_M
    airborne_scale = 1 / _MATCH_DISTANCE_KM + scaled_altitude / EARTH_RADIUS_KM
    units_per_km = when(col("on_apron"), 1 / _GROUND_MATCH_DISTANCE_KM).otherwise(
        airborne_scale
    )
    on_ground = col("on_ground")
    speed = F.abs("velocity")
    grids = array_compact(
        array(when(on_ground, True), when(~on_ground | (speed > 0), False))
    )
    return (
        reports.withColumn(
            "instant",
            explode(
                array(interval_start, shift_time(interval_start, _PROJECTION_INTERVAL))
            ),
        )
        .withColumn("on_apron", explode(grids))
        .select(
            *_MATCH_KEY,
            isnull("track_id").alias("unnamed"),
            unix_micros("ts").alias("micros"),
            "seq",
            (on_ground & (speed < _TAXI_SPEED_MS)).alias("taxiing"),
            F.abs(displacement_km).alias("moved_km"),
            *((km * units_per_km).alias(axis) for axis, km in zip(_AXES, position)),
        )
        .filter(greatest(*map(F.abs, _AXES)) < _MAX_CELL_INDEX)
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Replace each ``parent`` with the root of its chain by pointer jumping, halving the depth on each iteration."""
    for _ in range(_MAX_HOPS):
        grandparents = links.select(
            col("seq").alias("parent"), col("parent").alias("further")
        )
        joined = materialize(links.join(grandparents, "parent", "left"))
        links = joined.select("seq", coalesce("further", "parent").alias("parent"))
        if joined.filter(isnotnull("further")).isEmpty():
            return links
    raise ValueError(
        "tracks run in a circle, which means that different reports share a seq"
    )
