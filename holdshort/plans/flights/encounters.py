"""Detect aircraft in close proximity, a form of congestion that per-airport counts do not capture."""

from collections.abc import Mapping
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from holdshort.functions.geo import EARTH_RADIUS_KM, dead_reckon_km
from holdshort.functions.times import micros
from holdshort.operators.spatial import ROWS_PER_GROUP, Pairs, dense_ranks, pairs_within
from holdshort.workspace import materialize

MAX_TIME_GAP = timedelta(seconds=15)
MAX_VERTICAL_SEPARATION_M = 300
MAX_HORIZONTAL_SEPARATION_M = 5000
_MAX_TIME_GAP_MICROS = micros(MAX_TIME_GAP)
# Widen the grid's search radii slightly so that rounding errors cannot drop a valid pair.
_MARGIN = 1.001


def find_nearest_neighbours(
    observations: DataFrame, fixes_per_group: int = ROWS_PER_GROUP
) -> DataFrame:
    """Return the nearby aircraft count and nearest report for each airborne observation close to another flight.

    Candidate pairs come from a grid over time, altitude and earth-centred coordinates. The grid is continuous
    across the date line and between airports, and distributes a hub's traffic over all the cells it occupies.
    ``fixes_per_group`` tunes the group size and does not affect the result.
    """
    zero = lit(0.0)
    axes = dict(
        zip("xyz", dead_reckon_km(col("latitude"), col("longitude"), zero, zero))
    )
    airborne_df = observations.filter("NOT on_ground AND altitude_m <> 0").dropna(
        subset=["ts", "icao24", "callsign"]
    )
    id_columns = ["seq", unix_micros("ts").alias("micros"), "icao24", "airport_icao"]
    fixes = materialize(
        airborne_df.select(
            *id_columns, "callsign", "latitude", "longitude", "altitude_m"
        )
    )
    limits = {"micros": _MAX_TIME_GAP_MICROS, "altitude_m": MAX_VERTICAL_SEPARATION_M}
    limits |= dict.fromkeys(axes, MAX_HORIZONTAL_SEPARATION_M / 1000)
    search_radii = {axis: limit * _MARGIN for axis, limit in limits.items()}
    schema = """seq bigint, micros bigint, icao24 string, airport_icao string,
        neighbours bigint, other_seq bigint, other_icao24 string, gap_m bigint"""
    encounters = pairs_within(
        fixes.withColumns(axes),
        [],
        search_radii,
        _aggregate_encounters,
        schema,
        "icao24",
        fixes_per_group,
    )
    return encounters.withColumn(
        "micros", timestamp_micros("micros")
    ).withColumnRenamed("micros", "ts")


def _aggregate_encounters(fixes: pa.Table, pairs: Pairs) -> pa.Table:
    """Count distinct nearby aircraft and select the nearest report for each position fix."""
    arrays = {
        name: fixes[name].to_numpy()
        for name in ("micros", "altitude_m", "latitude", "longitude")
    }
    arrays |= {name: dense_ranks(fixes[name]) for name in ("icao24", "callsign")}
    arrays["narrowing"] = np.cos(np.radians(arrays["latitude"]))
    seq_order = np.argsort(dense_ranks(fixes["seq"]), kind="stable")
    seq_rank = np.argsort(seq_order)
    num_fixes = len(fixes)

    neighbour_counts, packed_nearest = np.zeros((2, num_fixes), np.int64)
    for batch in pairs:
        left_idx, right_idx, distance_m = _filter_close_pairs(arrays, *batch)
        # Fixes are indexed in aircraft order, so a fix's pairs with the same aircraft are contiguous.
        is_new_fix = np.diff(left_idx, prepend=-1) != 0
        is_new_aircraft = is_new_fix | (
            np.diff(arrays["icao24"][right_idx], prepend=-1) != 0
        )
        group_starts = np.flatnonzero(is_new_fix)
        neighbour_counts[left_idx[group_starts]] = np.add.reduceat(
            is_new_aircraft, group_starts
        )
        packed_nearest[left_idx[group_starts]] = np.minimum.reduceat(
            distance_m * num_fixes + seq_rank[right_idx], group_starts
        )

    matched_idx = np.flatnonzero(neighbour_counts)
    distance_m, nearest_rank = np.divmod(packed_nearest[matched_idx], num_fixes)
    columns = {
        name: fixes[name].take(matched_idx)
        for name in ("seq", "micros", "icao24", "airport_icao")
    }
    nearest_columns = {
        f"other_{name}": fixes[name].take(seq_order[nearest_rank])
        for name in ("seq", "icao24")
    }
    return pa.table(
        {
            **columns,
            "neighbours": neighbour_counts[matched_idx],
            **nearest_columns,
            "gap_m": distance_m,
        }
    )


def _filter_close_pairs(
    arrays: Mapping[str, np.ndarray], left_idx: np.ndarray, right_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index pairs within the exact limits and their horizontal distances in whole metres."""

    def delta(name: str) -> np.ndarray:
        return arrays[name][right_idx] - arrays[name][left_idx]

    sin_half_dlat, sin_half_dlon = (
        np.sin(np.radians(delta(name)) * 0.5) for name in ("latitude", "longitude")
    )
    haversine = sin_half_dlat * sin_half_dlat + arrays["narrowing"][left_idx] * arrays[
        "narrowing"
    ][right_idx] * (sin_half_dlon * sin_half_dlon)
    distance_m = (
        np.arcsin(np.sqrt(haversine)) * (2 * EARTH_RADIUS_KM) * 1000 + 0.5
    ).astype(np.int64)
    close_idx = np.flatnonzero(
        (delta("icao24") != 0)
        & (delta("callsign") != 0)
        & (np.abs(delta("micros")) <= _MAX_TIME_GAP_MICROS)
        & (np.rint(10 * np.abs(delta("altitude_m"))) < 10 * MAX_VERTICAL_SEPARATION_M)
        & (distance_m < MAX_HORIZONTAL_SEPARATION_M)
    )
    return left_idx[close_idx], right_idx[close_idx], distance_m[close_idx]
