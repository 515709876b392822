"""Discover each airport's common approach routes by clustering complete arrival tracks.

A track's feature vector (``shape``) encodes its bearing from the airport in each of several distance
rings, which makes tracks comparable regardless of speed or sampling rate. Vectors are aggregated on
a fixed grid, routes are clustered around the densest grid cells, and every arrival is then matched
to the nearest route. This avoids pairwise comparison of arrivals.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    atan2,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    degrees,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from holdshort.functions.geo import bearing_degrees, position_struct
from holdshort.operators.joins import broadcast_if_small
from holdshort.operators.tracking import (
    FLIGHT_KEY,
    MOVEMENT_COLUMNS,
    landings,
    with_next_event,
)
from holdshort.workspace import materialize

RING_WIDTH_KM = 10
RING_MIDPOINTS_KM = (5, 15, 25, 35, 45)
# Tracks observed in fewer rings are too incomplete to compare.
MIN_RINGS = 3
# The grid divides three rings into this many sectors, which bounds an airport's cells at 24^3.
_NUM_SECTORS = 24

_ARRIVAL_KEY = [*FLIGHT_KEY, "landed_at"]


def match_routes(
    observations: DataFrame,
    airports: DataFrame,
    corridor_km: float = 6.0,
    min_arrivals: int = 3,
    min_share: float = 0.02,
) -> DataFrame:
    """Return one row per arrival with its nearest route and its root mean square ``deviation_km`` from it.

    A route requires ``min_arrivals`` and ``min_share`` of its airport's arrivals within ``corridor_km``;
    routes are numbered busiest first. ``verdict`` is ``usual`` inside a corridor, ``unusual`` outside all
    corridors, ``no_routes`` if the airport has too few arrivals, and ``too_short`` below ``MIN_RINGS`` rings.
    """
    arrival_vectors = materialize(_build_arrival_vectors(observations, airports))
    has_enough_rings = col("rings") >= MIN_RINGS
    routes = _cluster_routes(
        _aggregate_by_sector(arrival_vectors.where(has_enough_rings)),
        corridor_km,
        min_arrivals,
        min_share,
    )
    candidate_routes = routes.groupBy("airport_icao").agg(
        collect_list(struct("route_no", "shape")).alias("routes")
    )

    def score_route(route: Column) -> Column:
        squared_diffs = zip_with(
            "shape", route["shape"], lambda x, y: (x - y) * (x - y)
        )
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        deviation = sqrt(squared_distance / len(RING_MIDPOINTS_KM))
        entry_bearing = _ring_bearing(route["shape"], len(RING_MIDPOINTS_KM) - 1)
        return struct(
            deviation.alias("deviation_km"),
            route["route_no"].alias("route_no"),
            entry_bearing.alias("entry"),
        )

    in_corridor = col("nearest.deviation_km") <= corridor_km
    classification = (
        when(~has_enough_rings, "too_short")
        .when(isnull("routes"), "no_routes")
        .when(in_corridor, "usual")
        .otherwise("unusual")
    )
    return (
        arrival_vectors.join(candidate_routes, "airport_icao", "left")
        .withColumn(
            "nearest",
            when(has_enough_rings, array_min(transform("routes", score_route))),
        )
        .select(
            "airport_icao",
            "icao24",
            "callsign",
            "landed_at",
            classification.alias("verdict"),
            when(in_corridor, col("nearest.route_no")).alias("route_no"),
            when(in_corridor, col("nearest.entry")).alias("route_entry_deg"),
            "nearest.deviation_km",
        )
    )


def _build_arrival_vectors(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each arrival's east and north offsets in km per ring; empty rings use the nearest ring's bearing."""
    position_columns = ("distance_km", "latitude", "longitude")
    observations = materialize(
        observations.where(isnotnull("callsign")).select(
            *MOVEMENT_COLUMNS, *position_columns
        )
    )
    fixes = (
        observations.where("NOT on_ground")
        .select("ts", *FLIGHT_KEY, *position_columns)
        .distinct()
    )
    airport_positions = broadcast_if_small(airports).select(
        col("icao_code").alias("airport_icao"), position_struct().alias("field")
    )
    rings = range(len(RING_MIDPOINTS_KM))

    def mean_bearing(ring: int) -> Column:
        east, north = (
            F.sum(when(col("ring") == ring, trig_fn("bearing")))
            for trig_fn in (sin, cos)
        )
        return atan2(east, north).alias(f"bearing_{ring}")

    offsets = []
    for ring, radius_km in enumerate(RING_MIDPOINTS_KM):
        bearing = coalesce(
            *(
                f"bearing_{source_ring}"
                for source_ring in sorted(rings, key=lambda n: abs(n - ring))
            )
        )
        offsets += [sin(bearing) * radius_km, cos(bearing) * radius_km]
    observed_ring_count = sum(
        isnotnull(f"bearing_{ring}").cast("int") for ring in rings
    )
    return (
        with_next_event(fixes, landings(observations), "landed_at")
        .where(isnotnull("landed_at"))
        .join(airport_positions, "airport_icao")
        .withColumn(
            "bearing", radians(bearing_degrees(col("field"), position_struct()))
        )
        .withColumn("ring", floor(col("distance_km") / RING_WIDTH_KM))
        .groupBy(_ARRIVAL_KEY)
        .agg(*map(mean_bearing, rings))
        .select(
            *_ARRIVAL_KEY,
            observed_ring_count.alias("rings"),
            array(*offsets).alias("shape"),
        )
    )


def _ring_bearing(vector: Column, ring: int) -> Column:
    return pmod(degrees(atan2(vector[2 * ring], vector[2 * ring + 1])), lit(360.0))


def _aggregate_by_sector(arrival_vectors: DataFrame) -> DataFrame:
    """Count arrivals and average their vectors, grouped by airport and inner, middle and outer ring sectors."""
    vector = col("shape")
    sectors = array(
        *(floor(_ring_bearing(vector, ring) * _NUM_SECTORS / 360) for ring in (0, 2, 4))
    )
    mean_vector = array(*(avg(vector[i]) for i in range(2 * len(RING_MIDPOINTS_KM))))
    return arrival_vectors.groupBy(
        "airport_icao", sectors.cast("string").alias("cell")
    ).agg(count("*").alias("arrivals"), mean_vector.alias("shape"))


def _cluster_routes(
    cells: DataFrame, corridor_km: float, min_arrivals: int, min_share: float
) -> DataFrame:
    """Cluster cells into routes by greedily selecting the corridor with the most unassigned arrivals."""
    max_squared_distance = corridor_km**2 * len(RING_MIDPOINTS_KM)

    def find_densest_corridors(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        cells_pdf = cells_pdf.sort_values("cell")
        vectors = np.stack(cells_pdf["shape"].tolist())
        unassigned = cells_pdf.arrivals.to_numpy().copy()
        min_support = max(min_arrivals, min_share * unassigned.sum(), 1)
        corridors = [
            np.flatnonzero(
                ((vectors - centre) ** 2).sum(axis=1) <= max_squared_distance
            )
            for centre in vectors
        ]
        routes = []
        while (
            unassigned[
                densest := max(corridors, key=lambda members: unassigned[members].sum())
            ].sum()
            >= min_support
        ):
            routes.append(
                (
                    cells_pdf.airport_icao.iloc[0],
                    len(routes) + 1,
                    np.average(vectors[densest], 0, unassigned[densest]),
                )
            )
            unassigned[densest] = 0
        return pd.DataFrame(routes, columns=["airport_icao", "route_no", "shape"])

    schema = "airport_icao string, route_no int, shape array<double>"
    return cells.groupBy("airport_icao").applyInPandas(find_densest_corridors, schema)
