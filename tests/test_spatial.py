"""Tests for the spatial grid index, checked against a brute-force search of all airports."""

import math
import random

import pytest
from pyspark.sql.functions import col

from holdshort.functions.geo import BoundingBox
from holdshort.operators.spatial import AirportIndex, filter_boxes
from holdshort.sources.alpine import seed_airports
from tests.builders import airport, distance_km, make_df
from tests.compare import to_sorted_rows

POSITIONS_SCHEMA = "seq int, latitude double, longitude double"
# The Alps, the antimeridian, the intersection of the equator and prime meridian, and both poles.
EDGE_CASE_BOUNDING_BOXES = [
    (46, 48, 9, 12),
    (-18, -16, 178, 182),
    (-1, 1, -1, 1),
    (88.5, 90, -180, 180),
    (-90, -89, -180, 180),
]


def generate_random_positions(rng, positions_per_area):
    return [
        (rng.uniform(south, north), (rng.uniform(west, east) + 180) % 360 - 180)
        for south, north, west, east in EDGE_CASE_BOUNDING_BOXES
        for _ in range(positions_per_area)
    ]


@pytest.mark.parametrize(
    "airports_per_area, options",
    [(3, {}), (3, {"broadcast_limit_bytes": 0}), (30, {"cells_around": 7})],
    ids=["broadcast", "shuffled", "crowded cells"],
)
def test_index_matches_brute_force_search(spark, airports_per_area, options):
    rng = random.Random(2)
    airport_coords = generate_random_positions(rng, airports_per_area)
    catchments = [
        (f"A{n:03}", centre, rng.choice([8.0, 50.0, 120.0]))
        for n, centre in enumerate(airport_coords)
    ]
    points = [
        *generate_random_positions(rng, 200),
        (90.0, 0.0),
        (-90.0, 180.0),
        (-17.0, 180.0),
        (-17.0, -180.0),
    ]
    airports_df = make_df(
        spark,
        [
            airport(code, centre, radius_km=radius)
            for code, centre, radius in catchments
        ],
        "airports",
    )
    index = AirportIndex(airports_df, col("radius_km"), **options)
    positions_df = make_df(
        spark, [(seq, *point) for seq, point in enumerate(points)], POSITIONS_SCHEMA
    )

    expected_matches = [
        sorted(
            (km, code)
            for code, centre, radius in catchments
            if (km := distance_km(point, centre)) <= radius
        )
        for point in points
    ]
    actual = to_sorted_rows(
        index.nearest(positions_df, keep_uncovered=True),
        "seq",
        "airport_icao",
        "covering",
        "airport_km",
    )
    assert actual == [
        (
            (seq, matches[0][1], len(matches), pytest.approx(matches[0][0]))
            if matches
            else (seq, None, None, None)
        )
        for seq, matches in enumerate(expected_matches)
    ]
    expected_pairs = sorted(
        (seq, code)
        for seq, matches in enumerate(expected_matches)
        for _, code in matches
    )
    assert (
        to_sorted_rows(index.covering(positions_df), "seq", "airport_icao")
        == expected_pairs
    )


def test_nearest_breaks_ties_by_lowest_tracked_ordinal_or_icao_code(spark):
    equidistant_airports = [
        airport("BBBB", (47.0, 10.25), tracked_ordinal=0),
        airport("AAAA", (47.0, 9.75), tracked_ordinal=1),
    ]
    airports_df = make_df(spark, equidistant_airports, "airports")
    midpoint_df = make_df(spark, [(0, 47.0, 10.0)], POSITIONS_SCHEMA)
    assert (
        AirportIndex.tracked(airports_df).nearest(midpoint_df).first().airport_icao
        == "BBBB"
    )
    assert (
        AirportIndex.worldwide(airports_df).nearest(midpoint_df).first().airport_icao
        == "AAAA"
    )


def test_reports_are_assigned_only_to_tracked_seed_airports(spark):
    milan_and_frankfurt_df = make_df(
        spark, [(0, 45.55, 9.2), (1, 50.0264, 8.5431)], POSITIONS_SCHEMA
    )
    assigned_df = AirportIndex.tracked(seed_airports(spark)).nearest(
        milan_and_frankfurt_df
    )
    assert to_sorted_rows(assigned_df, "airport_icao", "airport_km") == [
        ("LIML", pytest.approx(13.08724))
    ]


def test_airports_with_invalid_coordinates_or_radius_never_match(spark):
    invalid_airports = [
        airport("NANS", (math.nan, 0.0)),
        airport("INFS", (0.0, math.inf)),
        airport("NEGS", (0.0, 0.0), radius_km=-1.0),
    ]
    index = AirportIndex.worldwide(make_df(spark, invalid_airports, "airports"))
    assert index.nearest(make_df(spark, [(0, 0.0, 0.0)], POSITIONS_SCHEMA)).isEmpty()


def test_row_in_overlapping_boxes_matches_only_first_box(spark):
    positions_df = make_df(
        spark,
        [
            (0, 1.0, 1.0),
            (1, 2.0, 0.0),
            (2, 2.1, 0.0),
            (3, math.nan, 0.0),
            (4, None, 0.0),
        ],
        POSITIONS_SCHEMA,
    )
    filtered_df = filter_boxes(
        positions_df, [BoundingBox(0, 1, 0, 1), BoundingBox(0, 2, 0, 2)]
    )
    assert to_sorted_rows(filtered_df, "seq", "box_no") == [(0, 1), (1, 2)]
