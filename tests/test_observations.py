"""Boundary tests for cleaning, classification, scoring and tracking, with hand-computed expected values."""

import math

from holdshort.operators.observations import flatten_structs
from holdshort.operators.scoring import FLAG_COLUMNS, window_metrics, with_points
from holdshort.operators.tracking import (
    holding_episodes,
    latest_inbound,
    runway_movements,
    with_next_event,
)
from holdshort.settings import Settings, Weights
from tests.builders import (
    CLIMBING,
    DESCENDING,
    PARKED,
    VIENNA,
    at,
    make_df,
    make_normalized_reports,
    make_observations,
    make_report,
)
from tests.compare import to_sorted_rows

# Each case is ((barometric altitude, geometric altitude, vertical rate, on_ground), expected flags, expected points).
# Flag order: inbound, outbound, arrival, departure, holding, runway.
CLASSIFICATION_CASES = [
    ((None, None, None, True), "101001", 3.5),
    ((499.0, None, -3.0, False), "101001", 3.5),
    ((500.0, None, -3.0, False), "100001", 3.5),
    ((4999.0, None, -1.01, False), "100000", 2.5),
    ((5000.0, None, -5.0, False), "000000", 0.5),
    ((4500.0, None, -1.0, False), "000000", 0.5),
    ((4500.0, None, 1.0, False), "000000", 0.5),
    ((1999.0, None, 5.0, False), "010100", 2.0),
    ((2000.0, None, 2.0, False), "010000", 2.0),
    ((1000.0, None, 0.0, False), "000011", 4.0),
    ((4000.0, None, 0.0, False), "000010", 3.0),
    ((4000.04, None, 0.0, False), "000000", 0.5),
    ((1200.0, None, -1.5, False), "100011", 6.0),
    ((1500.0, None, 1.5, False), "010110", 4.5),
    ((0.0, 3000.0, 0.0, False), "000010", 3.0),
    ((None, None, None, None), "000001", 1.5),
    ((-20.0, 3000.0, 5.0, False), "010101", 3.0),
    ((2000.0, None, 1.5, True), "101001", 3.5),
    ((math.nan, 3000.0, math.nan, False), "000010", 3.0),
    ((math.inf, None, -math.inf, False), "000001", 1.5),
]


def test_classification_at_every_threshold(spark):
    reports = [
        make_report(
            0,
            altitude=barometric,
            geometric_altitude=geometric,
            rate=rate,
            on_ground=on_ground,
        )
        for (barometric, geometric, rate, on_ground), _, _ in CLASSIFICATION_CASES
    ]
    rows = to_sorted_rows(
        with_points(make_observations(spark, reports)), "seq", *FLAG_COLUMNS, "points"
    )
    actual = [
        ("".join(str(int(flag)) for flag in flags), points)
        for _, *flags, points in rows
    ]
    assert actual == [(flags, points) for _, flags, points in CLASSIFICATION_CASES]


def test_radius_filter_uses_exact_distance_and_holding_uses_rounded_distance(spark):
    reports = [
        make_report(0, place=(latitude, VIENNA[1]))
        for latitude in (48.425, 48.42504, 48.55995, 48.55998)
    ]
    actual = to_sorted_rows(
        make_observations(spark, reports), "distance_km", "is_holding"
    )
    assert actual == [(34.99, True), (35.0, False), (50.0, False)]


def test_identifier_normalization_applies_defaults_before_stripping(spark):
    identifiers = [(" 4A00AB\t", "FL171   "), (None, "   "), ("", None), ("  ", " fl2")]
    reports_df = make_normalized_reports(
        spark,
        [
            make_report(0, address, callsign=callsign)
            for address, callsign in identifiers
        ],
    )
    expected = [
        (0, "4a00ab", "FL171"),
        (1, "unknown", None),
        (2, "unknown", None),
        (3, "", "fl2"),
    ]
    assert to_sorted_rows(reports_df, "seq", "icao24", "callsign") == expected


def test_drops_reports_with_invalid_coordinates(spark):
    positions = [
        (0.0, 0.0),
        (-90.0, 180.0),
        None,
        (None, 1.0),
        (90.1, 0.0),
        (0.0, -180.1),
        (math.nan, 0.0),
    ]
    assert to_sorted_rows(
        make_normalized_reports(
            spark, [make_report(0, place=position) for position in positions]
        ),
        "seq",
    ) == [(0,), (1,)]


def test_flattens_nested_structs(spark):
    nested_df = make_df(
        spark,
        [(1, {"b": 2, "c": {"d": 3}})],
        "id int, a struct<b: int, c: struct<d: int>>",
    )
    assert flatten_structs(nested_df).first().asDict() == {
        "id": 1,
        "a_b": 2,
        "a_c_d": 3,
    }


def test_window_metrics_use_latest_report_per_aircraft(spark):
    reports = [
        make_report(50, "a", altitude=499.0, rate=-3.0),
        make_report(5, "a", altitude=1200.0, rate=-1.5),
        make_report(10, "b", **CLIMBING),
        make_report(10, "b"),
        make_report(20, None, **CLIMBING),
        make_report(30, "", altitude=9000.0),
        make_report(60, "A", **PARKED),
    ]
    observations_df = make_observations(spark, reports)
    assert to_sorted_rows(window_metrics(observations_df)) == [
        ("LOWW", at(0), at(60), 1, 0, 1, 0, 1, 1, 7.0),
        ("LOWW", at(60), at(120), 1, 0, 1, 0, 0, 1, 3.5),
    ]
    settings = Settings(weights=Weights(0, 0, 0, 0, aircraft=1 / 3))
    assert to_sorted_rows(
        window_metrics(observations_df, settings), "congestion_score"
    ) == [(0.33,), (1.0,)]


def test_gap_of_exactly_three_minutes_continues_holding_episode(spark):
    reports = [
        make_report(0),
        make_report(60),
        make_report(100, **CLIMBING),
        make_report(240),
    ]
    reports += [make_report(420.000001), make_report(481, callsign=None)]
    duplicate = reports[1] | {"seq": 1}
    episodes_df = holding_episodes(make_observations(spark, [*reports, duplicate]))
    expected = [(at(0), at(240), 3, "TEST1"), (at(420.000001), at(481), 2, None)]
    assert (
        to_sorted_rows(episodes_df, "holding_since", "last_seen", "reports", "callsign")
        == expected
    )


def test_latest_inbound_keeps_entire_row_including_nulls(spark):
    reports = [
        make_report(0, **DESCENDING),
        make_report(30, callsign=None, **DESCENDING),
        make_report(60, **CLIMBING),
    ]
    assert to_sorted_rows(
        latest_inbound(make_observations(spark, reports)), "callsign", "last_seen"
    ) == [(None, at(30))]


def test_runway_movements_require_recent_report_across_time_slices(spark):
    reports = [
        make_report(0, **PARKED),
        make_report(420),
        make_report(600, **PARKED),
        make_report(600),
        make_report(781, **PARKED),
    ]
    movements_df = runway_movements(
        make_observations(spark, [*reports, reports[2] | {"seq": 2}])
    )
    assert to_sorted_rows(movements_df, "seq", "movement") == [
        (2, "landing"),
        (3, "takeoff"),
    ]


def test_next_event_is_strictly_later_and_within_30_minutes(spark):
    def make_flight_df(*seconds):
        rows = [("a", "TEST1", "LOWW", at(second)) for second in seconds]
        return make_df(
            spark,
            rows,
            "icao24 string, callsign string, airport_icao string, ts timestamp",
        )

    matched_df = with_next_event(
        make_flight_df(199, 200, 2000, 2000, 2001, 2500),
        make_flight_df(2000, 2000, 2001, 2500),
        "landed",
    )
    expected = [
        (199, None),
        (200, 2000),
        (2000, 2001),
        (2000, 2001),
        (2001, 2500),
        (2500, None),
    ]
    assert to_sorted_rows(matched_df, "ts", "landed") == [
        (at(second), event_second and at(event_second))
        for second, event_second in expected
    ]
