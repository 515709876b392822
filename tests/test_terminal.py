"""Tests for delays, go-arounds, runway changes, encounters and resampling against hand-computed results."""

import pytest

from holdshort.plans.flights.encounters import find_nearest_neighbours
from holdshort.plans.flights.legs import resample_positions
from holdshort.plans.flights.terminal import (
    compute_additional_times,
    detect_go_arounds,
    infer_runway_directions,
)
from tests.builders import (
    CLIMBING,
    DESCENDING,
    PARKED,
    VIENNA,
    at,
    make_normalized_reports,
    make_observations,
    offset,
    make_report,
)
from tests.compare import to_sorted_rows

LOW_DESCENT_FIELDS = {"altitude": 300.0, "rate": -4.0}


def make_ground_track(callsign, speeds):
    """Build one ground report per speed at one-minute intervals, followed by a takeoff report."""
    ground_reports = [
        make_report(60 * n, callsign=callsign, velocity=speed, **PARKED)
        for n, speed in enumerate(speeds)
    ]
    return [
        *ground_reports,
        make_report(60 * len(speeds), callsign=callsign, **CLIMBING),
    ]


def approach(callsign, from_km, minutes):
    """Build reports for a descent that lands at the start of the day."""
    positions = [
        offset(from_km * minutes_remaining / minutes, 0)
        for minutes_remaining in range(minutes, 0, -1)
    ]
    descent_reports = [
        make_report(60 * n, place=position, callsign=callsign, **DESCENDING)
        for n, position in enumerate(positions, -minutes)
    ]
    return [*descent_reports, make_report(0, place=VIENNA, callsign=callsign, **PARKED)]


def test_delay_includes_queueing_but_excludes_gate_and_taxi_in_time(spark):
    taxiing, stationary = [8.0], [0.0]
    reports = [
        *make_ground_track("PROMPT", taxiing * 5),
        *make_ground_track("GATE", stationary * 60 + taxiing * 5),
        *approach("TURN", 45, 8),
        *make_ground_track("TURN", taxiing * 4 + stationary * 30 + taxiing * 5),
        *make_ground_track("QUEUE", taxiing * 4 + stationary * 7 + taxiing),
        *make_ground_track("ROLL", [60.0]),
        *approach("HELD", 45, 20),
        *approach("GLIMPSE", 10, 2),
    ]
    phases_df = compute_additional_times(make_observations(spark, reports))
    assert to_sorted_rows(
        phases_df, "callsign", "phase", "minutes", "delay_minutes", "untimed"
    ) == [
        ("GATE", "taxi_out", 5.0, 0.0, None),
        ("GLIMPSE", "approach", 2.0, None, "first_seen_close"),
        ("HELD", "approach", 20.0, 12.0, None),
        ("PROMPT", "taxi_out", 5.0, 0.0, None),
        ("QUEUE", "taxi_out", 12.0, 7.0, None),
        ("ROLL", "taxi_out", 1.0, None, "first_seen_on_runway"),
        ("TURN", "approach", 8.0, 0.0, None),
        ("TURN", "taxi_out", 5.0, 0.0, None),
    ]


def test_runway_change_detection_ignores_outlier_flights_and_gaps(spark):
    east = [88.0, 90.0, 97.0]
    west = [270.0] * 3
    north = [354.0, 359.0, 3.0, 8.0]
    headings_by_hour = {
        0: east,
        1: [*west, 10.0],
        2: [180.0],
        3: west,
        4: east + west,
        5: east,
        9: north,
        10: north,
    }
    reports = [
        make_report(
            3600 * hour,
            place=offset(1, 0),
            callsign=f"F{n}",
            heading=heading,
            **DESCENDING,
        )
        for hour, headings in headings_by_hour.items()
        for n, heading in enumerate(headings)
    ]
    directions_df = infer_runway_directions(make_observations(spark, reports))
    assert to_sorted_rows(directions_df.filter("changed"), "hour_start", "runway") == [
        (at(3600), 27),
        (at(5 * 3600), 9),
    ]
    assert to_sorted_rows(directions_df, "hour_start", "runway", "share")[-1] == (
        at(10 * 3600),
        36,
        1.0,
    )


def test_go_around_requires_direct_climb_from_low_altitude_and_new_approach(spark):
    flights = {
        "TWICE": [
            (0, LOW_DESCENT_FIELDS),
            (10, LOW_DESCENT_FIELDS),
            (190, CLIMBING),
            (1810, LOW_DESCENT_FIELDS),
            (1820, CLIMBING),
            (2110, PARKED),
        ],
        "TOUCHED": [
            (0, LOW_DESCENT_FIELDS),
            (10, PARKED),
            (20, CLIMBING),
            (600, LOW_DESCENT_FIELDS),
        ],
        "SLOW": [(0, LOW_DESCENT_FIELDS), (181, CLIMBING), (600, LOW_DESCENT_FIELDS)],
        "LEFT": [(0, LOW_DESCENT_FIELDS), (20, CLIMBING), (1801, LOW_DESCENT_FIELDS)],
    }
    reports = [
        make_report(second, callsign=callsign, **state)
        for callsign, states in flights.items()
        for second, state in states
    ]
    actual = to_sorted_rows(
        detect_go_arounds(make_observations(spark, reports)),
        "callsign",
        "ts",
        "lost_minutes",
    )
    assert actual == [("TWICE", at(10), 30.0), ("TWICE", at(1810), 5.0)]


def test_encounter_thresholds_at_boundary_values(spark):
    candidates = {
        "near": (15, 4.999, 3299.9),
        "late": (15.000001, -1, 2701),
        "far": (-1, -5, 3000),
        "high": (-1, 0, 3300),
    }
    reports = [
        make_report(0, "own", VIENNA, callsign="own"),
        make_report(0, "twin", VIENNA, callsign="own", altitude=2400.0),
    ]
    reports += [
        make_report(
            second,
            aircraft_id,
            offset(0, north_km),
            callsign=aircraft_id,
            altitude=float(altitude),
        )
        for aircraft_id, (second, north_km, altitude) in candidates.items()
    ]
    actual = to_sorted_rows(
        find_nearest_neighbours(make_observations(spark, reports)),
        "icao24",
        "neighbours",
        "other_icao24",
        "gap_m",
    )
    assert actual == [("near", 1, "own", 4999), ("own", 1, "near", 4999)]


def test_resampling_interpolates_across_antimeridian_but_not_position_jumps_or_long_gaps(
    spark,
):
    track = [
        (0, 100.0, 500.0),
        (0, 179.99, 1000.0),
        (40, -179.97, 1400.0),
        (50, -179.96, None),
        (80, 0.0, 9.0),
    ]
    track.append((270, 0.1, 9.0))
    reports = [
        make_report(second, place=(0.0, longitude), altitude=altitude)
        for second, longitude, altitude in track
    ]
    assert to_sorted_rows(
        resample_positions(make_normalized_reports(spark, reports)),
        "ts",
        "longitude",
        "altitude",
        "filled",
    ) == [
        (at(0), 179.99, 1000.0, False),
        (at(15), pytest.approx(-179.995), 1150.0, True),
        (at(30), pytest.approx(-179.98), 1300.0, True),
        (at(45), pytest.approx(-179.965), None, True),
        (at(270), 0.1, 9.0, False),
    ]
