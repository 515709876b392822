"""Tests for track splitting and route discovery against ground-truth identities and routes."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, upper

from holdshort.plans.flights.approaches import match_routes
from holdshort.plans.quality.tracks import split_tracks, find_changed_windows
from tests.builders import (
    PARKED,
    VIENNA,
    at,
    make_normalized_reports,
    make_observations,
    offset,
    make_report,
)
from tests.compare import to_sorted_rows


def make_straight_track(true_label, heading, origin=VIENNA, **fields):
    """Build a straight ten-minute track at 200 m/s with ``origin`` at its midpoint."""
    east = math.sin(math.radians(heading))
    north = math.cos(math.radians(heading))
    state = {"heading": heading, "velocity": 200.0, "truth": true_label, **fields}
    return [
        make_report(15 * n, place=offset(east * km, north * km, origin), **state)
        for n, km in enumerate(range(-60, 60, 3))
    ]


def make_arrival_track(callsign, entry_bearing, rng, from_km=48):
    """Build an arrival track that curves from ``entry_bearing`` onto a final approach from the west and lands."""
    reports = []
    for n, km in enumerate(range(from_km, 0, -3)):
        bearing = math.radians(
            270 + (entry_bearing - 270) * km / 48 + rng.uniform(-2, 2)
        )
        reports.append(
            make_report(
                20 * n,
                place=offset(km * math.sin(bearing), km * math.cos(bearing)),
                callsign=callsign,
            )
        )
    return [
        *reports,
        make_report(20 * len(reports), place=VIENNA, callsign=callsign, **PARKED),
    ]


def test_every_aircraft_gets_exactly_one_track(spark):
    partial_callsign_track = make_straight_track(
        "mostly named", 90.0, address="000001", callsign="ONE"
    )
    for row in partial_callsign_track[::7]:
        row["callsign"] = None
    partial_callsign_track[1]["callsign"] = "one"
    identified_track = make_straight_track(
        "identified", 45.0, address="abc123", callsign="REAL", altitude=7000.0
    )
    identified_track[5]["id"] = None
    reports = [
        *partial_callsign_track,
        *identified_track,
        *make_straight_track(
            "crossing above", 180.0, address="000001", callsign=None, altitude=3300.0
        ),
        *make_straight_track(
            "over the date line", 90.0, (-17.0, 180.0), address=None, callsign=None
        ),
        *make_straight_track(
            "first clone", 0.0, (40.0, 5.0), address="c10ne5", callsign="SAME"
        ),
        *make_straight_track(
            "second clone", 0.0, (40.0, 6.0), address="c10ne5", callsign="SAME"
        ),
    ]
    track_rows = to_sorted_rows(
        split_tracks(
            make_normalized_reports(spark, [*reports, reports[0] | {"seq": 0}])
        ),
        "seq",
        "track_id",
    )
    assert [seq for seq, _ in track_rows] == [
        seq for seq, row in enumerate(reports) if row["id"] != "abc123"
    ]
    track_ids_by_label = defaultdict(set)
    for seq, track_id in track_rows:
        track_ids_by_label[reports[seq]["truth"]].add(track_id)
    assert (
        all(len(ids) == 1 for ids in track_ids_by_label.values())
        and len(set.union(*track_ids_by_label.values())) == 6
    )
    assert track_ids_by_label["identified"] == {"abc123"}


@pytest.mark.parametrize("stagger_seconds", [0, 1])
def test_adjacent_parked_aircraft_are_tracked_and_scored_separately(
    spark, stagger_seconds
):
    parked_fields = {"address": "000001", "callsign": None, "velocity": 0.0, **PARKED}
    reports = [
        make_report(
            15 * poll + stand * stagger_seconds,
            place=offset(0.2 * stand, 0),
            **parked_fields,
        )
        for poll in range(4)
        for stand in range(5)
    ]
    tracks_df = split_tracks(make_normalized_reports(spark, reports))
    assert to_sorted_rows(tracks_df, "seq", "track_id") == [
        (seq, f"000001/{seq % 5}") for seq in range(20)
    ]
    assert to_sorted_rows(
        find_changed_windows(tracks_df, make_observations(spark, reports))
    ) == [("LOWW", at(0), 1, 3.5, 5, 17.5)]


def test_report_without_callsign_is_assigned_to_nearest_track(spark):
    first_track = make_straight_track("first", 90.0, address="000001", callsign="A")
    second_track = make_straight_track(
        "second", 90.0, offset(0, 0.3), address="000001", callsign="B"
    )
    second_track[20]["callsign"] = None
    track_rows = to_sorted_rows(
        split_tracks(make_normalized_reports(spark, first_track + second_track)),
        "seq",
        "track_id",
    )
    assert track_rows == [(seq, f"000001/{seq // 40 * 40}") for seq in range(80)]


def test_separates_generated_flights_by_motion_alone(inputs):
    labelled_df = inputs.reports.where("callsign IS NOT NULL").distinct()
    anonymized_df = labelled_df.withColumns(
        {"icao24": lit("000001"), "callsign": lit(None).cast("string")}
    )
    tracks_pdf = (
        split_tracks(anonymized_df)
        .join(labelled_df.select("seq", upper("callsign").alias("truth")), "seq")
        .toPandas()
    )
    purity = tracks_pdf.groupby(["track_id", "truth"]).size().groupby(
        "track_id"
    ).max().sum() / len(tracks_pdf)
    assert purity >= 0.98
    assert (tracks_pdf.evidence == "motion").mean() >= 0.7


def test_discovers_routes_by_traffic_volume_and_flags_outliers(spark, vienna):
    rng = random.Random(5)
    usual_bearings = {f"NORTH{n}": 360 + rng.uniform(-4, 4) for n in range(8)} | {
        f"SOUTH{n}": 170 for n in range(4)
    }
    all_bearings = usual_bearings | {"STRAY": 265}
    reports = [
        row
        for callsign, entry_bearing in all_bearings.items()
        for row in make_arrival_track(callsign, entry_bearing, rng)
    ]
    reports += make_arrival_track("GLIMPSE", 360, rng, from_km=9)
    matched_df = match_routes(make_observations(spark, reports), vienna)
    expected = [
        (callsign, "usual", 1 if callsign.startswith("NORTH") else 2)
        for callsign in usual_bearings
    ]
    expected += [("GLIMPSE", "too_short", None), ("STRAY", "unusual", None)]
    assert to_sorted_rows(matched_df, "callsign", "verdict", "route_no") == sorted(
        expected
    )
    assert matched_df.where("route_no = 2").first().route_entry_deg == pytest.approx(
        176, abs=3
    )


def test_single_arrival_does_not_form_route(spark, vienna):
    matched_df = match_routes(
        make_observations(spark, make_arrival_track("ALONE", 200, random.Random(6))),
        vienna,
    )
    assert to_sorted_rows(matched_df, "verdict", "route_no") == [("no_routes", None)]
