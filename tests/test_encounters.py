"""Tests for proximity matching in dense traffic. All aircraft and flights are synthetic."""

import random
import uuid
from datetime import timedelta

import pytest

from holdshort.plans.flights.encounters import find_nearest_neighbours
from holdshort.plans.quality.tracks import split_tracks
from tests.builders import (
    PARKED,
    VIENNA,
    at,
    distance_km,
    make_df,
    make_normalized_reports,
    offset,
    make_report,
)
from tests.compare import to_sorted_rows

SCHEMA = """seq bigint, ts timestamp, icao24 string, callsign string, airport_icao string,
    latitude double, longitude double, altitude_m double, on_ground boolean"""


def crowd(count, origin=VIENNA, km=1.0, seconds=5, height_m=100):
    """Generate airborne fixes clustered in position, time and altitude, with repeated addresses and callsigns."""
    rng = random.Random(count)
    positions = [
        offset(rng.uniform(-km, km), rng.uniform(-km, km), origin)
        for _ in range(count // 2)
    ]
    return [
        dict(zip(("latitude", "longitude"), rng.choice(positions)))
        | {
            "seq": seq,
            "ts": at(rng.randint(-seconds, seconds)),
            "icao24": f"{rng.randrange(count // 3):06x}",
            "callsign": f"TEST{rng.randrange(20)}",
            "airport_icao": rng.choice(["AAAA", "BBBB"]),
            "altitude_m": 4800.1 + rng.randrange(-height_m, height_m + 1, 100),
            "on_ground": False,
        }
        for seq in rng.sample(range(2**62), count)
    ]


def brute_force_encounters(fixes):
    for current in fixes:
        candidates = [
            (
                round(
                    1000
                    * distance_km(
                        *(
                            (fix["latitude"], fix["longitude"])
                            for fix in (current, other)
                        )
                    )
                ),
                other,
            )
            for other in fixes
            if current["icao24"] != other["icao24"]
            and current["callsign"] != other["callsign"]
            and abs(current["ts"] - other["ts"]) <= timedelta(seconds=15)
            and abs(round(10 * current["altitude_m"]) - round(10 * other["altitude_m"]))
            < 3000
        ]
        if neighbours := [
            (dist_m, other["seq"], other["icao24"])
            for dist_m, other in candidates
            if dist_m < 5000
        ]:
            dist_m, seq, address = min(neighbours)
            aircraft_count = len({address for _, _, address in neighbours})
            yield current["seq"], current["ts"], current["icao24"], current[
                "airport_icao"
            ], aircraft_count, seq, address, dist_m


def collect_with_shuffle_count(spark, build_query):
    """Run a query and return its sorted rows and the total shuffle records written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = to_sorted_rows(build_query())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return rows, sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


def test_encounter_shuffle_size_scales_linearly(spark):
    def count_shuffle_records(count):
        rows, shuffle_records = collect_with_shuffle_count(
            spark, lambda: find_nearest_neighbours(make_df(spark, crowd(count), SCHEMA))
        )
        assert len(rows) == count
        return shuffle_records

    assert 0 < count_shuffle_records(1200) <= 5 * count_shuffle_records(300)


def test_motion_matching_shuffle_size_scales_linearly(spark):
    def count_shuffle_records(count):
        parked_reports = [
            make_report(n / 10, "000001", callsign=None, velocity=0.0, **PARKED)
            for n in range(count)
        ]
        rows, shuffle_records = collect_with_shuffle_count(
            spark,
            lambda: split_tracks(make_normalized_reports(spark, parked_reports)).select(
                "track_id"
            ),
        )
        assert rows == [("000001/0",)] * count
        return shuffle_records

    assert 0 < count_shuffle_records(400) <= 5 * count_shuffle_records(100)


@pytest.mark.parametrize(
    "origin", [VIENNA, (0.0, 180.0), (89.9, 0.0)], ids=["inland", "date line", "pole"]
)
def test_nearest_neighbours_match_brute_force_regardless_of_group_size(spark, origin):
    fixes = crowd(900, origin, km=9.0, seconds=30, height_m=500)
    with_duplicates_df = make_df(spark, fixes + fixes[::7], SCHEMA)
    expected = sorted(brute_force_encounters(fixes))
    assert to_sorted_rows(find_nearest_neighbours(with_duplicates_df)) == expected
    assert (
        to_sorted_rows(find_nearest_neighbours(with_duplicates_df, fixes_per_group=10))
        == expected
    )


def test_returns_no_rows_without_another_flight_nearby(spark):
    same_flight_fixes = [fix | {"callsign": "TEST1"} for fix in crowd(6)]
    null_ts_fix = same_flight_fixes[0] | {
        "seq": -1,
        "ts": None,
        "icao24": "other",
        "callsign": "TEST2",
    }
    assert (
        to_sorted_rows(
            find_nearest_neighbours(
                make_df(spark, [*same_flight_fixes, null_ts_fix], SCHEMA),
                fixes_per_group=1,
            )
        )
        == []
    )
    assert to_sorted_rows(find_nearest_neighbours(make_df(spark, [], SCHEMA))) == []
