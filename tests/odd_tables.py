"""Small synthetic tables with frequent ties, duplicates, boundary values and nulls."""

import math
import random
from pathlib import Path

from pyspark.sql import SparkSession

from tests.builders import (
    CLIMBING,
    DESCENDING,
    LEVEL,
    PARKED,
    airport,
    archive,
    at,
    make_df,
    messages,
    offset,
    make_report,
)

AIRPORTS = [
    airport("HUBB", (47.0, 10.0), name="Älpha", country="X", tracked_ordinal=1),
    airport("TWIN", (47.0, 10.0), name="time", tracked_ordinal=2),
    airport(
        "NEAR",
        (47.4, 10.0),
        name="älpha",
        country="X",
        radius_km=8.0,
        tracked_ordinal=0,
    ),
    airport("DATE", (-17.0, 179.99), name="Älpha", radius_km=80.0, tracked_ordinal=3),
    airport("SIDE", (47.0, 10.3), name="a.b `c`", radius_km=10.0, tracked_ordinal=None),
    airport("POLE", (89.6, 0.0), name="a.b `c`", country="Y", tracked_ordinal=4),
]
_AIRPORT_CODES = [row["icao_code"] for row in AIRPORTS]
_ICAO24_ADDRESSES = ["000001"] * 5 + [
    "aaaaaa",
    " AAAAAA\t",
    "bbbbbb",
    "cccccc",
    None,
    "",
    " ",
    "x" * 11,
]
_CALLSIGNS = ["ONE"] * 4 + ["one", "TWO ", None, " ", "y" * 21]


def write_edge_case_tables(
    spark: SparkSession, output_dir: Path, seed: int = 8
) -> None:
    """Write every input table as Parquet, except the raw aircraft registry lines and the labels."""
    rng = random.Random(seed)
    reports = [
        _make_random_report(rng) | {"seq": seq * 7 - 1000} for seq in range(1500)
    ]
    stream_reports = sorted(
        reports,
        key=lambda row: row["ts"].timestamp() + rng.choice([0, 0, 0, 120, 121, 4000]),
    )
    window_keys = {
        (rng.choice(_AIRPORT_CODES[:3]), 30 * rng.randint(-400, 400))
        for _ in range(1800)
    }
    visit_keys = [
        (icao24, airport_code)
        for icao24 in ("000001", "aaaaaa", "unknown", "idle")
        for airport_code in _AIRPORT_CODES
    ]
    metadata = [
        ("000001", "A320", None, None),
        ("aaaaaa", None, "AUA", "1999"),
        ("BBBBBB ", "B738", "X", None),
    ]
    tables = {
        "position_reports": archive(spark, reports + rng.choices(reports, k=200)),
        "terminal_reports": archive(
            spark, [_lower_descent_altitude(row) for row in reports + reports[::9]]
        ),
        "state_vectors": messages(spark, stream_reports + stream_reports[::10]),
    }
    rows_by_table = {
        "airports": AIRPORTS,
        "aircraft_metadata": metadata,
        "poll_snapshots": [_make_random_poll(rng, poll_id) for poll_id in range(200)]
        * 2,
        "stored_metrics": [
            _make_random_window(rng, airport_code, start_seconds)
            for airport_code, start_seconds in sorted(window_keys)
        ],
        "stored_history": [_point(rng, history_id) for history_id in range(900)],
        "stored_inbound": [_make_random_visit(rng, *key) for key in visit_keys],
        "stored_holding": [_make_random_visit(rng, *key) for key in visit_keys],
    }
    tables |= {
        name: make_df(spark, table_rows, name)
        for name, table_rows in rows_by_table.items()
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))


def _make_random_report(rng: random.Random) -> dict:
    """Build a report on a whole minute near midnight, so timestamps often tie and gaps hit thresholds exactly."""
    base_airport = rng.choice(AIRPORTS + AIRPORTS[:1] * 3)
    position = offset(
        rng.choice([0, 0, 1.5, 3, 30, 60]),
        rng.choice([0, 2]),
        (base_airport["latitude"], base_airport["longitude"]),
    )
    return make_report(
        60 * rng.randint(-90, 90),
        rng.choice(_ICAO24_ADDRESSES),
        rng.choice([position] * 20 + [(None, 1.0), (95.0, 0.0), (math.nan, 0.0)]),
        callsign=rng.choice(_CALLSIGNS),
        heading=rng.choice([None, 0.05, 90.0, 180.0, 269.95, 359.99, -10.0]),
        velocity=rng.choice([None, 80.5, 81.5, 0.25]),
        **rng.choice(
            [LEVEL] * 3
            + [PARKED] * 2
            + [DESCENDING, CLIMBING, {"altitude": 1200.45, "rate": -1.5}]
        ),
    )


def _lower_descent_altitude(row: dict) -> dict:
    """Set the altitude of a descending report to just above the runway."""
    return (
        row | {"barometric_altitude": 300.0}
        if row["rate"] == DESCENDING["rate"]
        else row
    )


def _make_random_poll(rng: random.Random, poll_id: int) -> tuple:
    return (
        poll_id,
        rng.randrange(3),
        at(300 * rng.randrange(40)),
        rng.choice([200, 429, 503, None]),
        None,
    )


def _make_random_window(
    rng: random.Random, airport_code: str, start_seconds: int
) -> tuple:
    counts = [rng.choice([None, *range(12)]) for _ in range(6)]
    score = rng.choice(
        [None, math.nan, math.inf, 0.0, 29.5, 30.0, 30.0, 31.0, 32.0, 50.0, 70.0]
    )
    return (
        airport_code,
        at(start_seconds),
        at(start_seconds + rng.choice([60, 60, 300])),
        *counts,
        30.0 if airport_code == "NEAR" else score,
    )


def _point(rng: random.Random, history_id: int) -> tuple:
    return (
        history_id,
        rng.choice(_AIRPORT_CODES),
        at(30 * rng.randint(-50, 50)),
        rng.choice([30.0, 50.0]),
        None,
        1,
    )


def _make_random_visit(rng: random.Random, icao24: str, airport_code: str) -> dict:
    last_seen = 60 * rng.randint(60, 95)
    return {
        "icao24": icao24,
        "airport_icao": airport_code,
        "holding_since": at(last_seen - 900),
        "last_seen": at(last_seen),
    }
