"""Builders for small test inputs. All aircraft, flights and messages are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdshort.operators.observations import enrich, flatten_location, normalize
from holdshort.sources.datasets import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)
VIENNA = (48.1103, 16.5697)
# 11.12 km north of the airport.
NEAR_VIENNA = (48.2103, 16.5697)

# Altitude, vertical rate and on-ground presets for each flight phase.
PARKED = {"altitude": None, "rate": None, "on_ground": True}
DESCENDING = {"altitude": 3000.0, "rate": -5.0}
CLIMBING = {"altitude": 3000.0, "rate": 5.0}
LEVEL = {"altitude": 3000.0, "rate": 0.0}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the test day."""
    return START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from tuples or dicts; ``schema`` is a DDL string or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def airport(code: str = "LOWW", place: tuple = VIENNA, **fields) -> dict:
    """Build a tracked airport record."""
    return {
        "icao_code": code,
        "name": code,
        "latitude": place[0],
        "longitude": place[1],
        "tracked_ordinal": 0,
    } | fields


def make_report(
    seconds: float, address: str | None = "abc123", place: tuple = NEAR_VIENNA, **fields
) -> dict:
    """Build a position report, defaulting to level flight near Vienna."""
    state = (
        LEVEL
        | {"callsign": "TEST1", "on_ground": False, "velocity": 100.0, "heading": 90.0}
        | fields
    )
    return state | {
        "ts": at(seconds),
        "id": address,
        "location": place and {"lat": place[0], "lon": place[1]},
        "barometric_altitude": state["altitude"],
        "vertical_rate": state["rate"],
    }


def archive(spark: SparkSession, reports: list[dict]) -> DataFrame:
    """Build a DataFrame of reports in the archive schema; ``seq`` defaults to the list index."""
    return make_df(
        spark,
        [{"seq": seq} | row for seq, row in enumerate(reports)],
        "position_reports",
    )


def make_normalized_reports(spark: SparkSession, reports: list[dict]) -> DataFrame:
    """Build a DataFrame of flattened, normalized reports."""
    return normalize(flatten_location(archive(spark, reports)))


def make_observations(spark: SparkSession, reports: list[dict]) -> DataFrame:
    """Build enriched observations from reports, with Vienna as the only airport."""
    return enrich(
        make_normalized_reports(spark, reports), make_df(spark, [airport()], "airports")
    )


def make_snapshot_body(reports: list[dict]) -> str:
    """Serialize reports as one position service response, using the first report's timestamp."""
    states = [to_json_fields(row) | {"location": row["location"]} for row in reports]
    return json.dumps(
        {"time": int(reports[0]["ts"].timestamp()), "states": states}, indent=1
    )


def to_json_fields(row: dict) -> dict:
    """Map a report's fields to their JSON names, excluding the position."""
    fields = {name: row[name] for name in ("id", "callsign", "velocity", "heading")}
    return fields | {
        "barometricAltitude": row["altitude"],
        "verticalRate": row["rate"],
        "onGround": row["on_ground"],
    }


def messages(spark: SparkSession, reports: list[dict], first_seq: int = 0) -> DataFrame:
    """Build a DataFrame of messages from reports; a report's ``payload`` overrides the generated JSON."""
    rows = []
    for seq, row in enumerate(reports, start=first_seq):
        position = {
            "latitude": row["location"]["lat"],
            "longitude": row["location"]["lon"],
        }
        rows.append(
            (
                seq,
                row["ts"],
                seq % 3,
                None,
                row.get("payload", json.dumps(to_json_fields(row) | position)),
            )
        )
    return make_df(spark, rows, "state_vectors")


def offset(
    east_km: float, north_km: float, origin: tuple = VIENNA
) -> tuple[float, float]:
    """Return the latitude and longitude at a small offset from ``origin``."""
    km_per_degree = math.radians(6371)
    latitude = origin[0] + north_km / km_per_degree
    longitude = origin[1] + east_km / km_per_degree / math.cos(math.radians(origin[0]))
    return latitude, (longitude + 180) % 360 - 180


def distance_km(start: tuple, end: tuple) -> float:
    """Compute the great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(point: tuple) -> tuple:
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(start), to_unit_vector(end)) / 2))
    )
