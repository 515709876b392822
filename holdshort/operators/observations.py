"""Transform raw position reports into cleaned, airport-assigned and classified observations.

All transformations are row-level, so batch and streaming jobs share the same code. The larger
column expressions are cached because every micro-batch reuses them.
"""

from collections.abc import Iterator
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when
from pyspark.sql.types import StructType

from holdshort.functions.geo import WORLD_BOUNDS
from holdshort.functions.numeric import finite_or_null, round_exact
from holdshort.functions.text import null_if_empty, strip, normalize_icao24
from holdshort.operators.spatial import AirportIndex
from holdshort.settings import DEFAULTS, Settings, Thresholds

UNKNOWN_ADDRESS = "unknown"

OBSERVATION_COLUMNS = (
    "seq",
    "ts",
    "icao24",
    "callsign",
    "airport_icao",
    "distance_km",
    "latitude",
    "longitude",
    "altitude_m",
    "velocity_ms",
    "heading",
    "on_ground",
    "vert_rate",
    "is_inbound",
    "is_outbound",
    "is_arrival",
    "is_departure",
    "is_holding",
    "runway_load",
)


def flatten_structs(df: DataFrame, delimiter: str = "_") -> DataFrame:
    """Recursively flatten struct columns, naming each leaf by its path joined with ``delimiter``."""

    def iter_leaf_columns(
        schema: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema:
            field_path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, field_path)
            else:
                leaf_col = col(".".join(f"`{name}`" for name in field_path))
                yield (
                    leaf_col.alias(delimiter.join(field_path))
                    if parent_path
                    else leaf_col
                )

    return df.select(*iter_leaf_columns(df.schema, ()))


def flatten_location(df: DataFrame) -> DataFrame:
    """Replace a source record's nested ``location`` with ``latitude`` and ``longitude``."""
    renames = {"location_lat": "latitude", "location_lon": "longitude"}
    return flatten_structs(df).withColumnsRenamed(renames)


def normalize(reports_df: DataFrame) -> DataFrame:
    """Drop flattened reports without valid coordinates, then standardise values and fill defaults."""
    normalized_df = reports_df.filter(_has_valid_position()).withColumns(
        _normalized_columns()
    )
    return normalized_df.select(
        "seq",
        "ts",
        "icao24",
        "callsign",
        "latitude",
        "longitude",
        "altitude",
        "velocity",
        "heading",
        "on_ground",
        "vert_rate",
    )


def is_near_ground(thresholds: Thresholds = DEFAULTS.thresholds) -> Column:
    """Return whether a normalised report is on the ground or low enough to occupy a runway."""
    return col("on_ground") | (col("altitude") < thresholds.runway_ceiling_m)


def classify(
    assigned_df: DataFrame, thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Add rounded measures and activity flags to normalised reports that have an ``airport_km``.

    Flags use the unrounded altitude but the rounded distance. They are not mutually exclusive: a slowly
    descending aircraft can be both inbound and holding, and every report from a parked one is an arrival.
    """
    return assigned_df.withColumns(_rounded_measures()).withColumns(
        _activity_flags(thresholds)
    )


def enrich(
    normalized_df: DataFrame, airports_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one observation per normalised report within the radius of a tracked airport."""
    assigned_df = AirportIndex.tracked(airports_df, settings.radius_km).nearest(
        normalized_df
    )
    return classify(assigned_df, settings.thresholds).select(*OBSERVATION_COLUMNS)


def enrich_with_reject_reason(
    decoded_df: DataFrame,
    index: AirportIndex,
    thresholds: Thresholds = DEFAULTS.thresholds,
) -> DataFrame:
    """Enrich decoded messages in a single pass, tagging rejected rows instead of dropping them.

    ``reason`` holds the reject reason, or null for a valid observation. ``payload`` is retained
    only for unreadable messages.
    """
    validation_error = (
        when(~col("readable"), "unreadable")
        .when(col("latitude").isNull() | col("longitude").isNull(), "no_position")
        .when(~_has_valid_position(), "bad_position")
    )
    is_valid = col("reason").isNull()
    validated_df = decoded_df.withColumn("reason", validation_error).withColumns(
        {
            "latitude": when(is_valid, col("latitude")),
            "longitude": when(is_valid, col("longitude")),
            "payload": when(~col("readable"), col("payload")),
        }
    )
    assigned_df = index.nearest(
        validated_df.withColumns(_normalized_columns()), keep_uncovered=True
    )
    reject_reason = coalesce("reason", when(col("airport_icao").isNull(), "no_airport"))
    return classify(assigned_df, thresholds).select(
        *OBSERVATION_COLUMNS,
        "topic_partition",
        reject_reason.alias("reason"),
        "payload",
    )


def _has_valid_position() -> Column:
    return WORLD_BOUNDS.contains(col("latitude"), col("longitude"))


@cache
def _normalized_columns() -> dict[str, Column]:
    """Build identifier and measure expressions with defaults. An altitude of exactly 0 is treated as missing."""
    zero = lit(0.0)
    altitudes = [
        nullif(finite_or_null(name), zero)
        for name in ("barometric_altitude", "geometric_altitude")
    ]
    return {
        "icao24": normalize_icao24(coalesce(null_if_empty("id"), lit(UNKNOWN_ADDRESS))),
        "callsign": null_if_empty(strip("callsign")),
        "altitude": coalesce(*altitudes, zero),
        "velocity": coalesce(finite_or_null("velocity"), zero),
        "heading": coalesce(finite_or_null("heading"), zero),
        "on_ground": coalesce("on_ground", lit(False)),
        "vert_rate": coalesce(finite_or_null("vertical_rate"), zero),
    }


@cache
def _rounded_measures() -> dict[str, Column]:
    return {
        "distance_km": round_exact(col("airport_km"), 2),
        "altitude_m": round_exact(col("altitude"), 1),
        "velocity_ms": round_exact(col("velocity"), 1),
        "heading": round_exact(col("heading"), 1),
    }


@cache
def _activity_flags(thresholds: Thresholds) -> dict[str, Column]:
    on_ground = col("on_ground")
    altitude = col("altitude")
    vert_rate = col("vert_rate")
    below_terminal_ceiling = altitude < thresholds.terminal_ceiling_m
    is_inbound = on_ground | (
        below_terminal_ceiling & (vert_rate < -thresholds.climb_rate_ms)
    )
    is_outbound = (
        ~on_ground & below_terminal_ceiling & (vert_rate > thresholds.climb_rate_ms)
    )
    is_holding = (
        ~on_ground
        & altitude.between(thresholds.holding_floor_m, thresholds.holding_ceiling_m)
        & (F.abs(vert_rate) < thresholds.holding_rate_ms)
        & (col("distance_km") < thresholds.holding_radius_km)
    )
    return {
        "is_inbound": is_inbound,
        "is_outbound": is_outbound,
        "is_arrival": is_inbound
        & (on_ground | (altitude < thresholds.arrival_ceiling_m)),
        "is_departure": is_outbound & (altitude < thresholds.departure_ceiling_m),
        "is_holding": is_holding,
        "runway_load": is_near_ground(thresholds).cast("int"),
    }
