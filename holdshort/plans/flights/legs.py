"""Flight leg reconstruction, track resampling and route traffic aggregation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    nullif,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from holdshort.functions.geo import haversine_km
from holdshort.functions.times import ceil_time, micros, micros_between, minutes_between
from holdshort.operators.ordering import replicate_to_slices, get_slice_duration
from holdshort.operators.quantiles import medians
from holdshort.operators.sessions import SessionSpec
from holdshort.operators.spatial import AirportIndex
from holdshort.operators.tracking import FLIGHT_GAP
from holdshort.plans.quality.addresses import is_jump
from holdshort.workspace import materialize

ROUTE_KEY = ["origin", "destination"]
RESAMPLE_INTERVAL = timedelta(seconds=15)
MAX_INTERPOLATION_GAP = timedelta(minutes=3)


def rebuild_legs(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Sessionize reports by ICAO address and callsign, returning one row per session with an airborne report.

    ``origin`` and ``destination`` are set only when the leg starts or ends on the ground at an airport.
    """
    flight_key = ["icao24", "callsign"]
    spec = SessionSpec(
        flight_key,
        FLIGHT_GAP,
        columns=("latitude", "longitude", "on_ground"),
        steps={"path_km": haversine_km},
        peaks={"top_altitude": col("altitude"), "flew": ~col("on_ground")},
    )
    fixes = reports.filter(isnotnull("callsign")).select(
        *flight_key, "ts", "seq", *spec.columns, "altitude"
    )
    legs = spec.of(fixes).filter("flew")
    airport_index = AirportIndex.worldwide(airports)
    for name, end in (("origin", col("first")), ("destination", col("last"))):
        ground_position = {
            axis: when(end["on_ground"], end[axis])
            for axis in ("latitude", "longitude")
        }
        legs_with_airport = airport_index.nearest(
            legs.withColumns(ground_position), keep_uncovered=True
        )
        legs = legs_with_airport.select(*legs.columns, col("airport_icao").alias(name))
    start, end = col("first.ts").alias("start_ts"), col("last.ts").alias("end_ts")
    return legs.select(
        *flight_key, start, end, "reports", *ROUTE_KEY, "path_km", "top_altitude"
    )


def resample_positions(
    reports: DataFrame,
    interval: timedelta = RESAMPLE_INTERVAL,
    max_gap: timedelta = MAX_INTERPOLATION_GAP,
) -> DataFrame:
    """Resample each flight's positions to a fixed ``interval``, flagging linearly interpolated rows as ``filled``.

    Only physically plausible gaps of at most ``max_gap`` are interpolated, and nothing is extrapolated.
    Reports with the same ``ts`` are deduplicated by keeping the last received. A missing altitude is null.
    """
    flight_key = ["icao24", "callsign"]
    position_columns = ("latitude", "longitude", "on_ground")
    fix = struct(
        "ts", *position_columns, nullif("altitude", lit(0.0)).alias("altitude")
    )
    fixes = reports.filter(isnotnull("callsign")).select(
        *flight_key, "ts", "seq", fix.alias("after")
    )
    slice_window = Window.partitionBy(*flight_key, "slice").orderBy("ts", desc("seq"))
    before, after = col("before"), col("after")
    can_interpolate = (micros_between("before.ts", "ts") <= micros(max_gap)) & ~is_jump(
        before, after
    )
    range_start = when(
        can_interpolate, timestamp_micros(unix_micros("before.ts") + 1)
    ).otherwise(col("ts"))
    start_micros = unix_micros(ceil_time(range_start, interval))
    end_micros = unix_micros("ts")
    samples = (
        replicate_to_slices(
            fixes, "ts", max(get_slice_duration(), max_gap), back=max_gap
        )
        .withColumn("outdated", col("ts").eqNullSafe(lag("ts").over(slice_window)))
        .filter("NOT outdated")
        .withColumn("before", lag("after").over(slice_window))
        .filter(~col("lent") & (start_micros <= end_micros))
        .withColumn(
            "tick", explode(sequence(start_micros, end_micros, lit(micros(interval))))
        )
        .withColumn("ts", timestamp_micros("tick"))
    )
    is_interpolated = col("ts") < after["ts"]
    fraction = micros_between("before.ts", "ts") / micros_between(
        "before.ts", "after.ts"
    )

    def interpolate(name: str, wrap=lambda value: value) -> Column:
        interpolated_value = wrap(
            before[name] + fraction * wrap(after[name] - before[name])
        )
        return (
            when(is_interpolated, interpolated_value).otherwise(after[name]).alias(name)
        )

    on_ground = (
        when(is_interpolated, before["on_ground"])
        .otherwise(after["on_ground"])
        .alias("on_ground")
    )
    coordinates = (
        interpolate("latitude"),
        interpolate("longitude", _wrap_degrees),
        interpolate("altitude"),
    )
    return samples.select(
        *flight_key, "ts", *coordinates, on_ground, is_interpolated.alias("filled")
    )


def filter_inter_airport_legs(legs: DataFrame) -> DataFrame:
    """Keep legs whose origin and destination are both known and differ."""
    return legs.filter(col("origin") != col("destination"))


def aggregate_route_traffic(legs: DataFrame) -> DataFrame:
    """Compute each route's flight and aircraft counts, exact median duration and reverse-direction flight count."""
    minutes = minutes_between("start_ts", "end_ts").alias("minutes")
    route_legs = materialize(
        filter_inter_airport_legs(legs).select(*ROUTE_KEY, "icao24", minutes)
    )
    airport_pair_window = Window.partitionBy(least(*ROUTE_KEY), greatest(*ROUTE_KEY))
    return (
        route_legs.groupBy(ROUTE_KEY)
        .agg(count("*").alias("flights"), count_distinct("icao24").alias("aircraft"))
        .join(medians(route_legs, ROUTE_KEY, "minutes", "median_minutes"), ROUTE_KEY)
        .withColumn(
            "return_flights",
            F.sum("flights").over(airport_pair_window) - col("flights"),
        )
    )


def _wrap_degrees(degrees: Column) -> Column:
    return degrees - when(degrees > 180, 360).when(degrees < -180, -360).otherwise(0)
