"""Detect transponder addresses with excessive report volume or implausible position jumps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from holdshort.functions.geo import haversine_km
from holdshort.functions.times import seconds_between
from holdshort.operators.ordering import with_previous, with_slice_parts

POSITION_ERROR_KM = 1.0
MAX_SPEED_KM_PER_S = 0.4


def is_jump(previous: Column, current: Column) -> Column:
    """Check whether two ``(ts, latitude, longitude)`` structs are too far apart to fly in the elapsed time."""
    max_distance_km = (
        POSITION_ERROR_KM
        + seconds_between(previous["ts"], current["ts"]) * MAX_SPEED_KM_PER_S
    )
    return haversine_km(previous, current) > max_distance_km


def summarize_position_jumps(reports: DataFrame) -> DataFrame:
    """Summarize jumps between consecutive reports per affected address: count, maximum distance and first timestamp."""
    position_cols = ["ts", "latitude", "longitude"]
    previous = col("previous")
    current = struct(*position_cols)
    positions = with_slice_parts(
        reports.select("icao24", "seq", *position_cols), ["icao24"], "part"
    )
    return (
        with_previous(positions, ["icao24"], position_cols, part="part")
        .withColumn(
            "jump_km", when(is_jump(previous, current), haversine_km(previous, current))
        )
        .groupBy("icao24")
        .agg(
            count("*").alias("reports"),
            count("jump_km").alias("jumps"),
            F.max("jump_km").alias("longest_jump_km"),
            F.min(when(isnotnull("jump_km"), col("ts"))).alias("first_jump_ts"),
        )
        .filter(col("jumps") > 0)
    )


def find_heavy_hitters(reports: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return the addresses that send at least ``1 / inverse_support`` of all reports, with exact counts.

    The first pass builds a fixed-size frequent-items sketch (Karp, Shenker and Papadimitriou, 2003), which
    has no false negatives. The second counts each candidate and groups all other addresses together.
    """
    addresses = reports.select("icao24")
    [(candidates,)] = addresses.freqItems(
        ["icao24"], support=1 / (inverse_support + 2)
    ).collect()
    return (
        addresses.groupBy(
            when(col("icao24").isin(candidates), col("icao24")).alias("icao24")
        )
        .agg(count("*").alias("reports"))
        .withColumn("total_reports", F.sum("reports").over(Window.partitionBy()))
        .filter(
            isnotnull("icao24")
            & (col("reports") * inverse_support >= col("total_reports"))
        )
    )
