"""Traffic enriched with registry metadata, pre-aggregated to one row per airport and aircraft before the join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    row_number,
    try_divide,
)

from holdshort.functions.text import normalize_icao24
from holdshort.operators.scoring import latest_sightings, with_points
from holdshort.settings import DEFAULTS, Settings
from holdshort.workspace import materialize


def coverage(observations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count aircraft per airport that match the registry exactly, only after key normalization, or not at all."""
    is_exact_match = col("icao24") == col("tidy")
    registry_lookup = (
        metadata.withColumn("tidy", normalize_icao24("icao24"))
        .groupBy("tidy")
        .agg(
            F.max(is_exact_match).alias("exact"),
            F.max(is_exact_match & isnotnull("typecode")).alias("typed"),
            F.max(is_exact_match & isnotnull("operatoricao")).alias("operated"),
        )
    )
    return (
        observations.select("airport_icao", "icao24")
        .distinct()
        .join(registry_lookup, is_exact_match, "left")
        .groupBy("airport_icao")
        .agg(
            count("*").alias("aircraft"),
            count_if("exact").alias("matched"),
            count_if(~col("exact")).alias("fixable"),
            count_if(isnull("exact")).alias("unmatched"),
            count_if("typed").alias("with_type"),
            count_if("operated").alias("with_operator"),
        )
    )


def top_operators(
    observations: DataFrame,
    metadata: DataFrame,
    top_n: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each airport's ``top_n`` operators by congestion points, grouping unknown operators under null."""
    operator_totals = materialize(
        with_points(latest_sightings(observations, settings.window), settings.weights)
        .groupBy("airport_icao", "icao24")
        .agg(F.sum("points").alias("points"))
        .join(metadata, "icao24", "left")
        .groupBy("airport_icao", col("operatoricao").alias("operator"))
        .agg(F.sum("points").alias("points"), count("*").alias("aircraft"))
    )
    airport_totals = operator_totals.groupBy("airport_icao").agg(
        F.sum("points").alias("all_points")
    )
    rank_window = Window.partitionBy("airport_icao").orderBy(
        desc("points"), asc_nulls_last("operator")
    )
    share = try_divide("points", "all_points").alias("share")
    return (
        operator_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(airport_totals, "airport_icao")
        .select("airport_icao", "place", "operator", "points", "aircraft", share)
    )
