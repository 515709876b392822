"""Congestion correlation between nearby airports."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from holdshort.functions.geo import KM_PER_DEGREE
from holdshort.functions.times import DAY, HOUR, floor_time
from holdshort.operators.spatial import AirportIndex
from holdshort.plans.trends.series import filter_scored_windows
from holdshort.workspace import materialize


def compute_correlations(
    metrics: DataFrame,
    airports: DataFrame,
    radius_km: float = 1000.0,
    min_hours: int = 3,
) -> DataFrame:
    """Compute the Pearson correlation of hourly mean scores for each pair of nearby airports.

    Pairs come from the spatial index, which avoids a self-join of all airports on the hour. Each series
    is packed into one map per day for the join. The correlation is null if either series is constant.
    """
    daily_score_maps = (
        filter_scored_windows(metrics)
        .groupBy("airport_icao", floor_time("window_start", HOUR).alias("hour"))
        .agg(avg("congestion_score").alias("score"))
        .groupBy("airport_icao", floor_time("hour", DAY).alias("day"))
        .agg(map_from_entries(collect_list(struct("hour", "score"))).alias("scores"))
    )
    active_airports = airports.join(
        daily_score_maps, col("icao_code") == col("airport_icao"), "left_semi"
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        _find_nearby_pairs(active_airports, radius_km)
        .join(daily_score_maps.toDF("airport_a", "day", "scores_a"), "airport_a")
        .join(
            daily_score_maps.toDF("airport_b", "day", "scores_b"), ["airport_b", "day"]
        )
        .select(
            "airport_a", "airport_b", "scores_b", explode("scores_a").alias("hour", "a")
        )
        .withColumn("b", try_element_at("scores_b", "hour"))
        .filter(isnotnull("b"))
        .groupBy("airport_a", "airport_b")
        .agg(
            count("*").alias("hours"), when(has_variance, pearson).alias("correlation")
        )
        .filter(col("hours") >= min_hours)
    )


def _find_nearby_pairs(airports: DataFrame, radius_km: float) -> DataFrame:
    num_lon_cells = math.ceil(360 * KM_PER_DEGREE / max(radius_km, 1.0))
    locations = materialize(airports.select("icao_code", "latitude", "longitude"))
    return (
        AirportIndex(locations, lit(radius_km), cells_around=num_lon_cells)
        .covering(locations)
        .filter(col("icao_code") < col("airport_icao"))
        .select(
            col("icao_code").alias("airport_a"), col("airport_icao").alias("airport_b")
        )
    )
