"""Sensitivity analysis for the catchment radius and the set of tracked airports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    mode,
    struct,
    when,
)

from holdshort.operators.joins import broadcast_if_small
from holdshort.operators.observations import classify, is_near_ground
from holdshort.operators.scoring import (
    FLAG_COLUMNS,
    SIGHTING_KEY,
    WINDOW_KEY,
    count_activity,
    with_window,
)
from holdshort.operators.spatial import AirportIndex
from holdshort.settings import DEFAULTS, Settings
from holdshort.workspace import materialize


def compare_radii(
    reports: DataFrame,
    airports: DataFrame,
    radii_km: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute window counts, aircraft counts and scores per airport for each radius.

    The nearest airport does not depend on the radius, so all radii share one lookup and one shuffle:
    a single aggregation collects each aircraft's latest observation within every radius.
    """
    observations = classify(
        AirportIndex.tracked(airports, max(radii_km)).nearest(reports),
        settings.thresholds,
    )

    def latest_sighting_within(radius_km: int) -> Column:
        sighting = struct("ts", "seq", lit(radius_km).alias("radius_km"), *FLAG_COLUMNS)
        return F.max(when(col("airport_km") <= radius_km, sighting))

    sightings = materialize(
        with_window(observations, settings.window)
        .groupBy(*SIGHTING_KEY)
        .agg(array(*map(latest_sighting_within, set(radii_km))).alias("latest"))
        .select(*SIGHTING_KEY, inline("latest"))
        .filter(isnotnull("radius_km"))
        .drop("ts", "seq")
    )
    group_keys = ["radius_km", "airport_icao"]
    return (
        count_activity(sightings, ["radius_km", *WINDOW_KEY], settings.weights)
        .groupBy(group_keys)
        .agg(
            count("*").alias("windows"),
            F.sum("holding_count").alias("holding_sum"),
            avg("congestion_score").alias("mean_score"),
            F.max("congestion_score").alias("peak_score"),
        )
        .join(
            sightings.groupBy(group_keys).agg(
                count_distinct("icao24").alias("aircraft")
            ),
            group_keys,
        )
        .select(
            *group_keys,
            "windows",
            "aircraft",
            "holding_sum",
            "mean_score",
            "peak_score"
        )
    )


def summarize_untracked_traffic(
    reports: DataFrame, airports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count near-ground traffic per untracked airport and find the tracked airport it is most often attributed to."""
    near_ground = reports.filter(is_near_ground(settings.thresholds)).select(
        "seq", "icao24", "latitude", "longitude"
    )
    untracked_airports = airports.filter(isnull("tracked_ordinal")).select(
        col("icao_code").alias("field")
    )
    untracked_reports = (
        AirportIndex.worldwide(airports)
        .nearest(near_ground)
        .select(*near_ground.columns, col("airport_icao").alias("field"))
        .join(broadcast_if_small(untracked_airports), "field", "left_semi")
        .distinct()
    )
    attributed = AirportIndex.tracked(airports, settings.radius_km).nearest(
        untracked_reports, keep_uncovered=True
    )
    totals = attributed.groupBy("field").agg(
        count("*").alias("reports"),
        count_distinct("icao24").alias("aircraft"),
        count("airport_icao").alias("credited_elsewhere"),
        mode("airport_icao", deterministic=True).alias("credited_to"),
    )
    return totals.withColumnRenamed("field", "airport_icao")
