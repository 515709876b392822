"""Counts of reports and distinct aircraft.

Exact distinct counts group by aircraft first to avoid skew from hub airports or whole-day groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from holdshort.functions.times import DAY, HOUR, floor_time, utc_date
from holdshort.operators.joins import broadcast_if_small
from holdshort.operators.observations import is_near_ground
from holdshort.sinks.store import Store, Table

DAILY_SKETCHES = Table(
    "daily_aircraft_sketches",
    "airport_icao string, day_start timestamp, sketch binary",
    key=("airport_icao", "day_start"),
    time="day_start",
)
# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of quantile estimates is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_density_grid(reports: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Compute report, aircraft and near-ground aircraft counts and maximum altitude per hour and grid cell."""
    cell_keys = ["hour_start", "cell_lat", "cell_lon"]
    binned_reports = reports.select(
        "seq",
        "icao24",
        floor_time("ts", HOUR).alias("hour_start"),
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_lon"),
        is_near_ground().alias("low"),
        when(~col("on_ground"), col("altitude")).alias("top"),
    )
    return (
        binned_reports.distinct()
        .groupBy(*cell_keys, "icao24")
        .agg(
            count("*").alias("reports"),
            F.max("low").alias("low"),
            F.max("top").alias("top"),
        )
        .groupBy(*cell_keys)
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("aircraft"),
            count_if("low").alias("low_aircraft"),
            F.max("top").alias("top_altitude"),
        )
    )


def compute_daily_rollup(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Count reports and distinct aircraft per day at the ``airport``, ``country`` and ``all`` levels."""
    aircraft_aggs = [
        F.sum("reports").alias("reports"),
        F.max("is_inbound").alias("is_inbound"),
        F.max("is_holding").alias("is_holding"),
    ]
    level = _rollup_level("airport", "country", "all")
    group_keys = ["day", "icao24", "country", "airport_icao"]
    return (
        observations.select(
            "seq",
            utc_date("ts").alias("day"),
            "icao24",
            "airport_icao",
            "is_inbound",
            "is_holding",
        )
        .distinct()
        .withColumn("reports", lit(1))
        .groupBy("day", "icao24", "airport_icao")
        .agg(*aircraft_aggs)
        .join(
            broadcast_if_small(airports.select("icao_code", "country")),
            col("airport_icao") == col("icao_code"),
        )
        .groupingSets([group_keys, group_keys[:3], group_keys[:2]], *group_keys)
        .agg(level.alias("level"), *aircraft_aggs)
        .groupBy("day", "level", "country", "airport_icao")
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("aircraft"),
            count_if("is_inbound").alias("inbound_aircraft"),
            count_if("is_holding").alias("holding_aircraft"),
        )
    )


def write_daily_sketches(store: Store, observations: DataFrame) -> None:
    """Upsert a HyperLogLog sketch of aircraft per airport and day. ``observations`` must cover whole days."""
    # Sketches ignore empty strings, so hash icao24 to count the empty address as an aircraft too.
    sketch = hll_sketch_agg(xxhash64("icao24"), _SKETCH_BITS).alias("sketch")
    daily_sketches = observations.groupBy(
        "airport_icao", floor_time("ts", DAY).alias("day_start")
    ).agg(sketch)
    with store.transaction():
        store.create(DAILY_SKETCHES)
        store.upsert(DAILY_SKETCHES, daily_sketches)


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport and day, per airport and overall, using only daily sketches."""
    level = _rollup_level("airport_day", "airport", "all")
    return (
        sketches.withColumn("day", utc_date("day_start"))
        .rollup("airport_icao", "day")
        .agg(
            level.alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
        )
        .select("level", "airport_icao", "day", "aircraft")
    )


def estimate_approach_profile(observations: DataFrame, ring_km: int = 5) -> DataFrame:
    """Estimate altitude and speed quantiles of descending aircraft per airport and distance ring."""
    altitude_quantiles = percentile_approx(
        "altitude_m", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
    )
    return (
        observations.filter("is_inbound AND NOT on_ground")
        .groupBy(
            "airport_icao",
            (floor(col("distance_km") / ring_km) * ring_km)
            .cast("int")
            .alias("ring_km"),
        )
        .agg(
            count("*").alias("reports"),
            *(
                altitude_quantiles[i].alias(f"altitude_p{percentile}")
                for i, percentile in enumerate((10, 50, 90))
            ),
            percentile_approx("velocity_ms", 0.5, _QUANTILE_ACCURACY).alias(
                "velocity_p50"
            ),
        )
    )


def _rollup_level(*level_names: str) -> Column:
    """Return a rollup row's level name, indexing ``level_names`` by the number of rolled-up columns."""
    return lit(list(level_names))[bit_count(grouping_id())]
