"""Runway throughput and turnaround times derived from detected landings and takeoffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, median, when

from holdshort.functions.times import HOUR, floor_time, minutes_between, seconds_between
from holdshort.operators.joins import LookupTable
from holdshort.operators.ordering import with_previous
from holdshort.operators.scoring import FLAG_COLUMNS, window_metrics
from holdshort.operators.tracking import MOVEMENT_COLUMNS, runway_movements
from holdshort.settings import DEFAULTS, Settings
from holdshort.workspace import materialize


def compute_hourly_throughput(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate dashboard counts, peak score and actual runway movements per airport and hour.

    The gaps between landings within an hour sum to less than an hour, which bounds the number of distinct
    values the exact median has to buffer, regardless of the landing count.
    """
    group_key = ["airport_icao", "hour_start"]
    observations = materialize(observations.select(*MOVEMENT_COLUMNS, *FLAG_COLUMNS))
    dashboard_metrics = (
        window_metrics(observations, settings)
        .groupBy("airport_icao", floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            F.sum("arrivals").alias("arrival_sum"),
            F.sum("departures").alias("departure_sum"),
            F.max("congestion_score").alias("peak_score"),
        )
    )
    movements = runway_movements(observations).withColumn(
        "hour_start", floor_time("ts", HOUR)
    )
    is_landing = col("movement") == "landing"
    movement_metrics = (
        with_previous(
            movements.select(*group_key, "movement", "ts", "seq"),
            [*group_key, "movement"],
            ["ts"],
        )
        .groupBy(group_key)
        .agg(
            count_if(is_landing).alias("landings"),
            count_if(~is_landing).alias("takeoffs"),
            median(when(is_landing, seconds_between("previous.ts", "ts"))).alias(
                "median_landing_gap_s"
            ),
        )
    )
    return dashboard_metrics.join(movement_metrics, group_key, "left").fillna(
        {"landings": 0, "takeoffs": 0}
    )


def compute_turnarounds(movements: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the ground time and operator for each landing whose aircraft next took off from the same airport."""
    is_turnaround = (
        (col("movement") == "takeoff")
        & (col("previous.movement") == "landing")
        & (col("previous.airport_icao") == col("airport_icao"))
    )
    turnarounds = (
        with_previous(
            movements.drop("callsign"),
            ["icao24"],
            ["seq", "ts", "airport_icao", "movement"],
        )
        .filter(is_turnaround)
        .select(
            col("previous.seq").alias("landing_seq"),
            "icao24",
            "airport_icao",
            col("previous.ts").alias("landed_at"),
            col("ts").alias("took_off_at"),
            minutes_between("previous.ts", "ts").alias("ground_minutes"),
        )
    )
    operator_lookup = LookupTable(
        metadata.select("icao24", col("operatoricao").alias("operator")), "icao24"
    )
    return operator_lookup.left_join(turnarounds, spread_by=col("landing_seq")).select(
        *turnarounds.columns, "operator"
    )
