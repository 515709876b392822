"""Congestion scores per airport and time window.

Scoring uses two aggregations, both partially aggregated before the shuffle. The first keeps one *sighting*
(the latest observation) per airport, window and aircraft, which distributes the work across aircraft and
deduplicates high-volume addresses. The second counts sightings, so hub airports do not cause skew either.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from holdshort.functions.numeric import round_exact
from holdshort.functions.times import floor_time, shift_time
from holdshort.operators.ordering import latest_per_key
from holdshort.settings import DEFAULTS, Settings, Weights

WINDOW_KEY = ("airport_icao", "window_start")
SIGHTING_KEY = (*WINDOW_KEY, "icao24")

# Maps each count column in the metrics table to the observation column it sums.
_COUNTED_FLAGS = {
    "inbound_count": "is_inbound",
    "outbound_count": "is_outbound",
    "arrivals": "is_arrival",
    "departures": "is_departure",
    "holding_count": "is_holding",
    "runway_load": "runway_load",
}
FLAG_COLUMNS = tuple(_COUNTED_FLAGS.values())
METRIC_COLUMNS = (*WINDOW_KEY, "window_end", *_COUNTED_FLAGS, "congestion_score")


def weighted_counts(weights: Weights, aircraft_count: Column) -> Column:
    """Return the unrounded congestion score: a weighted sum of the activity and aircraft counts."""
    return (
        col("inbound_count") * weights.inbound
        + col("outbound_count") * weights.outbound
        + col("holding_count") * weights.holding
        + col("runway_load") * weights.runway
        + aircraft_count * weights.aircraft
    )


def with_points(
    sightings_df: DataFrame, weights: Weights = DEFAULTS.weights
) -> DataFrame:
    """Add ``points``: each sighting's contribution to its window's score."""
    flag_counts_df = sightings_df.withColumns(
        {name: col(flag).cast("int") for name, flag in _COUNTED_FLAGS.items()}
    )
    return flag_counts_df.select(
        *sightings_df.columns, weighted_counts(weights, lit(1)).alias("points")
    )


def with_window(
    observations_df: DataFrame, window_duration: timedelta = DEFAULTS.window
) -> DataFrame:
    """Add the ``window_start`` of the tumbling window that each observation falls in."""
    return observations_df.withColumn("window_start", floor_time("ts", window_duration))


def latest_sightings(
    observations_df: DataFrame, window_duration: timedelta = DEFAULTS.window
) -> DataFrame:
    """Return the flags of each aircraft's latest observation per airport and tumbling window."""
    flags_df = with_window(observations_df, window_duration).select(
        *SIGHTING_KEY, "ts", "seq", *FLAG_COLUMNS
    )
    return latest_per_key(flags_df, SIGHTING_KEY)


def explode_sliding_windows(
    df: DataFrame, slide_duration: timedelta, window_duration: timedelta
) -> DataFrame:
    """Replicate rows from tumbling windows of ``slide_duration`` to every sliding window that contains them."""
    if window_duration % slide_duration:
        raise ValueError(
            f"a sliding window of {window_duration} cannot advance in steps of {slide_duration}"
        )
    window_starts = array(
        *(
            shift_time("window_start", -i * slide_duration)
            for i in range(window_duration // slide_duration)
        )
    )
    return df.withColumn("window_start", explode(window_starts))


def count_activity(
    sightings_df: DataFrame, keys: list[Column | str], weights: Weights
) -> DataFrame:
    """Aggregate sightings by ``keys`` into the six activity counts, the ``aircraft`` count and ``congestion_score``."""
    count_exprs = [
        F.sum(col(flag).cast("int")).alias(name)
        for name, flag in _COUNTED_FLAGS.items()
    ]
    return (
        sightings_df.groupBy(*keys)
        .agg(*count_exprs, count("*").alias("aircraft"))
        .withColumn("congestion_score", weighted_counts(weights, col("aircraft")))
        .withColumn("congestion_score", round_exact(col("congestion_score"), 2))
    )


def score_sightings(
    sightings_df: DataFrame, window_duration: timedelta, weights: Weights
) -> DataFrame:
    """Compute metrics from sightings that are already deduplicated by airport, window and aircraft."""
    counts_df = count_activity(sightings_df, list(WINDOW_KEY), weights)
    return counts_df.withColumn(
        "window_end", shift_time("window_start", window_duration)
    ).select(*METRIC_COLUMNS)


def window_metrics(
    observations_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one metrics row per airport and tumbling window with at least one observation."""
    return score_sightings(
        latest_sightings(observations_df, settings.window),
        settings.window,
        settings.weights,
    )


def history_rows(metrics_df: DataFrame) -> DataFrame:
    """Convert metrics rows to time-series points, using the window end as the timestamp."""
    return metrics_df.select(
        "airport_icao",
        col("window_end").alias("ts"),
        "congestion_score",
        "inbound_count",
        "holding_count",
    )
