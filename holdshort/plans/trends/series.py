"""Per-airport congestion time series. No step requires more than one airport-day of data in a single task."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    median,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from holdshort.functions.bands import RUNWAY_BANDS, SCORE_BANDS
from holdshort.functions.numeric import is_finite
from holdshort.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    minutes_between,
    period_of_day,
    shift_time,
    utc_date,
)
from holdshort.operators.ordering import with_moving_aggregates, with_upcoming
from holdshort.operators.scoring import WINDOW_KEY

CONGESTION_THRESHOLD = 30.0
_ZERO_OFFSET = timedelta(0)


def filter_scored_windows(metrics: DataFrame) -> DataFrame:
    """Return the metrics rows with a finite congestion score."""
    return metrics.filter(is_finite("congestion_score"))


def compute_band_minutes(metrics: DataFrame) -> DataFrame:
    """Compute each severity band's window count, minutes and share of windows per airport, day and measure."""
    band_labels = [
        struct(lit(measure).alias("measure"), bands.label(col(measure)).alias("band"))
        for measure, bands in (
            ("congestion_score", SCORE_BANDS),
            ("runway_load", RUNWAY_BANDS),
        )
    ]
    window_spec = Window.partitionBy("airport_icao", "day", "measure")
    return (
        metrics.select(*WINDOW_KEY, "window_end", inline(array(*band_labels)))
        .filter(isnotnull("band"))
        .groupBy(
            "airport_icao", utc_date("window_start").alias("day"), "measure", "band"
        )
        .agg(
            count("*").alias("windows"),
            F.sum(minutes_between("window_start", "window_end")).alias("minutes"),
        )
        .withColumn("share", col("windows") / F.sum("windows").over(window_spec))
    )


def find_congestion_spells(
    metrics: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Find runs of congested windows that start exactly one minute apart, with the peak of each run."""
    score = col("congestion_score")
    congested = (
        filter_scored_windows(metrics)
        .filter(score >= threshold)
        .select(*WINDOW_KEY, score)
    )
    next_start_agg = {"next_start": (F.min("window_start"), -MICROSECOND, MINUTE)}
    is_spell_end = ~col("next_start").eqNullSafe(shift_time("window_start", MINUTE))
    with_next_start = with_moving_aggregates(
        congested, ["airport_icao"], "window_start", next_start_agg
    )
    return (
        with_upcoming(
            with_next_start, ["airport_icao"], is_spell_end, order=["window_start"]
        )
        .groupBy("airport_icao", "upcoming")
        .agg(
            F.min("window_start").alias("spell_start"),
            F.max("window_start").alias("last_start"),
            count("*").alias("windows"),
            avg(score).alias("mean_score"),
            F.max(score).alias("peak_score"),
            min_by("window_start", struct(-score, "window_start")).alias("peak_at"),
        )
        .drop("upcoming")
    )


def find_peak_periods(metrics: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Find the period with the highest total score per airport and day. It may extend past midnight."""
    lookahead = duration - MICROSECOND
    moving_aggs = {
        "score_sum": (F.sum("congestion_score"), _ZERO_OFFSET, lookahead),
        "windows": (count("*"), _ZERO_OFFSET, lookahead),
        "holding_sum": (F.sum(zeroifnull("holding_count")), _ZERO_OFFSET, lookahead),
    }
    period = struct(col("window_start").alias("peak_start"), *moving_aggs)
    return (
        with_moving_aggregates(
            filter_scored_windows(metrics),
            ["airport_icao"],
            "window_start",
            moving_aggs,
        )
        .groupBy("airport_icao", utc_date("window_start").alias("day"))
        .agg(min_by(period, struct(-col("score_sum"), "window_start")).alias("peak"))
        .select("airport_icao", "day", "peak.*")
    )


def build_gap_filled_series(metrics: DataFrame) -> DataFrame:
    """Build a per-minute series for each airport, with a 15-minute moving average and day-over-day change.

    Each day spans the airport's first to last scored minute. Missing minutes are filled with 0.
    """
    join_keys = ["airport_icao", "minute_start"]
    scores = (
        filter_scored_windows(metrics)
        .groupBy(
            "airport_icao", floor_time("window_start", MINUTE).alias("minute_start")
        )
        .agg(avg("congestion_score").alias("score"))
    )
    time_spine = (
        scores.groupBy("airport_icao", floor_time("minute_start", DAY))
        .agg(
            unix_seconds(F.min("minute_start")).alias("first"),
            unix_seconds(F.max("minute_start")).alias("last"),
        )
        .select(
            "airport_icao", explode(sequence("first", "last", lit(60))).alias("second")
        )
        .select("airport_icao", timestamp_seconds("second").alias("minute_start"))
    )
    prev_day = scores.withColumn(
        "minute_start", shift_time("minute_start", DAY)
    ).withColumnRenamed("score", "before")
    series = time_spine.join(scores, join_keys, "left").join(
        prev_day, join_keys, "left"
    )
    score = zeroifnull("score")
    return with_moving_aggregates(
        series,
        ["airport_icao"],
        "minute_start",
        {"recent": (F.sum(score), 14 * MINUTE, _ZERO_OFFSET)},
    ).select(
        *join_keys,
        score.alias("score"),
        isnull("score").alias("filled"),
        (col("recent") / 15).alias("mean_15_min"),
        (score - zeroifnull("before")).alias("day_change"),
    )


def detect_anomalies(metrics: DataFrame, mad_threshold: float = 3.0) -> DataFrame:
    """Find windows scoring more than ``mad_threshold`` median absolute deviations (MAD) above the median.

    The median and MAD are computed per airport and hour of day. Exact medians are cheap here: scores are
    sums of a few weights and have low cardinality, and the per-value counts are combined before the shuffle.
    """
    keys = ["airport_icao", "hour_of_day"]
    scores = filter_scored_windows(metrics).withColumn(
        "hour_of_day", period_of_day("window_start", HOUR)
    )
    deviation = col("congestion_score") - col("usual_score")
    with_median = scores.join(
        scores.groupBy(keys).agg(median("congestion_score").alias("usual_score")), keys
    )
    return (
        with_median.join(
            with_median.groupBy(keys).agg(median(F.abs(deviation)).alias("spread")),
            keys,
        )
        .withColumn("excess", deviation / greatest("spread", lit(1.0)))
        .filter(col("excess") > mad_threshold)
        .select(*WINDOW_KEY, "congestion_score", "usual_score", "spread", "excess")
    )
