"""Holding episode analysis by turn angle, landing and aircraft type."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    zeroifnull,
)

from holdshort.functions.geo import turn_tenths
from holdshort.functions.times import floor_time, shift_time
from holdshort.operators.joins import LookupTable
from holdshort.operators.ordering import with_previous
from holdshort.operators.quantiles import quantile_rank, values_at_ranks
from holdshort.operators.scoring import (
    FLAG_COLUMNS,
    WINDOW_KEY,
    window_metrics,
    with_window,
)
from holdshort.operators.sessions import SessionSpec
from holdshort.operators.tracking import (
    APPROACH_TIME,
    CIRCLING_TENTHS,
    MOVEMENT_COLUMNS,
    VISIT_KEY,
    episode_times,
    landings,
)
from holdshort.settings import DEFAULTS, Settings
from holdshort.workspace import materialize


def compute_episode_turns(
    observations: DataFrame, gap: timedelta = DEFAULTS.holding_gap
) -> DataFrame:
    """Compute each episode's net and total turn. Heading changes cancel out in a fly-by but accumulate in a hold."""
    step_metrics = {
        "net": turn_tenths,
        "total": lambda previous, current: F.abs(turn_tenths(previous, current)),
    }
    headings = observations.filter("is_holding").select(
        *VISIT_KEY, "ts", "seq", "heading"
    )
    episodes = SessionSpec(VISIT_KEY, gap, ("heading",), step_metrics).of(headings)
    return episodes.select(
        *VISIT_KEY,
        col("first.ts").alias("holding_since"),
        col("last.ts").alias("last_seen"),
        (col("net") / 10).alias("net_turn_deg"),
        (col("total") / 10).alias("total_turn_deg"),
        (F.abs("net") >= CIRCLING_TENTHS).alias("is_circling"),
    )


def summarize_holding_before_landings(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the episodes ending in each landing's approach, with the airport's last complete window score."""
    observations = materialize(observations.select(*MOVEMENT_COLUMNS, *FLAG_COLUMNS))
    # A landing is itself an observation, so its window always exists and the previous one is the last complete one.
    metrics = window_metrics(observations, settings).select(
        *WINDOW_KEY, "congestion_score"
    )
    last_scores = with_previous(
        metrics, ["airport_icao"], ["congestion_score"], order=["window_start"]
    ).select(*WINDOW_KEY, col("previous.congestion_score").alias("last_score"))
    # Range join: explode each episode into two time buckets. The session gap limits the matches per landing.
    time_bucket = floor_time("last_seen", APPROACH_TIME)
    episodes = (
        episode_times(observations, settings.holding_gap)
        .withColumn(
            "period",
            explode(array(time_bucket, shift_time(time_bucket, APPROACH_TIME))),
        )
        .groupBy(*VISIT_KEY, "period")
        .agg(collect_list(struct("last_seen", "holding_duration_min")).alias("nearby"))
    )
    recent_episodes = F.filter(
        "nearby",
        lambda episode: episode["last_seen"].between(
            shift_time("ts", -APPROACH_TIME), col("ts")
        ),
    )
    holding_minutes = aggregate(
        recent_episodes,
        lit(0.0),
        lambda total, episode: total + episode["holding_duration_min"],
    )
    return (
        with_window(landings(observations), settings.window)
        .withColumn("period", floor_time("ts", APPROACH_TIME))
        .join(episodes, [*VISIT_KEY, "period"], "left")
        .join(last_scores, list(WINDOW_KEY), "left")
        .select(
            col("seq").alias("landing_seq"),
            *VISIT_KEY,
            col("ts").alias("landed_at"),
            zeroifnull(array_size(recent_episodes)).cast("long").alias("episodes"),
            zeroifnull(holding_minutes).alias("holding_minutes"),
            "last_score",
        )
    )


def summarize_holding_by_type(
    episodes: DataFrame, metadata: DataFrame, min_minutes: float = 1.0
) -> DataFrame:
    """Aggregate holding by airport and aircraft type, with exact quantiles; unknown types form one null group."""
    key = ["airport_icao", "type"]
    type_lookup = LookupTable(
        metadata.select("icao24", col("typecode").alias("type")), "icao24"
    )
    eligible_episodes = episodes.filter(col("holding_duration_min") >= min_minutes)
    joined = type_lookup.left_join(eligible_episodes, spread_by=col("holding_since"))
    durations = materialize(joined.select(*key, "icao24", "holding_duration_min"))
    ranks = {"median_minutes": quantile_rank(1, 2), "p90_minutes": quantile_rank(9, 10)}
    quantiles = values_at_ranks(durations, key, "holding_duration_min", ranks)
    totals = durations.groupBy(key).agg(
        count("*").alias("episodes"),
        count_distinct("icao24").alias("aircraft"),
        F.sum("holding_duration_min").alias("total_minutes"),
    )
    # Wrap the join key in a struct for a null-safe join: unlike plain columns, null struct fields compare equal.
    quantiles_by_group = quantiles.select(struct(*key).alias("group"), *ranks)
    return totals.join(quantiles_by_group, struct(*key) == col("group")).drop("group")
