"""Terminal area performance: delays, go-arounds and runway direction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from holdshort.functions.times import (
    HOUR,
    floor_time,
    micros,
    micros_between,
    minutes_between,
)
from holdshort.operators.joins import broadcast_if_small
from holdshort.operators.ordering import earliest_per_key, with_previous, with_upcoming
from holdshort.operators.quantiles import quantile_rank, values_at_ranks
from holdshort.operators.sessions import SessionSpec
from holdshort.operators.tracking import (
    APPROACH_TIME,
    FLIGHT_KEY,
    MOVEMENT_COLUMNS,
    MOVEMENT_GAP,
    runway_movements,
)
from holdshort.settings import DEFAULTS
from holdshort.workspace import materialize

# Session gap: an approach or taxi-out starts after the flight's last gap longer than this.
MAX_REPORT_GAP = timedelta(minutes=10)
# Only approaches first observed at least this far out are timed, so that distances are comparable.
APPROACH_RADIUS_KM = 40.0
# An aircraft is stationary below the first speed and on the runway above the second.
STANDING_BELOW_MS, TAXIING_BELOW_MS = 1.0, 20.0
# An aircraft climbing or descending within this radius is assumed to be aligned with the runway.
RUNWAY_ALIGNMENT_RADIUS_KM = 5.0
# An hour's runway direction is stable if at least this many flights, and a strict majority, used it.
MIN_STABLE_RUNWAY_FLIGHTS = 3
# Runway numbers (tens of degrees) within this tolerance are treated as the same runway.
_RUNWAY_NUMBER_TOLERANCE = 2


def compute_additional_times(observations: DataFrame) -> DataFrame:
    """Compute the duration of each approach and taxi-out and its delay over the unimpeded time, in minutes.

    The unimpeded time is the 20th percentile duration per airport and phase.
    Unlike the congestion score, which counts aircraft, this measures the time they lose to congestion.

    A taxi-out starts when the aircraft first moves after its last stop of over ten minutes, which excludes
    gate time and taxi-in but includes short stops in a queue. A phase whose start was not observed is
    retained, with a null delay and the reason in ``untimed``.
    """
    flights = observations.filter(isnotnull("callsign")).select(
        *MOVEMENT_COLUMNS, "distance_km", "velocity_ms"
    )
    flights = materialize(flights)
    moving_reports = flights.filter(
        ~col("on_ground") | (col("velocity_ms") >= STANDING_BELOW_MS)
    )
    # Sort each runway movement just before its source report, since that report belongs to the next phase.
    timeline = moving_reports.withColumn("is_report", lit(True)).unionByName(
        runway_movements(flights).withColumn("is_report", lit(False)),
        allowMissingColumns=True,
    )
    sort_columns = ["ts", "seq", "is_report", "movement"]
    phase_reports = (
        with_upcoming(
            materialize(timeline), FLIGHT_KEY, ~col("is_report"), sort_columns
        )
        .filter("is_report AND on_ground = (upcoming.movement = 'takeoff')")
        .withColumn("ended_at", col("upcoming.ts"))
    )
    session_spec = SessionSpec(
        (*FLIGHT_KEY, "on_ground", "ended_at"),
        MAX_REPORT_GAP,
        ("distance_km", "velocity_ms"),
    )
    untimed_reason = when(
        col("on_ground") & (col("first.velocity_ms") >= TAXIING_BELOW_MS),
        "first_seen_on_runway",
    )
    untimed_reason = untimed_reason.when(
        ~col("on_ground") & (col("first.distance_km") < APPROACH_RADIUS_KM),
        "first_seen_close",
    )
    phases = materialize(
        session_spec.of(phase_reports)
        .filter(micros_between("last.ts", "ended_at") <= micros(MAX_REPORT_GAP))
        .select(
            *FLIGHT_KEY,
            when(col("on_ground"), "taxi_out").otherwise("approach").alias("phase"),
            col("first.ts").alias("started_at"),
            "ended_at",
            minutes_between("first.ts", "ended_at").alias("minutes"),
            untimed_reason.alias("untimed"),
        )
    )
    key = ["airport_icao", "phase"]
    is_timed = isnull("untimed")
    unimpeded = values_at_ranks(
        phases.filter(is_timed),
        key,
        "minutes",
        {"unimpeded_minutes": quantile_rank(1, 5)},
    )
    delay = when(
        is_timed, greatest(col("minutes") - col("unimpeded_minutes"), lit(0.0))
    )
    time_columns = (
        "started_at",
        "ended_at",
        "minutes",
        "unimpeded_minutes",
        delay.alias("delay_minutes"),
    )
    with_baseline = phases.join(broadcast_if_small(materialize(unimpeded)), key, "left")
    return with_baseline.select(*key, "icao24", "callsign", *time_columns, "untimed")


def detect_go_arounds(observations: DataFrame) -> DataFrame:
    """Find low, descending observations followed by an immediate climb and a return within 30 minutes.

    Reports that are not low, climbing out or on the ground are ignored. Touch-and-go landings and
    flights that never return are excluded.
    """
    kind = (
        when(col("on_ground"), "ground")
        .when(col("is_arrival") & (col("altitude_m") != 0), "low")
        .when(
            col("is_outbound")
            & (col("altitude_m") >= DEFAULTS.thresholds.arrival_ceiling_m),
            "climbing",
        )
    )
    report_columns = ["seq", "ts", "altitude_m", "distance_km", "kind"]
    classified = (
        observations.withColumn("kind", kind)
        .dropna(subset=["callsign", "kind"])
        .select(*FLIGHT_KEY, *report_columns)
    )
    is_low_or_ground = col("kind") != "climbing"
    follows_low_report = (col("previous.kind") == "low") & (
        micros_between("previous.ts", "ts") <= micros(MOVEMENT_GAP)
    )
    timeline = materialize(
        with_previous(classified, FLIGHT_KEY, report_columns).filter(
            is_low_or_ground | follows_low_report
        )
    )
    return (
        with_upcoming(timeline, FLIGHT_KEY, is_low_or_ground)
        .filter(
            ~is_low_or_ground
            & (micros_between("previous.ts", "upcoming.ts") <= micros(APPROACH_TIME))
        )
        .select(
            "previous.seq",
            "previous.ts",
            *FLIGHT_KEY,
            "previous.altitude_m",
            "previous.distance_km",
            col("upcoming.ts").alias("retried_at"),
            minutes_between("previous.ts", "upcoming.ts").alias("lost_minutes"),
        )
    )


def infer_runway_directions(observations: DataFrame) -> DataFrame:
    """Infer the most used runway number per airport and hour, and flag direction changes.

    Each flight casts one vote per hour, using its heading closest to the airport; the vote also supports
    neighbouring numbers. An hour is stable (``settled``) if enough flights agree. Only stable hours can be flagged
    as changes. They are compared with the previous hour, or with the hour before that if the previous hour was
    unstable, as happens during a changeover. A changeover pauses traffic, so it often explains a period of holding.
    """
    key = ["airport_icao", "hour_start"]
    # A heading of exactly 0 almost always indicates a missing value.
    aligned = observations.filter(
        "(is_inbound OR is_outbound) AND NOT on_ground AND heading <> 0"
    ).filter(col("distance_km") < RUNWAY_ALIGNMENT_RADIUS_KM)
    heading_bucket = floor((col("heading") % 360 + 5) / 10).alias("tens")
    votes = aligned.select(
        *FLIGHT_KEY,
        floor_time("ts", HOUR).alias("hour_start"),
        "distance_km",
        "seq",
        heading_bucket,
    )
    offsets = explode(
        sequence(lit(-_RUNWAY_NUMBER_TOLERANCE), lit(_RUNWAY_NUMBER_TOLERANCE))
    )
    hourly_runways = (
        earliest_per_key(votes, [*FLIGHT_KEY, "hour_start"], ["distance_km", "seq"])
        .withColumn("off", offsets)
        .groupBy(
            *key,
            (pmod(col("tens") + col("off") - 1, lit(36)) + 1)
            .cast("int")
            .alias("runway"),
        )
        .agg(count("*").alias("support"), count_if(col("off") == 0).alias("votes"))
        .groupBy(key)
        .agg(
            max_by("runway", struct("support", "votes", -col("runway"))).alias(
                "runway"
            ),
            F.sum("votes").alias("flights"),
            (F.max("support") / F.sum("votes")).alias("share"),
            (
                (F.max("support") >= MIN_STABLE_RUNWAY_FLIGHTS)
                & (2 * F.max("support") > F.sum("votes"))
            ).alias("settled"),
        )
    )
    runway_delta = F.abs(
        col("runway")
        - coalesce(_lag_stable_runway(hours_ago=1), _lag_stable_runway(hours_ago=2))
    )
    has_changed = col("settled") & runway_delta.between(
        _RUNWAY_NUMBER_TOLERANCE + 1, 35 - _RUNWAY_NUMBER_TOLERANCE
    )
    return hourly_runways.withColumn("changed", has_changed.eqNullSafe(True))


def _lag_stable_runway(hours_ago: int) -> Column:
    """Return the runway ``hours_ago`` hours earlier, or null if it was unstable or any hour since had no flights."""
    window_spec = Window.partitionBy("airport_icao").orderBy("hour_start")
    lagged = lag(struct("hour_start", "runway", "settled"), hours_ago).over(window_spec)
    is_contiguous = micros_between(
        lagged["hour_start"], "hour_start"
    ) == hours_ago * micros(HOUR)
    return when(is_contiguous & lagged["settled"], lagged["runway"])
