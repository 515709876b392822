"""Point-in-time snapshots of the inbound and holding panels."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from holdshort.functions.times import ceil_time, micros, micros_between, minutes_between
from holdshort.operators.sessions import SessionSpec
from holdshort.operators.tracking import VISIT_KEY
from holdshort.plans.dashboard.panels import MIN_DISPLAY_MINUTES
from holdshort.settings import DEFAULTS, Settings
from holdshort.workspace import materialize


def board_playback(
    observations: DataFrame,
    interval: timedelta = timedelta(minutes=5),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute inbound and holding counts and the longest holding time per snapshot (``as_of``) and airport.

    The interval is at least the freshness threshold, so each observation can only appear in the next
    snapshot and no range join is needed. Later observations never change a holding episode's start, so
    episodes are computed once over the whole archive and reused for every snapshot.
    """
    if interval < settings.freshness:
        raise ValueError(f"marks must lie at least {settings.freshness} apart")
    panel_observations = materialize(
        observations.filter("is_inbound OR is_holding").select(
            *VISIT_KEY, "ts", "seq", "is_inbound", "is_holding"
        )
    )
    spec = SessionSpec(VISIT_KEY, settings.holding_gap)
    episodes = spec.link(spec.spans(panel_observations.filter("is_holding"))).select(
        *VISIT_KEY, "slice", "session_start"
    )
    snapshots = (
        panel_observations.withColumn("as_of", ceil_time("ts", interval))
        .filter(micros_between("ts", "as_of") < micros(settings.freshness))
        .groupBy(*VISIT_KEY, "as_of", spec.slice().alias("slice"))
        .agg(
            F.max("is_inbound").alias("inbound"),
            F.max(when(col("is_holding"), col("ts"))).alias("held_at"),
        )
    )
    displayed_holding_minutes = when(col("wait") >= MIN_DISPLAY_MINUTES, col("wait"))
    return (
        snapshots.join(episodes, [*VISIT_KEY, "slice"], "left")
        .groupBy("as_of", *VISIT_KEY)
        .agg(
            F.max("inbound").alias("inbound"),
            F.max(minutes_between("session_start", "held_at")).alias("wait"),
        )
        .groupBy("as_of", "airport_icao")
        .agg(
            count_if("inbound").alias("inbound_aircraft"),
            count(displayed_holding_minutes).alias("holding_aircraft"),
            F.max(displayed_holding_minutes).alias("longest_holding_min"),
        )
    )
