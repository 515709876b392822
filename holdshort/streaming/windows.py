"""Branches that compute windowed airport congestion scores and alert on score band changes.

Each batch upserts its sightings and then rescores the affected windows. A window is therefore
visible while it is still open, and is corrected no matter how late a message arrives.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from holdshort.functions.bands import SCORE_BANDS
from holdshort.functions.times import HOUR
from holdshort.operators.ordering import earliest_per_key, latest_per_key, with_previous
from holdshort.operators.scoring import (
    SIGHTING_KEY,
    WINDOW_KEY,
    history_rows,
    latest_sightings,
    score_sightings,
    explode_sliding_windows,
)
from holdshort.sinks.store import Store, Table
from holdshort.sinks.tables import HISTORY, METRICS
from holdshort.sources.datasets import SCHEMAS
from holdshort.streaming.branch import (
    Batch,
    Branch,
    get_earliest_change_per_key,
    write_diff,
)

SIGHTINGS = Table(
    "sightings",
    """airport_icao string, window_start timestamp, icao24 string, ts timestamp, seq bigint,
    is_inbound boolean, is_outbound boolean, is_arrival boolean, is_departure boolean, is_holding boolean,
    runway_load int""",
    key=SIGHTING_KEY,
    newest_by=("ts", "seq"),
    time="window_start",
    period=HOUR,
)
SLIDING_METRICS = Table(
    "sliding_metrics", SCHEMAS["stored_metrics"], key=WINDOW_KEY, time="window_start"
)
CONGESTION_ALERTS = Table(
    "congestion_alerts",
    """airport_icao string, window_start timestamp, congestion_score double, previous_band string, band string,
    direction string, withdrawn boolean""",
    key=WINDOW_KEY,
    time="window_start",
    withdrawn_if="withdrawn",
)
CURRENT_BANDS = Table(
    "current_bands",
    "airport_icao string, window_start timestamp, band string",
    key=("airport_icao",),
)


def _upsert_sightings(store: Store, batch: Batch) -> None:
    store.upsert(SIGHTINGS, latest_sightings(batch.observations, batch.settings.window))


def _get_affected_windows(store: Store) -> DataFrame:
    return store.last_added(SIGHTINGS).select(*WINDOW_KEY).distinct()


def _upsert_metrics(store: Store, batch: Batch) -> None:
    window = batch.settings.window
    sightings = store.read(
        SIGHTINGS,
        batch.earliest - window,
        batch.latest + window,
        _get_affected_windows(store),
    )
    metrics = score_sightings(sightings, window, batch.settings.weights)
    store.upsert(METRICS, metrics.withColumn("pass_no", lit(batch.pass_no)))


def _append_history(store: Store, batch: Batch) -> None:
    store.upsert(
        HISTORY,
        history_rows(store.last_added(METRICS)).withColumn("history_id", lit(None)),
    )


def _recompute_alerts(store: Store, batch: Batch) -> None:
    """Recompute each affected airport's alerts, starting from its earliest changed window.

    The band before that window is the next stored alert's ``previous_band``, falling back to the current band,
    so no earlier rows need to be read.
    """
    airport_key = ["airport_icao"]
    affected = get_earliest_change_per_key(
        store.last_added(METRICS), airport_key, "window_start"
    )

    def read_since_change(table: Table) -> DataFrame:
        recent = store.read(table, batch.earliest - batch.settings.window)
        return recent.join(affected, airport_key).filter("window_start >= since")

    existing_alerts = read_since_change(CONGESTION_ALERTS)
    pre_alert_bands = existing_alerts.withColumns(
        {"band": col("previous_band"), "is_current": lit(False)}
    )
    current = store.read(
        CURRENT_BANDS, matching=affected.select(airport_key)
    ).withColumn("is_current", lit(True))
    candidate_bands = current.union(pre_alert_bands.select(current.columns))
    initial_bands = earliest_per_key(
        candidate_bands, airport_key, ["is_current", "window_start"]
    )
    # Imported and backfilled windows are historical data and must not trigger alerts.
    streamed_metrics = read_since_change(METRICS).filter(isnotnull("pass_no"))
    score = col("congestion_score")
    window_bands = streamed_metrics.select(
        *WINDOW_KEY, score, SCORE_BANDS.label(score).alias("band")
    )
    band = col("band")
    previous_band = col("previous_band")
    is_escalation = SCORE_BANDS.severity(band) > SCORE_BANDS.severity(previous_band)
    alerts = (
        with_previous(window_bands, airport_key, ["band"], order=["window_start"])
        .join(
            initial_bands.select(*airport_key, band.alias("standing")),
            airport_key,
            "left",
        )
        .withColumn(
            "previous_band",
            coalesce("previous.band", "standing", lit(SCORE_BANDS.base)),
        )
        .filter(band != previous_band)
        .withColumn("direction", when(is_escalation, "up").otherwise("down"))
    )
    write_diff(store, CONGESTION_ALERTS, existing_alerts, alerts)
    store.upsert(
        CURRENT_BANDS, latest_per_key(window_bands, airport_key, ["window_start"])
    )


def build_sliding_score_step(duration: timedelta = timedelta(minutes=5)) -> Branch:
    """Build a step, run after the sightings branch, that scores windows of ``duration`` sliding by one job window.

    An aircraft counts once per sliding window, so sightings are deduplicated instead of summing job window counts.
    """

    def upsert_sliding_metrics(store: Store, batch: Batch) -> None:
        slide = batch.settings.window
        affected = explode_sliding_windows(
            _get_affected_windows(store), slide, duration
        ).distinct()
        in_range = store.read(
            SIGHTINGS, batch.earliest - duration, batch.latest + duration
        )
        candidates = explode_sliding_windows(in_range, slide, duration).join(
            affected, list(WINDOW_KEY), "left_semi"
        )
        sightings = latest_per_key(candidates, SIGHTING_KEY)
        store.upsert(
            SLIDING_METRICS,
            score_sightings(sightings, duration, batch.settings.weights),
        )

    return Branch(upsert_sliding_metrics, (SLIDING_METRICS,))


SIGHTINGS_BRANCH = Branch(
    _upsert_sightings, state=(SIGHTINGS,), cleared_by_rewind=(SIGHTINGS,)
)
METRICS_BRANCH = SIGHTINGS_BRANCH.then(Branch(_upsert_metrics, (METRICS,)))
# These two steps must run after the metrics branch.
HISTORY_STEP = Branch(_append_history, (HISTORY,))
ALERTS_STEP = Branch(_recompute_alerts, (CONGESTION_ALERTS, CURRENT_BANDS))
