"""Stateful per-aircraft detector branches: circling, lost contact and wait time from holding to landing.

A late report can change a result, for example by filling a reporting gap. Each batch therefore recomputes
results for its aircraft, starting from each one's earliest report in the batch, and writes only the changes.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, lit, struct

from holdshort.functions.geo import turn_tenths
from holdshort.functions.times import HOUR, MICROSECOND, minutes_between, shift_time
from holdshort.operators.ordering import earliest_per_key, latest_per_key
from holdshort.operators.sessions import SessionSpec
from holdshort.operators.tracking import (
    APPROACH_TIME,
    CIRCLING_TENTHS,
    FLIGHT_KEY,
    VISIT_KEY,
    with_next_event,
)
from holdshort.sinks.store import Store, Table
from holdshort.streaming.branch import (
    Batch,
    Branch,
    get_earliest_change_per_key,
    write_diff,
)
from holdshort.workspace import materialize

# One row per holding observation, with its episode start, the cumulative net turn in tenths of a degree,
# and whether the episode had triggered an alert by that point.
TURNS = Table(
    "holding_turns",
    """seq bigint, ts timestamp, icao24 string, airport_icao string, callsign string, heading double,
    session_start timestamp, turned bigint, announced boolean""",
    key=(*VISIT_KEY, "seq"),
    time="ts",
    period=HOUR,
)
CIRCLING_ALERTS = Table(
    "circling_alerts",
    """seq bigint, ts timestamp, icao24 string, airport_icao string, callsign string, holding_since timestamp,
    net_turn_deg double, withdrawn boolean""",
    key=("seq", "ts"),
    time="ts",
    withdrawn_if="withdrawn",
)

_FIX_SCHEMA = """struct<ts: timestamp, seq: bigint, airport_icao: string, altitude_m: double, distance_km: double,
    descending: boolean>"""
# Contact sessions: intervals in which an aircraft kept reporting without timing out.
CONTACTS = Table(
    "contacts",
    f"icao24 string, ended timestamp, first {_FIX_SCHEMA}, last {_FIX_SCHEMA}, withdrawn boolean",
    key=("icao24", "ended"),
    time="ended",
    period=HOUR,
    withdrawn_if="withdrawn",
)
# Partitioned by gap end time, so a batch only needs to read the latest gaps and those still open.
LOST_CONTACTS = Table(
    "lost_contacts",
    """seq bigint, icao24 string, airport_icao string, altitude_m double, distance_km double,
    last_seen timestamp, resumed_at timestamp, withdrawn boolean""",
    key=("icao24", "seq", "resumed_at"),
    time="resumed_at",
    period=HOUR,
    withdrawn_if="withdrawn",
)
_LATEST_CONTACT_KEY = "contacts.newest"

GROUND_REPORTS = Table(
    "ground_reports",
    "icao24 string, callsign string, airport_icao string, ts timestamp",
    time="ts",
    period=HOUR,
)
HOLDING_WAITS = Table(
    "holding_waits",
    """seq bigint, ts timestamp, icao24 string, callsign string, airport_icao string, ground_ts timestamp,
    wait_minutes double""",
    key=(*FLIGHT_KEY, "seq"),
    time="ts",
    period=HOUR,
)


def _emit_circling_alerts(store: Store, batch: Batch) -> None:
    gap = batch.settings.holding_gap
    visit_key = list(VISIT_KEY)
    episode_key = [*VISIT_KEY, "session_start"]
    holding = batch.observations.filter("is_holding").select(
        "seq", "ts", *visit_key, "callsign", "heading"
    )
    changed_keys = get_earliest_change_per_key(holding, visit_key)
    stored = store.read(
        TURNS, batch.earliest - gap, matching=changed_keys.select(visit_key)
    ).join(changed_keys, visit_key)
    open_episodes = materialize(latest_per_key(stored.filter("ts < since"), visit_key))
    initial_state = open_episodes.select(
        *visit_key,
        struct(col("session_start").alias("ts"), "seq", "heading").alias("first"),
        struct("ts", "seq", "heading").alias("last"),
        "turned",
    )
    reports = holding.union(stored.filter("ts >= since").select(holding.columns))
    turns = materialize(
        SessionSpec(
            visit_key, gap, ("heading",), {"turned": turn_tenths}
        ).running_totals(reports, initial_state)
    )

    # If an episode has already alerted, its stored report sorts before its new ones and suppresses a duplicate alert.
    circling = turns.filter(F.abs("turned") >= CIRCLING_TENTHS).withColumn(
        "announced", lit(False)
    )
    already_alerted = open_episodes.filter("announced").select(circling.columns)
    first_circling = materialize(
        earliest_per_key(circling.union(already_alerted), episode_key)
    )
    alerts = first_circling.filter("NOT announced").withColumns(
        {"holding_since": col("session_start"), "net_turn_deg": col("turned") / 10}
    )
    stored_alerts = (
        store.read(CIRCLING_ALERTS, batch.earliest)
        .join(changed_keys, visit_key)
        .filter("ts >= since")
    )
    write_diff(store, CIRCLING_ALERTS, stored_alerts, alerts)
    joined = turns.join(
        first_circling.select(*episode_key, struct("ts", "seq").alias("alert")),
        episode_key,
        "left",
    )
    store.upsert(
        TURNS,
        joined.withColumn(
            "announced", (struct("ts", "seq") >= col("alert")).eqNullSafe(True)
        ),
    )


def _detect_lost_contacts(store: Store, batch: Batch) -> None:
    """Detect lost contacts using the latest event time of any aircraft, so one can time out without reporting again."""
    timeout = batch.settings.freshness
    prev_max_ts = datetime.fromisoformat(
        store.notes.get(_LATEST_CONTACT_KEY, batch.earliest.isoformat())
    )
    max_ts = max(prev_max_ts, batch.latest)
    newly_expired = store.read(
        CONTACTS, prev_max_ts - timeout, max_ts - timeout + MICROSECOND
    ).filter("last.descending")
    changes = batch.observations.select("icao24", "ts").union(
        newly_expired.select("icao24", "ended")
    )
    changed_keys = get_earliest_change_per_key(
        changes.withColumn("ts", shift_time("ts", -timeout)), ["icao24"]
    )

    def read_affected_rows(table: Table) -> DataFrame:
        df = store.read(
            table,
            min(prev_max_ts, batch.earliest) - 2 * timeout,
            matching=changed_keys.select("icao24"),
        )
        return df.join(changed_keys, "icao24").filter(
            isnull(table.time) | (col(table.time) >= col("since"))
        )

    session_ends = _update_contacts(store, batch, read_affected_rows(CONTACTS)).select(
        "icao24",
        col("first.ts").alias("started"),
        col("ended").alias("last_seen"),
        "last.*",
    )
    stored_gaps = read_affected_rows(LOST_CONTACTS)
    ongoing_gaps = stored_gaps.filter("last_seen < since").withColumn(
        "descending", lit(True)
    )
    # Sessions are at least one timeout apart, so the time range bounds the number of rows per aircraft.
    next_start = lead("started").over(Window.partitionBy("icao24").orderBy("last_seen"))
    lost_contacts = (
        session_ends.unionByName(ongoing_gaps, allowMissingColumns=True)
        .withColumn("resumed_at", next_start)
        .filter(col("descending") & (col("last_seen") <= max_ts - timeout))
    )
    write_diff(store, LOST_CONTACTS, stored_gaps, lost_contacts)
    store.notes[_LATEST_CONTACT_KEY] = max_ts.isoformat()


def _update_contacts(
    store: Store, batch: Batch, stored_contacts: DataFrame
) -> DataFrame:
    detail_columns = ("airport_icao", "altitude_m", "distance_km", "descending")
    session_spec = SessionSpec(
        ["icao24"], batch.settings.freshness - MICROSECOND, detail_columns
    )
    observations = batch.observations.withColumn(
        "descending", col("is_inbound") & ~col("on_ground")
    )
    spans = session_spec.spans(observations).unionByName(
        stored_contacts, allowMissingColumns=True
    )
    contacts = materialize(
        session_spec.merge(spans).withColumn("ended", col("last.ts"))
    )
    write_diff(store, CONTACTS, stored_contacts, contacts)
    return contacts


def _match_holding_with_ground(store: Store, batch: Batch) -> None:
    """Match new holding reports to the next ground report, rematching stored ones if their flight has a new one."""
    flights = batch.observations.filter(col("callsign").isNotNull())
    store.append(
        GROUND_REPORTS, flights.filter("on_ground").select(*FLIGHT_KEY, "ts").distinct()
    )
    since = batch.earliest - APPROACH_TIME
    until = batch.latest + APPROACH_TIME + MICROSECOND

    def get_flight_keys(condition: str) -> DataFrame:
        return flights.filter(condition).select(*FLIGHT_KEY).distinct()

    stored_waits = store.read(
        HOLDING_WAITS, since, batch.latest, get_flight_keys("on_ground")
    )
    ground_reports = store.read(
        GROUND_REPORTS, since, until, get_flight_keys("on_ground OR is_holding")
    )
    columns = ["seq", "ts", *FLIGHT_KEY]
    holding = (
        flights.filter("is_holding")
        .select(*columns)
        .union(stored_waits.select(*columns))
        .distinct()
    )
    matched = with_next_event(holding, ground_reports, "ground_ts")
    store.upsert(
        HOLDING_WAITS,
        matched.withColumn("wait_minutes", minutes_between("ts", "ground_ts")),
    )


CIRCLING_BRANCH = Branch(
    _emit_circling_alerts,
    (CIRCLING_ALERTS,),
    state=(TURNS,),
    cleared_by_rewind=(TURNS,),
)
LOST_CONTACT_BRANCH = Branch(_detect_lost_contacts, (LOST_CONTACTS,), state=(CONTACTS,))
HOLDING_WAIT_BRANCH = Branch(
    _match_holding_with_ground, (HOLDING_WAITS,), state=(GROUND_REPORTS,)
)
