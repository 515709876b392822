"""Branches that maintain the per-aircraft tables for the inbound and holding boards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from holdshort.functions.times import HOUR
from holdshort.operators.joins import LookupTable
from holdshort.operators.ordering import latest_per_key
from holdshort.operators.tracking import (
    VISIT_KEY,
    sessions_to_episodes,
    holding_session_spec,
    latest_inbound,
)
from holdshort.sinks.store import Store, Table
from holdshort.sinks.tables import HOLDING, INBOUND
from holdshort.streaming.branch import Batch, Branch

_REPORT_SCHEMA = (
    "struct<ts: timestamp, seq: bigint, callsign: string, altitude_m: double>"
)
# The holding table has only the latest episode, but a late report can merge it with an older one.
# Episodes merged into a longer one remain in this table, which is safe because merging is idempotent.
EPISODES = Table(
    "holding_episodes",
    f"icao24 string, airport_icao string, started timestamp, ended timestamp, first {_REPORT_SCHEMA}, last {_REPORT_SCHEMA}",
    key=(*VISIT_KEY, "started"),
    time="ended",
)
IDENTIFIED_INBOUND = Table(
    "identified_inbound",
    """seq bigint, ts timestamp, icao24 string, callsign string, airport_icao string, distance_km double,
    known boolean, type string, operator string, built string""",
    key=("seq",),
    time="ts",
    period=HOUR,
)


def _upsert_inbound(store: Store, batch: Batch) -> None:
    store.upsert(INBOUND, latest_inbound(batch.storable))


def _upsert_holding(store: Store, batch: Batch) -> None:
    gap = batch.settings.holding_gap
    session_spec = holding_session_spec(gap)
    holding = batch.storable.filter("is_holding")
    stored_episodes = store.read(
        EPISODES, batch.earliest - gap, matching=holding.select(*VISIT_KEY).distinct()
    )
    spans = session_spec.spans(holding).unionByName(
        stored_episodes, allowMissingColumns=True
    )
    _upsert_episodes(store, session_spec.merge(spans))
    latest_episodes = latest_per_key(store.last_added(EPISODES), VISIT_KEY, ["ended"])
    store.upsert(HOLDING, sessions_to_episodes(latest_episodes))


def _upsert_episodes(store: Store, episodes: DataFrame) -> None:
    store.upsert(
        EPISODES,
        episodes.withColumns({"started": col("first.ts"), "ended": col("last.ts")}),
    )


def import_holding(store: Store, df: DataFrame) -> None:
    """Import a legacy system's holding table so that the job can continue its episodes."""

    def report_struct(time_column: str) -> Column:
        return struct(
            col(time_column).alias("ts"),
            lit(None).alias("seq"),
            "callsign",
            "altitude_m",
        )

    with store.transaction():
        store.create(HOLDING, EPISODES)
        store.upsert(HOLDING, df)
        _upsert_episodes(
            store,
            df.withColumns(
                {
                    "first": report_struct("holding_since"),
                    "last": report_struct("last_seen"),
                }
            ),
        )


def build_inbound_enrichment_branch(metadata: DataFrame) -> Branch:
    """Build a branch that stores every inbound observation, enriched with aircraft type and operator."""
    aircraft_details = metadata.select(
        "icao24",
        lit(True).alias("known"),
        col("typecode").alias("type"),
        col("operatoricao").alias("operator"),
        "built",
    )
    lookup = LookupTable(aircraft_details, "icao24")

    def upsert_enriched(store: Store, batch: Batch) -> None:
        enriched = lookup.left_join(
            batch.observations.filter("is_inbound").dropDuplicates(["seq"]), col("seq")
        )
        store.upsert(
            IDENTIFIED_INBOUND, enriched.withColumn("known", col("known").isNotNull())
        )

    return Branch(upsert_enriched, (IDENTIFIED_INBOUND,))


INBOUND_BRANCH = Branch(_upsert_inbound, (INBOUND,))
HOLDING_BRANCH = Branch(_upsert_holding, (HOLDING,), state=(EPISODES,))
