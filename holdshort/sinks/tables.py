"""Definitions and column constraints for the tables that dashboards read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from holdshort.operators.constraints import ColumnConstraints
from holdshort.settings import DEFAULT_RADIUS_KM
from holdshort.sinks.store import Store, Table
from holdshort.sources.datasets import SCHEMAS

AIRPORTS = Table("airports", SCHEMAS["airports"], key=("icao_code",))
METADATA = Table("aircraft_metadata", SCHEMAS["aircraft_metadata"], key=("icao24",))
# pass_no identifies which pass over the topic wrote a row; it is null for imported and backfilled rows.
METRICS = Table(
    "airport_metrics",
    f"{SCHEMAS['stored_metrics']}, pass_no int",
    key=("airport_icao", "window_start"),
    time="window_start",
)
# Imported rows keep their history_id, so their keys never collide. Jobs write a null history_id,
# which leaves one row per window no matter how often it is updated.
HISTORY = Table(
    "congestion_history",
    SCHEMAS["stored_history"],
    key=("airport_icao", "ts", "history_id"),
    time="ts",
)
# Imported rows have a null seq, so an observation with the same timestamp replaces them.
INBOUND = Table(
    "inbound_aircraft",
    f"{SCHEMAS['stored_inbound']}, seq bigint",
    key=("icao24", "airport_icao"),
    newest_by=("last_seen", "seq"),
    time="last_seen",
)
HOLDING = Table(
    "holding_aircraft",
    SCHEMAS["stored_holding"],
    key=("icao24", "airport_icao"),
    newest_by=("last_seen",),
    time="last_seen",
)
RESULT_TABLES = (METRICS, HISTORY, INBOUND, HOLDING)

# NOT NULL and maximum length constraints, matching the relational tables that results are published to.
AIRPORT_RULES = ColumnConstraints(
    required=("icao_code", "name", "latitude", "longitude"),
    max_lengths={"icao_code": 4, "name": 120, "city": 80, "country": 60},
)
METADATA_RULES = ColumnConstraints(
    required=("icao24",),
    max_lengths={"icao24": 10, "typecode": 100, "operatoricao": 100, "built": 100},
)
DETAIL_RULES = ColumnConstraints(
    required=("icao24", "airport_icao"),
    max_lengths={"icao24": 10, "airport_icao": 4, "callsign": 20},
)
# The result tables accept any known airport to stay consistent with each other and with the dashboard panels.
METRIC_RULES = ColumnConstraints(
    required=("airport_icao", "window_start", "window_end"), max_lengths={}
)
HISTORY_RULES = ColumnConstraints(
    required=("airport_icao", "ts", "congestion_score"), max_lengths={}
)
AIRCRAFT_RULES = ColumnConstraints(
    required=("icao24", "airport_icao"), max_lengths={"icao24": 10, "callsign": 20}
)


def init_store(store: Store, seed_airports: DataFrame) -> None:
    """Create the airport, metadata and result tables and insert any missing valid seed airports.

    Existing airports are never overwritten, so this is idempotent and safe to run on every startup.
    """
    with store.transaction():
        store.create(AIRPORTS, METADATA, *RESULT_TABLES)
        store.insert_absent(AIRPORTS, get_valid_airports(seed_airports))


def get_valid_airports(seed_airports: DataFrame) -> DataFrame:
    """Return valid airports deduplicated by key, filling a null radius with the default."""
    valid_airports = AIRPORT_RULES.accepted(seed_airports).dropDuplicates(
        list(AIRPORTS.key)
    )
    return valid_airports.withColumn(
        "radius_km", coalesce("radius_km", lit(DEFAULT_RADIUS_KM))
    )


def import_rows(store: Store, table: Table, df: DataFrame) -> None:
    """Upsert rows from outside the streaming job, creating the table if needed. Missing columns are set to null."""
    missing_cols = [
        name
        for name in StructType.fromDDL(table.schema).names
        if name not in df.columns
    ]
    with store.transaction():
        store.create(table)
        store.upsert(table, df.withColumns({name: lit(None) for name in missing_cols}))
