"""Queries that run a maintenance job on a scratch store and return its output."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from holdshort.functions.times import utc_date
from holdshort.operators.scoring import (
    FLAG_COLUMNS,
    METRIC_COLUMNS,
    WINDOW_KEY,
    window_metrics,
    with_window,
)
from holdshort.plans.inputs import Inputs, create_scratch_store
from holdshort.plans.quality.feeds import find_late_records
from holdshort.plans.upkeep.details import (
    TARGET_TABLES,
    purge_stale,
    route_and_validate,
)
from holdshort.settings import Settings, Weights
from holdshort.sinks.store import Table
from holdshort.sinks.tables import (
    AIRPORTS,
    HISTORY,
    HOLDING,
    INBOUND,
    METRIC_RULES,
    METRICS,
    import_rows,
    init_store,
)
from holdshort.streaming.watermarked import DEFAULT_DELAY
from holdshort.workspace import materialize

# Use longer windows and a smaller radius so that trends reflect only traffic at the airport itself.
TREND_SETTINGS = Settings(radius_km=30.0, window=timedelta(minutes=5))
# Delay-focused weights: holding and runway load are weighted above general traffic.
DELAY_WEIGHTS = Weights(
    inbound=1.5, outbound=1.0, holding=4.0, runway=2.0, aircraft=0.25
)
_LISTED_VALUES = {
    "metrics": (METRICS, "congestion_score"),
    "history": (HISTORY, "congestion_score"),
    "inbound": (INBOUND, "distance_km"),
    "holding": (HOLDING, "holding_duration_min"),
}


def init_airport_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables and seed the airports twice to simulate a restart, then return the airports."""
    store = create_scratch_store(spark)
    for _ in range(2):
        init_store(store, Inputs(spark, data_dir).airports)
    return store.read(AIRPORTS)


def validate_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate inbound and holding observations and write them partitioned by verdict and target table."""
    inputs = Inputs(spark, data_dir)
    routed = route_and_validate(inputs.message_observations, inputs.airports)
    verdict = when(isnull("reject_reason"), "accepted").otherwise("refused")
    materialized = materialize(
        routed.withColumn("verdict", verdict), "verdict", "target"
    )
    return materialized.select(
        "seq", "target", "icao24", "callsign", "airport_icao", "reject_reason"
    )


def purge_stale_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge stale rows from copies of the inbound and holding tables and return the remaining aircraft."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    for target, table in TARGET_TABLES.items():
        import_rows(store, table, inputs.table(f"stored_{target}"))
    purge_stale(store)
    inbound, holding = (
        store.read(table).select(
            lit(target).alias("target"), *table.key, "callsign", "last_seen"
        )
        for target, table in TARGET_TABLES.items()
    )
    return inbound.union(holding)
