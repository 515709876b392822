"""Refresh all seven dashboard panels from a consistent snapshot of the source tables."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from holdshort.functions.times import HOUR
from holdshort.parallel import run_concurrently
from holdshort.plans.dashboard import panels
from holdshort.settings import DEFAULTS
from holdshort.sinks.store import Store, Table
from holdshort.sinks.tables import HISTORY, HOLDING, INBOUND, METRICS
from holdshort.workspace import short_lived

# SQL expression for each panel's primary metric.
_PANEL_METRICS = {
    "busiest_airports": "congestion_score",
    "arrivals_departures": "arrivals + departures",
    "congestion_over_time": "congestion",
    "runway_load": "runway_load",
    "inbound_overview": "distance_km",
    "holding_overview": "holding_min",
    "congestion_heatmap": "congestion_score",
}


def refresh(
    source_store: Store,
    airports: DataFrame,
    metadata: DataFrame,
    output_store: Store,
    now: datetime,
    lookback: timedelta = HOUR,
) -> dict[str, DataFrame]:
    """Overwrite the seven panel tables in ``output_store`` in one commit and return them keyed by name.

    ``source_store`` reads a single commit, so the panels are consistent even while the job is running.
    Each panel reads only the latest time partitions of its source table.
    """
    metrics = source_store.read(METRICS, since=source_store.newest_period(METRICS))
    history = source_store.read(HISTORY, since=now - lookback)
    inbound, holding = (
        source_store.read(table, since=now - DEFAULTS.freshness)
        for table in (INBOUND, HOLDING)
    )
    panel_queries = [
        partial(panels.busiest_airports, metrics, airports),
        partial(panels.arrivals_departures, metrics, airports),
        partial(panels.congestion_over_time, history, airports, now - lookback, now),
        partial(panels.runway_load, metrics, airports),
        partial(panels.inbound_overview, inbound, airports, metadata, now),
        partial(panels.holding_overview, holding, airports, metadata, now),
        partial(panels.congestion_heatmap, metrics, airports),
    ]

    def write_panel(query: partial) -> None:
        panel_df = query()
        table = Table(
            query.func.__name__,
            ", ".join(f"{name} {dtype}" for name, dtype in panel_df.dtypes),
        )
        output_store.create(table)
        output_store.replace(table, panel_df)

    with short_lived(output_store.spark), output_store.transaction():
        run_concurrently(
            output_store.spark, [partial(write_panel, query) for query in panel_queries]
        )
    return {name: read_panel(output_store, name) for name in _PANEL_METRICS}


def read_panel(store: Store, name: str) -> DataFrame:
    """Read a panel table written by the latest refresh."""
    return store.read(Table(name, store.schema(name)))


def summarize(panel_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return one row per panel with its row count and the sum of its primary metric."""
    summaries = [
        panel_df.agg(
            lit(name).alias("panel"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(expr(_PANEL_METRICS[name]))).cast("double").alias("total"),
        )
        for name, panel_df in panel_dfs.items()
    ]
    return reduce(DataFrame.union, summaries)
