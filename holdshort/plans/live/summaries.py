"""Reconciliation summaries of the congestion job's four output tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from holdshort.functions.times import floor_time, shift_time
from holdshort.operators.scoring import WINDOW_KEY
from holdshort.settings import DEFAULTS, Settings
from holdshort.sinks.store import Store
from holdshort.sinks.tables import HISTORY, HOLDING, INBOUND, METRICS


def summarize_tables_by_airport(store: Store) -> DataFrame:
    """Return row counts and totals from all four tables for each airport that has metrics."""
    key = ["airport_icao"]
    metrics = _aggregate_totals(
        store.read(METRICS), key, "metric_rows", score_sum=F.sum("congestion_score")
    )
    summaries = [
        _aggregate_totals(
            store.read(HISTORY), key, "history_rows", last_history_ts=F.max("ts")
        ),
        _aggregate_totals(
            store.read(INBOUND),
            key,
            "inbound_rows",
            on_ground_rows=count_if("on_ground"),
        ),
        _aggregate_totals(
            store.read(HOLDING),
            key,
            "holding_rows",
            holding_minutes=F.sum("holding_duration_min"),
        ),
    ]
    return _join_summaries(metrics, summaries, key)


def summarize_tables_by_window(
    store: Store, metric_columns: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each window's ``metric_columns`` with totals for its history points and the aircraft last seen in it."""
    key = list(WINDOW_KEY)
    last_seen_window = floor_time("last_seen", settings.window)
    inbound, holding = (
        store.read(table).withColumn("window_start", last_seen_window)
        for table in (INBOUND, HOLDING)
    )
    summaries = [
        summarize_history_by_window(store, settings),
        _aggregate_totals(inbound, key, "inbound_rows"),
        _aggregate_totals(
            holding, key, "holding_rows", holding_minutes=F.sum("holding_duration_min")
        ),
    ]
    return _join_summaries(store.read(METRICS).select(*metric_columns), summaries, key)


def summarize_history_by_window(
    store: Store, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and total score of the history points in each window."""
    history = store.read(HISTORY).withColumn(
        "window_start", shift_time("ts", -settings.window)
    )
    return _aggregate_totals(
        history, WINDOW_KEY, "history_rows", history_score=F.sum("congestion_score")
    )


def _aggregate_totals(
    df: DataFrame, key: Sequence[str], count_alias: str, **measures: Column
) -> DataFrame:
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return df.groupBy(*key).agg(count("*").alias(count_alias), *agg_exprs)


def _join_summaries(
    df: DataFrame, summaries: Sequence[DataFrame], key: list[str]
) -> DataFrame:
    for summary in summaries:
        df = df.join(summary, key, "left")
    return df.fillna(0)
