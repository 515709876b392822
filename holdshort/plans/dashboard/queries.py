"""Dashboard queries over a recorded feed, using its latest message timestamp as the current time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from holdshort.functions.times import EPOCH, HOUR
from holdshort.operators.ordering import time_range
from holdshort.operators.scoring import history_rows, window_metrics
from holdshort.operators.tracking import latest_episodes, latest_inbound
from holdshort.plans.dashboard import panels
from holdshort.plans.dashboard.playback import board_playback
from holdshort.plans.dashboard.refresh import refresh, summarize
from holdshort.plans.dashboard.series import pivot_series
from holdshort.plans.inputs import Inputs, create_scratch_store
from holdshort.settings import DEFAULTS
from holdshort.sinks.tables import AIRCRAFT_RULES
from holdshort.streaming.job import CongestionJob
from holdshort.workspace import materialize


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the four tables, write all seven panels from one snapshot, and summarize each panel."""
    inputs = Inputs(spark, data_dir)
    source_store = CongestionJob(
        inputs.topic, create_scratch_store(spark), inputs.airports
    ).run(rewind=True)
    metadata = inputs.table("aircraft_metadata")
    return summarize(
        refresh(
            source_store,
            inputs.airports,
            metadata,
            create_scratch_store(spark),
            _get_latest_timestamp(inputs),
        )
    )


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by congestion score in the latest minute, with a severity colour."""
    inputs = Inputs(spark, data_dir)
    return panels.busiest_airports(
        window_metrics(inputs.message_observations), inputs.airports
    )


def arrivals_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival and departure counts per airport in the latest minute."""
    inputs = Inputs(spark, data_dir)
    return panels.arrivals_departures(
        window_metrics(inputs.message_observations), inputs.airports
    )


def runway_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by the number of aircraft on or near the ground in the latest minute."""
    inputs = Inputs(spark, data_dir)
    return panels.runway_load(
        window_metrics(inputs.message_observations), inputs.airports
    )


def congestion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest congestion scores with airport coordinates."""
    inputs = Inputs(spark, data_dir)
    return panels.congestion_heatmap(
        window_metrics(inputs.message_observations), inputs.airports
    )


def congestion_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congestion per minute and airport name for the last hour."""
    inputs = Inputs(spark, data_dir)
    now = _get_latest_timestamp(inputs)
    history = history_rows(
        window_metrics(
            inputs.observe_messages(col("ts") >= now - HOUR - DEFAULTS.window)
        )
    )
    return panels.congestion_over_time(history, inputs.airports, now - HOUR, now)


def inbound_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List currently inbound aircraft with their type and operator."""
    inputs = Inputs(spark, data_dir)
    now = _get_latest_timestamp(inputs)
    inbound = latest_inbound(
        AIRCRAFT_RULES.accepted(
            inputs.observe_messages(col("ts") > now - DEFAULTS.freshness)
        )
    )
    return panels.inbound_overview(
        inbound, inputs.airports, inputs.table("aircraft_metadata"), now
    )


def holding_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List aircraft that have been holding for at least a minute, longest first."""
    inputs = Inputs(spark, data_dir)
    holding = latest_episodes(AIRCRAFT_RULES.accepted(inputs.message_observations))
    return panels.holding_overview(
        holding,
        inputs.airports,
        inputs.table("aircraft_metadata"),
        _get_latest_timestamp(inputs),
    )


def pivot_congestion_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the stored history with one column per tracked airport and return each row's scores as an array."""
    inputs = Inputs(spark, data_dir)
    pivoted_df = materialize(
        pivot_series(inputs.table("stored_history"), inputs.airports)
    )
    series_columns = [f"series_{i}" for i in range(1, len(pivoted_df.columns))]
    return pivoted_df.toDF("time", *series_columns).select(
        "time", array(*series_columns).cast("array<double>").alias("congestion")
    )


def dashboard_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft on the inbound and holding panels at five-minute intervals across the archive."""
    return board_playback(Inputs(spark, data_dir).observations)


def _get_latest_timestamp(inputs: Inputs) -> datetime:
    _, latest_ts = time_range(inputs.table("state_vectors")) or (EPOCH, EPOCH)
    return latest_ts
