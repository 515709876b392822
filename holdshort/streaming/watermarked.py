"""Watermarked scoring: each window is emitted once, and its state is then evicted.

This is the cheapest way to score a feed, but messages that arrive too late are dropped.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, window

from holdshort.functions.times import EPOCH, micros
from holdshort.operators.scoring import FLAG_COLUMNS, METRIC_COLUMNS, count_activity
from holdshort.settings import DEFAULTS, Settings
from holdshort.streaming.writers import write_to_files

log = logging.getLogger(__name__)

DEFAULT_DELAY = timedelta(minutes=2)
_PROGRESS_POLL_SECONDS = 5


@dataclass(frozen=True)
class WatermarkedRun:
    """The result of a watermarked run.

    Attributes:
        closed_until: The final watermark. Every window ending at or before it has been written.
        dropped_rows: Late rows dropped, counted after each batch aggregates reports per aircraft and window.
    """

    windows: DataFrame
    closed_until: datetime
    dropped_rows: int


def aggregate_closed_windows(
    observations: DataFrame,
    delay: timedelta = DEFAULT_DELAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate a stream of observations into finalized window metrics, including the ``aircraft`` count."""
    window_duration = f"{micros(settings.window)} microseconds"
    sightings = (
        observations.withWatermark("ts", f"{micros(delay)} microseconds")
        .groupBy(window("ts", window_duration), "airport_icao", "icao24")
        .agg(F.max(struct("ts", "seq", *FLAG_COLUMNS)).alias("latest"))
        .select("window", "airport_icao", *(f"latest.{flag}" for flag in FLAG_COLUMNS))
    )
    return (
        count_activity(
            sightings,
            [window("window", window_duration), "airport_icao"],
            settings.weights,
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(*METRIC_COLUMNS, "aircraft")
    )


def run_watermarked(
    observations: DataFrame,
    path: str,
    delay: timedelta = DEFAULT_DELAY,
    settings: Settings = DEFAULTS,
    state_partitions: int | None = None,
) -> WatermarkedRun:
    """Process the available observations and append the finalized windows to the table at ``path``.

    Every state partition is committed in every batch, even if empty, so the default is one per core.
    Spark fixes the partition count when the query first starts.
    """
    spark = observations.sparkSession
    windows = aggregate_closed_windows(observations, delay, settings)
    with _override_shuffle_partitions(
        spark, state_partitions or spark.sparkContext.defaultParallelism
    ):
        query = write_to_files(windows, path)
    dropped_by_batch = {}
    watermark = EPOCH
    finished = False
    while not finished:
        # Spark retains only the most recent progress updates, so poll them while the query runs.
        finished = query.awaitTermination(_PROGRESS_POLL_SECONDS)
        for progress in query.recentProgress:
            dropped_by_batch[progress.batchId] = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            if "watermark" in progress.eventTime:
                watermark = datetime.fromisoformat(progress.eventTime["watermark"])
    dropped_count = sum(dropped_by_batch.values())
    log.info(
        "windows are closed until %s; %d rows were dropped as late",
        watermark,
        dropped_count,
    )
    return WatermarkedRun(
        spark.read.schema(windows.schema).parquet(path), watermark, dropped_count
    )


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count. A query copies the config on start, so restoring it is safe."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
