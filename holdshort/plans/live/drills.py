"""Rehearsals of the congestion job's ways to start, on a recorded feed: crash, rewind and late join."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from holdshort.functions.times import EPOCH, HOUR, MINUTE, floor_datetime
from holdshort.operators.ordering import time_range
from holdshort.operators.scoring import METRIC_COLUMNS, WINDOW_KEY
from holdshort.plans.inputs import Inputs, create_scratch_store
from holdshort.plans.live.summaries import (
    summarize_history_by_window,
    summarize_tables_by_window,
)
from holdshort.settings import Settings
from holdshort.sinks.store import Store
from holdshort.sinks.tables import METRICS
from holdshort.sources.topics import FolderTopic, replay
from holdshort.streaming.aircraft import HOLDING_BRANCH, INBOUND_BRANCH
from holdshort.streaming.branch import Batch, Branch
from holdshort.streaming.job import CongestionJob
from holdshort.streaming.windows import HISTORY_STEP, METRICS_BRANCH
from holdshort.workspace import allocate_scratch_path

log = logging.getLogger(__name__)

TOPIC_RETENTION = timedelta(hours=2)


class PlannedStop(Exception):
    """Ends a rehearsal's job in the middle of a batch."""


def run_until_crash(job: CongestionJob, completed_batches: int) -> bool:
    """Run the job from the start and stop it within a batch, between its metrics and its history.

    Returns whether it was stopped; a feed with too few batches of observations ends first.
    """
    remaining = iter(range(completed_batches))

    def stop_when_due(store: Store, batch: Batch) -> None:
        if next(remaining, None) is None:
            raise PlannedStop

    interrupted = METRICS_BRANCH.then(Branch(stop_when_due)).then(HISTORY_STEP)
    try:
        replace(job, branches=(interrupted, INBOUND_BRANCH, HOLDING_BRANCH)).run(
            rewind=True
        )
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
        return True
    return False


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the job between two writes, restart it, and show that nothing was lost or repeated."""
    inputs = Inputs(spark, data_dir)
    topic = replay(
        inputs.table("state_vectors"), allocate_scratch_path(spark, "topic"), batches=3
    )
    job = CongestionJob(topic, create_scratch_store(spark), inputs.airports)
    if run_until_crash(job, completed_batches=1):
        log.info("stopped the job inside its second batch")
    else:
        log.warning("the feed ended before the planned stop")
    restarted = replace(job, output=Store(spark, job.output.path))
    return summarize_tables_by_window(
        restarted.run(), [*WINDOW_KEY, "congestion_score"]
    )


def rewind_replay(
    spark: SparkSession, data_dir: str, radius_km: float = 30.0
) -> DataFrame:
    """Fill the tables, then rewind over the last two hours with another radius, without duplicates."""
    inputs = Inputs(spark, data_dir)
    job = CongestionJob(
        inputs.topic,
        create_scratch_store(spark),
        inputs.airports,
        branches=[METRICS_BRANCH.then(HISTORY_STEP)],
    )
    job.run(rewind=True)

    _, now = time_range(inputs.table("state_vectors")) or (EPOCH, EPOCH)
    retained = replace(
        inputs.topic, retained_since=floor_datetime(now - TOPIC_RETENTION, MINUTE)
    )
    store = replace(job, source=retained, settings=Settings(radius_km=radius_km)).run(
        rewind=True
    )
    return (
        store.read(METRICS)
        .join(summarize_history_by_window(store), list(WINDOW_KEY), "left")
        .select(
            *METRIC_COLUMNS,
            (col("pass_no") > 1).alias("replayed"),
            zeroifnull("history_rows").alias("history_rows"),
        )
    )


def start_from_latest(
    spark: SparkSession, data_dir: str, joins_after: timedelta = HOUR
) -> DataFrame:
    """Start the job an hour into the feed: it skips the backlog and scores all that arrives later."""
    inputs = Inputs(spark, data_dir)
    messages = inputs.table("state_vectors")
    began, _ = time_range(messages) or (EPOCH, EPOCH)
    [(first_seq,)] = (
        messages.filter(col("ts") >= began + joins_after).agg(F.min("seq")).collect()
    )
    arrives_later = lit(False) if first_seq is None else col("seq") >= first_seq

    topic = FolderTopic(allocate_scratch_path(spark, "topic"))
    job = CongestionJob(
        topic, create_scratch_store(spark), inputs.airports, branches=[METRICS_BRANCH]
    )
    topic.publish(messages.filter(~arrives_later), "backlog")
    job.prepare()
    topic.publish(messages.filter(arrives_later), "live")
    return job.run().read(METRICS).select(*METRIC_COLUMNS)
