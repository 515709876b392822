"""Queries that stream a recorded feed through a job and return its output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdshort.functions.geo import BoundingBox
from holdshort.functions.times import MINUTE
from holdshort.operators.scoring import METRIC_COLUMNS, WINDOW_KEY
from holdshort.plans.inputs import Inputs, create_scratch_store
from holdshort.plans.live.summaries import (
    summarize_tables_by_airport,
    summarize_tables_by_window,
)
from holdshort.sinks.store import Store
from holdshort.sinks.tables import HISTORY, HOLDING, INBOUND, METRICS, import_rows
from holdshort.sources.alpine import ALPINE_BOX
from holdshort.sources.datasets import resolve_table_path
from holdshort.sources.messages import FIELD_COLUMNS, decode
from holdshort.sources.snapshots import stream_polls
from holdshort.sources.topics import FolderTopic, RecordFolder, replay
from holdshort.streaming import aircraft, archive, detectors, windows
from holdshort.streaming.branch import Branch
from holdshort.streaming.ingest import PUBLISHED_SCHEMA, start_ingestion
from holdshort.streaming.job import CongestionJob
from holdshort.streaming.system import process_backlog
from holdshort.streaming.watermarked import run_watermarked
from holdshort.streaming.writers import write_to_files
from holdshort.workspace import allocate_scratch_path


def congestion_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full congestion job from the first message and summarise its four tables by airport."""
    inputs = Inputs(spark, data_dir)
    return summarize_tables_by_airport(
        CongestionJob(inputs.topic, create_scratch_store(spark), inputs.airports).run(
            rewind=True
        )
    )


def ingest_snapshots(
    spark: SparkSession, data_dir: str, boxes: Sequence[BoundingBox] = (ALPINE_BOX,)
) -> DataFrame:
    """Publish raw snapshot records within the bounding boxes as flat JSON messages, then read and decode them."""
    topic = FolderTopic(allocate_scratch_path(spark, "topic"), file_format="json")
    polls = stream_polls(spark, resolve_table_path(spark, data_dir, "poll_snapshots"))
    start_ingestion(polls, boxes, topic, create_scratch_store(spark)).awaitTermination()
    published = decode(topic.read(spark, PUBLISHED_SCHEMA))
    return published.select(
        "snapshot_id", "record_no", "ts", "topic_partition", *FIELD_COLUMNS
    )


def snapshots_to_scores(
    spark: SparkSession, data_dir: str, boxes: Sequence[BoundingBox] = (ALPINE_BOX,)
) -> DataFrame:
    """Stream raw snapshot records through a broker-format topic into the four tables, scored by poll time."""
    job = CongestionJob(
        RecordFolder(allocate_scratch_path(spark, "broker")),
        create_scratch_store(spark),
        Inputs(spark, data_dir).airports,
    )
    store = process_backlog(
        stream_polls(spark, resolve_table_path(spark, data_dir, "poll_snapshots")),
        boxes,
        job,
    )
    return summarize_tables_by_window(store, METRIC_COLUMNS).drop("history_score")


def stream_enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each streamed message, assign it to an airport and classify it, producing an observations table."""
    inputs = Inputs(spark, data_dir)
    return _materialize_stream(
        archive.observe_messages(inputs.topic.stream(spark), inputs.airports)
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that produce no observation, partitioned by reason and retaining malformed payloads."""
    inputs = Inputs(spark, data_dir)
    return _materialize_stream(
        archive.find_dropped_messages(inputs.topic.stream(spark), inputs.airports),
        "reason",
    )


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that each message is archived once, even if the producer resends it."""
    store = create_scratch_store(spark)
    archive.start_deduplication(
        Inputs(spark, data_dir).topic.stream(spark), store
    ).awaitTermination()
    return store.read(archive.DISTINCT_MESSAGES).drop("digest")


def stream_airport_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport per minute from the stream, upserting into a copy of the stored metrics."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    import_rows(store, METRICS, inputs.table("stored_metrics"))
    return (
        _run_branch(inputs, windows.METRICS_BRANCH, store)
        .read(METRICS)
        .select(*METRIC_COLUMNS)
    )


def stream_congestion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exactly one time-series point per scored window to a copy of the stored history."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    import_rows(store, HISTORY, inputs.table("stored_history"))
    history = _run_branch(
        inputs, windows.METRICS_BRANCH.then(windows.HISTORY_STEP), store
    ).read(HISTORY)
    return history.withColumn("is_new", col("history_id").isNull()).drop("history_id")


def stream_inbound_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest inbound report per aircraft and airport into a copy of the stored inbound table."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    import_rows(store, INBOUND, inputs.table("stored_inbound"))
    return _run_branch(inputs, aircraft.INBOUND_BRANCH, store).read(INBOUND).drop("seq")


def stream_holding_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest holding episode per aircraft and airport, resuming from the stored episodes."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    aircraft.import_holding(store, inputs.table("stored_holding"))
    return _run_branch(inputs, aircraft.HOLDING_BRANCH, store).read(HOLDING)


def stream_metadata_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live inbound report with the type and operator from the aircraft metadata."""
    inputs = Inputs(spark, data_dir)
    branch = aircraft.build_inbound_enrichment_branch(inputs.table("aircraft_metadata"))
    return _run_branch(inputs, branch).read(aircraft.IDENTIFIED_INBOUND)


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise or clear an alert whenever an airport's score moves into another severity band."""
    branch = windows.METRICS_BRANCH.then(windows.ALERTS_STEP)
    return _run_branch(Inputs(spark, data_dir), branch).read(windows.CONGESTION_ALERTS)


def stream_sliding_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport over a five-minute sliding window that advances every minute."""
    branch = windows.SIGHTINGS_BRANCH.then(windows.build_sliding_score_step())
    return _run_branch(Inputs(spark, data_dir), branch).read(windows.SLIDING_METRICS)


def stream_circling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a holding pattern alert at the report that completes a 270-degree turn."""
    return _run_branch(Inputs(spark, data_dir), detectors.CIRCLING_BRANCH).read(
        detectors.CIRCLING_ALERTS
    )


def stream_lost_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect descending aircraft that stop reporting for two minutes, and record when contact resumes."""
    return _run_branch(Inputs(spark, data_dir), detectors.LOST_CONTACT_BRANCH).read(
        detectors.LOST_CONTACTS
    )


def stream_hold_to_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each live holding report with the flight's next on-ground report."""
    return _run_branch(Inputs(spark, data_dir), detectors.HOLDING_WAIT_BRANCH).read(
        detectors.HOLDING_WAITS
    )


def stream_bounded_delay_metrics(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Score in arrival order with a two-minute watermark; return windows closed for at least a minute."""
    inputs = Inputs(spark, data_dir)
    topic = replay(
        inputs.table("state_vectors"),
        allocate_scratch_path(spark, "topic"),
        num_batches,
    )
    observations = archive.observe_messages(topic.stream(spark), inputs.airports)
    result = run_watermarked(observations, allocate_scratch_path(spark, "windows"))
    closed_windows = result.windows.filter(
        col("window_end") <= result.closed_until - MINUTE
    )
    return closed_windows.select(
        *WINDOW_KEY, "window_end", "aircraft", "congestion_score"
    )


def wall_clock_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports in one-minute processing-time windows, using the last report received per aircraft."""
    inputs = Inputs(spark, data_dir)
    branches = [windows.METRICS_BRANCH]
    job = CongestionJob(
        inputs.topic,
        create_scratch_store(spark),
        inputs.airports,
        branches=branches,
        wall_clock=True,
    )
    return job.run(rewind=True).read(METRICS).select(*METRIC_COLUMNS)


def _run_branch(inputs: Inputs, branch: Branch, store: Store | None = None) -> Store:
    job = CongestionJob(
        inputs.topic,
        store or create_scratch_store(inputs.spark),
        inputs.airports,
        branches=[branch],
    )
    return job.run(rewind=True)


def _materialize_stream(stream: DataFrame, *partition_by: str) -> DataFrame:
    spark = stream.sparkSession
    path = allocate_scratch_path(spark, "table")
    write_to_files(stream, path, *partition_by).awaitTermination()
    return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)
