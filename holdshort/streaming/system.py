"""End-to-end pipeline that connects ingestion to scoring through a topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdshort.functions.geo import BoundingBox
from holdshort.sinks.store import Store
from holdshort.streaming.ingest import start_ingestion
from holdshort.streaming.job import CongestionJob


def process_backlog(
    polls: DataFrame, boxes: Sequence[BoundingBox], job: CongestionJob
) -> Store:
    """Publish a stream of landed poll responses to the job's topic, then score all unprocessed messages.

    Both stages checkpoint under the job's store, so each call resumes where the previous one stopped,
    even after a crash. The first call starts from the topic's earliest message.
    """
    ingestion_store = Store(job.output.spark, f"{job.output.path}/_ingestion")
    start_ingestion(polls, boxes, job.source, ingestion_store).awaitTermination()
    return job.run(rewind=not job.has_started)
