"""Ingestion job that converts raw snapshots to flat position messages."""

import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftleft, when
from pyspark.sql.streaming import StreamingQuery

from holdshort.functions.geo import BoundingBox
from holdshort.functions.times import HOUR, MICROSECOND
from holdshort.operators.observations import flatten_location
from holdshort.operators.ordering import time_range, with_row_number
from holdshort.operators.spatial import filter_boxes
from holdshort.sinks.store import Store, Table
from holdshort.sources import messages, snapshots
from holdshort.sources.topics import MESSAGE_SCHEMA, FolderTopic, Topic
from holdshort.streaming.writers import write_to_store

TOPIC_PARTITIONS = 3
# A FolderTopic also stores lineage columns for each message.
PUBLISHED_SCHEMA = f"{MESSAGE_SCHEMA}, snapshot_id bigint, record_no int"

SEEN_SNAPSHOTS = Table(
    "seen_snapshots",
    "snapshot_id bigint, polled_at timestamp",
    key=("snapshot_id",),
    time="polled_at",
    period=HOUR,
)
_JOB_ID_KEY = "ingestion.job_id"
_PUBLISHED_COUNT_KEY = "ingestion.published"
# Bit widths of the snapshot ID and record number, packed into the low 62 bits of seq.
_SNAPSHOT_BITS, _RECORD_BITS = 40, 22


def to_messages(polls: DataFrame, boxes: Sequence[BoundingBox]) -> DataFrame:
    """Convert each record inside any of the bounding boxes to a message, leaving its values unchanged.

    Messages are partitioned by record rather than ICAO address, so a shared address cannot cause partition skew.
    """
    return filter_boxes(flatten_location(snapshots.unpack(polls)), boxes).select(
        "ts",
        pmod(F.hash("snapshot_id", "record_no"), lit(TOPIC_PARTITIONS)).alias(
            "topic_partition"
        ),
        col("id").alias("message_key"),
        messages.encode().alias("payload"),
        "snapshot_id",
        "record_no",
    )


def start_ingestion(
    source: DataFrame,
    boxes: Sequence[BoundingBox],
    topic: Topic,
    store: Store,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that reads raw polls from ``source`` and publishes each snapshot's records once.

    ``store`` tracks the processed snapshots, the job ID and the published message count. Segment names combine
    the job ID and the count, so a batch retried after a crash reuses its own name and never another job's.
    Any number of jobs may write to a broker concurrently, but jobs sharing a directory must run one at a time.
    """
    with store.transaction():
        store.create(SEEN_SNAPSHOTS)
        store.notes.setdefault(_JOB_ID_KEY, uuid.uuid4().hex)
        store.notes.setdefault(_PUBLISHED_COUNT_KEY, 0)

    def publish_batch(batch: DataFrame) -> None:
        time_bounds = time_range(batch, "polled_at")
        if time_bounds is None:
            return
        polls = batch.select("snapshot_id", "polled_at").distinct()
        store.insert_absent(
            SEEN_SNAPSHOTS, polls, time_bounds[0], time_bounds[1] + MICROSECOND
        )
        new_polls = snapshots.deduplicate_successful_polls(batch).join(
            store.last_added(SEEN_SNAPSHOTS), "snapshot_id", "left_semi"
        )
        new_messages = with_row_number(
            to_messages(new_polls.orderBy("snapshot_id"), boxes), "seq"
        )
        published_count = store.notes[_PUBLISHED_COUNT_KEY]
        if new_count := new_messages.count():
            if isinstance(topic, FolderTopic):
                seq = col("seq") + (topic.end(store.spark) or 0)
            else:
                seq = _derive_poll_seq(arrival=col("seq") + published_count)
            topic.publish(
                new_messages.withColumn("seq", seq),
                f"{store.notes[_JOB_ID_KEY]}-{published_count}",
            )
            store.notes[_PUBLISHED_COUNT_KEY] = published_count + new_count

    return write_to_store(source, store, "ingestion", publish_batch, interval)


def _derive_poll_seq(arrival: Column) -> Column:
    """Derive a ``seq`` that increases with snapshot ID and record number and is stable across redeliveries.

    Values too large to bit-pack are assigned a ``seq`` outside the packed range, in ``arrival`` order.
    """
    snapshot_id = col("snapshot_id")
    record_no = col("record_no")
    is_packable = snapshot_id.between(
        -(2**_SNAPSHOT_BITS), 2**_SNAPSHOT_BITS - 1
    ) & (record_no < 2**_RECORD_BITS)
    overflow_base = when(snapshot_id > 0, 2**62).otherwise(-(2**63) + 1)
    return when(
        is_packable, shiftleft(snapshot_id, _RECORD_BITS) + record_no
    ).otherwise(overflow_base + arrival)
