"""Position message topics, backed by Kafka, a directory of Kafka records or a directory of messages.

A message has ``seq`` (unique; breaks ties on ``ts``, with higher meaning later), ``ts``,
``topic_partition``, ``message_key`` and ``payload``.
"""

import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

from holdshort.files import HadoopDirectory
from holdshort.operators.ordering import with_row_number
from holdshort.sources.datasets import SCHEMAS, stream_files

MESSAGE_SCHEMA = SCHEMAS["state_vectors"]
# Row schema of Spark's Kafka source.
RECORD_SCHEMA = """key binary, value binary, partition int, offset bigint, timestamp timestamp,
    headers array<struct<key: string, value: binary>>"""
MESSAGES_PER_FILE = 250_000
# Kafka offsets are per partition, so these low bits of seq hold the partition number to make it unique.
_PARTITION_BITS = 16
_JSON_OPTIONS = {
    "compression": "gzip",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_SEGMENT_NAME = re.compile(r"(?P<segment>.*?)(?:\.to(?P<last>-?\d+))?", re.DOTALL)


class Topic(Protocol):
    """Topic interface used by the streaming jobs."""

    def end(self, spark: SparkSession) -> int | str | None:
        """Return the current end position, which can be saved and passed to :meth:`stream`."""

    def stream(self, spark: SparkSession, after: int | str | None = None) -> DataFrame:
        """Stream the messages after a position, or all retained messages, in bounded micro-batches."""

    def publish(self, messages: DataFrame, segment: str) -> None:
        """Publish messages. ``segment`` is an idempotency key: reuse it only on a retry, which the topic may skip."""


@dataclass(frozen=True)
class FolderTopic:
    """File-backed topic: Parquet, or gzip-compressed JSON Lines with one subdirectory per partition.

    Positions are ``seq`` values, so ``seq`` must increase in arrival order. For reads, ``path`` may also
    point to any recorded table of messages.

    Attributes:
        retained_since: Retention cutoff. Streams skip older messages, which limits how far back a rewind goes.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    retained_since: datetime | None = None

    def read(self, spark: SparkSession, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        """Read all current messages as a batch DataFrame."""
        return self._segments(spark).read(schema)

    def end(self, spark: SparkSession) -> int | None:
        """Return the current maximum ``seq``."""
        return self._segments(spark).end()

    def stream(self, spark: SparkSession, after: int | None = None) -> DataFrame:
        """Stream messages with a ``seq`` greater than ``after``."""
        messages = self._segments(spark).stream(
            MESSAGE_SCHEMA, after, self.files_per_batch
        )
        return (
            messages.filter(col("ts") >= self.retained_since)
            if self.retained_since
            else messages
        )

    def publish(self, messages: DataFrame, segment: str) -> None:
        """Append a segment. Streams read its Parquet files in the partition order of ``messages``."""
        self._segments(messages.sparkSession).add(segment, lambda: messages)

    def _segments(self, spark: SparkSession) -> "_Segments":
        return _Segments(spark, self.path, self.file_format, "seq")


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka-backed topic. Requires the ``spark-sql-kafka`` package.

    Attributes:
        messages_per_core: Maximum number of messages per core in each micro-batch.
    """

    servers: str
    name: str = "state_vectors"
    messages_per_core: int = 1_000_000

    def end(self, spark: SparkSession) -> str:
        """Return ``latest``. Spark resolves the offsets on first start and stores them in the checkpoint."""
        return "latest"

    def source_options(self, cores: int, after: str | None) -> dict:
        """Return options that include headers, cap the batch size and use all cores regardless of partition count."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": after or "earliest",
            "includeHeaders": True,
            "minPartitions": cores,
            "maxOffsetsPerTrigger": cores * self.messages_per_core,
        }

    def stream(self, spark: SparkSession, after: str | None = None) -> DataFrame:
        """Stream messages from the given starting offsets."""
        options = self.source_options(spark.sparkContext.defaultParallelism, after)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, segment: str) -> None:
        """Publish with at-least-once delivery. Duplicates share ``ts`` and ``seq``, so they are counted once."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": "gzip",
            "topic": self.name,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class RecordFolder:
    """Topic backed by Kafka-format records in Parquet files, used to emulate a broker or read a broker dump."""

    path: str
    files_per_batch: int | None = None

    def end(self, spark: SparkSession) -> int | None:
        """Return the current maximum offset. All partitions share one offset sequence."""
        return self._segments(spark).end()

    def stream(self, spark: SparkSession, after: int | None = None) -> DataFrame:
        """Stream messages with an offset greater than ``after``."""
        return from_kafka_records(
            self._segments(spark).stream(RECORD_SCHEMA, after, self.files_per_batch)
        )

    def publish(self, messages: DataFrame, segment: str) -> None:
        """Append a segment, assigning each record an offset and an ingestion timestamp."""
        segments = self._segments(messages.sparkSession)

        def build_records() -> DataFrame:
            broker_columns = {
                "offset": col("offset") + (segments.end() or 0),
                "timestamp": current_timestamp(),
            }
            return with_row_number(to_kafka_records(messages), "offset").withColumns(
                broker_columns
            )

        segments.add(segment, build_records)

    def _segments(self, spark: SparkSession) -> "_Segments":
        return _Segments(spark, self.path, "parquet", "offset")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages.

    Records from other producers lack the headers, so they fall back to offset order and the broker timestamp.
    """

    def parse_header(name: str) -> Column:
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return (
            try_element_at(matching_headers, lit(-1))["value"]
            .cast("string")
            .try_cast("bigint")
        )

    return records.select(
        coalesce(
            parse_header("seq"), shiftleft("offset", _PARTITION_BITS) + col("partition")
        ).alias("seq"),
        coalesce(timestamp_micros(parse_header("ts_micros")), "timestamp").alias("ts"),
        col("partition").alias("topic_partition"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink, encoding ``ts`` and ``seq`` as decimal string headers."""
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in (("ts_micros", unix_micros("ts")), ("seq", col("seq")))
    ]
    return messages.select(
        col("message_key").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
        col("topic_partition").alias("partition"),
        array(*headers).alias("headers"),
    )


def replay(messages: DataFrame, path: str, batches: int) -> FolderTopic:
    """Publish recorded messages to a new topic that streams them in arrival order, in at least ``batches`` batches."""
    files_per_batch = messages.sparkSession.sparkContext.defaultParallelism
    topic = FolderTopic(path, files_per_batch=files_per_batch)
    topic.publish(
        messages.repartitionByRange(batches * files_per_batch, "seq"), "replay"
    )
    return topic


class _Segments:
    """Append-only log of subdirectories, each named after its segment and its maximum ``position_column`` value.

    A segment is written to a hidden staging directory and then renamed, so appends are atomic
    and retries are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str, position_column: str
    ):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._format = file_format
        self._position = position_column
        if not self._folder.exists():
            self._folder.create()

    def read(self, schema: str, *names: str) -> DataFrame:
        paths = [f"{self._folder.path}/{name}" for name in names] or self._folder.path
        return self._spark.read.load(
            paths, self._format, schema, recursiveFileLookup=True
        )

    def end(self) -> int | None:
        """Return the maximum position, using segment names and scanning only externally written entries."""
        matches = list(map(_SEGMENT_NAME.fullmatch, self._folder.names()))
        end_positions = [int(match["last"]) for match in matches if match["last"]]
        if external_entries := [match[0] for match in matches if not match["last"]]:
            df = self.read(
                f"{self._position} bigint", *(external_entries if end_positions else ())
            )
            end_positions += [
                position
                for position in df.agg(F.max(self._position)).first()
                if position is not None
            ]
        return max(end_positions, default=None)

    def stream(
        self, schema: str, after: int | None, files_per_batch: int | None
    ) -> DataFrame:
        df = stream_files(
            self._spark, self._folder.path, schema, self._format, files_per_batch
        )
        return df if after is None else df.filter(col(self._position) > after)

    def add(self, segment: str, build_df: Callable[[], DataFrame]) -> None:
        directory = self._folder
        staging_dir = f".draft-{uuid.uuid4().hex}"
        metrics = Observation()
        if any(
            _SEGMENT_NAME.fullmatch(name)["segment"] == segment
            for name in directory.names()
        ):
            return
        df = build_df().observe(metrics, F.max(self._position).alias("last"))
        if self._format == "json":
            writer = df.withColumn(
                "partition", col("topic_partition")
            ).write.partitionBy("partition")
            writer.options(maxRecordsPerFile=MESSAGES_PER_FILE, **_JSON_OPTIONS).json(
                f"{directory.path}/{staging_dir}"
            )
        else:
            df.write.options(maxRecordsPerFile=MESSAGES_PER_FILE).parquet(
                f"{directory.path}/{staging_dir}"
            )
            for file_name in directory.names(staging_dir):
                directory.touch(f"{staging_dir}/{file_name}", _next_millisecond())
        if (max_position := metrics.get["last"]) is None:
            directory.remove(staging_dir)
        else:
            directory.rename(staging_dir, f"{segment}.to{max_position}")


def _next_millisecond() -> int:
    """Return a strictly increasing epoch time in milliseconds, since file streams order files by modification time."""
    time.sleep(0.001)
    return time.time_ns() // 1_000_000
