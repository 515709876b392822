"""Streams that archive messages as observations, quarantined records or deduplicated raw messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from holdshort.functions.times import HOUR, MICROSECOND
from holdshort.operators.observations import (
    enrich,
    normalize,
    enrich_with_reject_reason,
)
from holdshort.operators.ordering import time_range
from holdshort.operators.spatial import AirportIndex
from holdshort.settings import DEFAULTS, Settings
from holdshort.sinks.store import Store, Table
from holdshort.sources.messages import decode, parse
from holdshort.streaming.writers import write_to_store

DISTINCT_MESSAGES = Table(
    "distinct_messages",
    "ts timestamp, payload string, seq bigint, digest binary",
    key=("ts", "digest"),
    time="ts",
    period=HOUR,
)


def observe_messages(
    messages: DataFrame, airports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse, normalize and enrich streaming or batch messages into observations."""
    return enrich(normalize(parse(messages)), airports, settings)


def find_dropped_messages(
    messages: DataFrame, airports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return messages that yield no observation, with the reject ``reason`` and, if malformed, the raw payload."""
    classified = enrich_with_reject_reason(
        decode(messages), AirportIndex.tracked(airports, settings.radius_km)
    )
    return classified.filter(col("reason").isNotNull()).select(
        "seq", "ts", "topic_partition", "reason", "payload"
    )


def start_deduplication(
    messages: DataFrame,
    store: Store,
    name: str = "deduplication",
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that stores messages deduplicated on ``ts`` and ``payload``, however late duplicates arrive.

    Duplicates share a timestamp, so the output table is the only state needed: each batch is checked against
    the SHA-256 digests in the hourly partitions it covers. Feeds that share a store each need a unique ``name``.
    """
    store.create(DISTINCT_MESSAGES)

    def insert_new_messages(batch: DataFrame) -> None:
        if time_bounds := time_range(batch):
            digest = unhex(coalesce(sha2("payload", 256), lit("")))
            deduplicated = (
                batch.groupBy("ts", "payload")
                .agg(F.min("seq").alias("seq"))
                .withColumn("digest", digest)
            )
            store.insert_absent(
                DISTINCT_MESSAGES,
                deduplicated,
                time_bounds[0],
                time_bounds[1] + MICROSECOND,
            )

    return write_to_store(messages, store, name, insert_new_messages, interval)
