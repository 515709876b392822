"""Measure message lateness and detect polling outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from holdshort.functions.times import MINUTE, floor_time, seconds_between
from holdshort.operators.ordering import (
    compute_quantile_splits,
    with_running_max,
    with_upcoming,
)
from holdshort.sources.snapshots import HTTP_OK, HTTP_RATE_LIMITED

# Watermark delays to evaluate.
CANDIDATE_DELAY_MINUTES = (1, 2, 10)


def find_late_records(records: DataFrame, delay: timedelta) -> DataFrame:
    """Return the ``seq`` and ``lateness_s`` of records that arrived more than ``delay`` late, deduplicated."""
    arrivals = _with_lateness(
        records.select("seq", "ts").distinct(), compute_quantile_splits(records, "seq")
    )
    return arrivals.filter(col("lateness_s") > delay.total_seconds()).drop("ts")


def summarize_lateness_by_minute(messages: DataFrame) -> DataFrame:
    """Count the messages whose lateness exceeds each candidate watermark delay, per topic partition and minute."""
    lateness = col("lateness_s")
    return (
        _with_lateness(
            messages.select("seq", "ts", "topic_partition"),
            compute_quantile_splits(messages, "seq"),
        )
        .groupBy("topic_partition", floor_time("ts", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("messages"),
            count_if(lateness > 0).alias("out_of_order"),
            *(
                count_if(lateness > 60 * delay).alias(f"over_{delay}_min")
                for delay in CANDIDATE_DELAY_MINUTES
            ),
            F.max(lateness).alias("max_lateness_s"),
        )
    )


def detect_outages(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of a feed's consecutive failed polls, grouping failures by the next successful poll."""
    order_cols = ("polled_at", "snapshot_id")
    succeeded = col("http_status").eqNullSafe(HTTP_OK)
    polls = snapshots.select("feed_id", *order_cols, "http_status").distinct()
    return (
        with_upcoming(polls, ["feed_id"], succeeded, order_cols)
        .filter(~succeeded)
        .groupBy("feed_id", "upcoming")
        .agg(
            F.min(struct(*order_cols)).alias("first"),
            count("*").alias("failed_polls"),
            count_if(col("http_status") == HTTP_RATE_LIMITED).alias("rate_limited"),
        )
        .select(
            "feed_id",
            col("first.snapshot_id").alias("first_snapshot_id"),
            col("first.polled_at").alias("started_at"),
            "failed_polls",
            "rate_limited",
            col("upcoming.polled_at").alias("recovered_at"),
            seconds_between("first.polled_at", "upcoming.polled_at").alias("outage_s"),
        )
    )


def _with_lateness(arrivals: DataFrame, splits: list[float]) -> DataFrame:
    """Add ``lateness_s``: the seconds by which a row's ``ts`` lags the maximum event time seen so far."""
    with_max_ts = with_running_max(arrivals, "seq", "ts", "_newest", splits)
    return with_max_ts.withColumn("lateness_s", seconds_between("ts", "_newest")).drop(
        "_newest"
    )
