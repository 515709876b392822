"""Exactly-once stream writers for Parquet files and the store.

With an ``interval``, a query runs until it is stopped. Without one, it processes the available data and terminates.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdshort.sinks.store import Store
from holdshort.workspace import short_lived


def write_to_files(
    stream: DataFrame, path: str, *partition_by: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's built-in file sink."""
    return (
        _build_writer(stream, f"{path}/_progress", interval)
        .partitionBy(*partition_by)
        .format("parquet")
        .start(path)
    )


def write_to_store(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], None],
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Write each micro-batch to the store with ``process_batch``, recording the batch id in the same transaction.

    After a crash, Spark replays the last batch. It is skipped if it was already committed; otherwise,
    no writes from the failed attempt are visible.
    """
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(store.spark), store.transaction():
            if store.notes.get(last_batch_key) != batch_id:
                process_batch(batch_df)
                store.notes[last_batch_key] = batch_id

    return (
        _build_writer(stream, f"{store.path}/_progress/{name}", interval)
        .foreachBatch(commit_batch)
        .start()
    )


def _build_writer(
    stream: DataFrame, checkpoint_path: str, interval: timedelta | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )
