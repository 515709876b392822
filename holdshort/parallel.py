"""Helpers that increase parallelism when there are too few tasks to use all cores."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def spread(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer than half that many partitions.

    Use before expensive work: a micro-batch is often a single file, or three non-splittable compressed files.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, unique_column)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run Spark actions concurrently and wait for all results, since one action rarely saturates the cluster.

    The actions inherit the caller's job group, so stopping a streaming query also cancels them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
