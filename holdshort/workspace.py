"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdshort.files import HadoopDirectory

_cleanup_paths: ContextVar[list[str]] = ContextVar("to_remove")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="holdshort-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def allocate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared root."""
    path = f"{get_shared_root(spark)}/holdshort/{prefix}-{uuid.uuid4().hex}"
    _cleanup_paths.get([]).append(path)
    return path


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table, giving downstream steps pruning and size statistics."""
    spark = df.sparkSession
    path = allocate_scratch_path(spark, "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories allocated in this context on exit, so repeated steps do not accumulate files."""
    scratch_paths: list[str] = []
    token = _cleanup_paths.set(scratch_paths)
    try:
        yield
    finally:
        _cleanup_paths.reset(token)
        for path in scratch_paths:
            HadoopDirectory(spark, path).remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` with a reliable checkpoint; intended for state in iterative algorithms."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()
