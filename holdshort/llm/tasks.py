"""Helpers for running Arrow and NumPy code in Spark tasks with bounded memory."""

import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from holdshort.files import HadoopDirectory
from holdshort.llm.columns import text_or_empty
from holdshort.workspace import get_shared_root

T = TypeVar("T")
Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 * 1024 * 1024


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text_col: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value per text. Nulls are passed as empty strings.

    Only this column is serialized to Python. Each call to ``func`` receives about ``slice_bytes`` of complete texts.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        _enter_stage(TaskContext.get().stageId())
        results = []
        for row_slice in slice_by_bytes(texts, slice_bytes):
            results.append(func(texts[row_slice]))
            _release_freed_memory()
        return pa.concat_arrays(results)

    _ship_package(SparkSession.active().sparkContext)
    # Mark the UDF nondeterministic so the optimizer does not copy it into filters on its result and evaluate it twice.
    return arrow_udf(process_batch, result_type).asNondeterministic()(
        text_or_empty(text_col)
    )


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Stream each partition's Arrow record batches through ``func``."""

    def process_partition(batches: Batches) -> Batches:
        _enter_stage(TaskContext.get().stageId())
        return func(batches)

    _ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(process_partition, schema)


def map_batches_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's Arrow record batches through ``func``, which yields rows as tuples."""
    return map_batches(
        df,
        lambda batches: _rows_to_batches(func(batches), schema),
        from_arrow_schema(schema),
    )


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of complete texts, each exceeding ``slice_bytes`` by at most the size of its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // slice_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def iter_rows(batches: Batches, largest_column: str) -> Iterator[tuple]:
    """Yield rows as tuples, materializing one slice at a time. ``largest_column`` must not contain nulls."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[largest_column]):
            yield from zip(*(column[row_slice].to_pylist() for column in batch.columns))


def split_batches_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever any of the numeric ``keys`` changes, yielding ``(key, batch)`` pairs."""
    for batch in batches:
        key_values = np.column_stack(
            [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        )
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            if start < end:
                yield tuple(key_values[start].tolist()), batch.slice(start, end - start)


@lru_cache(maxsize=1)
def per_worker(build: Callable[[Any], T], shared: Broadcast) -> T:
    """Build an object from a broadcast variable once per Python worker and stage.

    The cache holds a single entry, so a call from another operator evicts it.
    """
    return build(shared.value)


@lru_cache(maxsize=1)
def _enter_stage(stage_id: int) -> None:
    """Clear this worker's cached state when the stage changes, since workers are reused across jobs."""
    per_worker.cache_clear()
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy use separate allocators that cannot share freed pages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Buffer tuples into record batches of about ``SLICE_BYTES`` each."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += sum(map(sys.getsizeof, row))
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(
                pa.array(buffered_rows, pa.struct(schema))
            )
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_struct_array(
            pa.array(buffered_rows, pa.struct(schema))
        )


@cache
def _ship_package(context: SparkContext) -> None:
    """Zip this package and distribute it to the workers, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    spark = SparkSession.active()
    shared_dir = HadoopDirectory(spark, get_shared_root(spark))
    zip_name = f"{package_dir.name}-{context.applicationId}-{context.startTime}.zip"
    shared_dir.publish_bytes(zip_name, zip_buffer.getvalue())
    context.addPyFile(shared_dir.uri(zip_name))
