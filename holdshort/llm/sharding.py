"""Weighted shard assignment using rendezvous hashing.

Each key is scored against every shard with a hash of the pair and assigned to the highest-scoring shard. Scores
are independent, so adding, removing or reweighting a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    lit,
    log,
    row_number,
    struct,
    transform,
    xxhash64,
)

from holdshort.llm.columns import get_shuffle_partitions, temp_column_name, uniform

_BLOCKS_PER_PARTITION = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for a key. Shards receive keys in proportion to their weights.

    Keys are hashed as strings, so the integer type does not matter, and null is a valid key.
    A weight of 0 disables a shard without renumbering the others. Ties go to the higher shard index.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_hash = xxhash64(key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        return struct(
            (weight / -log(uniform(key_hash, shard))).alias("bid"), shard.alias("shard")
        )

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, a contiguous zero-based index within the shard.

    Rows with equal keys share a shard. Slots are ordered by a hash of ``row_id``, giving a pseudorandom order;
    rows with duplicate or null IDs get adjacent slots in arbitrary order. To avoid sorting a whole shard in one
    task, rows are numbered within hash ranges and offset by the cumulative range counts. ``df`` is evaluated
    twice, once for only ``key`` and ``row_id``. Empty input produces empty output.
    """
    block_col = temp_column_name("block")
    offset_col = temp_column_name("offset")
    num_ranges = math.ceil(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(df) / len(weights)
    )
    sort_key = uniform(col(row_id).cast("string"))
    block_id = struct(
        shard_of(col(key), weights).alias("shard"),
        floor(sort_key * num_ranges).alias("range"),
    )
    bucketed_df = df.withColumn(block_col, block_id)
    block_offset = F.sum("count").over(
        Window.partitionBy(f"{block_col}.shard").orderBy(block_col)
    ) - col("count")
    # Safe to broadcast at any input size: one row per block, with a few blocks per shuffle partition or one per shard.
    offsets_df = broadcast(
        bucketed_df.groupBy(block_col)
        .count()
        .select(block_col, block_offset.alias(offset_col))
    )
    slot = (
        col(offset_col)
        + row_number().over(Window.partitionBy(block_col).orderBy(sort_key, row_id))
        - 1
    )
    return (
        bucketed_df.join(offsets_df, block_col)
        .withColumns({"shard": col(block_col)["shard"], "slot": slot})
        .drop(block_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
