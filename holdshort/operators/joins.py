"""Lookup joins that broadcast small tables and fall back to skew-resistant shuffle joins for large ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_FIELD_BYTES = 8
_SHARDS_PER_KEY = 1024


def is_broadcastable(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Estimate the size of a DataFrame with a flat schema and return whether it is small enough to broadcast."""
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(_FIELD_BYTES * len(df.columns)))
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= limit_bytes


def join_strategy(df: DataFrame) -> str:
    """Choose a join hint based on the size of ``df``. Adaptive query execution handles skew in ``merge`` joins."""
    return "broadcast" if is_broadcastable(df) else "merge"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, to avoid shuffling hot keys; otherwise add a merge hint."""
    return df.hint(join_strategy(df))


class LookupTable:
    """A lookup table with one row per ``key``. Its size is checked once, and it can be joined to many batches."""

    def __init__(
        self,
        lookup_df: DataFrame,
        key: str,
        broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    ):
        self._table = lookup_df
        self._key = key
        self._broadcast = is_broadcastable(lookup_df, broadcast_limit_bytes)

    def left_join(self, df: DataFrame, spread_by: Column) -> DataFrame:
        """Left join the lookup table to ``df``, leaving nulls for unmatched keys.

        A table too large to broadcast is joined on the key and a salt derived from ``spread_by``, which
        distributes hot keys across tasks. Only the (key, salt) pairs present in ``df`` are looked up,
        so the table is not replicated for every salt value.
        """
        if self._broadcast:
            return df.join(broadcast(self._table), self._key, "left")
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(spread_by), lit(_SHARDS_PER_KEY))
        )
        salted_lookup_df = (
            salted_df.select(self._key, "_salt")
            .distinct()
            .join(self._table.hint("merge"), self._key)
        )
        return salted_df.join(salted_lookup_df, [self._key, "_salt"], "left").drop(
            "_salt"
        )
