"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module uses a
coarse histogram to locate the bin containing each target rank, and sorts only those bins.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, struct, when

# Bins are logarithmic, each about 0.1% wider than the previous one.
_BINS_PER_E_FOLD = 1024

Rank = Callable[[Column], Column]


def quantile_rank(numerator: int, denominator: int) -> Rank:
    """Return a function mapping group size to the rank of the given quantile (nearest-rank method)."""
    return lambda size: ceil(size * numerator / denominator)


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each group's values at the given 1-based ascending ranks, with one column per rank.

    Each rank is a function of the group's size. Null keys form groups; null values are ignored.
    """
    value = col(value_col)
    value_counts_df = (
        df.filter(value.isNotNull())
        .groupBy(struct(*keys).alias("_group"), value_col)
        .count()
        .withColumn(
            "_bin", floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_E_FOLD)
        )
    )
    group_window = Window.partitionBy("_group")
    target_ranks = {name: rank_func(col("_size")) for name, rank_func in ranks.items()}

    def contains_rank(rank: Column) -> Column:
        return (rank > col("_before")) & (rank <= col("_before") + col("count"))

    target_bins_df = (
        value_counts_df.groupBy("_group", "_bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("_size", F.sum("count").over(group_window))
        .withColumn(
            "_before", F.sum("count").over(group_window.orderBy("_bin")) - col("count")
        )
        .filter(reduce(or_, map(contains_rank, target_ranks.values())))
        .drop("count")
    )
    offset_in_bin = F.sum("count").over(
        Window.partitionBy("_group", "_bin").orderBy(value_col)
    ) - col("count")
    return (
        value_counts_df.join(target_bins_df, ["_group", "_bin"])
        .withColumn("_before", col("_before") + offset_in_bin)
        .groupBy("_group")
        .agg(
            *(
                F.max(when(contains_rank(rank), value)).alias(name)
                for name, rank in target_ranks.items()
            )
        )
        .select("_group.*", *ranks)
    )


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median per group, averaging the two middle values when the count is even."""
    middle_ranks = {
        "_lower": quantile_rank(1, 2),
        "_upper": lambda size: floor(size / 2) + 1,
    }
    middle_values_df = values_at_ranks(df, keys, value_col, middle_ranks)
    return middle_values_df.select(
        *keys, ((col("_lower") + col("_upper")) / 2).alias(output_col)
    )
