"""Order-dependent operators that stay parallel under key skew.

A window partitioned by aircraft would send every report with a shared default address to one task.
These operators split each key's rows into ordered *blocks*, usually time slices. They process the
blocks in parallel, then propagate one or two rows per block across the block boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from holdshort.functions.times import DAY, floor_time, from_micros, micros, shift_time
from holdshort.workspace import materialize

EVENT_ORDER = ("ts", "seq")
SLICE_SECONDS_SETTING = "spark.holdshort.sliceSeconds"
# monotonically_increasing_id stores the row position within a partition in its lower bits.
_ROW_POSITION_BITS = 33
_SPLITS_PER_PARTITION = 16


def get_slice_duration() -> timedelta:
    """Return the time slice duration from the Spark session config, defaulting to ten minutes.

    Shorter slices split a hot key further; longer ones produce fewer boundary rows. Results are unaffected.
    """
    return timedelta(
        seconds=float(SparkSession.active().conf.get(SLICE_SECONDS_SETTING, "600"))
    )


def time_range(
    rows: DataFrame, time_col: str = "ts"
) -> tuple[datetime, datetime] | None:
    """Return the minimum and maximum of a timestamp column, or None if it has no non-null values."""
    [(earliest, latest)] = rows.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).collect()
    return None if earliest is None else (from_micros(earliest), from_micros(latest))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.max)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Deduplicate to the earliest row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
    part: str | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, or null for its first row.

    ``order`` must start with a timestamp. Rows are deduplicated on ``keys`` and ``order``.
    Only the first and last row of each time slice, or of each sub-partition ``part`` (see :func:`with_slice_parts`),
    enter the per-key window. Both branches of the union reuse the same shuffle files, so the input is
    computed once.
    """
    value_struct = struct(*columns)
    sort_key = struct(*order)
    block_window = Window.partitionBy(
        *keys, floor_time(order[0], get_slice_duration()), *filter(None, [part])
    ).orderBy(*order)
    lagged_df = rows.withColumns(
        {
            "previous": lag(value_struct).over(block_window),
            "_copy": sort_key.eqNullSafe(lag(sort_key).over(block_window)),
            "_closes": lead(order[0]).over(block_window).isNull(),
        }
    ).withColumn("_opens", col("previous").isNull())
    block_starts_df = (
        lagged_df.filter(col("_opens") | col("_closes"))
        .withColumn(
            "previous",
            lag(value_struct).over(Window.partitionBy(*keys).orderBy(*order, "_copy")),
        )
        .filter("_opens")
    )
    return (
        lagged_df.filter("NOT (_opens OR _copy)")
        .unionByName(block_starts_df)
        .drop("_opens", "_closes", "_copy")
    )


def with_slice_parts(
    rows: DataFrame,
    keys: Sequence[str],
    output_col: str,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Add a sub-partition index within each key's time slices.

    A few rows per shuffle partition are sampled as split points, so each sub-partition is a small fraction
    of a task's rows at any data volume. Split points follow the data distribution, so a skewed slice is split
    more often, even within a single timestamp. Sampling costs one extra scan of ``rows``.
    """
    spark = rows.sparkSession
    block_keys = [*keys, "_slice"]
    sliced_df = rows.withColumn("_slice", floor_time(order[0], get_slice_duration()))
    sample_size = _SPLITS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = (
        sliced_df.select(*block_keys, *order)
        .orderBy(xxhash64(*order))
        .limit(sample_size)
    )
    splits_df = (
        spark.createDataFrame(sample_df.toArrow())
        .groupBy(block_keys)
        .agg(collect_list(struct(*order)).alias("_cuts"))
    )
    part_index = array_size(F.filter("_cuts", lambda split: split <= struct(*order)))
    return sliced_df.join(broadcast(splits_df), block_keys, "left").select(
        *rows.columns, part_index.alias(output_col)
    )


def with_upcoming(
    rows: DataFrame,
    keys: Sequence[str],
    is_target: Column,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Add ``upcoming``: the ``order`` columns of the key's first target row at or after each row.

    This is a forward as-of self-join against the target rows. ``order`` must start with a timestamp,
    and keys must not be null.
    """
    sliced_df = rows.withColumns(
        {
            "_block": floor_time(order[0], get_slice_duration()),
            "upcoming": when(is_target, struct(*order)),
        }
    )
    descending_order = [desc(name) for name in order]
    return _scan(
        sliced_df, keys, desc("_block"), descending_order, "upcoming", F.min, least
    )


def replicate_to_slices(
    rows: DataFrame,
    time_col: str,
    slice_duration: timedelta,
    back: timedelta = timedelta(0),
    ahead: timedelta = timedelta(0),
) -> DataFrame:
    """Replicate each row to every time ``slice`` that needs it for lookback (``back``) or lookahead (``ahead``).

    A bounded window can then be partitioned by slice with no boundary handling. ``lent`` is
    false in the row's own slice and true for its replicas.
    """
    first_slice, last_slice = (
        unix_micros(floor_time(shift_time(time_col, offset), slice_duration))
        for offset in (-ahead, back)
    )
    replicated_df = rows.withColumn(
        "slice", explode(sequence(first_slice, last_slice, lit(micros(slice_duration))))
    )
    slice_start = timestamp_micros("slice")
    return replicated_df.withColumns(
        {
            "slice": slice_start,
            "lent": slice_start != floor_time(time_col, slice_duration),
        }
    )


def with_moving_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, tuple[Column, timedelta, timedelta]],
) -> DataFrame:
    """Add moving aggregates, each specified as (aggregate, lookback, lookahead) with inclusive bounds.

    Intended for time series with about one row per key per minute; work is partitioned by key and day.
    """
    max_lookback = max(
        timedelta(0), *(lookback for _, lookback, _ in measures.values())
    )
    max_lookahead = max(
        timedelta(0), *(lookahead for _, _, lookahead in measures.values())
    )
    day_window = Window.partitionBy(*keys, "slice").orderBy("_micros")
    moving_aggs = {
        name: agg_expr.over(
            day_window.rangeBetween(-micros(lookback), micros(lookahead))
        )
        for name, (agg_expr, lookback, lookahead) in measures.items()
    }
    replicated_df = replicate_to_slices(
        rows, time_col, DAY, max_lookback, max_lookahead
    ).withColumn("_micros", unix_micros(time_col))
    return (
        replicated_df.withColumns(moving_aggs)
        .filter("NOT lent")
        .select(*rows.columns, *measures)
    )


def with_running_max(
    rows: DataFrame,
    order: str,
    value_col: str,
    output_col: str,
    split_points: Sequence[float],
) -> DataFrame:
    """Add the global running maximum of ``value_col``, ordered by the numeric column ``order``.

    ``split_points`` are the block boundaries; see :func:`compute_quantile_splits`. They affect only load balancing.
    """
    splits = [-math.inf, *sorted(set(split_points) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order, outputCol="_block"
    ).transform(rows)
    return _scan(
        bucketed_df.withColumn(output_col, col(value_col)),
        [],
        asc("_block"),
        [order],
        output_col,
        F.max,
        greatest,
    )


def compute_quantile_splits(rows: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles that split a numeric column into a few equal-sized blocks per shuffle partition."""
    num_blocks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.approxQuantile(
        column, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )


def with_row_number(rows: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Add a 1-based row number in the current order (e.g. after ``orderBy``) without moving rows to one partition.

    Rows are numbered within their partitions and materialized, which keeps the order stable across task
    retries. Only one count per partition enters the window that computes the offsets.
    """
    materialized_df = materialize(rows.withColumn("_id", monotonically_increasing_id()))
    indexed_df = materialized_df.withColumn(
        "_partition", shiftright("_id", _ROW_POSITION_BITS)
    )
    partition_offset = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    offsets_df = (
        indexed_df.groupBy("_partition")
        .count()
        .select("_partition", partition_offset.alias("_offset"))
    )
    row_number = col("_offset") + col("_id") % 2**_ROW_POSITION_BITS + 1
    return indexed_df.join(broadcast(offsets_df), "_partition").select(
        row_number.alias(output_col), *rows.columns
    )


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *value_cols)).alias("_picked")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_picked.{name}" for name in rows.columns)
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    block_order: Column,
    row_order: Sequence[Column | str],
    column: str,
    agg_func: Callable,
    combine_func: Callable,
) -> DataFrame:
    """Replace ``column`` with its running aggregate, computed within each ``_block`` and then across blocks."""
    block_keys = [*keys, "_block"]
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(block_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*row_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_aggs_df = (
        rows.groupBy(*block_keys)
        .agg(agg_func(column).alias(column))
        .select(
            *block_keys,
            agg_func(column).over(preceding_blocks_window).alias("_carried"),
        )
    )
    return (
        rows.withColumn(column, agg_func(column).over(running_window))
        .join(prefix_aggs_df, block_keys)
        .withColumn(column, combine_func(column, "_carried"))
        .drop("_block", "_carried")
    )
