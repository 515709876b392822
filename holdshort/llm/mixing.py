"""Mix sources to target weights using pivotal dependent rounding.

If a source's target is 1.4 times its size, every document gets one copy, plus a second with probability 0.4.
Independent sampling would miss the target by many documents. Instead, expected word counts (masses) are
randomly transferred between two fractional documents until one is fully rounded up or down, which preserves
each inclusion probability and the total mass. The document that is still fractional is paired with the next.
Rounding runs as a tree reduction: each node rounds all but one of its documents and passes that one to its
parent, so a source of any size is distributed across tasks and ends within half a document of its target.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from holdshort.llm.columns import temp_column_name, uniform, word_count
from holdshort.llm.tasks import Batches, map_batches, split_batches_by_key
from holdshort.operators.joins import broadcast_if_small
from holdshort.operators.ordering import with_row_number
from holdshort.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

MAX_COPIES = 3
FAN_IN = 4096


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to rows with ``doc_id``, ``text`` and ``source``.

    Sizes are in words. ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a
    sequence assigned round-robin to the sources in code point order. Targets split ``share`` of the total word
    count by weight, capped at ``max_copies`` times the source size; any excess is redistributed to other sources.

    A null source is treated as its own source and sorts last. Null texts and texts without words get no copies.
    Rows that match on all three columns get the same number of copies; null ids are valid. The result depends
    only on the rows and ``seed``, not on row order or partitioning. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree needs at least two children")
    source = col("source").cast("string")
    unit_hash = xxhash64("doc_id", "text")
    doc_sizes = docs.select(
        source.alias("source"),
        unit_hash.alias("unit"),
        word_count("text").alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy("source", "unit").agg(
            F.max("size").alias("size"), F.sum("size").alias("words")
        )
    )
    sources = _with_targets(_aggregate_sources(units, weights), share, max_copies)
    units_with_targets = units.join(
        broadcast_if_small(sources), col("source").eqNullSafe(col("name"))
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    leaves = units_with_targets.select(
        "source_no",
        pmod("unit", ceil(col("n_units") / fan_in)).alias("node"),
        "words",
        ((rate - floor(rate)) * col("words")).alias("mass"),
        struct(
            "source",
            "unit",
            "size",
            "source_size",
            "target",
            floor(rate).alias("copies"),
        ).alias("plan"),
    )
    [(max_units,)] = sources.agg(F.max("n_units")).collect()
    extra_copy = (2 * col("mass") > col("words")).cast("int")
    final_plan = col("plan").withField(
        "copies", (col("plan.copies") + extra_copy).cast("int")
    )
    plan_col = temp_column_name("plan")
    unit_col = temp_column_name("unit")
    plans = _tree_reduce_masses(leaves, max_units or 0, fan_in, seed).select(
        final_plan.alias(plan_col)
    )
    # Hash before the join so the text column is not shuffled unless the caller needs it.
    join_condition = (col(unit_col) == col(plan_col)["unit"]) & source.eqNullSafe(
        col(plan_col)["source"]
    )
    joined = docs.withColumn(unit_col, unit_hash).join(plans, join_condition)
    new_columns = {
        name: col(plan_col)[name]
        for name in ("size", "source_size", "target", "copies")
    }
    return joined.withColumns(new_columns).drop(plan_col, unit_col)


def mix_corpus(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row, unchanged, by the number of copies :func:`plan_mix` assigns it with these options."""
    planned = plan_mix(
        docs.select("doc_id", "text", "source", struct("*").alias("row")),
        weights,
        **options
    )
    return planned.select(inline(array_repeat("row", col("copies"))))


def pivot(masses: list[float], capacities: list[int], draws: list[float]) -> int:
    """Round masses pairwise, in place, until all but one are 0 or at capacity; return the remaining index."""
    pivot_idx = 0
    for idx in range(1, len(masses)):
        total = masses[pivot_idx] + masses[idx]
        lower = max(0.0, total - capacities[idx])
        upper = min(total, capacities[pivot_idx])
        pivot_gains = draws[idx] * (upper - lower) < masses[pivot_idx] - lower
        receiver, donor = (pivot_idx, idx) if pivot_gains else (idx, pivot_idx)
        masses[receiver] = float(min(total, capacities[receiver]))
        masses[donor] = total - masses[receiver]
        pivot_idx = donor if masses[receiver] == capacities[receiver] else receiver
    return pivot_idx


def _aggregate_sources(units: DataFrame, weights: Weights) -> DataFrame:
    totals = units.groupBy(col("source").alias("name")).agg(
        F.sum("words").alias("source_size"), count("*").alias("n_units")
    )
    return materialize(
        with_row_number(totals.orderBy(asc_nulls_last("name")), "source_no")
    ).withColumn("weight", _source_weight(weights))


def _source_weight(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if not isinstance(weights, Mapping):
        return get(lit(values), ((col("source_no") - 1) % len(values)).cast("int"))
    weight_cases = (
        when(col("name").eqNullSafe(name), value)
        for name, value in zip(weights, values)
    )
    return coalesce(*weight_cases, lit(0.0))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    cap = col("source_size") * max_copies
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        remaining_words = F.sum(
            share * col("source_size") - when(is_capped, cap).otherwise(0)
        )
        [(next_level,)] = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).collect()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), level * weight)
            )
        level = next_level


def _tree_reduce_masses(
    pending: DataFrame, max_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Round ``mass`` one tree level at a time. Large documents go first, so the unrounded one tends to be small."""
    rounded_levels = []
    while True:
        partitioned = (
            pending.withColumn(
                "draw", uniform("plan.unit", lit(seed), lit(len(rounded_levels)))
            )
            .repartition("source_no", "node")
            .sortWithinPartitions("source_no", "node", desc("words"), "plan.unit")
        )
        reduced = materialize(
            map_batches(
                partitioned, _reduce_nodes, pending.withColumn("open", lit(True)).schema
            )
        )
        if fan_in ** (len(rounded_levels) + 1) >= max_units:
            return reduce(DataFrame.unionByName, rounded_levels, reduced)
        rounded_levels.append(reduced.filter(~col("open")))
        pending = (
            reduced.filter("open")
            .drop("open")
            .withColumn("node", floor(col("node") / fan_in))
        )


def _reduce_nodes(batches: Batches) -> Batches:
    for _, keyed_batches in groupby(
        split_batches_by_key(batches, "source_no", "node"), itemgetter(0)
    ):
        node = pa.Table.from_batches(batch for _, batch in keyed_batches)
        masses = node["mass"].to_pylist()
        pivot_idx = pivot(masses, node["words"].to_pylist(), node["draw"].to_pylist())
        node = node.drop_columns("draw").set_column(
            node.column_names.index("mass"), "mass", pa.array(masses)
        )
        yield from node.append_column(
            "open", pa.array(idx == pivot_idx for idx in range(len(node)))
        ).to_batches()
