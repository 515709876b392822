"""Branches: the processing steps that the congestion job fans each micro-batch out to.

A watermark would drop late messages, and without one Spark's state store grows without bound. Each branch
therefore keeps its state in tables partitioned by event time. A batch reads only the partitions near its
own time range, so older state is not read unless a late message needs it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from pyspark.sql.types import StructType

from holdshort.operators.joins import broadcast_if_small
from holdshort.settings import Settings
from holdshort.sinks.store import Store, Table
from holdshort.workspace import materialize


@dataclass(frozen=True)
class Batch:
    """The observations in one micro-batch, with their minimum and maximum event times."""

    observations: DataFrame
    earliest: datetime
    latest: datetime
    settings: Settings
    pass_no: int | None = None

    @property
    def storable(self) -> DataFrame:
        """The observations that satisfy the constraints of the per-aircraft tables."""
        return self.observations.filter(col("reject_reason").isNull())


@dataclass(frozen=True)
class Branch:
    """A processing step that applies a micro-batch to a set of tables.

    Attributes:
        results: Output tables for downstream consumers.
        state: Internal state tables, whose old partitions can be dropped.
        cleared_by_rewind: State tables cleared on rewind, so they never mix two passes over the same messages.
    """

    apply: Callable[[Store, Batch], None]
    results: tuple[Table, ...] = ()
    state: tuple[Table, ...] = ()
    cleared_by_rewind: tuple[Table, ...] = ()

    def then(self, next_branch: "Branch") -> "Branch":
        """Return a branch that runs this branch and then ``next_branch``, which sees this branch's writes."""

        def apply_both(store: Store, batch: Batch) -> None:
            self.apply(store, batch)
            next_branch.apply(store, batch)

        return Branch(
            apply_both,
            self.results + next_branch.results,
            self.state + next_branch.state,
            self.cleared_by_rewind + next_branch.cleared_by_rewind,
        )


def get_earliest_change_per_key(
    df: DataFrame, keys: Sequence[str], time_column: str = "ts"
) -> DataFrame:
    """Return each key with its earliest timestamp as ``since``, materialized for reuse across joins."""
    return broadcast_if_small(
        materialize(df.groupBy(*keys).agg(F.min(time_column).alias("since")))
    )


def write_diff(store: Store, table: Table, before: DataFrame, after: DataFrame) -> None:
    """Replace the stored rows ``before`` with ``after``, writing only inserts, updates and tombstones."""
    value_columns = [
        name
        for name in StructType.fromDDL(table.schema).names
        if name not in (*table.key, table.withdrawn_if)
    ]
    old = before.select(*table.key, struct(*value_columns).alias("old"))
    new = after.select(*table.key, struct(*value_columns).alias("new"))
    grouped = old.unionByName(new, allowMissingColumns=True).groupBy(*table.key)
    changed = grouped.agg(F.max("old").alias("old"), F.max("new").alias("new")).filter(
        "old IS DISTINCT FROM new"
    )
    upsert_columns = {"row": coalesce("new", "old"), table.withdrawn_if: isnull("new")}
    store.upsert(
        table,
        changed.withColumns(upsert_columns).select(
            *table.key, "row.*", table.withdrawn_if
        ),
    )
