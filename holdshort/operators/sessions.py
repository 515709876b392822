"""Sessionization: split each key's rows into sessions wherever the inactivity gap exceeds a limit.

Rows are pre-aggregated into *spans*, one per key and time slice. A slice is never longer than the
gap, so it cannot contain a session boundary. Only spans enter the per-key window, and their number
depends on the time range covered, not on the key's row count.

Each span has ``first`` and ``last`` structs, whose leading fields are ``ts`` and ``seq``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from holdshort.functions.times import floor_time, micros, micros_between
from holdshort.operators.ordering import EVENT_ORDER, get_slice_duration


@dataclass(frozen=True)
class SessionSpec:
    """Defines how rows are sessionized and which aggregates are computed per session.

    Attributes:
        keys: Columns to partition sessions by.
        gap: Maximum time between consecutive rows of the same session.
        columns: Columns to retain from the first and last row, in addition to ``ts`` and ``seq``.
        steps: Named deltas between consecutive rows, such as distance, summed per session.
            If any are set, rows are deduplicated by ``seq``.
        peaks: Named expressions whose maximum is computed per session.
    """

    keys: Sequence[str]
    gap: timedelta
    columns: Sequence[str] = ()
    steps: Mapping[str, Callable[[Column, Column], Column]] = field(
        default_factory=dict
    )
    peaks: Mapping[str, Column] = field(default_factory=dict)

    @property
    def slice_length(self) -> timedelta:
        """The maximum duration of a span."""
        return min(self.gap, get_slice_duration())

    def slice(self) -> Column:
        """Return a row's time slice, used as a join key to its span."""
        return floor_time("ts", self.slice_length)

    def of(self, df: DataFrame) -> DataFrame:
        """Return one row per session with the keys, ``first``, ``last``, ``reports``, step totals and peaks."""
        sum_exprs = [F.sum(name).alias(name) for name in ("reports", *self.steps)]
        return self.merge(
            self.spans(df),
            *sum_exprs,
            *(F.max(name).alias(name) for name in self.peaks),
        )

    def spans(self, df: DataFrame) -> DataFrame:
        """Aggregate rows into one span per key and ``slice``."""
        return (
            self._sliced(df)
            .groupBy(*self.keys, "slice")
            .agg(
                F.min(self._point()).alias("first"),
                F.max(self._point()).alias("last"),
                count("*").alias("reports"),
                *(F.sum(name).alias(name) for name in self.steps),
                *(F.max(expr).alias(name) for name, expr in self.peaks.items()),
            )
        )

    def link(self, spans_df: DataFrame) -> DataFrame:
        """Assign each span a ``session_start`` and add the deltas from the session's previous span to its steps.

        Spans may overlap only if ``steps`` is empty.
        """
        span_start = col("first.ts")
        span_window = self._span_order()
        max_previous_end = F.max("last.ts").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = coalesce(
            micros_between(max_previous_end, span_start) <= micros(self.gap), lit(False)
        )
        adjusted_steps = {
            name: col(name)
            + when(
                col("_continues"), step_func(col("_before"), col("first"))
            ).otherwise(0)
            for name, step_func in self.steps.items()
        }
        session_start = F.max(when(~col("_continues"), span_start)).over(
            span_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            spans_df.withColumns(
                {
                    "_continues": continues_session,
                    "_before": lag("last").over(span_window),
                }
            )
            .withColumns({"session_start": session_start, **adjusted_steps})
            .drop("_continues", "_before")
        )

    def merge(self, spans_df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Merge spans that are at most ``gap`` apart. The result can be merged again."""
        return (
            self.link(spans_df)
            .groupBy(*self.keys, "session_start")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), *agg_exprs)
            .drop("session_start")
        )

    def running_totals(self, df: DataFrame, open_sessions_df: DataFrame) -> DataFrame:
        """Add each row's ``session_start`` and the running total of each step within its session.

        ``open_sessions_df`` holds sessions that may be continued, as spans with their step totals.
        They must end before all rows in ``df``.
        """
        spans_df = self.link(
            self.spans(df).unionByName(open_sessions_df, allowMissingColumns=True)
        )
        running_window = self._span_order("session_start").rowsBetween(
            Window.unboundedPreceding, 0
        )
        slice_end_totals = struct(
            *(F.sum(name).over(running_window).alias(name) for name in self.steps)
        )
        descending_window = Window.partitionBy(*self.keys, "slice").orderBy(
            *map(desc, EVENT_ORDER)
        )
        later_rows_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            self._sliced(df)
            .withColumns(
                {
                    name: zeroifnull(F.sum(name).over(later_rows_window))
                    for name in self.steps
                }
            )
            .join(
                spans_df.select(
                    *self.keys, "slice", "session_start", slice_end_totals.alias("_end")
                ),
                [*self.keys, "slice"],
            )
            .withColumns({name: col(f"_end.{name}") - col(name) for name in self.steps})
            .select(*df.columns, "session_start", *self.steps)
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice. If ``steps`` is set, also deduplicate and add row-to-row deltas within the slice."""
        sliced_df = df.withColumn("slice", self.slice())
        if not self.steps:
            return sliced_df
        slice_window = Window.partitionBy(*self.keys, "slice").orderBy(*EVENT_ORDER)
        deltas = {
            name: zeroifnull(step_func(col("_before"), self._point()))
            for name, step_func in self.steps.items()
        }
        lagged_df = sliced_df.withColumn(
            "_before", lag(self._point()).over(slice_window)
        )
        return lagged_df.filter("_before.seq IS DISTINCT FROM seq").withColumns(deltas)

    def _point(self) -> Column:
        return struct(*EVENT_ORDER, *self.columns)

    def _span_order(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy("first", "last")
