"""Grid-based spatial joins of positions with airports and with other positions."""

import inspect
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    array_size,
    asin,
    coalesce,
    col,
    collect_list,
    cos,
    explode,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    nanvl,
    octet_length,
    pmod,
    posexplode,
    radians,
    sequence,
    sin,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from holdshort.functions.geo import (
    EARTH_RADIUS_KM,
    BoundingBox,
    haversine,
    haversine_to_km,
    position_struct,
)
from holdshort.functions.numeric import is_finite
from holdshort.operators.joins import BROADCAST_LIMIT_BYTES
from holdshort.settings import DEFAULT_RADIUS_KM
from holdshort.workspace import checkpoint

# Pads each airport's radius by a few centimetres, so that rounding never excludes a boundary cell.
_MARGIN_RADIANS = 1e-8
# Size of one airport entry in a grid cell, excluding its ICAO code.
_ENTRY_BYTES = 72
# Generated code for a longer list would exceed the JVM's method size limit for JIT compilation.
_MAX_UNROLLED_LENGTH = 8
# Wider cells replicate fewer boundary rows, but each task holds more rows in memory.
_RADII_PER_CELL = 16
_COMPARISONS_PER_BATCH = 2**16
ROWS_PER_GROUP = 20_000

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def filter_boxes(rows: DataFrame, boxes: Sequence[BoundingBox]) -> DataFrame:
    """Keep rows inside any bounding box and add ``box_no``, the 1-based index of the first matching box."""
    if not boxes:
        raise ValueError("at least one bounding box is needed")
    conditions = [box.contains(col("latitude"), col("longitude")) for box in boxes]
    box_no = coalesce(
        *(when(condition, i) for i, condition in enumerate(conditions, start=1))
    )
    return rows.filter(reduce(or_, conditions)).withColumn("box_no", box_no)


class AirportIndex:
    """Grid index that finds the airports whose radius covers a position, without shuffling the positions.

    Each airport is indexed under every grid cell that its coverage area intersects, so a lookup is one
    equi-join on the position's cell plus a distance check against a few candidates. Nothing is aggregated
    on the position side, so the same lookup works on streams. The grid is broadcast if its estimated size is
    small enough; otherwise a sort-merge join is used, and adaptive query execution splits skewed hub cells.

    Args:
        airports: DataFrame with ``icao_code``, ``latitude`` and ``longitude``.
        radius_km: Each airport's coverage radius.
        priority: Tie-breaker for equidistant airports, lowest first; remaining ties are broken by ICAO code.
        cells_around: Number of cells per 360 degrees of longitude. Cells about one radius wide work best.
    """

    def __init__(
        self,
        airports: DataFrame,
        radius_km: Column,
        priority: Column | None = None,
        cells_around: int = 720,
        broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    ):
        self._cells_around = cells_around
        angular_radius = least(radius_km / EARTH_RADIUS_KM, lit(math.pi))
        valid_airports_df = airports.filter(
            (F.abs("latitude") <= 90) & is_finite("longitude") & (radius_km >= 0)
        )
        entry = struct(
            (lit(0) if priority is None else priority).alias("priority"),
            "icao_code",
            "latitude",
            "longitude",
            (sin(angular_radius * 0.5) ** 2).alias("rim"),
        )
        airports_by_cell = self._list_under_cells(
            valid_airports_df, angular_radius + _MARGIN_RADIANS
        ).groupBy("_cell")
        cell_bytes = F.sum(octet_length("icao_code") + _ENTRY_BYTES).alias("_bytes")
        grid_df = checkpoint(
            airports_by_cell.agg(
                sort_array(collect_list(entry)).alias("_listed"), cell_bytes
            )
        )
        [(grid_bytes, max_candidates)] = (
            grid_df.agg(F.sum("_bytes"), F.max(array_size("_listed")))
            .fillna(1)
            .collect()
        )
        self._grid = grid_df.drop("_bytes").hint(
            "broadcast" if grid_bytes <= broadcast_limit_bytes else "merge"
        )
        self._haversines = _haversines_to_candidates(max_candidates)

    @classmethod
    def tracked(
        cls, airports: DataFrame, radius_km: float = DEFAULT_RADIUS_KM
    ) -> "AirportIndex":
        """Index the tracked airports with a shared radius, breaking ties by lowest ``tracked_ordinal``."""
        tracked_df = airports.filter(col("tracked_ordinal").isNotNull())
        return cls(tracked_df, lit(radius_km), priority=col("tracked_ordinal"))

    @classmethod
    def worldwide(cls, airports: DataFrame) -> "AirportIndex":
        """Index every airport with its own radius, falling back to the default."""
        default_radius = lit(DEFAULT_RADIUS_KM)
        return cls(
            airports, coalesce(nanvl("radius_km", default_radius), default_radius)
        )

    def nearest(self, rows: DataFrame, keep_uncovered: bool = False) -> DataFrame:
        """Add the nearest covering airport as ``airport_icao`` and its unrounded distance as ``airport_km``.

        ``covering`` is the number of airports that cover the row. Unmatched rows are dropped, or
        kept with nulls if ``keep_uncovered`` is set.
        """
        min_haversine = array_min("_haversines")
        # Candidates are sorted by priority, so taking the first at the minimum distance breaks ties.
        nearest_index = array_position("_haversines", min_haversine).cast("int") - 1
        nearest_airport = struct(
            get("_listed", nearest_index)["icao_code"].alias("airport_icao"),
            haversine_to_km(min_haversine).alias("airport_km"),
            array_size(array_remove("_haversines", math.inf))
            .cast("long")
            .alias("covering"),
        )
        # Using a generator stops the optimizer from duplicating the lookup in downstream filters on its result.
        inline_func = inline_outer if keep_uncovered else inline
        candidates_df = self._measure(rows, "left" if keep_uncovered else "inner")
        return candidates_df.select(
            *rows.columns,
            inline_func(when(min_haversine < math.inf, array(nearest_airport))),
        )

    def covering(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and covering ``airport_icao``."""
        return (
            self._measure(rows, "inner")
            .select(
                "*", posexplode("_listed.icao_code").alias("_place", "airport_icao")
            )
            .filter(get("_haversines", "_place") < math.inf)
            .select(*rows.columns, "airport_icao")
        )

    def _measure(self, rows: DataFrame, how: str) -> DataFrame:
        cell_id = self._cell(self._step(col("latitude")), self._step(col("longitude")))
        return (
            rows.withColumn("_cell", cell_id)
            .join(self._grid, "_cell", how)
            .withColumn("_haversines", self._haversines)
        )

    def _list_under_cells(
        self, airports: DataFrame, angular_radius: Column
    ) -> DataFrame:
        """Explode each airport into the grid cells of its coverage area's minimum bounding box.

        An area that contains a pole spans all longitudes; cells wrap at the antimeridian.
        """
        latitude = col("latitude")
        longitude = col("longitude") % 360
        half_height = F.degrees(angular_radius)
        half_width = when(F.abs(latitude) + half_height >= 90, 180.0).otherwise(
            F.degrees(
                asin(least(sin(angular_radius) / cos(radians(latitude)), lit(1.0)))
            )
        )
        south = self._step(greatest(latitude - half_height, lit(-90.0)))
        north = self._step(least(latitude + half_height, lit(90.0)))
        west = self._step(longitude - half_width)
        east = least(
            self._step(longitude + half_width), west + (self._cells_around - 1)
        )
        return (
            airports.withColumn("_row", explode(sequence(south, north)))
            .withColumn("_column", explode(sequence(west, east)))
            .withColumn("_cell", self._cell(col("_row"), col("_column")))
        )

    def _step(self, degrees: Column) -> Column:
        return floor(degrees * (self._cells_around / 360))

    def _cell(self, grid_row: Column, grid_column: Column) -> Column:
        return grid_row * self._cells_around + pmod(
            grid_column, lit(self._cells_around)
        )


@cache
def _haversines_to_candidates(longest_list: int) -> Column:
    """Build an array of haversines from the row's position to each candidate airport; infinity if out of range."""

    def compute_haversine(airport: Column) -> Column:
        value = haversine(position_struct(), airport)
        return when(value <= airport["rim"], value).otherwise(math.inf)

    if longest_list > _MAX_UNROLLED_LENGTH:
        return transform("_listed", compute_haversine)
    # Spark interprets higher-order functions; the unrolled loop uses codegen and runs several times faster.
    return array(*(compute_haversine(get("_listed", i)) for i in range(longest_list)))


def pairs_within(
    rows: DataFrame,
    keys: Sequence[str],
    reaches: Mapping[str, float],
    summarize: Callable[[pa.Table, Pairs], pa.Table],
    schema: str,
    order_by: str,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Self-join distinct rows that share ``keys`` and are within the search radius on each axis, including self-pairs.

    The pair count grows quadratically with density, so pairs are never shuffled or stored. Rows are partitioned by
    grid cell, with boundary rows replicated to neighbouring cells, and the task that finds the pairs aggregates them.

    Args:
        rows: Input with no nulls in the key or axis columns. It is counted first, so it should be cheap to scan.
        reaches: Maps each numeric axis column to its search radius.
        summarize: Builds rows matching ``schema`` from a group's rows and their pairs, passed as sorted batches of
            (query, neighbour) row indices. All pairs for a query row are in one batch of one group.
        order_by: The column that a group's rows are sorted by before indexing.
        rows_per_group: Target group size; does not affect which pairs are found.
    """
    columns = rows.columns

    def summarize_group(group_table: pa.Table) -> pa.Table:
        distinct_table = group_table.group_by(columns, use_threads=False).aggregate(
            [("_at_home", "any")]
        )
        sorted_table = distinct_table.sort_by(order_by).combine_chunks()
        key_ids = np.zeros(len(sorted_table), np.int64)
        for key in keys:
            key_ids = dense_ranks(
                pa.array(key_ids * len(sorted_table) + dense_ranks(sorted_table[key]))
            )
        # Treat the integer key ID as an extra axis with radius 0.5, so rows with different keys never match.
        points = np.array(
            [key_ids, *(sorted_table[axis].to_numpy() for axis in reaches)], dtype=float
        )
        query_indices = np.flatnonzero(sorted_table["_at_home_any"].to_numpy())
        return summarize(
            sorted_table,
            _find_pairs_within_radius(
                points, np.array([0.5, *reaches.values()])[:, None], query_indices
            ),
        )

    # Pickle the modules by value, so executors do not need this package installed.
    for func in (pairs_within, summarize):
        cloudpickle.register_pickle_by_value(inspect.getmodule(func))
    replicated_df = _replicate_to_neighbour_cells(
        rows, keys, reaches, groups=rows.count() // rows_per_group + 1
    )
    return replicated_df.groupBy("_group").applyInArrow(summarize_group, schema)


def dense_ranks(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the 0-based dense rank of each value, with nulls first."""
    return (
        pc.rank(values, null_placement="at_start", tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
        - 1
    )


def _replicate_to_neighbour_cells(
    rows: DataFrame, keys: Sequence[str], reaches: Mapping[str, float], groups: int
) -> DataFrame:
    """Replicate each row to the ``_group`` of every cell within its search radius; ``_at_home`` marks its own cell."""
    cell_cols = {axis: f"_{axis}_cell" for axis in reaches}

    def get_cell_index(axis: str, offset_radii: int) -> Column:
        return floor((col(axis) / reaches[axis] + offset_radii) / _RADII_PER_CELL)

    replicated_df = rows
    for axis in reaches:
        replicated_df = replicated_df.withColumn(
            cell_cols[axis],
            explode(sequence(get_cell_index(axis, -1), get_cell_index(axis, 1))),
        )
    is_own_cell = reduce(
        and_, (col(cell_cols[axis]) == get_cell_index(axis, 0) for axis in reaches)
    )
    group_id = pmod(xxhash64(*keys, *cell_cols.values()), lit(groups))
    return replicated_df.select(
        *rows.columns, group_id.alias("_group"), is_own_cell.alias("_at_home")
    )


def _find_pairs_within_radius(
    points: np.ndarray, reaches: np.ndarray, query_indices: np.ndarray
) -> Pairs:
    """Yield (query, neighbour) index batches, bisecting the query points on their widest axis to limit comparisons."""
    stack = [(query_indices, np.arange(points.shape[1]))] if len(query_indices) else []
    while stack:
        batch_indices, candidate_indices = stack.pop()
        query_points = points.take(batch_indices, axis=1)
        candidate_points = points.take(candidate_indices, axis=1)
        lower = query_points.min(axis=1, keepdims=True)
        upper = query_points.max(axis=1, keepdims=True)
        candidate_indices = candidate_indices[
            (
                (candidate_points >= lower - reaches)
                & (candidate_points <= upper + reaches)
            ).all(axis=0)
        ]
        if (
            len(batch_indices) > 1
            and len(batch_indices) * len(candidate_indices) > _COMPARISONS_PER_BATCH
        ):
            mid = len(batch_indices) // 2
            order = np.argpartition(
                query_points[np.argmax(upper / reaches - lower / reaches)], mid
            )
            stack += [
                (np.sort(batch_indices[half]), candidate_indices)
                for half in (order[:mid], order[mid:])
            ]
        else:
            candidate_points = points.take(candidate_indices, axis=1)[:, None, :]
            within_radius = (
                candidate_points >= (query_points - reaches)[:, :, None]
            ) & (candidate_points <= (query_points + reaches)[:, :, None])
            query_pos, candidate_pos = np.divmod(
                np.flatnonzero(within_radius.all(axis=0)), len(candidate_indices)
            )
            yield batch_indices[query_pos], candidate_indices[candidate_pos]
