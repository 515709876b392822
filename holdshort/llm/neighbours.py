"""Approximate maximum inner product search using stable random projections indexed by a kd-tree.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product minimises the distance.
A Gaussian matrix projects them to a low-dimensional space, where each squared distance is the true one times a
chi-square variable. A search fetches projected neighbours in batches and scores them on the full vectors. It
stops once that distribution makes it unlikely that a more distant candidate would improve the results.

The top of the tree is fitted on a bounded sample and partitions the table into cells; oversized cells are split
across several shards. Tasks build the lower levels of the tree per shard. Each query first searches one shard
of its own cell, and then only the shards whose cells the stopping criterion cannot prune.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    sqrt,
    zeroifnull,
)

from holdshort.llm.columns import uniform
from holdshort.llm.kdtree import KdTree, PointTree, squared_norms
from holdshort.llm.tasks import Batches, map_batches, split_batches_by_key
from holdshort.workspace import materialize

PROJECTED_DIMENSIONS = 12
CONFIDENCE = 0.95
SHARD_ROWS = 16_384
MAX_DEPTH = 10
SAMPLE_PER_CELL = 64
# Keeps exact duplicates of a query within the search radius despite floating-point error.
_ROUNDING_SLACK = 1e-12
_ROUTED_PER_BATCH = 16_384


@dataclass(frozen=True)
class Projection:
    """Projects vectors with norms up to ``max_norm``, and queries of any norm, to a low-dimensional space."""

    matrix: np.ndarray
    max_norm: float

    def unpack(self, vectors: pa.Array) -> np.ndarray:
        """Convert Arrow lists to matrix rows, zero-padded or truncated to the length of the longest indexed vector."""
        lengths = vectors.value_lengths().to_numpy()
        width = len(self.matrix) - 1
        rows = np.zeros((len(vectors), lengths.max(initial=width)))
        rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        return rows[:, :width]

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Map indexed vectors onto the unit sphere and project them."""
        scaled = vectors / self.max_norm
        return (
            np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - squared_norms(scaled)))])
            @ self.matrix
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Normalise query vectors and project them."""
        return (queries / _norms(queries)[:, None]) @ self.matrix[:-1]


@dataclass(frozen=True)
class _ShardLayout:
    """The top levels of the tree. Cell ``c`` owns shards ``range(first_shards[c], first_shards[c + 1])``."""

    projection: Projection
    cells: KdTree
    first_shards: np.ndarray

    def shard_of(self, points: np.ndarray, draws: np.ndarray) -> np.ndarray:
        cells = self.cells.box_of(points)
        return self.first_shards[cells] + (
            draws * np.diff(self.first_shards)[cells]
        ).astype(int)


class ProjectionIndex:
    """A nearest neighbour index over the valid rows of a table with an integer id and a vector column.

    Rows are skipped if their id is null, or their vector is null, empty, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored. The top of the tree has at most ``2**MAX_DEPTH`` cells and is fitted on a sample
    of about ``SAMPLE_PER_CELL`` rows per cell, capped at twice that size.
    """

    def __init__(
        self,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        dimensions: int = PROJECTED_DIMENSIONS,
        shard_rows: int = SHARD_ROWS,
        seed: int = 0,
    ):
        self._columns = key, vector
        valid_df = materialize(_filter_valid_vectors(vectors, key, vector))
        [(n_rows, width, max_norm)] = valid_df.agg(
            count("*"), F.max(F.size("vector")), F.max("norm")
        ).collect()
        matrix = np.random.default_rng(seed).standard_normal(
            ((width or 0) + 1, dimensions)
        )
        layout = _build_shard_layout(
            valid_df, n_rows, Projection(matrix, max_norm or 1.0), shard_rows
        )
        self._layout = vectors.sparkSession.sparkContext.broadcast(layout)
        self._rows = _with_shards(valid_df, self._layout, Projection.of_vectors)

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = CONFIDENCE,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return the top ``k`` matches per valid query: ``query_id``, 1-based ``rank``, the row's id and ``score``.

        The score is the double-precision inner product of the original vectors; ties go to the smaller id.
        Each true neighbour is found with probability at least ``confidence``; 1 makes the search exhaustive.
        A query with fewer than ``k`` candidates returns them all. The result is empty if there are no
        candidates or no queries.
        """
        layout_bc = self._layout
        radius_scale = chi_square_quantile(
            confidence, layout_bc.value.projection.matrix.shape[1]
        )
        schema = "id long, vector array<double>, shard int, ids array<long>, scores array<double>"

        def search_shards(routed_queries: DataFrame) -> DataFrame:
            combined = self._rows.withColumn("asks", lit(False)).unionByName(
                routed_queries.withColumn("asks", lit(True)), allowMissingColumns=True
            )
            partitioned = combined.repartitionById(
                int(layout_bc.value.first_shards[-1]), "shard"
            ).sortWithinPartitions("asks")
            return map_batches(
                partitioned,
                lambda batches: _search_shard(
                    batches, layout_bc, k, radius_scale, skip_own_id
                ),
                schema,
            )

        sharded_queries = _with_shards(
            _filter_valid_vectors(queries, *self._columns),
            layout_bc,
            Projection.of_queries,
        )
        empty_results = {
            "ids": array().cast("array<long>"),
            "scores": array().cast("array<double>"),
        }
        first_pass = materialize(
            search_shards(sharded_queries.withColumns(empty_results))
        )
        second_pass = search_shards(
            map_batches(
                first_pass,
                lambda batches: _route_to_other_shards(
                    batches, layout_bc, k, radius_scale
                ),
                schema,
            )
        )
        hits = first_pass.union(second_pass).select(
            "id", inline(arrays_zip("ids", "scores"))
        )
        hits = hits.toDF("query_id", "id", "score")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        ranked = hits.select(
            "query_id", rank.alias("rank"), col("id").alias(self._columns[0]), "score"
        )
        return ranked.filter(col("rank") <= k)

    def recall(
        self, queries: DataFrame, k: int, confidence: float = CONFIDENCE
    ) -> float:
        """Return recall@k against an exhaustive search, or 1 if there are no true neighbours."""
        join_keys = ["query_id", self._columns[0]]
        hits = self.search(queries, k, confidence).select(
            *join_keys, lit(1).alias("found")
        )
        [(recall,)] = (
            self.search(queries, k, 1.0)
            .join(hits, join_keys, "left")
            .agg(avg(zeroifnull("found")))
            .collect()
        )
        return 1.0 if recall is None else recall


@cache
def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile by bisection on the series expansion of the CDF."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        half_mid = (low + high) / 4
        powers = (degrees / 2 + term for term in range(int(high) + 100))
        cdf = sum(
            math.exp(power * math.log(half_mid) - half_mid - math.lgamma(power + 1))
            for power in powers
        )
        low, high = (2 * half_mid, high) if cdf < probability else (low, 2 * half_mid)
    return high


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(squared_norms(vectors)), np.finfo(float).tiny)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Keep rows with a non-null id and a finite, positive norm, deduplicated by id.

    The norm check also rejects null components, which make the norm null, and NaN, which Spark orders above infinity.
    """
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    typed_df = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    valid_df = typed_df.filter(col("id").isNotNull() & (norm > 0) & (norm < math.inf))
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumns({"norm": norm, "draw": uniform("id")})
    )


def _build_shard_layout(
    df: DataFrame, n_rows: int, projection: Projection, shard_rows: int
) -> _ShardLayout:
    depth = min(MAX_DEPTH, (n_rows // shard_rows).bit_length())
    sample_size = SAMPLE_PER_CELL * 2**depth
    sample = (
        df.filter(col("draw") * n_rows < sample_size)
        .orderBy("draw")
        .limit(2 * sample_size)
        .toArrow()
    )
    cells = KdTree(
        projection.of_vectors(projection.unpack(sample["vector"].combine_chunks())),
        depth,
    )

    def count_rows_per_cell(batches: Batches) -> Batches:
        for batch in batches:
            cell_ids = cells.box_of(
                projection.of_vectors(projection.unpack(batch["vector"]))
            )
            yield pa.record_batch(
                list(np.unique(cell_ids, return_counts=True)), ["cell", "n"]
            )

    cell_counts = (
        map_batches(df.select("vector"), count_rows_per_cell, "cell long, n long")
        .groupBy("cell")
        .sum("n")
    )
    shards_per_cell = np.ones(len(cells), int)
    for cell, size in cell_counts.collect():
        shards_per_cell[cell] = math.ceil(size / shard_rows)
    return _ShardLayout(projection, cells, np.append(0, shards_per_cell.cumsum()))


def _with_shards(df: DataFrame, layout_bc: Broadcast, project: Callable) -> DataFrame:
    """Assign each row to a shard of the cell that contains its projected vector."""

    def assign_shards(batches: Batches) -> Batches:
        projection = layout_bc.value.projection
        for batch in batches:
            points = project(projection, projection.unpack(batch["vector"]))
            shards = layout_bc.value.shard_of(points, batch["draw"].to_numpy())
            yield batch.select(["id", "vector"]).append_column(
                "shard", pa.array(shards, pa.int32())
            )

    return map_batches(df, assign_shards, "id long, vector array<double>, shard int")


def _squared_search_radius(
    scores: np.ndarray, k: int, max_score: float, radius_scale: float
) -> float:
    """Return the stopping threshold: the squared projected radius expected to cover rows that beat the k-th score."""
    if len(scores) < k:
        return math.inf
    return radius_scale * (
        max(0.0, 2 - 2 * scores[k - 1] / max_score) + _ROUNDING_SLACK
    )


def _route_to_other_shards(
    batches: Batches, layout_bc: Broadcast, k: int, radius_scale: float
) -> Batches:
    """Replicate each query, with its current results, to every other shard within its search radius."""
    layout = layout_bc.value
    projection = layout_bc.value.projection
    shard_to_cell = np.repeat(
        np.arange(len(layout.cells)), np.diff(layout.first_shards)
    )
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(
            max(1, _ROUTED_PER_BATCH // len(shard_to_cell))
        ):
            queries = projection.unpack(chunk["vector"])
            max_scores = _norms(queries) * projection.max_norm
            squared_radii = [
                _squared_search_radius(scores, k, max_score, radius_scale)
                for scores, max_score in zip(chunk["scores"].to_pylist(), max_scores)
            ]
            cell_distances = np.array(
                [layout.cells.gaps(point) for point in projection.of_queries(queries)]
            )
            in_radius = (cell_distances <= np.array(squared_radii)[:, None])[
                :, shard_to_cell
            ]
            in_radius[np.arange(len(chunk)), chunk["shard"].to_numpy()] = False
            query_indices, shards = np.nonzero(in_radius)
            yield chunk.take(query_indices).set_column(
                chunk.column_names.index("shard"), "shard", pa.array(shards, pa.int32())
            )


def _search_shard(
    batches: Batches,
    layout_bc: Broadcast,
    k: int,
    radius_scale: float,
    skip_own_id: bool,
) -> Batches:
    """Index one shard's rows, then stream its queries through the index, emitting only new matches for each."""
    projection = layout_bc.value.projection
    shard_index = None
    for (is_query,), keyed_batches in groupby(
        split_batches_by_key(batches, "asks"), lambda item: item[0]
    ):
        group_batches = (batch for _, batch in keyed_batches)
        if not is_query:
            shard_index = _ShardIndex(
                pa.concat_batches(group_batches),
                projection,
                k,
                radius_scale,
                skip_own_id,
            )
            continue
        for batch in group_batches:
            shard_index = shard_index or _ShardIndex(
                batch.slice(0, 0), projection, k, radius_scale, skip_own_id
            )
            query_ids, known_ids, scores = (
                batch[name].to_numpy(False) for name in ("id", "ids", "scores")
            )
            queries = projection.unpack(batch["vector"])
            new_ids, new_scores = zip(
                *map(shard_index.improve, query_ids, queries, known_ids, scores)
            )
            result_columns = [
                pa.array(new_ids, pa.list_(pa.int64())),
                pa.array(new_scores, pa.list_(pa.float64())),
            ]
            yield pa.record_batch(
                [*batch.columns[:3], *result_columns],
                [*batch.column_names[:3], "ids", "scores"],
            )


class _ShardIndex:
    """An in-memory index of one task's rows, holding the lower levels of the tree."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        projection: Projection,
        k: int,
        radius_scale: float,
        skip_own_id: bool,
    ):
        self._projection = projection
        self._k = k
        self._stretch = radius_scale
        self._skip_own_id = skip_own_id
        self._ids = batch["id"].to_numpy()
        self._vectors = projection.unpack(batch["vector"])
        self._tree = PointTree(projection.of_vectors(self._vectors))
        # Prefilter in float32: it halves memory reads, and most candidates miss by far more than its rounding error.
        self._rough = (self._vectors / projection.max_norm).astype(np.float32)
        self._rough_error = (self._vectors.shape[1] + 2) * float(
            np.finfo(np.float32).eps
        )

    def improve(
        self,
        query_id: int,
        query: np.ndarray,
        known_ids: np.ndarray,
        scores: np.ndarray,
    ) -> tuple:
        """Return the ids and scores of the rows in this shard that enter the query's current top k."""
        k, best_ids, [norm] = self._k, known_ids, _norms(query[None])
        max_score = norm * self._projection.max_norm
        unit_query = (query / norm).astype(np.float32)
        [point] = self._projection.of_queries(query[None])
        for candidates in self._tree.nearest_first(
            point,
            lambda: _squared_search_radius(scores, k, max_score, self._stretch),
            2 * k,
        ):
            if len(scores) == k:
                approx_scores = self._rough.take(candidates, axis=0) @ unit_query
                candidates = candidates[
                    approx_scores >= scores[-1] / max_score - self._rough_error
                ]
            if self._skip_own_id:
                candidates = candidates[self._ids[candidates] != query_id]
            best_ids = np.append(best_ids, self._ids[candidates])
            scores = np.append(
                scores, np.einsum("ij,j->i", self._vectors[candidates], query)
            )
            top_k = np.lexsort((best_ids, -scores))[:k]
            best_ids, scores = best_ids[top_k], scores[top_k]
        is_new = (best_ids[:, None] != known_ids).all(axis=1)
        return best_ids[is_new], scores[is_new]
