"""Test the projection index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from holdshort.llm import queries
from holdshort.llm.kdtree import PointTree
from holdshort.llm.neighbours import ProjectionIndex, chi_square_quantile
from tests.llm.samples import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    vectors: dict[int, np.ndarray], query_id: int, k: int
) -> list[int]:
    scored = (
        (-math.fsum(vector * vectors[query_id]), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )
    return [vec_id for _, vec_id in sorted(scored)[:k]]


def recall(rows, vectors: dict[int, np.ndarray], query_ids, k: int) -> float:
    retrieved = {(row.query_id, row.vec_id) for row in rows}
    return np.mean(
        [
            (query_id, vec_id) in retrieved
            for query_id in query_ids
            for vec_id in brute_force_top_k(vectors, query_id, k)
        ]
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in ((0.95, 1), (0.95, 12), (0.5, 6), (0.99, 30))
    ]
    assert quantiles == pytest.approx([3.841, 21.026, 5.348, 50.892], abs=1e-3)


def test_kdtree_returns_points_within_radius_nearest_first():
    points = np.random.default_rng(0).standard_normal((5000, 3)).round(1)
    distances = ((points - 0.33) ** 2).sum(axis=1)
    batches = list(
        PointTree(points).nearest_first(np.full(3, 0.33), lambda: 1.0, batch=2)
    )
    assert sorted(np.concatenate(batches)) == np.flatnonzero(distances <= 1).tolist()
    assert all(
        distances[batch].max() <= distances[next_batch].min() + 1e-12
        for batch, next_batch in zip(batches, batches[1:])
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((12, 24))[rng.integers(12, size=1500)] + rng.normal(
        0, 0.3, (1500, 24)
    )
    matrix *= rng.uniform(0.5, 2, (1500, 1))
    matrix[::3] = 3 * matrix[0]
    embeddings_df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    index = ProjectionIndex(embeddings_df, shard_rows=200)
    query_df = embeddings_df.filter("vec_id % 25 = 0")
    vectors = dict(enumerate(matrix))
    rows = index.search(query_df, 10).collect()
    assert recall(rows, vectors, range(0, 1500, 25), 10) >= 0.9
    assert index.recall(query_df, 10) == pytest.approx(
        recall(rows, vectors, range(0, 1500, 25), 10)
    )
    assert [row.vec_id for row in sorted(rows) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])], SCHEMA
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "id", "vector", "score", "shard"
    )
    index = ProjectionIndex(embeddings_df)
    assert sorted(
        index.search(embeddings_df.filter("vec_id = 1 OR vec_id > 9"), 5).collect()
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert index.search(embeddings_df.limit(0), 5).isEmpty()
    assert ProjectionIndex(embeddings_df.limit(0)).search(embeddings_df, 5).isEmpty()


def test_recall_and_scores_on_generated_embeddings(spark, data_dir):
    embedding_rows = queries.read_corpus_table(
        spark, str(data_dir), "embeddings"
    ).collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in embedding_rows}
    rows = queries.nearest_embeddings(spark, str(data_dir)).collect()
    assert (
        recall(rows, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
        >= 0.9
    )
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in rows
    )
