"""Unsupervised k-means clustering of flight states near airports."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
)

from holdshort.plans.models.evaluation import SEED
from holdshort.workspace import materialize

# Each feature is divided by its scale before distances are computed.
FEATURE_SCALES = {
    "altitude_m": 1000.0,
    "vert_rate": 5.0,
    "velocity_ms": 50.0,
    "distance_km": 10.0,
}
# Clustering has converged once no centre would move further than this, in scaled units.
CONVERGENCE_TOLERANCE = 0.02

Point = tuple[float, ...]


def find_phases(observations: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return one row per cluster centre, by ascending altitude, with its total and holding report counts.

    MLlib's k-means may stop early or leave a cluster empty, so its centres are refined with Lloyd's
    algorithm until convergence. Missing clusters are reseeded from the point furthest from its centre.
    """
    states = (
        observations.filter("NOT on_ground")
        .select("seq", "is_holding", *FEATURE_SCALES)
        .distinct()
    )
    scaled_cols = [
        (col(name) / scale).alias(name) for name, scale in FEATURE_SCALES.items()
    ]
    points = materialize(states.select("is_holding", *scaled_cols))
    centres = _fit_initial_centres(points, num_clusters)
    while True:
        clusters = _compute_cluster_stats(points, centres)
        cluster_rows = clusters.collect()
        new_centres = [
            tuple(row[name] for name in FEATURE_SCALES) for row in cluster_rows
        ]
        reseed_candidates = [row["misfit"] for row in cluster_rows if row["varies"]]
        if len(cluster_rows) < num_clusters and reseed_candidates:
            new_centres.append(tuple(max(reseed_candidates)[1:]))
        elif not cluster_rows or _has_converged(centres, new_centres):
            break
        centres = sorted(new_centres)
    centre = lit([list(point) for point in centres])[col("cluster") - 1]
    unscaled_cols = [
        (centre[i] * scale).alias(name)
        for i, (name, scale) in enumerate(FEATURE_SCALES.items())
    ]
    return clusters.select("cluster", *unscaled_cols, "reports", "holding_reports")


def _fit_initial_centres(points: DataFrame, num_clusters: int) -> list[Point]:
    if num_clusters < 2 or points.isEmpty():
        return [(0.0,) * len(FEATURE_SCALES)]
    assembled = VectorAssembler(
        inputCols=list(FEATURE_SCALES), outputCol="features"
    ).transform(points)
    model = KMeans(
        k=num_clusters, tol=CONVERGENCE_TOLERANCE, maxIter=50, seed=SEED
    ).fit(assembled)
    return sorted(tuple(centre.tolist()) for centre in model.clusterCenters())


def _compute_cluster_stats(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Return the mean, counts and furthest point of each non-empty cluster, ordered by cluster ID."""
    candidates = []
    for cluster_id, centre in enumerate(centres, start=1):
        offsets = [col(name) - value for name, value in zip(FEATURE_SCALES, centre)]
        squared_distance = sum(offset * offset for offset in offsets)
        candidates.append(
            struct(squared_distance.alias("gap"), lit(cluster_id).alias("cluster"))
        )
    return (
        points.withColumn("nearest", array_min(array(*candidates)))
        .groupBy("nearest.cluster")
        .agg(
            *(avg(name).alias(name) for name in FEATURE_SCALES),
            count("*").alias("reports"),
            count_if("is_holding").alias("holding_reports"),
            greatest(*(F.min(name) < F.max(name) for name in FEATURE_SCALES)).alias(
                "varies"
            ),
            F.max(struct("nearest.gap", *FEATURE_SCALES)).alias("misfit"),
        )
        .orderBy("cluster")
    )


def _has_converged(centres: Sequence[Point], means: Sequence[Point]) -> bool:
    return len(centres) == len(means) and all(
        math.dist(*pair) <= CONVERGENCE_TOLERANCE for pair in zip(centres, means)
    )
