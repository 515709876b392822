"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least, posexplode

from holdshort.llm.steps import aggregate_for_skew_join
from holdshort.workspace import materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    The number of iterations is logarithmic in component size, even for chains. To limit skew, a high-degree node's
    edges are only grouped in aggregations with a map-side combine and in joins that Spark can split.
    """
    edges_df = _orient_edges(edges_df)
    while True:
        bidirectional_df = edges_df.union(edges_df.select("root", "node"))
        large_star_df = (
            _with_min_neighbour(bidirectional_df)
            .filter("root > node")
            .select("root", least("node", "least"))
        )
        small_star_df = _with_min_neighbour(_orient_edges(large_star_df)).select(
            explode(array("node", "root")), "least"
        )
        edges_df = materialize(_orient_edges(small_star_df).distinct())
        if _is_star_forest(edges_df):
            return edges_df


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.toDF("a", "b").filter("a != b")
    return pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return edges_df.join(
        aggregate_for_skew_join(edges_df, "node", F.min("root").alias("least")), "node"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edges."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "node")
    )
    return (
        endpoints_df.groupBy("node")
        .agg(((F.max("points") == 1) & (count("*") > 1)).alias("bad"))
        .filter("bad")
        .isEmpty()
    )
