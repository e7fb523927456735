"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from windrow.operators.skew import salted_join
from windrow.runtime import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node ID in its component. Root nodes are omitted.

    `edges` has two columns of node IDs. Each step is materialized to shared storage. Neighbours are aggregated
    with `min` and never collected into a list, so node degree is unbounded.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    current_edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(current_edges):
        large_star_edges = materialize(_large_star(current_edges))
        release(current_edges)
        if _is_star_forest(large_star_edges):
            return large_star_edges.toDF("node", "root")
        current_edges = materialize(_small_star(large_star_edges))
        release(large_star_edges)
    return current_edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _min_neighbours(edges, "low"), "low", "left", spread_by="high"
    )
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = salted_join(edges, _min_neighbours(edges, "high"), "high", spread_by="low")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return degrees.filter("points_down = 1 AND degree > 1").count() == 0
