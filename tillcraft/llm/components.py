"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.operators.joins import lookup
from tillcraft.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves have no output row. Neighbours are aggregated rather than collected, so nodes may have any degree,
    and a chain of n nodes converges in about log2(n) iterations. Each iteration is materialized, so losing an executor
    recomputes at most one.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    while True:
        edges = materialize(edges.where("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges).toDF("root", "lowest"), "root")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup(edges, _min_neighbours(edges), "node").select(
        source_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").count() == 0
