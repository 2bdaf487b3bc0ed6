"""Reachability over edge lists with ``source`` and ``target`` columns. Each iteration is materialized to truncate
lineage, so plans stay short and losing an executor costs at most one iteration."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import union_by_name
from tillcraft.sources.scratch import materialize, materialize_with_count


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair of nodes connected by a path, with the shortest path length as ``hops``. Cycles are supported.

    Each iteration extends only the pairs found in the previous one, until no new pairs are found.
    """
    edges = materialize(edges.select("source", "target").distinct())
    next_edges = edges.toDF("via", "target")
    frontier = edges
    closure = edges.withColumn("hops", F.lit(1))
    for hops in count(2):
        candidates = (
            lookup(frontier.toDF("source", "via"), next_edges, "via", "inner")
            .select("source", "target")
            .distinct()
        )
        frontier, n_new_pairs = materialize_with_count(
            candidates.join(closure, ["source", "target"], "left_anti")
        )
        if not n_new_pairs:
            return closure
        closure = union_by_name([closure, frontier.withColumn("hops", F.lit(hops))])


def traverse_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``start_nodes`` (column ``node``) and all nodes reachable from them, given at most one out-edge per node.

    Uses pointer doubling, so a chain of n nodes takes about log2(n) iterations. Chains from different start nodes must
    not merge or contain cycles.
    """
    visited = start_nodes
    while True:
        outgoing_edges = edges.join(
            visited, F.col("source") == F.col("node"), "left_semi"
        )
        new_nodes, n_new_nodes = materialize_with_count(
            outgoing_edges.select(F.col("target").alias("node"))
        )
        if not n_new_nodes:
            return visited
        visited = union_by_name([visited, new_nodes])
        two_hop_edges = lookup(
            edges.toDF("source", "via"), edges.toDF("via", "target"), "via", "inner"
        )
        edges, n_edges = materialize_with_count(
            two_hop_edges.select("source", "target")
        )
        if not n_edges:
            return visited
