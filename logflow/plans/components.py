"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.plans.joins import join_aggregate
from logflow.plans.workspace import materialize


def find_connected_components(
    input_edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    ``input_edges`` has two node columns. The result has a ``(node, least)`` row for every node except
    each component's minimum. ``checkpoint`` materializes the edges after each iteration.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("least")
    )
    edges = checkpoint(_remove_self_loops(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller."""
    parents = _get_parents(edges).withColumnRenamed("node", "least")
    edges_with_parents = join_aggregate(edges, parents, ["least"], "left")
    return edges_with_parents.select(
        "node", F.coalesce("parent", "least").alias("least")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    return _remove_self_loops(
        join_aggregate(edges, _get_parents(edges), ["node"]).select(
            F.explode(F.array("node", "least")).alias("node"),
            F.col("parent").alias("least"),
        )
    )


def _get_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("least").alias("parent"))


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("least")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "least")).alias("end", "node")
    )
    unconverged_nodes = (
        endpoints.groupBy("node")
        .agg(
            F.bool_or(F.col("end") == 0).alias("points_down"),
            F.count("*").alias("edges"),
        )
        .filter(F.col("points_down") & (F.col("edges") > 1))
    )
    return unconverged_nodes.isEmpty()
