"""Distributed connected components for graphs that may not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.frames import Stage
from wearline.operators.joins import join_skewed


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Given edges (a, b), map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star, which takes a
    logarithmic number of iterations even for a path graph. The edge count never grows, and since each step is a
    partial aggregation and a join, no single task collects all neighbours of a high-degree node.
    """
    directed_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while not _has_converged(directed_edges):
        directed_edges = stage(_small_star(_large_star(directed_edges)))
    return directed_edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        not endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .count()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_skewed(edges, min_by_root, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_skewed(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
