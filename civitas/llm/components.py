"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.ordering import frozen


def _linked_to_least(arcs: DataFrame, moved: str) -> DataFrame:
    """Link every node ``a``, and its neighbours ``b`` for which ``moved`` holds, to the
    smallest neighbour of ``a``.

    The smallest neighbour is an aggregate joined back, not a gathered list, so a node
    with very many neighbours is no burden to any one task.
    """
    least = arcs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = arcs.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the long columns ``a, b`` of ``edges``.

    A component is named by its smallest node. Each round links the larger, then all
    neighbours of every node to its smallest neighbour, until every edge points at the
    smallest node of its component; the number of rounds grows with the logarithm of the
    longest chain. Nulls and self-links are ignored, and a table without edges has no
    nodes. Each round is written to the checkpoint folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    while True:
        edges = frozen(edges)
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        edges = _linked_to_least(edges.union(edges.select("b", "a")).toDF("a", "b"), "b > a")
        edges = _linked_to_least(edges, "true")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
