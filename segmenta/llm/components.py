"""Connected components of a graph given as a table of edges, by repeated joining to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """Two numbers that change with the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node that is reachable.

    Each round links all neighbours of a node to the smallest one, first the larger neighbours, then the smaller ones.
    That keeps the components and shortens paths, until every node is linked to its component alone. Edges never grow
    in number beyond the nodes and edges given, and none is gathered in one place.
    """
    both = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    both = both.checkpoint()
    state = _state(both)
    for _ in range(max_rounds):
        around = both.unionAll(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = around.join(smallest, "a").where("b > a and m < b").select(F.col("m").alias("a"), "b").distinct()
        small = large.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("m"))
        both = (large.join(small, F.col("b") == F.col("node")).where("m < a").select(F.col("m").alias("a"), F.col("a").alias("b"))
                .unionAll(small.select(F.col("m").alias("a"), F.col("node").alias("b"))).distinct()).checkpoint()
        now = _state(both)
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"no end after {max_rounds} rounds")
    return both.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
        both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
