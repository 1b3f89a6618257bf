"""Connected components of a link table, by repeated min-label rounds over distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (a, b).

    Each round hangs every node's larger neighbours, then its smaller ones, below
    the smallest neighbour, until only stars are left.  Partial aggregation finds
    the minima, so a node with very many links isn't gathered in one task.
    """
    def connect(edges: DataFrame, larger: bool) -> DataFrame:
        """Link the larger neighbours (or else the node and its smaller ones) to the minimum."""
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = around.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .unionAll(least.select("a", F.col("m").alias("b"))))
        return moved.where("a <> b").distinct()

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = connect(connect(edges, larger=True), larger=False).checkpoint()
    roots = edges.select("b").distinct().select("b", F.col("b").alias("component"))
    return edges.toDF("node", "component").unionAll(roots.toDF("node", "component"))
