"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (``a``, ``b``: long) its ``root``, the smallest node it is connected with.

    Every node hangs its larger neighbours, then its smaller ones, below the
    smallest node it sees, until nothing moves; each step at least halves long
    chains. Edges stay in shared storage between steps, and a node's neighbours
    are only ever reduced to their minimum, so a hub needs no memory.
    """
    edges = stored(_downwards(links.select("a", "b")), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _downwards(_hang(both, F.col("b") > F.col("a"), keep_parent=False))
        edges = stored(_downwards(_hang(edges, F.lit(True), keep_parent=True)), "links")
        # Each edge's own hash, so that the sum tells whether the set of edges changed.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = now


def _downwards(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller ``b``."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(edges: DataFrame, moved, keep_parent: bool) -> DataFrame:
    """Link the ``moved`` neighbours ``b`` of every node ``a`` to the smallest node among ``a`` and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    hung = edges.join(smallest, "a").where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.unionByName(smallest.select("a", F.col("least").alias("b"))) if keep_parent else hung.unionByName(
        smallest.where("least < a").select("a", F.col("least").alias("b"))
    )
