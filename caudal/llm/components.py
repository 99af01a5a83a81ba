"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caudal.llm.common import written


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``edges`` (long columns a and b); component is the smallest node.

    Alternates large-star and small-star steps: each node links its neighbours
    to the smallest one it knows, so long chains shrink by a constant factor per
    round and the number of edges never grows. Nodes that have no edge are not
    returned. Edges with a null end are ignored. Raises RuntimeError if
    ``max_rounds`` rounds do not settle the graph.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    edges = written(edges, "edges")
    before = _digest(edges)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        edges = written(_small_star(_large_star(edges)), "edges")
        after = _digest(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"the components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _digest(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free hash of the edges, to see whether a round changed anything."""
    row = edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour (or itself)."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()
