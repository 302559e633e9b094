"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprop.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edge list ``(a, b)``; equal roots mean connected.

    Each round moves a node to the neighbour (or itself) with the smallest hash
    and contracts the edges to what they now join. The hash changes with the
    round, so even long chains shrink by a constant share. Nothing is collected:
    a round is one aggregate and two joins, stored in the shared folder.
    """
    left = stored(edges.where("a != b").distinct(), "edges")
    placed = None
    for turn in range(200):
        if left.isEmpty():
            break
        pairs = left.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            left.select(F.col("b").alias("node"), F.col("a").alias("near")))
        order = F.min(F.struct(F.xxhash64("near", F.lit(turn)).alias("h"), F.col("near").alias("v")))
        own = F.struct(F.xxhash64("node", F.lit(turn)).alias("h"), F.col("node").alias("v"))
        moved = stored(pairs.groupBy("node").agg(order.alias("best")).select(
            "node", F.least("best", own)["v"].alias("root")), "moved")
        at_a = moved.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        at_b = moved.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        left = stored(left.join(at_a, "a").join(at_b, "b").where("ra != rb")
                      .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "edges")
        if placed is None:
            placed = moved
        else:
            later = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
            placed = stored(placed.join(later, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "placed")
    else:
        raise RuntimeError("links are left after 200 rounds")
    if placed is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return placed
