"""Exact inner-product search with cover trees over queries and data.

A tree node has a centre and a covering radius: all its points lie that close. For a
group of queries and a group of data, centres and radii bound every score between them.
A pair of groups is skipped if its bound is below the worst kth score of the queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64


class Node:
    """Rows ``at`` of a matrix around ``centre``; children split them until few are left."""

    def __init__(self, points: np.ndarray, at: np.ndarray, centre: np.ndarray | None = None):
        self.centre = points[at].mean(axis=0) if centre is None else centre
        far = np.linalg.norm(points[at] - self.centre, axis=1)
        self.worst = -np.inf  # of the kth scores of all queries below
        self.at, self.radius, self.length = at, float(far.max()), float(np.linalg.norm(self.centre))
        self.children: list[Node] = []
        if len(at) > LEAF and self.radius > 0:
            self._split(points, at)

    def _split(self, points: np.ndarray, at: np.ndarray) -> None:
        """Cover the rows by balls of half the radius around rows outside all earlier balls.

        In many dimensions such balls can hold next to nothing; rows left after a
        while then go to the nearest centre found, which keeps all radii true.
        """
        rest, centres = at, []
        while len(rest) and len(centres) < max(4, len(at) // LEAF):
            centre = points[rest[0]]
            centres.append(centre)
            rest = rest[np.linalg.norm(points[rest] - centre, axis=1) > self.radius / 2]
        middle = np.array(centres)
        gaps = (middle ** 2).sum(axis=1) - 2 * points[at] @ middle.T
        nearest = gaps.argmin(axis=1)
        groups = [at[nearest == i] for i in range(len(centres))]
        if max(map(len, groups)) == len(at):
            return
        self.children = [Node(points, g, points[g].mean(axis=0)) for g in groups if len(g)]


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """``(query id, id, score)`` of each query's ``k`` best rows; equal scores go to smaller ids.

    Both trees are walked together. A query node knows the worst kth score below it, so a pair
    of nodes that can't beat it is skipped with all pairs of their descendants.
    """
    score = np.full((len(queries), k), -np.inf)
    best = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(group: Node, node: Node) -> float:
        return float(group.centre @ node.centre + group.length * node.radius + node.length * group.radius
                     + group.radius * node.radius)

    def visit(group: Node, node: Node, most: float) -> None:
        if most + 1e-6 * (1 + abs(most)) < group.worst:
            return
        if group.children and (not node.children or group.radius > node.radius):
            for child in group.children:
                visit(child, node, bound(child, node))
            group.worst = min(child.worst for child in group.children)
        elif node.children:
            for limit, at in sorted(((bound(group, child), i) for i, child in enumerate(node.children)), reverse=True):
                visit(group, node.children[at], limit)
        else:
            for start in range(0, len(node.at), 4096):
                at = node.at[start:start + 4096]
                found = queries[group.at] @ data[at].T
                found[query_ids[group.at][:, None] == ids[at][None, :]] = -np.inf
                scores = np.concatenate((score[group.at], found), axis=1)
                names = np.concatenate((best[group.at], np.broadcast_to(ids[at], found.shape)), axis=1)
                first = np.lexsort((names, -scores), axis=1)[:, :k]
                score[group.at], best[group.at] = np.take_along_axis(scores, first, 1), np.take_along_axis(names, first, 1)
            group.worst = float(score[group.at, -1].min())

    asked, held = Node(queries, np.arange(len(queries))), Node(data, np.arange(len(data)))
    visit(asked, held, bound(asked, held))
    rows, places = np.nonzero(score > -np.inf)
    return list(zip(query_ids[rows].tolist(), best[rows, places].tolist(), score[rows, places].astype(np.int64).tolist()))


def top_matches(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256,
                data_block: int = 16_384, query_block: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the best matches.

    Queries are the rows whose id is divisible by ``every``; each is compared with all
    rows of other ids. Components are ``floor(scale * x)``, scores their integer inner
    product. Rows without an id, and vectors that are null, empty or hold null or
    non-finite components, take no part; vectors of different lengths aren't compared.
    Of rows that share an id, only the one with the smallest vector counts. An empty table
    gives no rows.
    Blocks of queries meet blocks of data, so a task's memory doesn't grow with the table.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ready = vectors.where("vec_id is not null and size(embedding) > 0").where(sound).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("v"), F.size("embedding").alias("dims"))
    total = vectors.count()
    across, down = -(-total // data_block) or 1, -(-total // every // query_block) or 1
    data = ready.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(across)).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("j"))
    asked = ready.where(F.col("vec_id") % every == 0).select(
        "*", F.pmod(F.xxhash64("vec_id"), F.lit(down)).alias("j"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("i"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Vectors and ids; rows that share an id always meet here, so one of them can be chosen."""
        ids = table["vec_id"].to_numpy()
        points = table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*points.T[::-1], ids))
            order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
            points, ids = points[order], ids[order]
        return points, ids

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            points, ids = matrix(left)
            rows = search(*matrix(right), points, ids, k)
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = [F.col(c).cast("bigint") for c in ("dims", "i", "j")]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
