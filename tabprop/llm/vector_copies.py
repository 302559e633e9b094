"""Near copies among vectors: links of high cosine, found by range search in a flat graph.

Vectors go to the regions of their nearest centres. A task builds the graph of one region
and searches it for the vectors whose nearest centre the region has. Recall is measured
against a comparison of a fixed number of vectors with all; if it is too low, the search
runs again with twice the overlap of the regions and twice the width of the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprop.llm.common import stored
from tabprop.llm.components import components
from tabprop.llm.flat_graph import FlatGraph, cluster_centres, nearest_centres

REGION = 6000  # vectors a region, about, and most that one task indexes or asks for times 2
MOST_REGIONS = 4096
SAMPLE = 16  # vectors a region that place the centres
AUDITED = 1000


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one a row."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smaller roots replace larger ones until both ends of every pair have the same."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def _region_links(table: pa.Table, least: float, beam: int) -> pa.Table:
    """``(a, b, links)``: how many vectors ``a`` links to, and a member ``b`` of its group."""
    table = table.sort_by("h")  # a rerun builds the same graph
    ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    units = _units(table["embedding"].combine_chunks())
    held, asked = (np.flatnonzero(table[c].to_numpy(zero_copy_only=False)) for c in ("held", "asked"))
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if len(held) and len(asked):
        graph = FlatGraph(units[held].astype(np.float32))
        for at, rows in graph.within(units[asked].astype(np.float32), least - 1e-5, beam):
            at, rows = asked[at], held[rows]
            true = np.concatenate([np.einsum("ij,ij->i", units[at[s:s + 65_536]], units[rows[s:s + 65_536]])
                                   for s in range(0, len(at), 65_536)] or [np.empty(0)]) >= least
            true &= ids[at] != ids[rows]
            links += np.bincount(at[true], copies[rows[true]], len(ids)).astype(np.int64)
            root = _join_roots(root, at[true], rows[true])
    told = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
    return pa.table({"a": ids[told], "b": ids[root[told]], "links": links[told]})


def _links(nodes: DataFrame, total: int, least: float, overlap: int, beam: int) -> DataFrame:
    regions = min(MOST_REGIONS, -(-total * overlap // REGION))
    fit = nodes.orderBy("h").limit(regions * SAMPLE).select("embedding").toArrow()
    centres = cluster_centres(_units(fit["embedding"].combine_chunks()), min(regions, fit.num_rows))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = nearest_centres(_units(batch.column("embedding")), centres, overlap)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))],
                                                 [*batch.schema.names, "near"])

    placed = nodes.mapInArrow(assign, "node bigint, h bigint, copies bigint, embedding array<double>, near array<int>")
    placed = stored(placed.select("node", "h", "copies", "embedding", F.posexplode("near").alias("place", "region")), "regions")
    sizes = placed.groupBy("region").count().select("region", F.ceil(F.col("count") / (2 * REGION)).alias("slices"))
    # A region with too many vectors for one task is cut into slices; each one is asked about each.
    sliced = placed.join(sizes, "region").withColumn("slice", F.pmod("h", "slices"))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)
    holds = F.transform(every, lambda j: F.struct(F.col("slice").alias("i"), j.alias("j"), F.lit(True).alias("held"),
                                                  ((j == F.col("slice")) & (F.col("place") == 0)).alias("asked")))
    asks = F.transform(F.filter(every, lambda i: (i != F.col("slice")) & (F.col("place") == 0)), lambda i: F.struct(
        i.alias("i"), F.col("slice").alias("j"), F.lit(False).alias("held"), F.lit(True).alias("asked")))
    dealt = sliced.select("region", "node", "h", "copies", "embedding", F.inline(F.concat(holds, asks)))
    return stored(dealt.groupBy("region", "i", "j").applyInArrow(
        lambda table: _region_links(table, least, beam), "a bigint, b bigint, links bigint"), "links")


def _recall(nodes: DataFrame, links: DataFrame, least: float) -> float:
    """Share of all links of ``AUDITED`` vectors that were found."""
    audited = nodes.orderBy(F.xxhash64("h")).limit(AUDITED).select("node", "embedding").toArrow()
    ids, units = audited["node"].to_numpy(), _units(audited["embedding"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(ids))
        for batch in batches:
            if batch.num_rows:
                near = _units(batch.column("embedding")) @ units.T >= least
                near &= batch.column("node").to_numpy()[:, None] != ids
                count += batch.column("copies").to_numpy() @ near
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(count.astype(np.int64))], ["a", "truth"])

    truth = nodes.mapInArrow(compare, "a bigint, truth bigint").groupBy("a").agg(F.sum("truth").alias("truth"))
    found = links.groupBy("a").agg(F.sum("links").alias("links"))
    sums = truth.join(found, "a", "left").agg(F.sum("truth"), F.sum(F.least("truth", F.coalesce("links", F.lit(0))))).first()
    return sums[1] / sums[0] if sums[0] else 1.0


def near_copies(vectors: DataFrame, least: float = 0.9, recall: float = 0.95, overlap: int = 2, beam: int = 16) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors``.

    Vectors are linked if their cosine is at least ``least``; ``n_links`` counts the other rows
    that a row is linked to, ``component_id`` is the smallest id reachable by links. Found links
    are exact in double precision; at least a share of ``recall`` of all links is found, measured
    on ``AUDITED`` vectors. Equal vectors are compared once and count as often as they occur.

    Rows whose vector is null, empty, all zero or holds null or non-finite components, and
    rows without an id, are returned without links. Vectors of different lengths aren't compared.
    Rows that share an id stay separate. An empty table gives no rows; other columns are ignored.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound & F.exists("embedding", lambda c: c != 0)
    keyed = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "same", F.when(usable, F.struct(F.xxhash64("embedding").alias("h"), F.xxhash64("embedding", F.lit(1)).alias("g"))))
    classes = stored(keyed.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")).select(
        "*", F.monotonically_increasing_id().alias("node"), F.col("same.h").alias("h")), "classes")
    links = vectors.sparkSession.createDataFrame([], "a bigint, b bigint, links bigint")
    for row in classes.groupBy(F.size("embedding").alias("dims")).agg(F.count("*").alias("total")).collect():
        nodes = classes.where(F.size("embedding") == row.dims).select("node", "h", "copies", "embedding")
        tried, width, found = overlap, beam, None
        while found is None or width < row.total and _recall(nodes, found, least) < recall:
            if found is not None:
                tried, width = tried * 2, width * 2
            found = _links(nodes, row.total, least, tried, width)
        links = links.union(found)
    roots = components(links.select("a", "b"))
    firsts = roots.join(classes, "node").groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(roots.join(firsts, "root").select("node", "component_id"), "groups")
    counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    placed = stored(classes.select("same", "node", "first_id", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id")), "placed")
    return keyed.select("vec_id", "same").join(placed, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
