"""Prefix tree of conversations from their sorted order, without building a tree.

Sorted by their turns, conversations that share a prefix stand side by side. The number of
turns that neighbours share (the LCP) tells where such a stretch ends: a prefix of depth
``d`` reaches as far as no LCP falls below ``d``. A sparse table holds the smallest LCP of
every stretch of ``2**j`` rows, so each prefix finds both ends by binary search on its own.
Blocks of the order are searched apart; what they count of a prefix is then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprop.llm.common import stored

WIDTH = 16
PER_BLOCK = 50_000
NODES = ("node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved bigint")


def _digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row a conversation: ``key``, the digests of its turns in order, and the bytes of each text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    one = F.struct("turn", F.md5(F.concat_ws(":", F.octet_length(role), F.concat(role, text))).alias("digest"),
                   F.octet_length(text).cast("bigint").alias("bytes"))
    gathered = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(one)).alias("turns"))
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return ids.join(gathered, "conv_id", "left").select(
        "conv_id", F.unhex(F.coalesce(F.array_join("turns.digest", ""), F.lit(""))).alias("key"),
        F.coalesce("turns.bytes", F.array().cast("array<bigint>")).alias("bytes"))


def shared_turns(keys: pa.Array) -> np.ndarray:
    """For neighbouring keys, the number of leading turns they share."""
    keys = keys.cast(pa.large_binary())
    ends = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset:keys.offset + len(keys) + 1] // WIDTH
    words = np.frombuffer(keys.buffers()[2] or b"", np.uint64)
    digests = words[:len(words) // 2 * 2].reshape(-1, 2)
    lengths, starts = np.diff(ends), ends[:-1]
    most = np.minimum(lengths[1:], lengths[:-1])
    shared = np.zeros(len(most), np.int64)
    alive = np.flatnonzero(most > 0)
    while len(alive):
        at = shared[alive]
        alive = alive[(digests[starts[alive] + at] == digests[starts[alive + 1] + at]).all(axis=1)]
        shared[alive] += 1
        alive = alive[shared[alive] < most[alive]]
    return shared


def sparse_minima(values: np.ndarray) -> list[np.ndarray]:
    """Entry ``i`` of table ``j`` is the smallest of the ``2**j`` values from ``i`` on."""
    tables = [values]
    while 2 << len(tables) - 1 <= len(values):
        last, step = tables[-1], 1 << len(tables) - 1
        tables.append(np.minimum(last[:-step], last[step:]))
    return tables


def extents(lcp: np.ndarray, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depths`` turns of ``rows``.

    ``lcp[i]`` belongs to rows ``i - 1`` and ``i``. Steps halve from the largest table on; a
    step is taken if no LCP on its way is smaller than the depth.
    """
    left, right = rows.copy(), rows.copy()
    tables = sparse_minima(lcp)
    for j in range(len(tables) - 1, -1, -1):
        step, table = 1 << j, tables[j]
        can = left - step >= 0
        at = np.where(can, left - step + 1, 0)
        left -= step * (can & (table[np.minimum(at, len(table) - 1)] >= depths))
        can = right + step < len(lcp)
        at = np.where(can, right + 1, 0)
        right += step * (can & (table[np.minimum(at, len(table) - 1)] >= depths))
    return left, right


def _prefix_digests(key: bytes, first: int) -> list[bytes]:
    """MD5 of the first ``first``, ``first + 1``, ... turns of a key."""
    so_far = hashlib.md5(key[:first * WIDTH], usedforsecurity=False)
    out = [so_far.digest()]
    for at in range(first * WIDTH, len(key), WIDTH):
        so_far.update(key[at:at + WIDTH])
        out.append(so_far.digest())
    return out


def block_nodes(block: pa.Table, before: bytes | None, after: bytes | None) -> pa.Table:
    """What one block of the sorted conversations counts of each prefix in it.

    ``before`` and ``after`` are the keys next to the block. A conversation adds to a prefix
    only what it doesn't share with the one before it, so sums over blocks count nothing twice.
    """
    block = block.sort_by([("key", "ascending"), ("conv_id", "ascending")])
    keys, ids = block["key"].combine_chunks(), block["conv_id"].to_numpy()
    n = len(ids)
    sides = [pa.array([k], pa.binary()) for k in (before or b"", after or b"")]
    lcp = shared_turns(pa.concat_arrays([sides[0], keys.cast(pa.binary()), sides[1]]))
    lcp[0], lcp[n] = (lcp[0] if before is not None else -1), (lcp[n] if after is not None else -1)
    lists = block["bytes"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))  # a row has one place for each depth from 0
    rows = np.repeat(np.arange(n), lengths + 1)
    depths = np.arange(starts[-1]) - starts[:-1][rows]
    bytes_at = np.zeros(len(rows), np.int64)
    bytes_at[depths > 0] = lists.flatten().to_numpy()
    total = np.cumsum(bytes_at)
    total -= total[starts[:-1]][rows]  # bytes of the first `depth` turns

    inside = lcp[:n].copy()
    inside[0] = -1
    left, right = extents(inside, rows, depths)
    place = np.flatnonzero(left == rows)  # the first row of a stretch speaks for its prefix
    left, right, depth = left[place], right[place], depths[place]

    level = np.minimum(np.floor(np.log2(right - left + 1)).astype(np.int64), 62)
    smallest = np.empty(len(place), np.int64)
    for j, table in enumerate(sparse_minima(ids)):
        at = level == j
        smallest[at] = np.minimum(table[left[at]], table[right[at] - (1 << j) + 1])

    shared, longer = lcp[:n], lengths > lcp[:n]
    leaf = np.concatenate(([0], np.cumsum(lcp[1:] < lengths)))
    opens = np.flatnonzero(longer)  # rows that start a child of the prefix they share with the row before
    ranks = np.sort(shared[opens] * (n + 1) + opens)
    children = (np.searchsorted(ranks, depth * (n + 1) + right, "right") - np.searchsorted(ranks, depth * (n + 1) + left, "right")
                + ((shared[left] <= depth) & (lengths[left] > depth)))
    repeated = total[starts[:-1] + np.maximum(shared, 0)]
    sums = np.concatenate(([0], np.cumsum(repeated)))
    above = np.where(depth > 0, total[np.maximum(place - 1, 0)], 0)
    saved = (sums[right + 1] - sums[left + 1] - (right - left) * above
             + np.where(shared[left] >= depth, repeated[left] - above, 0))

    node, parent = [], []
    for row, first in zip(*np.unique(left, return_index=True)):
        own = _prefix_digests(keys[row].as_py(), max(int(depth[first]) - 1, 0))
        parent += ([None] if depth[first] == 0 else []) + own[:-1]
        node += own[0 if depth[first] == 0 else 1:]
    columns = [pa.array(node, pa.binary()), pa.array(parent, pa.binary())] + [
        pa.array(c.astype(np.int64)) for c in (depth, smallest, right - left + 1, children, leaf[right + 1] - leaf[left], saved)]
    return pa.table(columns, [c.split()[0] for c in NODES.split(", ")])


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined ids in ascending order.

    A digest of one text is sequential, so the ids of a node stream through one task, in
    sorted batches; nothing but the digest's state is held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state = None, None
        for batch in batches:
            nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            done, start = [], 0
            while start < len(nodes):
                stop = start + 1
                while stop < len(nodes) and nodes[stop] == nodes[start]:
                    stop += 1
                text = ",".join(map(str, ids[start:stop])).encode()
                if nodes[start] == held:
                    state.update(b"," + text)
                else:
                    if held is not None:
                        done.append((held, state.hexdigest()))
                    held, state = nodes[start], hashlib.sha256(text)
                start = stop
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                              pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of leading turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list more
    ids, which then are conversations without turns. Returns ``conv_id`` (the smallest that
    starts with the sequence), ``depth``, ``parent_conv_id`` (null for depth 0), ``n_convs``,
    ``n_children``, ``n_leaves`` (sequences in the subtree that nothing continues, itself
    included), ``saved_tokens`` (UTF-8 bytes of text in the subtree that need not be processed
    again if each sequence is processed once) and ``ends_sha256`` (digest of the comma-joined
    ids that end here).

    Turns are ordered by ``turn``, null first, equal ones by a digest of role and text, so
    repeated rows are repeated turns. Null roles and texts count as empty. Rows without
    ``conv_id`` take no part; other columns are ignored; an empty table gives no rows. A task
    holds some 40 bytes for each turn of a conversation, never its texts.
    """
    spark = turns.sparkSession
    keyed = stored(_digests(turns, turns if conversations is None else conversations), "turn-digests")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-keyed.count() // PER_BLOCK))
    blocks = stored(keyed.repartitionByRange(parts, "key", "conv_id").withColumn("block", F.spark_partition_id()), "sorted")
    in_order = Window.orderBy("block")  # one row a block
    edges = blocks.groupBy("block").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "block", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))

    def run(block: pa.Table, edge: pa.Table) -> pa.Table:
        return block_nodes(block, edge["before"][0].as_py(), edge["after"][0].as_py())

    found = blocks.groupBy("block").cogroup(edges.groupBy("block")).applyInArrow(run, NODES)
    nodes = stored(found.groupBy("node", "depth").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]), "nodes")
    ends = _member_digests(blocks.select(F.unhex(F.md5("key")).alias("node"), "conv_id"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
