"""Near-duplicate documents by SimHash, joined through the anchor points of a covering code.

A fingerprint is cut into equal parts. Fingerprints that differ in at most
``max_distance`` bits differ in at most ``max_distance // parts`` bits of some
part. The anchors of a part are the words of a Hamming code, one bit left free:
every value lies within one bit (the covering radius) of an anchor. Two values
that differ in two bits have a value between them, one bit from each, and its
nearest anchor is within two bits of both. So each fingerprint goes to every
anchor within the covering radius plus its half of the threshold, and any two
linked fingerprints meet at an anchor, where the whole 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprop.llm.common import stored, texts
from tabprop.llm.components import components

HASH_SEED = 42
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the lower-cased ``shingle``-word sequences of a text; 0 without words.

    A bit is set if more than half of the shingle hashes have it. A text with
    fewer words counts as one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    if not hashes:
        hashes = [digest(joined, HASH_SEED)]
    # Bit k of all eight bytes is summed at once; 255 rows can't overflow a byte.
    rows = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    rows[:len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)
    for k in range(8):
        lanes = ((rows >> np.uint64(k)) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, k] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fp`` of every row; null and empty texts get 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle) for t in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp bigint")


def _flips(width: int) -> list[list[int]]:
    """For each syndrome, the masks of up to two flipped bits that lead to an anchor.

    Bits 1 to ``width - 1`` belong to the Hamming code, whose syndrome is the
    exclusive or of the numbers of the set bits; bit 0 is free.
    """
    out = []
    for syndrome in range(width):
        if syndrome == 0:
            masks = [0, 1]
        else:
            masks = [1 << syndrome, (1 << syndrome) | 1]
            masks += [(1 << a) | (1 << (a ^ syndrome)) for a in range(1, width) if a < a ^ syndrome]
        out.append(masks)
    return out


def _anchors(fps: DataFrame, max_distance: int) -> DataFrame:
    """One row ``(anchor, fp)`` for each anchor that a fingerprint goes to."""
    parts = next((p for p in (2, 4, 8) if max_distance // p <= 2), None)
    if parts is None:
        raise ValueError("max_distance must be below 24")
    width = 64 // parts
    flips = F.array(*[F.array(*[F.lit(m).cast("bigint") for m in masks]) for masks in _flips(width)])
    checks = [sum(1 << b for b in range(1, width) if b >> j & 1) for j in range(width.bit_length() - 1)]
    value = F.col("value")
    syndrome = sum((F.bit_count(value.bitwiseAND(F.lit(c).cast("bigint"))) % 2 * (1 << j)
                    for j, c in enumerate(checks)), F.lit(0))
    cut = fps.select("fp", F.posexplode(F.array(*[
        F.shiftrightunsigned("fp", width * p).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
        for p in range(parts)])).alias("part", "value"))
    found = cut.select("fp", "part", "value", F.explode(F.get(flips, syndrome.cast("int"))).alias("flip"))
    return found.select((value.bitwiseXOR(F.col("flip")) * parts + F.col("part")).alias("anchor"), "fp")


def _stars(fps: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect what is linked at one anchor: each member with the one that reached it.

    A member leaves the search once it is reached, so a dense group costs about
    one comparison a member instead of one a pair.
    """
    rest = np.unique(fps.view(np.uint64))  # bits of a negative number are counted without its sign
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_distance
            if near.any():
                yield np.full(near.sum(), at), rest[near]
                frontier.extend(rest[near])
                rest = rest[~near]


def links(fps: DataFrame, max_distance: int = 4) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_at, held = None, []

        def edges(groups) -> pa.RecordBatch:
            pairs = [e for g in groups for e in _stars(g, max_distance)] or [(np.empty(0, np.uint64),) * 2]
            ends = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*pairs)]
            return pa.RecordBatch.from_arrays(ends, ["a", "b"])

        for batch in batches:
            anchor, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(anchor):
                continue
            cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            first = cuts[0] if len(cuts) else len(anchor)
            groups = []
            if anchor[0] == held_at:
                held.append(fp[:first])
            else:
                groups.append(np.concatenate(held) if held else fp[:0])
                held_at, held = anchor[0], [fp[:first]]
            if len(cuts):
                groups.append(np.concatenate(held))
                stops = np.append(cuts[1:], len(anchor))
                inner = stops[:-1] - cuts[:-1] > 1
                groups += [fp[a:b] for a, b in zip(cuts[:-1][inner], stops[:-1][inner])]
                held_at, held = anchor[-1], [fp[cuts[-1]:]]
            yield edges(g for g in groups if len(g) > 1)
        if held:
            yield edges([np.concatenate(held)])

    met = _anchors(fps, max_distance)
    dealt = met.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest id reachable over links.

    Equal fingerprints are always linked; null, empty and blank texts all have
    fingerprint 0. Repeated rows stay, with one component. Null ids are kept and
    name a component only if it holds no other id. An empty table gives none.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    classes = found.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(links(classes.select("fp"), max_distance))
    rooted = stored(classes.join(roots, classes.fp == roots.node, "left")
                    .select("fp", "first", F.coalesce("root", "fp").alias("root")), "classes")
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Stored, so that Spark can split the documents of a very common fingerprint among tasks.
    by_class = stored(rooted.select("fp", "root").join(named, "root").select("fp", "component_id"), "named")
    return found.join(by_class, "fp").select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate component.

    One row stays of each component, also where rows repeat. Rows without an id
    can't be named as anyone's copy and all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle, max_distance)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct().withColumn("__first", F.lit(True))
    same_id = Window.partitionBy("doc_id").orderBy("doc_id")
    joined = docs.join(firsts, "doc_id", "left").withColumn("__copy", F.row_number().over(same_id))
    return joined.where("doc_id is null or (__first and __copy = 1)").select(*[F.col(f"`{c}`") for c in docs.columns])
