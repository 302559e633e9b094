"""Removal of passages that a document with a smaller id already has.

A passage is found by its windows of consecutive words. Most windows occur once,
so a count-min sketch sorts them out before anything is grouped:

1. Each partition sketches its windows and the partition sketches are merged.
   A window is counted, once a document, under the smallest-hash shorter word
   sequence inside it. Equal windows share that sequence, so the count may be
   too high but never too low; and neighbouring windows mostly share it too,
   which leaves about a quarter of the counts to keep.
2. A second pass over the texts sends only windows estimated to repeat to an
   exact grouping, which finds the smallest document of each. No repeated
   window is lost, however full the sketch is; a fuller one only sends more.

The sketch has a fixed size, ``2 * cells`` bits, and is broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprop.llm.common import stored, texts

CELLS = 1 << 28
SLICE_BITS = 23
BLOCK = 1 << 16
FLUSH = 1 << 21
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
ROW_MIX = tuple(np.uint64(m) for m in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.multiply.accumulate(np.full(BLOCK + 4096, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
    return up, down


def _rolling(hashes: np.ndarray, powers: tuple[np.ndarray, np.ndarray], *lengths: int) -> list[np.ndarray]:
    """Polynomial hash, modulo 2^64, of every run of each length."""
    up, down = powers
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)))
    return [(total[n:] - total[:-n]) * down[:max(len(total) - n, 0)] for n in lengths]


class Windows:
    """Keys of all windows of a text, in blocks of bounded size."""

    def __init__(self, window: int):
        if not 2 <= window <= 4096:
            raise ValueError("window must be 2 to 4096 words")
        self.window, self.core = window, window // 2 + 1
        self.powers = [_powers(b) for b in BASES]

    def blocks(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(first position, core, key, second key)``; the two keys have 96 bits together."""
        words = text.split() if text else []
        for at in range(0, len(words) - self.window + 1, BLOCK):
            part = words[at:at + BLOCK + self.window - 1]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, part), np.uint64, len(part))
            key, core = _rolling(hashes, self.powers[0], self.window, self.core)
            mixed = (hashes ^ (hashes >> np.uint64(31))) * ROW_MIX[0]
            second, = _rolling(mixed, self.powers[1], self.window)
            yield at, self._smallest(core), key, (second >> np.uint64(32)).astype(np.uint32)

    def _smallest(self, core: np.ndarray) -> np.ndarray:
        """Minimum over the cores inside each window, by doubling spans."""
        need, span = self.window - self.core + 1, 1
        while span < need:
            step = min(span, need - span)
            core = np.minimum(core[:-step], core[step:])
            span += step
        return core


def _cells(core: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (core * ROW_MIX[row]) >> np.uint64(65 - cells.bit_length())


def _pack(sorted_cells: np.ndarray) -> bytes:
    gaps = np.diff(sorted_cells, prepend=np.zeros(1, sorted_cells.dtype))
    short = not len(gaps) or gaps.max() < 1 << 16
    return b"\x02" + gaps.astype("<u2").tobytes() if short else b"\x04" + gaps.astype("<u4").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, f"<u{packed[0]}", offset=1), dtype=np.int64)


def _partition_sketch(window: int, cells: int):
    """Task that turns texts into cells counted once and cells counted more often, by slice."""
    def rows(cores: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(cores)
        out = []
        for row in range(len(ROW_MIX)):
            found, counts = np.unique(_cells(every, row, cells), return_counts=True)
            part = found >> np.uint64(SLICE_BITS)
            for cut in np.split(np.arange(len(found)), np.flatnonzero(part[1:] != part[:-1]) + 1):
                inside = found[cut] & np.uint64((1 << SLICE_BITS) - 1)
                out.append((row * (cells >> SLICE_BITS) + int(part[cut[0]]), _pack(inside),
                            _pack(inside[counts[cut] > 1])))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out), (pa.int32(), pa.binary(), pa.binary()))], ["slice", "once", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, size = Windows(window), [], 0
        for batch in batches:
            for text in texts(batch.column(0)):
                own = [core for _, core, _, _ in keys.blocks(text)]
                if own:
                    held.append(np.unique(np.concatenate(own)))
                    size += len(held[-1])
                if size >= FLUSH:
                    yield rows(held)
                    held, size = [], 0
        if held:
            yield rows(held)

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the cells of each slice that all partitions together counted at least twice."""
    at, seen, again = None, None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([at], pa.int32()), pa.array([np.packbits(again, bitorder="little").tobytes()])], ["slice", "bits"])

    for batch in batches:
        for part, once, more in zip(*(c.to_pylist() for c in batch.columns)):
            if part != at:
                if at is not None:
                    yield done()
                at, seen, again = part, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
            cells = _unpack(once)
            again[cells] |= seen[cells]
            seen[cells] = True
            again[_unpack(more)] = True
    if at is not None:
        yield done()


def repeated_cells(docs: DataFrame, window: int, cells: int = CELLS) -> np.ndarray:
    """The merged sketch: for each of its two rows, one bit a cell that is set from a count of two."""
    parts = docs.select("text").mapInArrow(_partition_sketch(window, cells), "slice int, once binary, more binary")
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice int, bits binary")
    sketch = np.zeros((2 * (cells >> SLICE_BITS), (1 << SLICE_BITS) // 8), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return sketch.reshape(2, -1)


def repeated_windows(docs: DataFrame, sketch: Broadcast, window: int, cells: int) -> DataFrame:
    """``(doc_id, at)`` of each window that also starts in a document with a smaller id."""
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = Windows(window), sketch.value
        for batch in batches:
            held, size = [], 0
            for row, text in enumerate(texts(batch.column(1))):
                for first, core, key, second in keys.blocks(text):
                    hit = np.ones(len(core), bool)
                    for r in range(2):
                        cell = _cells(core, r, cells)
                        hit &= (bits[r][cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    at = np.flatnonzero(hit)
                    held.append((np.full(len(at), row), at + first, key[at], second[at]))
                    size += len(at)
                if held and (size >= FLUSH // 4 or row == batch.num_rows - 1):
                    rows, at, key, second = map(np.concatenate, zip(*held))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(at.astype(np.int32)),
                         pa.array(key.view(np.int64)), pa.array(second.view(np.int32))], ["doc_id", "at", "key", "key2"])
                    held, size = [], 0

    likely = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind.simpleString()}, at int, key bigint, key2 int")
    owners = likely.groupBy("key", "key2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    repeated = stored(owners.where("last > owner").drop("last"), "owners")
    return likely.join(repeated, ["key", "key2"]).where("doc_id > owner").select("doc_id", "at")


def _cut(text: bytes, starts: list[int], window: int) -> tuple[int, int, bytes]:
    """Word count, words removed, and the text without the words covered by windows at ``starts``."""
    spans = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
    step = np.zeros(len(spans) + 1, np.int64)
    first = np.unique(np.array(starts))
    first = first[first + window <= len(spans)]
    np.add.at(step, first, 1)
    np.add.at(step, first + window, -1)
    gone = np.cumsum(step[:-1]) > 0
    turns = np.flatnonzero(np.diff(gone, prepend=not gone[0])).tolist() + [len(spans)]
    kept = [text[spans[a][0]:spans[b][0] if b < len(spans) else len(text)]
            for a, b in zip(turns, turns[1:]) if not gone[a]]
    return len(spans), int(gone.sum()), b"".join(kept)


def remove_repeats(docs: DataFrame, window: int = 13, cells: int = CELLS,
                   counts: tuple[str, str] = ("n_words", "n_removed")) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus two ``counts``: words, and words removed.

    A word goes if a window of ``window`` words covers it that also starts in a
    document with a smaller id; windows are judged on the input. What is left keeps
    its own spacing. Null texts stay null, with no words; rows without an id are
    neither cut nor compared with; repeated rows keep what their id keeps. Columns
    that the input has under the names of ``counts`` are replaced.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, cells))
    found = repeated_windows(docs, sketch, window, cells)
    marks = stored(found.groupBy("doc_id").agg(F.collect_set("at").alias("__at")), "marks")
    sketch.destroy()
    names = [c for c in docs.columns if c not in counts]
    joined = docs.select(*[F.col(f"`{c}`") for c in names]).join(marks, "doc_id", "left").select(
        *[F.col(f"`{c}`") for c in names], "__at")
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, sums = [], []
            for text, starts in zip(texts(batch.column(place)), batch.column(len(names)).to_pylist()):
                n, removed, text = _cut(text, starts, window) if text and starts else (len((text or b"").split()), 0, text)
                out.append(text)
                sums.append((n, removed))
            columns = [pa.array(out, pa.binary()).cast(pa.string()) if i == place else batch.column(i)
                       for i in range(len(names))]
            both = np.array(sums, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(both[:, 0]), pa.array(both[:, 1])], [*names, *counts])

    schema = joined.drop("__at").withColumns({c: F.lit(0).cast("bigint") for c in counts}).schema
    return joined.mapInArrow(run, schema)
