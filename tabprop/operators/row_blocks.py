"""Rows packed into matrices, so that one pass over a table serves many models.

A search fits the same rows again and again. Packed once, each pass only sums what
every model needs over a block; Spark adds the blocks' sums up, and no more than
the totals reaches the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprop.session import materialise

NO_FOLD = -1
BLOCK_ROWS = 10_000
# Parts of a small table have about so many rows; those of a large one at most LARGE_PART.
SMALL_PART = 2_000
LARGE_PART = 1_000_000


@dataclass(frozen=True)
class Block:
    """Some rows; an unknown label or value is NaN, an unknown fold ``NO_FOLD``."""

    keys: np.ndarray
    hashes: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    weights: np.ndarray
    x: np.ndarray


def pack_rows(df: DataFrame, key: str, label: str, fold: str, features: Sequence[str], weight: str | None = None,
              seed: int = 1001) -> DataFrame:
    """Store the numeric ``features`` of ``df`` as blocks, in a table with one binary column.

    ``hashes`` depend on the seed and the key alone, so what is drawn from them doesn't
    change with the partitions.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.iloc[at:at + BLOCK_ROWS]
                x = rows[[f"f{j}" for j in range(len(features))]].to_numpy(dtype=float)
                block = Block(rows["key"].to_numpy(), rows["hash"].to_numpy().astype(np.uint64), rows["label"].to_numpy(dtype=float),
                              rows["fold"].to_numpy(), rows["weight"].to_numpy(), x)
                yield pd.DataFrame({"block": [pickle.dumps(block)]})

    rows = df.select(F.col(key).cast("string").alias("key"), F.xxhash64(F.lit(seed), key).alias("hash"),
                     F.col(label).cast("double").alias("label"), F.coalesce(F.col(fold).cast("int"), F.lit(NO_FOLD)).alias("fold"),
                     (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight"),
                     *[F.col(c).cast("double").alias(f"f{j}") for j, c in enumerate(features)])
    count = df.count()
    most = max(df.sparkSession.sparkContext.defaultParallelism, -(-count // LARGE_PART))
    parts = max(1, min(-(-count // SMALL_PART), most))
    return materialise(rows.repartition(parts, "key").mapInPandas(pack, "block binary"))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for value in batch.column(0):
            yield pickle.loads(value.as_py())


def add_up(blocks: DataFrame, sums: Callable[[Block], dict[int, np.ndarray]],
           finish: Callable[[int, np.ndarray], np.ndarray] = lambda slot, total: total) -> dict[int, np.ndarray]:
    """``finish`` of the total over all blocks of what ``sums`` returns for each slot.

    Totals are formed and finished in tasks, one for some slots.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for block in read_blocks(batches):
            for slot, values in sums(block).items():
                total[slot] = total[slot] + values if slot in total else values
        for slot, values in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([pickle.dumps(values)], pa.binary())], ["slot", "v"])

    def merge(table: pa.Table) -> pa.Table:
        slot, total = table["slot"][0].as_py(), 0
        for value in table["v"]:
            total = total + pickle.loads(value.as_py())
        return pa.table({"slot": pa.array([slot], pa.int32()), "v": pa.array([pickle.dumps(finish(slot, total))], pa.binary())})

    schema = "slot int, v binary"
    found = blocks.mapInArrow(run, schema).groupBy("slot").applyInArrow(merge, schema)
    return {r.slot: pickle.loads(r.v) for r in found.collect()}


def score_rows(blocks: DataFrame, scores: Callable[[Block], np.ndarray], key: str, key_type: str, label: str) -> DataFrame:
    """``(key, label, fold, scores)``; NaN scores, unknown labels and folds become null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            found = scores(block)
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([
                pa.array(block.keys, pa.string()), pa.array(block.labels, pa.float64(), from_pandas=True),
                pa.array(block.folds, pa.int32()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel(), pa.float64(), from_pandas=True))],
                ["key", "label", "fold", "scores"])

    out = blocks.mapInArrow(run, "key string, label double, fold int, scores array<double>")
    return out.select(F.col("key").cast(key_type).alias(key), F.col("label").cast("int").alias(label),
                      F.nullif("fold", F.lit(NO_FOLD)).alias("fold"), "scores")
