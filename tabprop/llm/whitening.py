"""Whitened vectors from exact integer sums over packed bits.

Components become integers, ``x = floor(scale * c)``. A task subtracts each dimension's
smallest value, cuts the rest into bit planes and packs each plane over its
rows into 64-bit words. The rows that have bit ``a`` of one dimension and bit ``b`` of
another are the set bits of the AND of two planes, so counts weighted by ``2**(a + b)`` add
up to the exact sum of products, without rounding and whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprop.llm.common import stored

BLOCK = 16_384
LARGEST = 2 ** 52


def _integers(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dims)


def bit_sliced_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column sums and sums of products of all pairs of columns, as exact Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    rest = (x - low).astype(np.uint64)
    bits = max(1, int(rest.max()).bit_length())
    padded = np.zeros((-(-rows // 64) * 64, dims), np.uint64)
    padded[:rows] = rest
    planes = np.stack([np.packbits(((padded >> np.uint64(a)) & np.uint64(1)).astype(np.uint8), axis=0).T.copy()
                       for a in range(bits)]).view(np.uint64)  # bit, dimension, word
    products = np.zeros((dims, dims), object)
    for a in range(bits):
        row = np.zeros((dims, dims), object)
        exact = np.zeros((dims, dims), np.int64)
        for b in range(a, bits):
            both = np.empty((dims, dims), np.int64)
            for i in range(dims):
                both[i] = np.bitwise_count(planes[a, i] & planes[b]).sum(axis=1, dtype=np.int64)
            both = both if a == b else both + both.T
            if bits <= 24:
                exact += both << b
            else:
                row += both.astype(object) * (1 << b)
        products += (row + exact.astype(object)) * (1 << a)
    weights = [1 << a for a in range(bits)]
    ones = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object)
    sums = sum(w * ones[a] for a, w in enumerate(weights))
    low = low.astype(object)
    whole = products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, whole


def _moments(ready: DataFrame, dims: int, scale: int) -> tuple[int, list[int], list[list[int]]]:
    """Row count, sums and sums of products. ``dims * (dims + 3) / 2 + 1`` numbers reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums, products, held, waiting = 0, 0, 0, [], 0

        def add() -> None:
            nonlocal total, sums, products, held, waiting
            s, p = bit_sliced_products(np.concatenate(held))
            total, sums, products, held, waiting = total + waiting, sums + s, products + p, [], 0

        for batch in batches:
            if batch.num_rows:
                held.append(_integers(batch.column(0), dims, scale))
                waiting += batch.num_rows
            if waiting >= BLOCK:
                add()
        if held:
            add()
        if total:
            i, j = np.triu_indices(dims)
            values = [total, *sums, *products[i, j]]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(([-1], np.full(dims, -1), i)), pa.int32()),
                pa.array(np.concatenate(([-1], np.arange(dims), j)), pa.int32()),
                pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))], ["i", "j", "v"])

    parts = ready.select("embedding").mapInArrow(run, "i int, j int, v decimal(38,0)")
    found = {(r.i, r.j): int(r.v) for r in parts.groupBy("i", "j").agg(F.sum("v").cast("decimal(38,0)").alias("v")).collect()}
    products = [[found[min(i, j), max(i, j)] for j in range(dims)] for i in range(dims)]
    return found[-1, -1], [found[-1, j] for j in range(dims)], products


def _apart(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, list[int]]:
    """``n * x - sums`` and each row's exact sum of its squares.

    Squares may exceed 64 bits, so a difference is cut into a high and a low half whose
    products don't. Python's own integers take over where even that is too narrow.
    """
    half = (62 - len(sums).bit_length()) // 2
    if int(np.abs(x).max()) * n + max(map(abs, sums)) < 1 << 2 * half:
        apart = n * x - np.array(sums, np.int64)
        high, low = apart >> half, apart & ((1 << half) - 1)
        sides = [(a * b).sum(axis=1).tolist() for a, b in ((high, high), (high, low), (low, low))]
        return apart, [(hh << 2 * half) + (hl << half + 1) + ll for hh, hl, ll in zip(*sides)]
    apart = n * x.astype(object) - np.array(sums, object)
    return apart, (apart ** 2).sum(axis=1).tolist()


def principal_axes(n: int, sums: list[int], products: list[list[int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues and unit eigenvectors of the covariance by falling eigenvalue, and its trace.

    The sums are centred as integers; only the finished entries become doubles. Axes along
    which the vectors don't vary, beyond rounding, are left out.
    """
    dims = len(sums)
    covariance = np.array([[(n * products[i][j] - sums[i] * sums[j]) / (n * n) for j in range(dims)] for i in range(dims)])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    trace = float(np.trace(covariance))
    varied = values > trace * dims * np.finfo(float).eps * 8
    return values[varied], vectors[:, varied], trace


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024) -> DataFrame:
    """Every vector on the first principal axes of all vectors, scaled to unit variance.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (vectors fitted), ``deviation`` (exact
    decimal: the sum over dimensions of the squared difference between ``n * x`` and the sum of
    ``x``; a constant added to every ``x`` changes nothing), ``whitened``, ``explained`` (the axis' share of the variance) and ``identity_error``,
    the largest entry by which the covariance of the returned values differs from the identity.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do
    those of another length than the most frequent one (of equally frequent ones the longest).
    Repeated rows and rows without an id count and stay. Components beyond ``2**52 / scale``
    count as that. Axes without variance give no rows, so equal vectors, a single vector and an
    empty table give none. Other columns are ignored.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    ready = vectors.where("size(embedding) > 0").where(sound).select("vec_id", "embedding")
    lengths = ready.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if lengths is None:
        return spark.createDataFrame([], schema)
    dims = lengths.dims
    ready = ready.where(F.size("embedding") == dims)
    n, sums, products = _moments(ready, dims, scale)
    values, axes, trace = principal_axes(n, sums, products)
    values, axes = values[:components], axes[:, :components]
    if not len(values):
        return spark.createDataFrame([], schema)
    project = axes / np.sqrt(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _integers(batch.column(1), dims, scale)
            apart, deviation = _apart(x, n, sums)
            on_axes = (apart / n).astype(np.float64) @ project
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)),
                pa.FixedSizeListArray.from_arrays(pa.array(on_axes.ravel()), len(values)).cast(pa.list_(pa.float64()))],
                ["vec_id", "deviation", "w"])

    done = stored(ready.mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), w array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    spread = done.agg(*[F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(spread[f"c{i}_{j}"] - (i == j)) for i, j in pairs)
    shares = F.array(*[F.lit(float(v / trace)) for v in values])
    rows = done.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
