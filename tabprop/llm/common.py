"""Word boundaries, shared intermediate tables and range bounds used by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are runs of anything but space, tab, newline, vertical tab, form feed and
# carriage return. ``bytes.split()`` in Python cuts UTF-8 text at exactly these.
SEPARATORS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts(column: pa.Array) -> Iterator[bytes | None]:
    """UTF-8 bytes of each value, one copy at a time."""
    return (value.as_py() for value in column.cast(pa.binary()))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tabprop-shared-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it from there.

    The files cut the lineage: later steps neither recompute the rows nor lose
    them when an executor goes away. Nothing needs the shuffle files of the write
    afterwards, so Spark is told to delete them instead of keeping them until the
    driver collects garbage.
    """
    conf, path = df.sparkSession.conf, shared_folder(df.sparkSession, name)
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_bounds(df: DataFrame, key: str, ranges: int, per_range: int = 40) -> list:
    """At most ``ranges - 1`` sorted cut points that split ``key`` into ranges of like size.

    The cut points come from about ``ranges * per_range`` rows, drawn in the tasks that
    read them: no more reach the driver, however large the table. They only steer which
    task works on a row, never its result.
    """
    share = min(1.0, ranges * per_range / max(1, df.count()))
    keys = sorted(r[0] for r in df.select(key).sample(share, seed=0).collect() if r[0] is not None)
    cuts = [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []
    return sorted(set(cuts))


def range_of(col: Column, bounds: list) -> Column:
    """Number of ``bounds`` that are at most ``col``, by binary search inside the JVM."""
    if not bounds:
        return F.lit(0)
    step, steps = 1, []
    while step <= len(bounds):
        steps.insert(0, step)
        step *= 2
    cuts = F.array(*[F.lit(b) for b in bounds])
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, s: F.when((at + s <= len(bounds)) & (F.get(cuts, at + s - 1) <= col), at + s).otherwise(at))


def word_count(text: Column) -> Column:
    """Number of words (bigint); 0 for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SEPARATORS))).cast("bigint")


def in_parts(df: DataFrame, order: list[str], per_part: int = 4000) -> DataFrame:
    """Add a hash of the ``order`` columns and the part of the table it falls into."""
    bits = min(max(0, (df.count() // per_part).bit_length()), 16)
    part = F.shiftrightunsigned("__hash", 64 - bits) if bits else F.lit(0).cast("bigint")
    return df.withColumn("__hash", F.xxhash64(*order)).withColumn("__part", part)


def part_totals(parts: DataFrame, group: str, value: str) -> DataFrame:
    return stored(parts.groupBy(group, "__part").agg(F.sum(value).alias("__total")), "part-totals")


def running_sum(parts: DataFrame, totals: DataFrame, group: str, value: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows stand in the order of a hash of their ``order`` columns, so a rerun gives
    the same sums. Each part of a group (``in_parts``) is summed on its own and starts
    at the total of the parts before it (``part_totals``). So a group with a third of
    all rows is spread like any other. ``group`` must not be null.
    """
    by_part = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, "__part").orderBy("__hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "__part", F.coalesce(F.sum("__total").over(by_part), F.lit(0)).alias("__start"))
    summed = parts.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(starts, [group, "__part"]).withColumn(name, F.col(name) + F.col("__start")).drop(
        "__hash", "__part", "__start")
