"""Sums by key over a table that grows by new files: each file is read once.

The sums of all files so far are kept in a folder, with the list of those files. When
files arrive, only they are summed, and the results are added to the kept ones. A file
that changed or went away can't be subtracted, so then everything is summed anew.

The sums lie in buckets of their keys, so a join on the keys moves only the other side.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabprop.operators.frames import dedupe
from tabprop.sources.sinks import committed_attempt, read_committed, write_committed

FILE = ["path", "length", "modificationTime"]
# A task keeps a hash table of its groups, so its memory follows the rows of its part.
ROWS_PER_PART = 500_000


def _parts(spark: SparkSession, rows: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PART))


def _dealt(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` ready to be grouped by ``keys``: many rows are dealt into more parts than the shuffle setting says."""
    parts = _parts(df.sparkSession, rows)
    return df.repartition(parts, *keys) if parts > _parts(df.sparkSession, 0) else df


def _write_buckets(df: DataFrame, keys: Sequence[str], path: str, most_rows: int) -> int:
    """Write ``df``, which is grouped by ``keys``, sorted within buckets of them, a file for each; returns their number.

    ``most_rows`` bounds the rows that were grouped. The buckets are as many as the parts
    of the grouping, so the rows already lie in them and don't move again.
    """
    spark, name = df.sparkSession, f"sums_{uuid.uuid4().hex}"
    buckets = _parts(spark, most_rows)
    dealt = df.repartition(buckets, *keys)
    dealt.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return buckets


def _read_buckets(spark: SparkSession, schema: StructType, keys: Sequence[str], buckets: int, path: str) -> DataFrame:
    """The table at ``path``; a catalog entry tells Spark of its buckets and goes once the plan knows them."""
    name, columns = f"sums_{uuid.uuid4().hex}", ", ".join(keys)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({columns}) SORTED BY ({columns}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def growing_sums(rows: DataFrame, keys: Sequence[str], sums: Mapping[str, str], folder: str, unique: str) -> DataFrame:
    """``keys`` and the aggregates ``sums`` (SQL sums or counts by name) over all Parquet files that ``rows`` reads.

    Rows that share ``unique`` are copies and count once, also if they are in different files;
    the rows that counted are kept beside the sums for that, so ``rows`` should have no columns
    but those used here. A run that stops midway leaves the last
    state valid, and what it wrote is never read.
    """
    spark = rows.sparkSession
    schema = rows.groupBy(*keys).agg(*[F.expr(value).alias(name) for name, value in sums.items()]).schema
    now = spark.read.format("binaryFile").load(rows.inputFiles()).select(*FILE)
    kept = None
    if committed_attempt(spark, f"{folder}/files") is not None:
        kept = read_committed(spark, f"{folder}/files")
        if not kept.join(now, FILE, "left_anti").isEmpty():
            kept = None
    steps = sorted(kept.select("number", "step", "buckets").distinct().collect()) if kept is not None else []
    new = now if kept is None else now.join(kept, FILE, "left_anti")
    paths = [r.path for r in new.select("path").collect()]
    if not paths and steps:
        return _read_buckets(spark, schema, keys, steps[-1].buckets, f"{folder}/sums/{steps[-1].step}")

    step = uuid.uuid4().hex
    arrived = spark.read.schema(rows.schema).parquet(*paths) if paths else rows.limit(0)
    most_rows = arrived.count()
    fresh = dedupe(_dealt(arrived, [unique], most_rows), unique)
    if steps:
        seen = spark.read.schema(arrived.select(unique).schema).parquet(*[f"{folder}/ids/{s.step}" for s in steps])
        fresh = fresh.join(seen, unique, "left_anti")
    fresh.write.parquet(f"{folder}/ids/{step}")
    fresh = spark.read.schema(fresh.schema).parquet(f"{folder}/ids/{step}")
    total = _dealt(fresh, keys, most_rows).groupBy(*keys).agg(*[F.expr(value).alias(name) for name, value in sums.items()])
    if steps:
        before = spark.read.schema(schema).parquet(f"{folder}/sums/{steps[-1].step}")
        most_rows += before.count()
        total = _dealt(total.unionByName(before), keys, most_rows).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
    buckets = _write_buckets(total, keys, f"{folder}/sums/{step}", most_rows)
    listed = new.select(*FILE, F.lit(len(steps)).alias("number"), F.lit(step).alias("step"), F.lit(buckets).alias("buckets"))
    write_committed(listed if kept is None else kept.unionByName(listed), f"{folder}/files")
    return _read_buckets(spark, schema, keys, buckets, f"{folder}/sums/{step}")
