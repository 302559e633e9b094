"""Projections, filters, set operations and lookups (joins)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key; rows sharing a key are copies of each other.

    Copies collapse before the shuffle. If later steps use a text column besides the
    key, Spark sorts both sides of the shuffle; ``distinct_rows`` avoids that.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def distinct_rows(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``key`` and ``cols``, one row per key where rows sharing a key are copies: a hash aggregate for any types."""
    return df.select(key, *cols).distinct()


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def filter_rows(df: DataFrame, cond: Column) -> DataFrame:
    return df.where(cond)


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def stack_splits(parts: Mapping[str, DataFrame], split_col: str = "split") -> DataFrame:
    """Union by column name, tagging each row with the name of its part.

    Columns missing from a part (such as the label on rows to score) are null.
    """
    out = None
    for name, df in parts.items():
        tagged = df.withColumn(split_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def unstack_splits(df: DataFrame, name: str, split_col: str = "split",
                   drop: Sequence[str] = ()) -> DataFrame:
    return df.where(F.col(split_col) == name).drop(split_col, *drop)


def enrich(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left equi-join: unmatched facts stay; repeated dimension keys multiply rows.

    No broadcast hint: the planner broadcasts the dimension only when its
    measured size is under the broadcast threshold.
    """
    return fact.join(dim, on=on, how="left")


def lookup_chain(df: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str], str]],
                 out: str, default: Column | float = 0.0) -> DataFrame:
    """Take ``out`` from the first lookup table that has the row's key, else ``default``.

    Each lookup is ``(table, key columns, value column)``; the table must hold
    one row per key.
    """
    staged = df
    names = []
    for i, (table, keys, value) in enumerate(lookups):
        name = f"__lookup_{i}"
        staged = staged.join(table.select(*keys, F.col(value).alias(name)), on=list(keys), how="left")
        names.append(F.col(name))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return staged.withColumn(out, F.coalesce(*names, fallback)).drop(*[f"__lookup_{i}" for i in range(len(names))])


def split_known(df: DataFrame, history: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs in ``history`` and rows whose key does not."""
    keys = history.select(key).where(F.col(key).isNotNull())
    return df.join(keys, key, "left_semi"), df.join(keys, key, "left_anti")


def lookup_composite(df: DataFrame, table: DataFrame, keys: Mapping[str, Column], value: str, out: str,
                     default: object = None, matched: str = "matched") -> DataFrame:
    """Look ``value`` up by several (possibly computed) keys with plain equality.

    ``keys`` maps each key column of ``table`` to the expression giving it on
    ``df``. A null or unseen key takes ``default`` and sets ``matched`` false.
    """
    staged = df.withColumns({f"__k_{k}": expr for k, expr in keys.items()})
    right = table.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col(value).alias("__v"),
                         F.lit(True).alias("__hit"))
    joined = staged.join(right, [f"__k_{k}" for k in keys], "left")
    return (joined.withColumns({out: F.coalesce(F.col("__v"), F.lit(default)) if default is not None else F.col("__v"),
                                matched: F.coalesce(F.col("__hit"), F.lit(False))})
            .drop("__v", "__hit", *[f"__k_{k}" for k in keys]))
