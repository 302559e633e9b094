"""Exact quantiles, medians and modes per group.

Exact quantiles count each distinct value once per group and place ranks with
distributed running totals, so no group's values are ever gathered in one
task. Approximate forms use Spark's bounded-memory sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprop.operators.ordering import running_totals
from tabprop.session import materialise


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (NumPy's default).

    One row per group and probability: ``by..., q, quantile, n``, where ``n``
    counts the non-null values. Groups without values have no rows.
    """
    by = list(by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("__cnt")))
    cum = running_totals(counts, [value], {"__cum": F.col("__cnt")}, by)
    n = counts.groupBy(*by).agg(F.sum("__cnt").alias("n"))
    qs = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    ranks = n.select(*by, "n", qs).withColumns({"__pos": F.col("q") * (F.col("n") - 1)})
    ranks = ranks.withColumns({
        "__lo": F.floor("__pos") + 1,
        "__frac": F.col("__pos") - F.floor("__pos")})
    ranks = ranks.withColumn("__hi", F.least(F.col("__lo") + 1, F.col("n")))
    # Stored, so that Spark knows its size and needn't shuffle all values by group.
    joined = cum.join(materialise(ranks), on=by, how="inner") if by else cum.crossJoin(ranks)
    start = F.col("__cum") - F.col("__cnt")
    picked = joined.groupBy(*by, "q", "n", "__frac").agg(
        F.max(F.when((start < F.col("__lo")) & (F.col("__lo") <= F.col("__cum")), F.col(value))).alias("__vlo"),
        F.max(F.when((start < F.col("__hi")) & (F.col("__hi") <= F.col("__cum")), F.col(value))).alias("__vhi"))
    return picked.select(
        *by, "q",
        (F.col("__vlo") + F.col("__frac") * (F.col("__vhi") - F.col("__vlo"))).cast("double").alias("quantile"),
        F.col("n").cast("bigint").alias("n"))


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                 count_name: str = "n") -> DataFrame:
    """Exact median per group, the two middle values averaged; null keys dropped."""
    keys = list(keys)
    kept = df.where(F.col(value).isNotNull())
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    med = exact_quantiles(kept, value, [0.5], keys)
    return med.select(*keys, F.col("quantile").alias(name), F.col("n").alias(count_name))


def approx_group_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                        accuracy: int = 10000) -> DataFrame:
    """Approximate median per group; rank error about ``n / accuracy``."""
    keys = list(keys)
    kept = df.where(F.col(value).isNotNull())
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(F.percentile_approx(value, 0.5, accuracy).cast("double").alias(name))


def group_mode(df: DataFrame, keys: Sequence[str], value: str, name: str = "mode",
               count_name: str = "n") -> DataFrame:
    """Most common non-null value per group, ties to the least value; null keys dropped.

    Counts per (group, value) are combined map-side before the shuffle, then
    the winner is the least (negated count, value) pair, a one-value buffer.
    """
    keys = list(keys)
    kept = df.where(F.col(value).isNotNull())
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    counts = kept.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__cnt"))
    ranked = counts.groupBy(*keys).agg(
        F.min(F.struct(F.negative("__cnt").alias("c"), F.col(value).alias("v")))["v"].alias(name),
        F.sum("__cnt").cast("bigint").alias(count_name))
    return ranked
