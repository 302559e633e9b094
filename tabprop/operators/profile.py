"""Profiling aggregates: target rates, shares, crosstabs, null profiles,
histograms and kernel densities.

Many-column profiles unpivot the columns into (name, value) pairs and run one
aggregate, so the table is scanned once whatever the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprop.functions.columns import value_text
from tabprop.operators.quantiles import exact_quantiles
from tabprop.session import materialise

# Power sums that stand for the values of one stretch of a density curve.
KERNEL_TERMS = 16


def _dtype(df: DataFrame, col: str) -> str:
    return dict(df.dtypes)[col]


def unpivot_text(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                 name: str = "feature", value: str = "value") -> DataFrame:
    """One row per (row, column) with the column's value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), value_text(c, _dtype(df, c)).alias("v")) for c in cols])
    return (df.select(*keep, F.explode(pairs).alias("__p"))
            .select(*keep, F.col("__p.n").alias(name), F.col("__p.v").alias(value)))


def target_rate(df: DataFrame, keys: Sequence[str], target: str, dropna: bool = True,
                mean: str = "mean", count: str = "count", total: str = "sum") -> DataFrame:
    """Mean, count and sum of a 0/1 target per key; rows with a null key are dropped."""
    kept = df
    if dropna:
        for k in keys:
            kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(
        F.avg(target).alias(mean), F.count(F.lit(1)).alias(count), F.sum(target).alias(total))


def compare_rates(df: DataFrame, key: Column | str, name: str, open_col: str = "is_open",
                  click_col: str = "is_click") -> DataFrame:
    """Sends, opens, clicks and both rates side by side per key; null keys dropped.

    The open rate divides by rows with a known open flag.
    """
    k = F.col(key) if isinstance(key, str) else key
    return (df.withColumn(name, k).where(F.col(name).isNotNull()).groupBy(name).agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if(F.col(open_col) == 1).cast("bigint").alias("opens"),
        F.count_if(F.col(click_col) == 1).cast("bigint").alias("clicks"),
        F.count(open_col).alias("__known"))
        .withColumns({
            "open_rate": F.try_divide(F.col("opens"), F.nullif(F.col("__known"), F.lit(0))).cast("double"),
            "click_rate": (F.col("clicks") / F.col("sends")).cast("double")})
        .drop("__known"))


def rates_by_feature(df: DataFrame, cols: Sequence[str], target: str, count_name: str,
                     rate_name: str) -> DataFrame:
    """Target mean and count per (feature, non-null value), values as text."""
    long = unpivot_text(df, cols, keep=[target]).where(F.col("value").isNotNull())
    return long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias(count_name), F.avg(target).cast("double").alias(rate_name))


def adjusted_rates(df: DataFrame, cols: Sequence[str], target: str, stratum: str, count_name: str,
                   rate_name: str) -> DataFrame:
    """Target means by (feature, non-null value), plain and as if every value had the strata of the whole table.

    ``adjusted_rate`` averages a value's means in each ``stratum`` where it has rows,
    weighted by all rows of the stratum; ``share`` is the part of all rows in those strata.
    """
    cells = unpivot_text(df, cols, keep=[stratum, target]).where(F.col("value").isNotNull()).groupBy(
        "feature", "value", stratum).agg(F.count(F.lit(1)).alias("__n"), F.count(target).alias("__known"), F.sum(target).alias("__sum"))
    strata = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("__all"))
    total = strata.agg(F.sum("__all").alias("__total"))
    rate = F.try_divide(F.col("__sum").cast("double"), F.col("__known"))
    rows = F.sum(F.when(rate.isNotNull(), F.col("__all")))
    return cells.join(strata, stratum).crossJoin(total).groupBy("feature", "value").agg(
        F.sum("__n").alias(count_name),
        F.try_divide(F.sum("__sum").cast("double"), F.sum("__known")).alias(rate_name),
        F.try_divide(F.sum(rate * F.col("__all")), rows).alias("adjusted_rate"),
        (F.sum("__all") / F.first("__total")).alias("share"))


def rate_curve(df: DataFrame, col: str, target: str, scale: int, name: str,
               count_name: str, rate_name: str) -> DataFrame:
    """Target mean and count by a value rounded half-to-even at ``scale``."""
    return (df.withColumn(name, F.bround(F.col(col), scale).cast("double"))
            .where(F.col(name).isNotNull()).groupBy(name)
            .agg(F.count(F.lit(1)).alias(count_name), F.avg(target).cast("double").alias(rate_name)))


def value_share(df: DataFrame, cols: Sequence[str], count_name: str = "count",
                name: str = "column_name") -> DataFrame:
    """Count and share of each non-null value per column over **all** rows.

    Rows holding null count in the denominator only.
    """
    total = df.select(F.count(F.lit(1)).alias("__total"))
    long = unpivot_text(df, cols, name=name).where(F.col("value").isNotNull())
    counts = long.groupBy(name, "value").agg(F.count(F.lit(1)).alias(count_name))
    return counts.crossJoin(total).select(
        name, "value", count_name, (F.col(count_name) / F.col("__total")).cast("double").alias("share"))


def distinct_values(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """The values each column takes as text, null included as one row."""
    return unpivot_text(df, cols, name=name).distinct()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and percent null for every column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).cast("bigint").alias(f"__n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    return (one.select(F.col("__rows").alias("rows"), F.explode(pairs).alias("__p"))
            .select(F.lit(table_name).alias("table_name"), F.col("__p.column_name").alias("column_name"),
                    F.col("rows").cast("bigint").alias("rows"), F.col("__p.nulls").alias("nulls"))
            .withColumn("null_percent", F.try_divide(F.lit(100.0) * F.col("nulls"), F.col("rows")).cast("double")))


def incomplete_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, rows with any null, and their share."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(any_null).cast("bigint").alias("incomplete_rows")).select(
        F.lit(table_name).alias("table_name"), "rows", "incomplete_rows",
        F.try_divide("incomplete_rows", "rows").cast("double").alias("incomplete_share"))


def pairwise_crosstab(df: DataFrame, cols: Sequence[str], count_name: str = "count") -> DataFrame:
    """Counts for every ordered pair of different columns and every pair of their
    non-null values, zero cells included; values as text.

    Rows are counted once by their values in all columns; only these combinations
    are copied for each pair of columns.
    """
    whole = materialise(df.groupBy(*[value_text(c, _dtype(df, c)).alias(c) for c in cols]).agg(F.count(F.lit(1)).alias("__n")))
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("va"), F.col(b).alias("vb"))
             for a in cols for b in cols if a != b]
    long = whole.select("__n", F.explode(F.array(*pairs)).alias("p")).select("__n", "p.*")
    counts = (long.where(F.col("va").isNotNull() & F.col("vb").isNotNull())
              .groupBy("a", "b", "va", "vb").agg(F.sum("__n").alias(count_name)))
    levels = (unpivot_text(whole, cols, name="col", value="v").where(F.col("v").isNotNull()).distinct())
    grid = (levels.select(F.col("col").alias("a"), F.col("v").alias("va"))
            .join(levels.select(F.col("col").alias("b"), F.col("v").alias("vb")), F.col("a") != F.col("b")))
    return (grid.join(counts, ["a", "b", "va", "vb"], "left")
            .select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), F.col("va").alias("value_a"),
                    F.col("vb").alias("value_b"), F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def crosstab_share(df: DataFrame, keys: Sequence[str], col: str, count_name: str = "count") -> DataFrame:
    """Counts of ``col`` per key group with each group's row divided by its sum.

    Groups need non-null keys and at least one non-null value; every non-null
    value seen anywhere gets a cell, zero included.
    """
    keys = list(keys)
    kept = df.where(F.col(col).isNotNull())
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    counts = kept.groupBy(*keys, col).agg(F.count(F.lit(1)).alias(count_name))
    groups = counts.groupBy(*keys).agg(F.sum(count_name).alias("__group"))
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    grid = groups.crossJoin(values)
    return (grid.join(counts, [*keys, col], "left")
            .withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint"))
            .withColumn("share", (F.col(count_name) / F.col("__group")).cast("double"))
            .drop("__group"))


def histogram(df: DataFrame, col: str, bins: int | None = None, by: Sequence[str] = (),
              max_bins: int = 50, count_name: str = "count") -> DataFrame:
    """Equal-width density histogram per ``by`` group, empty bins included.

    With ``bins`` None the count follows the Freedman-Diaconis rule
    (``h = 2 IQR / n^(1/3)``, quartiles by linear interpolation), or
    ``floor(sqrt(n))`` when the IQR is 0, capped to 1..``max_bins``. Each group
    uses its own range; bin i holds ``[m + i w, m + (i+1) w)`` and the last
    bin also holds the maximum.
    """
    by = list(by)
    vals = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("__x"))
    stats = vals.groupBy(*by).agg(F.min("__x").alias("__min"), F.max("__x").alias("__max"),
                                  F.count(F.lit(1)).alias("__n"))
    if bins is None:
        quart = exact_quantiles(vals, "__x", [0.25, 0.75], by)
        iqr = quart.groupBy(*by).agg(
            (F.max(F.when(F.col("q") == 0.75, F.col("quantile"))) -
             F.max(F.when(F.col("q") == 0.25, F.col("quantile")))).alias("__iqr"))
        stats = stats.join(iqr, by, "left") if by else stats.crossJoin(iqr)
        h = F.lit(2.0) * F.col("__iqr") / F.pow(F.col("__n").cast("double"), F.lit(1.0 / 3.0))
        raw = F.when(h > 0, F.ceil((F.col("__max") - F.col("__min")) / h)).otherwise(
            F.floor(F.sqrt(F.col("__n").cast("double"))))
        stats = stats.withColumn("__b", F.greatest(F.lit(1), F.least(F.lit(max_bins), raw.cast("int"))))
    else:
        stats = stats.withColumn("__b", F.when(F.col("__max") > F.col("__min"), F.lit(bins)).otherwise(F.lit(1)))
    stats = stats.withColumn("__w", (F.col("__max") - F.col("__min")) / F.col("__b"))
    # Stored, so that Spark knows its size and needn't shuffle all values by group.
    stats = materialise(stats)
    joined = vals.join(stats, by, "inner") if by else vals.crossJoin(stats)
    idx = F.when(F.col("__w") > 0, F.least(F.floor((F.col("__x") - F.col("__min")) / F.col("__w")).cast("int"),
                                           F.col("__b") - 1)).otherwise(F.lit(0))
    counts = joined.withColumn("bin", idx).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = stats.select(*by, "__min", "__w", "__n", "__b",
                        F.explode(F.sequence(F.lit(0), F.col("__b") - 1)).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left").withColumn(
        count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint"))
    return out.select(
        *by, F.col("bin").cast("int").alias("bin"),
        (F.col("__min") + F.col("bin") * F.col("__w")).cast("double").alias("bin_start"),
        (F.col("__min") + (F.col("bin") + 1) * F.col("__w")).cast("double").alias("bin_end"),
        count_name,
        F.when(F.col("__w") > 0, F.col(count_name) / (F.col("__n") * F.col("__w"))).cast("double").alias("density"))


def density_curve(df: DataFrame, col: str, by: Sequence[str] = (), points: int = 100,
                  bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` over each group's range.

    The default bandwidth is Scott's ``s * n^(-1/5)`` with the sample standard
    deviation. Groups with fewer than two values or no spread give no rows.

    Values are summed up in stretches half a bandwidth wide before the grid is applied: around a
    stretch's middle, the kernel is a series in the distances to it, so that a few of their
    power sums replace the values. What the series leaves out is below 1e-15 of a kernel's peak.
    """
    by = list(by)
    vals = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("__x"))
    stats = (vals.groupBy(*by).agg(F.min("__x").alias("__min"), F.max("__x").alias("__max"),
                                   F.count(F.lit(1)).alias("__n"), F.stddev_samp("__x").alias("__s"))
             .where((F.col("__n") >= 2) & (F.col("__s") > 0)))
    h = F.lit(float(bandwidth)) if bandwidth else F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    # Stored, so that Spark knows its size and needn't shuffle all values by group.
    stats = materialise(stats.withColumn("__h", h))
    grid = stats.select(*by, "__n", "__h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"),
                        "__min", "__max").withColumn(
        "x", F.col("__min") + F.col("k") * (F.col("__max") - F.col("__min")) / F.lit(points - 1))
    placed = vals.join(stats, by, "inner") if by else vals.crossJoin(stats)
    stretch = F.floor((F.col("__x") - F.col("__min")) / (F.col("__h") / 2))
    middle = F.col("__min") + (F.col("__stretch") + 0.5) * F.col("__h") / 2
    apart = placed.withColumn("__stretch", stretch).select(*by, "__stretch", ((F.col("__x") - middle) / F.col("__h")).alias("__d"))
    sums = apart.groupBy(*by, "__stretch").agg(*[
        F.sum(F.pow("__d", F.lit(float(i))) / math.factorial(i)).alias(f"__m{i}") for i in range(KERNEL_TERMS)])
    pairs = sums.join(grid, by, "inner") if by else sums.crossJoin(grid)
    pairs = pairs.withColumn("__t", (F.col("x") - middle) / F.col("__h"))
    series = F.lit(0.0)
    for power in reversed(range(KERNEL_TERMS)):  # the Hermite polynomials, sorted by powers of the distance
        weights = [(i, herme2poly([0] * i + [1])[power]) for i in range(power, KERNEL_TERMS)]
        series = series * F.col("__t") + sum((F.col(f"__m{i}") * float(w) for i, w in weights if w), F.lit(0.0))
    kern = F.when(F.abs("__t") < 40, F.exp(F.lit(-0.5) * F.col("__t") * F.col("__t")) * series).otherwise(0.0)
    norm = F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi))
    return (pairs.groupBy(*by, "k", "x", "__n", "__h").agg(F.sum(kern).alias("__sum"))
            .select(*by, F.col("k").cast("int").alias("k"), F.col("x").cast("double").alias("x"),
                    (F.col("__sum") / norm).cast("double").alias("density")))


def first_groups(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a head of a sorted report)."""
    return df.orderBy(*keys).limit(n)


def table_summary(df: DataFrame, target: str, value: str) -> DataFrame:
    """Row count, positive count, positive rate and mean of ``value``."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(target) == 1).cast("bigint").alias("positives"),
                  F.avg(target).alias("rate"), F.avg(value).alias("mean_value"))


def rate_matrix(df: DataFrame, row: str, column: str, target: str, values: Sequence | None = None) -> DataFrame:
    """Mean target per (row, column) pair present in the data, as a long table.

    With ``values`` (a given, bounded list of column keys) the result is
    pivoted to one column per value; absent pairs are null.
    """
    if values is None:
        return df.groupBy(row, column).agg(F.avg(target).alias("rate"), F.count(F.lit(1)).alias("count"))
    return df.groupBy(row).pivot(column, list(values)).agg(F.avg(target))


def value_share_with_base(df: DataFrame, cols: Sequence[str], base: DataFrame, count_name: str = "count",
                          name: str = "column_name") -> DataFrame:
    """Counts per non-null value of ``df`` divided by the row count of ``base``
    (another table), the form some reports use."""
    total = base.select(F.count(F.lit(1)).alias("__total"))
    long = unpivot_text(df, cols, name=name).where(F.col("value").isNotNull())
    counts = long.groupBy(name, "value").agg(F.count(F.lit(1)).alias(count_name))
    return counts.crossJoin(total).select(
        name, "value", count_name, (F.col(count_name) / F.col("__total")).cast("double").alias("share"))


def conditional_share(df: DataFrame, cols: Sequence[str], cond: Column, name: str = "field") -> DataFrame:
    """Share of the rows meeting ``cond`` that carry each non-null value of each
    column; the denominator counts every such row, nulls included."""
    kept = df.where(cond)
    total = kept.agg(F.count(F.lit(1)).alias("__n"))
    long = unpivot_text(kept, cols, name=name).where(F.col("value").isNotNull())
    counts = long.groupBy(name, "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.crossJoin(total).select(name, "value", "count",
                                          (F.col("count") / F.col("__n")).cast("double").alias("share"))
