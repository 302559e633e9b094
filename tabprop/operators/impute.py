"""Missing-value fills from constants, table statistics, group statistics and labels.

Operators that learn a statistic take ``fit_on``, the rows to learn from.
Learned statistics stay DataFrames and are joined back, never collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprop.operators.quantiles import group_median, group_mode


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with fixed values; integer columns are widened for fractional fills."""
    types = dict(df.dtypes)
    out = {}
    for c, v in values.items():
        col = F.col(c)
        if isinstance(v, float) and types[c] in ("int", "bigint"):
            col = col.cast("double")
        out[c] = F.coalesce(col, F.lit(v))
    return df.withColumns(out)


def mode_values(fit_on: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the most common non-null value of each column, ties to the least."""
    return fit_on.agg(*[F.mode(c, True).alias(c) for c in cols])


def fill_mode(df: DataFrame, cols: Sequence[str], fit_on: DataFrame, filled: str | None = None) -> DataFrame:
    """Fill nulls with each column's most common value; ``filled`` names a count of the fills in a row.

    A column without any known value stays null.
    """
    modes = mode_values(fit_on, cols).select(*[F.col(c).alias(f"__fill_{c}") for c in cols])
    out = df.crossJoin(modes)
    if filled:
        got = [(F.col(c).isNull() & F.col(f"__fill_{c}").isNotNull()).cast("int") for c in cols]
        out = out.withColumn(filled, sum(got, F.lit(0)))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"__fill_{c}")) for c in cols}).drop(*[f"__fill_{c}" for c in cols])


def fill_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill with the mean over ``fit_on``, per ``keys`` group when given."""
    keys = list(keys)
    means = fit_on.groupBy(*keys).agg(*[F.avg(c).alias(f"__fill_{c}") for c in cols])
    joined = df.join(means, keys, "left") if keys else df.crossJoin(means)
    return (joined.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"__fill_{c}")) for c in cols})
            .drop(*[f"__fill_{c}" for c in cols]))


def fill_group_median(df: DataFrame, col: str, keys: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Fill nulls with the exact median of the row's group; a group without values keeps null."""
    med = group_median(fit_on, keys, col, "__fill").drop("n")
    return (df.join(med, list(keys), "left")
            .withColumn(col, F.coalesce(F.col(col), F.col("__fill"))).drop("__fill"))


def fill_group_mode(df: DataFrame, col: str, keys: Sequence[str], fit_on: DataFrame,
                    overwrite: bool = False) -> DataFrame:
    """Fill nulls (or, with ``overwrite``, every value) with the group's mode.

    Rows whose group has no mode keep their value.
    """
    modes = group_mode(fit_on, keys, col, "__fill").drop("n")
    joined = df.join(modes, list(keys), "left")
    new = F.coalesce(F.col("__fill"), F.col(col)) if overwrite else F.coalesce(F.col(col), F.col("__fill"))
    return joined.withColumn(col, new).drop("__fill")


def fill_from_label(df: DataFrame, col: str, label: Column | str, where: Column | None = None) -> DataFrame:
    """Fill nulls from the row's own label (only where ``where`` holds).

    This leaks the label into the feature; it is kept because the imputation
    rule of the loan workload is defined this way, and only training rows
    have a label.
    """
    lab = F.col(label) if isinstance(label, str) else label
    fill = F.coalesce(F.col(col), lab.cast(dict(df.dtypes)[col]))
    return df.withColumn(col, F.when(where, fill).otherwise(F.col(col)) if where is not None else fill)


def fill_group_threshold(df: DataFrame, col: str, keys: Sequence[str], fit_on: DataFrame,
                         threshold: float = 0.75, unseen: float = 1.0, how: str = "how") -> DataFrame:
    """Fill nulls with 1 when the group's mean over ``fit_on`` is strictly above
    ``threshold``, else 0; a null key or a group absent from ``fit_on`` gives
    ``unseen``. ``how`` records 'given', 'group' or 'default'.

    Training rows with a null key belong to no group.
    """
    keys = list(keys)
    rates = fit_on
    for k in keys:
        rates = rates.where(F.col(k).isNotNull())
    rates = rates.groupBy(*keys).agg(F.avg(col).alias("__rate"), F.count(F.lit(1)).alias("__n"))
    joined = df.join(rates, keys, "left")
    group_fill = F.when(F.col("__rate") > threshold, F.lit(1.0)).otherwise(F.lit(0.0))
    has_group = F.col("__n").isNotNull() & F.col("__rate").isNotNull()
    filled = F.when(F.col(col).isNotNull(), F.col(col)).when(has_group, group_fill).otherwise(F.lit(unseen))
    kind = F.when(F.col(col).isNotNull(), "given").when(has_group, "group").otherwise("default")
    return joined.withColumns({how: kind, col: filled}).drop("__rate", "__n")
