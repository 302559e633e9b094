"""Target-rate encoding with a fallback chain of levels, optionally out of fold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def target_encode(df: DataFrame, target: str, levels: Sequence[Sequence[str]], fit_on: DataFrame,
                  out: str, default: float = 0.0, fold: str | None = None) -> DataFrame:
    """The training rate of the first level that has the row's key, else ``default``.

    ``levels`` lists key column groups from most to least specific (such as
    ``[["user_id"], ["communication_type"]]``). Rates are plain means with no
    smoothing. With ``fold`` the rate of a row in fold f is learned from the
    other folds only (sums and counts per fold, minus the row's own fold), so
    a row's own label never enters its own feature.
    """
    staged = df
    rates = []
    for i, keys in enumerate(levels):
        keys = list(keys)
        kept = fit_on
        for k in keys:
            kept = kept.where(F.col(k).isNotNull())
        if fold is None:
            stats = kept.groupBy(*keys).agg(F.sum(target).alias(f"__s{i}"), F.count(target).alias(f"__n{i}"))
            staged = staged.join(stats, keys, "left")
            rates.append(F.try_divide(F.col(f"__s{i}").cast("double"), F.nullif(F.col(f"__n{i}"), F.lit(0))))
        else:
            per_fold = kept.groupBy(*keys, fold).agg(F.sum(target).alias("__fs"), F.count(target).alias("__fn"))
            total = per_fold.groupBy(*keys).agg(F.sum("__fs").alias(f"__s{i}"), F.sum("__fn").alias(f"__n{i}"))
            own = per_fold.select(*keys, fold, F.col("__fs").alias(f"__os{i}"), F.col("__fn").alias(f"__on{i}"))
            staged = staged.join(total, keys, "left").join(own, [*keys, fold], "left")
            s = F.col(f"__s{i}") - F.coalesce(F.col(f"__os{i}"), F.lit(0))
            n = F.col(f"__n{i}") - F.coalesce(F.col(f"__on{i}"), F.lit(0))
            rates.append(F.try_divide(s.cast("double"), F.nullif(n, F.lit(0))))
    helper = [c for c in staged.columns if c.startswith("__s") or c.startswith("__n") or c.startswith("__o")]
    return staged.withColumn(out, F.coalesce(*rates, F.lit(float(default)))).drop(*helper)
