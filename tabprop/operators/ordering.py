"""Running totals and positions in a global order without a one-task window.

A window ordered over a whole table (or over a two-valued label) runs in one or
two tasks. Instead the order value is cut into ranges at approximate quantiles
(texts: at values of a small sample), each range is summed on its own, a running sum over the few range totals gives
each range its offset, and a window inside each range adds the local part. The
number of ranges follows the number of rows; a table that fits one range skips the
rest and is summed by one window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 500_000
# The finest cut of a table; beyond ROWS_PER_RANGE times as many rows, ranges grow.
MOST_RANGES = 1000


def range_index(col: Column, bounds: list) -> Column:
    """Index of the range of ``col`` among sorted ``bounds``, as a balanced CASE tree."""
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col <= F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))
    return build(0, len(bounds))


def range_bounds(df: DataFrame, order_col: str, rows_per_range: int) -> list[float]:
    """Values of a numeric column that cut its rows into ranges of about ``rows_per_range``."""
    steps = [i / MOST_RANGES for i in range(1, MOST_RANGES)]
    found = df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(order_col, steps, 4 * MOST_RANGES).alias("q")).first()
    ranges = min(MOST_RANGES, -(-found.n // rows_per_range))
    if ranges < 2 or not found.q:
        return []
    return sorted({found.q[i * MOST_RANGES // ranges - 1] for i in range(1, ranges)})


def text_bounds(df: DataFrame, order_col: str, rows_per_range: int, per_range: int = 100) -> list[str]:
    """Texts that cut the rows into ranges of about ``rows_per_range``, from a sample of ``per_range`` rows a range.

    The sample only decides which rows are summed together, and the start of a text is enough for that.
    """
    n = df.count()
    ranges = min(MOST_RANGES, -(-n // rows_per_range))
    if ranges < 2:
        return []
    sample = df.select(F.left(order_col, F.lit(50))).sample(min(1.0, ranges * per_range / n), seed=0)
    values = sorted(r[0] for r in sample.collect() if r[0] is not None)
    return sorted({values[i * len(values) // ranges] for i in range(1, ranges)}) if values else []


def running_totals(df: DataFrame, order_cols: Sequence[str], sums: dict[str, Column],
                   partition_cols: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE,
                   descending: bool = False, highest: Mapping[str, Column] | None = None) -> DataFrame:
    """Add, for each name in ``sums``, the running total of its expression.

    The total includes the row itself and every earlier row of the same
    ``partition_cols`` group in ``order_cols`` order. For each name in ``highest``, the
    greatest value of its expression among the earlier rows is added, null without one. ``order_cols`` must be
    unique within a group, and its first column numeric or text.
    """
    order_cols = list(order_cols)
    parts = list(partition_cols)
    sign = -1 if descending else 1
    first = "__order_key"
    text = dict(df.dtypes)[order_cols[0]] == "string"
    staged = df.withColumn(first, F.col(order_cols[0]) if text else F.col(order_cols[0]).cast("double") * F.lit(sign))
    highest = highest or {}
    names = [*sums, *highest]
    staged = staged.withColumns({f"__v_{k}": v for k, v in [*sums.items(), *highest.items()]})
    bounds = (text_bounds if text else range_bounds)(staged, first, rows_per_range)
    orders = [F.col(first).desc() if text and descending else F.col(first)] + [F.col(c).desc() if descending else F.col(c) for c in order_cols[1:]]
    if not bounds:
        whole = Window.partitionBy(*parts).orderBy(*orders).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return staged.withColumns({k: F.sum(f"__v_{k}").over(whole) for k in sums} | {
            k: F.max(f"__v_{k}").over(whole.rowsBetween(Window.unboundedPreceding, -1)) for k in highest}
        ).drop(first, *[f"__v_{k}" for k in names])
    bucket = range_index(F.col(first), bounds)
    staged = staged.withColumn("__bucket", bucket * F.lit(sign) if text else bucket)
    local_w = (Window.partitionBy(*parts, "__bucket").orderBy(*orders)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = staged.withColumns({f"__local_{k}": F.sum(f"__v_{k}").over(local_w) for k in sums} | {
        f"__local_{k}": F.max(f"__v_{k}").over(local_w.rowsBetween(Window.unboundedPreceding, -1)) for k in highest})
    totals = staged.groupBy(*parts, "__bucket").agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in sums],
                                                    *[F.max(f"__v_{k}").alias(f"__t_{k}") for k in highest])
    offset_w = (Window.partitionBy(*parts).orderBy("__bucket")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = totals.select(*parts, "__bucket", *[
        (F.sum(f"__t_{k}").over(offset_w) - F.col(f"__t_{k}")).alias(f"__o_{k}") for k in sums], *[
        F.max(f"__t_{k}").over(offset_w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__o_{k}") for k in highest])
    joined = staged.join(offsets, on=[*parts, "__bucket"], how="inner")
    out = joined.withColumns({k: F.col(f"__local_{k}") + F.col(f"__o_{k}") for k in sums} | {
        k: F.greatest(f"__local_{k}", f"__o_{k}") for k in highest})
    helper = [first, "__bucket"] + [f"__{p}_{k}" for k in names for p in ("v", "local", "o")]
    return out.drop(*helper)


def positions(df: DataFrame, order_cols: Sequence[str], name: str = "position",
              partition_cols: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order within each ``partition_cols`` group."""
    out = running_totals(df, order_cols, {name: F.lit(1).cast("bigint")}, partition_cols, rows_per_range)
    return out
