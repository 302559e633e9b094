"""Compare a Spark result with a DuckDB result as multisets of rows."""

import datetime
import math

from tests.conftest import duck


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.{digits}g}")
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_match(spark_rows, duck_rows, digits=9):
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            close = len(x) == len(y) and all(
                (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-7, abs_tol=1e-9))
                or p == q for p, q in zip(x, y))
            if not close:
                return False, f"first difference: spark {x} vs duckdb {y}"
    return True, ""


def check_query(spark, fn, sql, data_dir, digits=9):
    df = fn(spark, data_dir)
    got = df.collect()
    con = duck(data_dir)
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (df.columns, rel.columns)
    want = rel.fetchall()
    ok, why = rows_match([tuple(r) for r in got], want, digits)
    assert ok, why
    return len(got)
