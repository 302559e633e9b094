"""Text written as CSV and loaded without a schema."""

from tabprop.plans.ingest import column_report
from tabprop.sources.tables import read_csv, write_csv


def test_text_survives_and_types_are_inferred(spark, tmp_path):
    # Made-up values that CSV readers tend to change.
    rows = [(1, 1.5, " Y", 'a "b", c\nd\te', "9223372036854775808", None), (2, 1e12, "Y", " ", "1", None),
            (None, None, "NA", "\r\nx", "2", ""), (2, float("nan"), "n/a", "a,b\\", "2", "null")]
    df = spark.createDataFrame(rows, "i bigint, d double, s string, t string, big string, none string")
    write_csv(df, str(tmp_path / "t"))
    loaded = read_csv(spark, str(tmp_path / "t"), multiline=True)
    assert [t for _, t in loaded.dtypes] == ["bigint", "double", "string", "string", "double", "string"]
    assert {r.t for r in loaded.collect()} == {r[3] for r in rows}
    assert {r.s for r in loaded.collect()} == {" Y", "Y", None}
    report = {r.column_name: (r.rows, r.missing, r.distinct_values) for r in column_report(loaded, "t").collect()}
    assert report == {"i": (4, 1, 2), "d": (4, 2, 2), "s": (4, 2, 2), "t": (4, 0, 4), "big": (4, 0, 3), "none": (4, 4, 0)}


def test_many_rows_are_read_by_many_tasks(spark, tmp_path):
    df = spark.range(0, 120_000, 1, 1).selectExpr("id", "concat('line\n', id) as text")
    write_csv(df, str(tmp_path / "t"))
    loaded = read_csv(spark, str(tmp_path / "t"), multiline=True)
    assert len(loaded.inputFiles()) == 3
    assert loaded.distinct().count() == 120_000 and loaded.subtract(df).isEmpty()
