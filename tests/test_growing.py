"""Sums that grow with new files equal sums over all files."""

import os

from tabprop.operators.growing import growing_sums

SUMS = {"n": "count(1)", "clicks": "sum(click)"}


def write(spark, folder, name, rows):
    """One file of made-up clicks, beside those that are there."""
    spark.createDataFrame(rows, "id string, user int, click int").coalesce(1).write.parquet(f"{folder}/{name}")


def totals(df):
    return {r.user: (r.n, r.clicks) for r in df.collect()}


def test_only_new_files_are_read(spark, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")

    def grown():
        rows = spark.read.option("recursiveFileLookup", True).schema("id string, user int, click int").parquet(data)
        return growing_sums(rows, ["user"], SUMS, state, "id")

    write(spark, data, "a", [("1", 1, 1), ("2", 1, 0), ("2", 1, 0), ("3", None, 1)])
    assert totals(grown()) == {1: (2, 1), None: (1, 1)}
    write(spark, data, "b", [("2", 1, 0), ("4", 2, None), ("5", 1, 1)])  # send 2 is there already
    first_file = next((tmp_path / "data" / "a").glob("part-*"))
    content = first_file.read_bytes()
    stamp = first_file.stat()
    first_file.write_bytes(b"x" * len(content))  # broken on purpose, same size and time: reading it would fail
    os.utime(first_file, ns=(stamp.st_atime_ns, stamp.st_mtime_ns))
    assert totals(grown()) == {1: (3, 2), 2: (1, None), None: (1, 1)}
    assert totals(grown()) == {1: (3, 2), 2: (1, None), None: (1, 1)}
    first_file.write_bytes(content)
    os.utime(first_file, (1, 1))  # a changed file: all are summed anew
    assert totals(grown()) == {1: (3, 2), 2: (1, None), None: (1, 1)}


def test_no_files_and_no_rows(spark, tmp_path):
    write(spark, str(tmp_path / "data"), "a", [])
    rows = spark.read.parquet(str(tmp_path / "data" / "a"))
    assert growing_sums(rows, ["user"], SUMS, str(tmp_path / "state"), "id").count() == 0


def test_joins_leave_the_kept_sums_where_they_are(spark, tmp_path, capsys):
    write(spark, str(tmp_path / "data"), "a", [(str(i), i % 50, i % 2) for i in range(500)])
    rows = spark.read.parquet(str(tmp_path / "data" / "a"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):  # made, then found again
            joined = rows.join(growing_sums(rows, ["user"], SUMS, str(tmp_path / "state"), "id"), "user")
            joined.explain()
            plan = capsys.readouterr().out
            assert plan.count("Exchange") == 1 and "Bucketed: true" in plan and joined.count() == 500
        assert not [t for t in spark.catalog.listTables() if not t.isTemporary]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_new_rows_are_shuffled_once_by_id_and_once_by_key(spark, tmp_path):
    write(spark, str(tmp_path / "data"), "a", [(str(i), i % 50, i % 2) for i in range(500)])
    rows = spark.read.parquet(str(tmp_path / "data" / "a"))
    next_shuffle = spark.sparkContext._jsc.sc().newShuffleId
    start = next_shuffle()
    growing_sums(rows, ["user"], SUMS, str(tmp_path / "state"), "id")
    assert next_shuffle() - start - 1 <= 3  # the third one counts the rows


def test_parts_follow_the_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tabprop.operators.growing.ROWS_PER_PART", 100)
    write(spark, str(tmp_path / "data"), "a", [(str(i), i, i % 2) for i in range(4000)])
    rows = spark.read.parquet(str(tmp_path / "data" / "a"))
    sums = growing_sums(rows, ["user"], SUMS, str(tmp_path / "state"), "id")
    assert totals(sums) == {i: (1, i % 2) for i in range(4000)}
    for kept in ("ids", "sums"):  # a task writes one file
        largest = spark.read.parquet(*map(str, (tmp_path / "state" / kept).glob("*"))).groupBy("_metadata.file_name").count()
        assert largest.agg({"count": "max"}).first()[0] < 200
