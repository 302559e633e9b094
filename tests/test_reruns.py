"""Changed inputs, odd send times and empty tables."""

from pyspark.sql import functions as F

from tabprop.functions.columns import hours_between, send_hour_start, send_time
from tabprop.sources.sinks import input_fingerprint


def test_fingerprint_follows_a_file_replaced_in_place(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = str(tmp_path / "t.parquet")
    pq.write_table(pa.table({"a": [1, 2]}), path)
    before = input_fingerprint(spark.read.parquet(path), "job")
    assert before == input_fingerprint(spark.read.parquet(path), "job")
    pq.write_table(pa.table({"a": list(range(5000))}), path)
    assert before != input_fingerprint(spark.read.parquet(path), "job")


def test_send_times_keep_to_their_own_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("08-03-2026 02:30",), ("08-03-2026 02:30\n",)], "t string")
        got = rows.select(
            send_hour_start("t").cast("string"),
            hours_between(send_time("t"), F.lit("2026-03-09 02:30:00").cast("timestamp_ntz"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [("2026-03-08 02:00:00", 24.0), (None, None)]
