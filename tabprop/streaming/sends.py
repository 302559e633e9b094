"""Incremental per-user rates and hourly campaign activity from the send stream.

The send history is read as a file stream with its declared schema. Each send
id is counted once however far apart its copies arrive: the de-duplication
state keeps every id seen (in the RocksDB state store, so it spills to disk
and is checkpointed with the query). No watermark drops late rows, so a row
that reaches the store days after it was sent still counts in its window.

Each micro-batch's full result is written as a committed attempt keyed by the
batch id. When a query restarts after a stop, Spark replays the unfinished
batch with the same id; the writer finds that batch already committed and
skips it, so nothing is counted twice, and readers always see one complete
result table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.functions.columns import send_hour_start
from tabprop.session import checkpoint_root
from tabprop.sources.sinks import read_committed, write_committed
from tabprop.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int = 100) -> DataFrame:
    """Read a table (one file or a folder of part files) as a file stream."""
    base = data_dir.rstrip("/")
    pattern = f"{base}/{name}.parq[u]et"
    return (spark.readStream.schema(SCHEMAS[name]).option("basePath", base)
            .option("maxFilesPerTrigger", max_files).parquet(pattern))


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _commit_batches(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_committed(batch, out_dir, "parquet", fingerprint=f"batch-{batch_id:012d}")
    return write


def run_to_end(result: DataFrame, root: str, name: str | None = None) -> DataFrame:
    """Process everything available now, then return the newest committed result."""
    spark = result.sparkSession
    _use_rocksdb(spark)
    writer = (result.writeStream.outputMode("complete").foreachBatch(_commit_batches(f"{root}/results"))
              .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True))
    query = (writer.queryName(name) if name else writer).start()
    query.awaitTermination()
    return read_committed(spark, f"{root}/results")


def user_rates_stream(sends: DataFrame) -> DataFrame:
    unique = sends.dropDuplicates(["id"])
    return unique.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sends"), F.count_if(F.col("is_open") == 1).cast("bigint").alias("opens"),
        F.count_if(F.col("is_click") == 1).cast("bigint").alias("clicks"),
        F.count("is_open").alias("known_opens"))


def hourly_activity_stream(sends: DataFrame) -> DataFrame:
    unique = sends.dropDuplicates(["id"]).withColumn("window_start", send_hour_start("send_date"))
    return (unique.where(F.col("window_start").isNotNull())
            .groupBy("campaign_id", "window_start").agg(
                F.count(F.lit(1)).alias("sends"), F.count_if(F.col("is_open") == 1).cast("bigint").alias("opens"),
                F.count_if(F.col("is_click") == 1).cast("bigint").alias("clicks")))


def _root(spark: SparkSession, out_dir: str | None, name: str, data_dir: str) -> str:
    """The job folder; by default one per input location, since a stream's
    checkpoint belongs to the source it has read."""
    if out_dir:
        return out_dir.rstrip("/")
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tabprop-jobs/streaming/{name}/{source}"


# ---------------------------------------------------------------- queries

def streaming_user_click_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = _root(spark, out_dir, "user_click_rates", data_dir)
    out = run_to_end(user_rates_stream(stream_table(spark, data_dir, "email_sends")), root, None)
    return out.select(
        "user_id", "sends", "opens", "clicks",
        F.try_divide(F.col("opens").cast("double"), F.nullif(F.col("known_opens"), F.lit(0))).alias("open_rate"),
        (F.col("clicks") / F.col("sends")).cast("double").alias("click_rate"))


def streaming_campaign_hourly_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    root = _root(spark, out_dir, "campaign_hourly_activity", data_dir)
    out = run_to_end(hourly_activity_stream(stream_table(spark, data_dir, "email_sends")), root, None)
    return out.select("campaign_id", F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                      "sends", "opens", "clicks")


# ------------------------------------------------- expected results as SQL (DuckDB)
# Each constant states one query's final result over views named like the tables.

STREAMING_CAMPAIGN_HOURLY_ACTIVITY_SQL = """SELECT campaign_id,
       date_trunc('hour', strptime(send_date, '%d-%m-%Y %H:%M'))::TIMESTAMP AS window_start,
       count(*)::BIGINT AS sends, count(*) FILTER (WHERE is_open = 1)::BIGINT AS opens,
       count(*) FILTER (WHERE is_click = 1)::BIGINT AS clicks
FROM (SELECT DISTINCT * FROM email_sends)
WHERE regexp_full_match(send_date, '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}')
  AND try_strptime(send_date, '%d-%m-%Y %H:%M') IS NOT NULL
GROUP BY 1, 2"""
