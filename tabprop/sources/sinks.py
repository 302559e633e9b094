"""Writers whose output is exactly the result of one successful run.

Every write goes to a fresh attempt folder under the output folder. Only when
Spark has committed the attempt is a small commit record written beside it, and
readers follow the newest record. A run that stops midway therefore leaves no
visible rows, and a rerun over the same input finds the committed attempt and
returns it instead of writing again. Nothing is deleted: abandoned attempts
stay behind for the owner of the folder to clear.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
# Part of every fingerprint: raise it when a job's output changes for the same
# input, so earlier committed results are not taken for new ones.
OUTPUT_VERSION = "1"


def input_fingerprint(df: DataFrame, *params: object) -> str:
    """A digest of the files ``df`` reads, their sizes and times of change, plus the job parameters."""
    files, state = df.inputFiles(), None
    if files:
        listed = df.sparkSession.read.format("binaryFile").load(files)
        state = listed.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    text = json.dumps([OUTPUT_VERSION, state and list(state), *[str(p) for p in params]])
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def _commit_records(spark: SparkSession, out_dir: str) -> list[dict]:
    try:
        rows = spark.read.text(f"{out_dir}/{COMMITS}/*/part-*").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # no commit has been made yet
    return [json.loads(r.value) for r in rows]


def committed_attempt(spark: SparkSession, out_dir: str, fingerprint: str | None = None) -> dict | None:
    """The newest commit record, optionally only one made for ``fingerprint``."""
    records = [r for r in _commit_records(spark, out_dir)
               if fingerprint is None or r["fingerprint"] == fingerprint]
    return max(records, key=lambda r: (r["committed_at"], r["attempt"])) if records else None


def write_committed(df: DataFrame, out_dir: str, fmt: str = "parquet",
                    fingerprint: str | None = None, options: dict | None = None,
                    partition_by: list[str] | None = None) -> str:
    """Write ``df`` once per fingerprint and return the committed folder."""
    spark = df.sparkSession
    out_dir = out_dir.rstrip("/")
    if fingerprint is not None:
        done = committed_attempt(spark, out_dir, fingerprint)
        if done is not None:
            return f"{out_dir}/{done['attempt']}"
    attempt = f"attempt-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{out_dir}/{attempt}")
    record = json.dumps({"attempt": attempt, "fingerprint": fingerprint or attempt,
                         "format": fmt, "committed_at": time.time()})
    (spark.createDataFrame([(record,)], "value string").coalesce(1)
     .write.mode("errorifexists").text(f"{out_dir}/{COMMITS}/{attempt}"))
    return f"{out_dir}/{attempt}"


def read_committed(spark: SparkSession, out_dir: str, schema=None,
                   options: dict | None = None, fingerprint: str | None = None) -> DataFrame:
    """Read the newest committed attempt under ``out_dir`` (for ``fingerprint`` if given)."""
    out_dir = out_dir.rstrip("/")
    done = committed_attempt(spark, out_dir, fingerprint)
    if done is None:
        raise FileNotFoundError(f"no committed output under {out_dir}")
    reader = spark.read.format(done["format"]).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{out_dir}/{done['attempt']}")


def write_scores(df: DataFrame, key: str, score: str, out_dir: str,
                 fingerprint: str | None = None) -> str:
    """Write ``(key, score)`` as headed CSV part files."""
    return write_committed(df.select(key, score), out_dir, "csv", fingerprint,
                           {"header": "true", "escape": '"'})


def write_lines(df: DataFrame, column: str, out_dir: str, fingerprint: str | None = None) -> str:
    """Write one text line per row from ``column``."""
    return write_committed(df.select(F.col(column).alias("value")), out_dir, "text", fingerprint)
