"""Ingest jobs and data-quality reports for the raw tables.

Each ingest job reads one table with its declared schema, counts repeated rows
once, checks every field, sends failing rows with their reason to a quarantine
table and writes the clean table. Both writes are committed attempts keyed by a
fingerprint of the input files, so a rerun over the same input, or a restart
after a stop, leaves exactly one complete copy of the output.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.functions.columns import send_time
from tabprop.operators.frames import dedupe
from tabprop.operators.profile import incomplete_rows, null_profile
from tabprop.session import checkpoint_root
from tabprop.sources.sinks import input_fingerprint, read_committed, write_committed
from tabprop.sources.tables import SCHEMAS, read_csv, read_table, write_csv

TABLES = list(SCHEMAS)
COUNT_COLS = ["total_links", "no_of_internal_links", "no_of_images", "no_of_sections"]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when every check passes."""
    out = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(True))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _job_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or f"{checkpoint_root(spark)}/tabprop-jobs/ingest/{name}").rstrip("/")


def _write_pair(checked: DataFrame, clean_cols: list, root: str, fingerprint: str) -> None:
    """Write clean and quarantined rows from one materialised check pass."""
    checked = checked.persist()
    write_committed(checked.where(F.col("reason").isNull()).select(*clean_cols), f"{root}/clean",
                    "parquet", fingerprint)
    write_committed(checked.where(F.col("reason").isNotNull()), f"{root}/quarantine", "parquet", fingerprint)
    checked.unpersist()


def check_sends(sends: DataFrame, labelled: bool) -> DataFrame:
    """One row per send id with ``send_ts`` and ``reason`` (null when valid)."""
    rows = dedupe(sends, "id").withColumn("send_ts", send_time("send_date"))
    checks = [(F.col("user_id").isNull(), "missing user_id"), (F.col("campaign_id").isNull(), "missing campaign_id")]
    if labelled:
        checks += [(~F.col("is_click").isin(0, 1), "is_click not 0 or 1"),
                   (F.col("is_open").isNotNull() & ~F.col("is_open").isin(0, 1), "is_open not 0, 1 or null")]
    checks.append((F.col("send_ts").isNull(), "send_date not a valid dd-MM-yyyy HH:mm time"))
    return rows.withColumn("reason", _first_failure(checks))


def check_campaigns(campaigns: DataFrame) -> DataFrame:
    """Distinct campaign rows with ``reason`` (null when valid) and ``conflicting``."""
    rows = campaigns.distinct()
    checks = [(F.col("campaign_id").isNull(), "missing campaign_id"),
              (F.col("communication_type").isNull(), "missing communication_type")]
    checks += [(F.col(c).isNull() | (F.col(c) < 0), f"{c} missing or negative") for c in COUNT_COLS]
    checked = rows.withColumn("reason", _first_failure(checks))
    valid_counts = (checked.where(F.col("reason").isNull()).groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("__versions")))
    return (checked.join(valid_counts, "campaign_id", "left")
            .withColumn("conflicting", F.coalesce(F.col("__versions") > 1, F.lit(False))).drop("__versions"))


def ingest_sends(spark: SparkSession, data_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    raw = read_table(spark, data_dir, table)
    labelled = table == "email_sends"
    cols = ["id", "user_id", "campaign_id", "send_date", "send_ts"]
    cols += ["is_open", "is_click", "received_at"] if labelled else ["received_at"]
    root = _job_dir(spark, out_dir, table)
    fp = input_fingerprint(raw, "ingest", table)
    _write_pair(check_sends(raw, labelled), cols, root, fp)
    return read_committed(spark, f"{root}/clean", fingerprint=fp).select(*cols)


def quarantine(spark: SparkSession, table: str, out_dir: str | None = None) -> DataFrame:
    """The quarantined rows of the last committed ingest of ``table``."""
    return read_committed(spark, f"{_job_dir(spark, out_dir, table)}/quarantine")


# ---------------------------------------------------------------- queries

def ingest_email_sends(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest_sends(spark, data_dir, "email_sends", out_dir)


def ingest_pending_sends(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest_sends(spark, data_dir, "pending_sends", out_dir)


def ingest_campaigns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = read_table(spark, data_dir, "campaigns")
    cols = ["campaign_id", "communication_type", *COUNT_COLS, "email_body", "subject", "email_url", "conflicting"]
    root = _job_dir(spark, out_dir, "campaigns")
    fp = input_fingerprint(raw, "ingest", "campaigns")
    _write_pair(check_campaigns(raw), cols, root, fp)
    return read_committed(spark, f"{root}/clean", fingerprint=fp).select(*cols)


def null_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for t in TABLES:
        part = null_profile(read_table(spark, data_dir, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def incomplete_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for t in TABLES:
        part = incomplete_rows(read_table(spark, data_dir, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def column_report(df: DataFrame, table_name: str) -> DataFrame:
    """Type, rows, missing values and distinct values of each column, from one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"known_{c}") for c in df.columns],
                    *[F.count_distinct(c).alias(f"distinct_{c}") for c in df.columns])
    report = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"), F.col("rows"),
        (F.col("rows") - F.col(f"known_{c}")).alias("missing"), F.col(f"distinct_{c}").alias("distinct_values"))
        for c, kind in df.dtypes])
    return counts.select(F.lit(table_name).alias("table_name"), F.explode(report).alias("c")).select("table_name", "c.*")


def untyped_csv_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each table as headed CSV files, load them without a schema and report what each column holds."""
    root = f"{_job_dir(spark, out_dir, 'csv')}/{uuid.uuid4().hex}"

    def load(name: str) -> DataFrame:
        write_csv(read_table(spark, data_dir, name), f"{root}/{name}")
        return column_report(read_csv(spark, f"{root}/{name}", multiline=True), name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return reduce(DataFrame.unionByName, pool.map(load, TABLES))


# ------------------------------------------------- expected results as SQL (DuckDB)
# Each constant states one query's result over views named like the tables.

_VALID_SQL = ("(regexp_full_match(send_date, '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}') "
              "AND try_strptime(send_date, '%d-%m-%Y %H:%M') IS NOT NULL)")

INGEST_EMAIL_SENDS_SQL = f"""SELECT id, user_id, campaign_id, send_date,
       strptime(send_date, '%d-%m-%Y %H:%M')::TIMESTAMP AS send_ts, is_open, is_click, received_at
FROM (SELECT DISTINCT * FROM email_sends)
WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL AND is_click IN (0, 1)
  AND (is_open IS NULL OR is_open IN (0, 1)) AND {_VALID_SQL}"""

INGEST_PENDING_SENDS_SQL = f"""SELECT id, user_id, campaign_id, send_date,
       strptime(send_date, '%d-%m-%Y %H:%M')::TIMESTAMP AS send_ts, received_at
FROM (SELECT DISTINCT * FROM pending_sends)
WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL AND {_VALID_SQL}"""

INGEST_CAMPAIGNS_SQL = f"""WITH v AS (SELECT DISTINCT * FROM campaigns
  WHERE campaign_id IS NOT NULL AND communication_type IS NOT NULL
  AND {" AND ".join(f"{c} IS NOT NULL AND {c} >= 0" for c in COUNT_COLS)})
SELECT v.*, count(*) OVER (PARTITION BY campaign_id) > 1 AS conflicting FROM v"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS nulls, "
    f"100.0 * count(*) FILTER (WHERE {f.name} IS NULL) / count(*) AS null_percent FROM {t}"
    for t in TABLES for f in SCHEMAS[t].fields)

INCOMPLETE_ROW_SHARE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "
    + " OR ".join(f"{f.name} IS NULL" for f in SCHEMAS[t].fields)
    + f")::BIGINT AS incomplete_rows, (count(*) FILTER (WHERE "
    + " OR ".join(f"{f.name} IS NULL" for f in SCHEMAS[t].fields)
    + f"))::DOUBLE / count(*) AS incomplete_share FROM {t}"
    for t in TABLES)
