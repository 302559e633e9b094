"""How far the rows to be scored differ from the labelled rows that the models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.operators.ordering import running_totals
from tabprop.plans.click import HISTORY_SQL, PENDING_SQL, PROFILE_SQL, ATTRIBUTES, ClickData
from tabprop.session import materialise
from tabprop.sources.tables import CAMPAIGNS, NEW_LOAN_APPS, NEW_PATIENTS, read_table

GROUP = ["table_name", "feature"]
PATIENT_FEATURES = [f for f in NEW_PATIENTS.names if f != "id"]
LOAN_FEATURES = [f for f in NEW_LOAN_APPS.names if f != "loan_id"]
TEXT = {f.name for s in (CAMPAIGNS, NEW_PATIENTS, NEW_LOAN_APPS) for f in s if f.dataType.simpleString() == "string"}


def value_counts(labelled: DataFrame, new: DataFrame, table_name: str, features: list[str]) -> DataFrame:
    """Rows per feature value on both sides; each input has a column ``rows`` with the rows that a row stands for."""
    sides = labelled.select(*features, F.col("rows").alias("old"), F.lit(0).alias("new")).unionByName(
        new.select(*features, F.lit(0).alias("old"), F.col("rows").alias("new")))
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), (F.col(f) if f in TEXT else text).alias("text"),
                               (number if f in TEXT else F.col(f).cast("double")).alias("number")) for f in features])
    return (sides.select("old", "new", F.explode(cells).alias("c")).groupBy(
        F.lit(table_name).alias("table_name"), "c.feature", "c.text", "c.number")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))


def drift(counts: DataFrame) -> DataFrame:
    """Null shares, distance and share of unseen values per feature from its value counts.

    The distance is the total variation for text and the largest gap between the
    cumulative shares for numbers.
    """
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = materialise(counts.groupBy(*GROUP).agg(
        F.sum("old").alias("all_old"), F.sum("new").alias("all_new"),
        F.sum(F.when(known, F.col("old")).otherwise(0)).alias("known_old"),
        F.sum(F.when(known, F.col("new")).otherwise(0)).alias("known_new"),
        F.sum(F.when(known & (F.col("old") == 0), F.col("new")).otherwise(0)).alias("unseen")))

    def gap(old: str, new: str):
        return F.abs(F.try_divide(F.col(old), F.col("known_old")) - F.try_divide(F.col(new), F.col("known_new")))

    texts = counts.where(F.col("text").isNotNull()).join(totals, GROUP).groupBy(*GROUP).agg(
        (F.sum(gap("old", "new")) / 2).alias("distance"))
    sums = running_totals(counts.where(F.col("number").isNotNull()), ["number"],
                          {"old_below": F.col("old"), "new_below": F.col("new")}, GROUP)
    numbers = sums.join(totals, GROUP).groupBy(*GROUP).agg(F.max(gap("old_below", "new_below")).alias("distance"))
    return totals.join(texts.unionByName(numbers), GROUP, "left").select(
        *GROUP, (1 - F.try_divide("known_old", "all_old")).alias("null_share"),
        (1 - F.try_divide("known_new", "all_new")).alias("new_null_share"), "distance",
        F.try_divide("unseen", "known_new").alias("unseen_share"))


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every model input: emails' campaign attributes, patients' and loan applications' columns."""
    d = ClickData.load(spark, data_dir)
    attributes = d.profile.select("campaign_id", *ATTRIBUTES)
    emails = [sends.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("rows")).join(attributes, "campaign_id", "left")
              for sends in (d.history, d.pending)]
    counts = value_counts(*emails, "email_sends", ATTRIBUTES)
    for old, new, key, features in (("patients", "new_patients", "id", PATIENT_FEATURES),
                                    ("loan_apps", "new_loan_apps", "loan_id", LOAN_FEATURES)):
        sides = [read_table(spark, data_dir, t).select(key, *features).distinct().withColumn("rows", F.lit(1))
                 for t in (old, new)]
        counts = counts.unionByName(value_counts(*sides, old, features))
    return drift(materialise(counts))


# ------------------------------------------------- expected results as SQL (DuckDB)

def _cells_sql(source: str, table_name: str, features: list[str], new: int) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, '{f}' AS feature, {f'{f}' if f in TEXT else 'NULL::VARCHAR'} AS t, "
        f"{'NULL::DOUBLE' if f in TEXT else f'{f}::DOUBLE'} AS x, {new} AS new FROM {source}" for f in features)


SCORING_DRIFT_REPORT_SQL = f"""WITH {HISTORY_SQL}, {PENDING_SQL}, {PROFILE_SQL},
cells AS ({" UNION ALL ".join([
    _cells_sql("(SELECT prof.* FROM h LEFT JOIN prof USING (campaign_id))", "email_sends", ATTRIBUTES, 0),
    _cells_sql("(SELECT prof.* FROM p LEFT JOIN prof USING (campaign_id))", "email_sends", ATTRIBUTES, 1),
    _cells_sql("(SELECT DISTINCT * FROM patients)", "patients", PATIENT_FEATURES, 0),
    _cells_sql("(SELECT DISTINCT * FROM new_patients)", "patients", PATIENT_FEATURES, 1),
    _cells_sql("(SELECT DISTINCT * FROM loan_apps)", "loan_apps", LOAN_FEATURES, 0),
    _cells_sql("(SELECT DISTINCT * FROM new_loan_apps)", "loan_apps", LOAN_FEATURES, 1)])}),
tot AS (SELECT table_name, feature, count(*) FILTER (WHERE new = 0) AS ao, count(*) FILTER (WHERE new = 1) AS an,
               count(coalesce(t, x::VARCHAR)) FILTER (WHERE new = 0) AS ko,
               count(coalesce(t, x::VARCHAR)) FILTER (WHERE new = 1) AS kn FROM cells GROUP BY 1, 2),
val AS (SELECT table_name, feature, t, x, count(*) FILTER (WHERE new = 0) AS o, count(*) FILTER (WHERE new = 1) AS n
        FROM cells WHERE t IS NOT NULL OR x IS NOT NULL GROUP BY 1, 2, 3, 4),
cum AS (SELECT *, sum(o) OVER w AS co, sum(n) OVER w AS cn FROM val
        WINDOW w AS (PARTITION BY table_name, feature ORDER BY x, t)),
dist AS (SELECT table_name, feature, sum(n) FILTER (WHERE o = 0) AS unseen,
                CASE WHEN bool_or(t IS NOT NULL) THEN sum(abs(o / nullif(ko, 0) - n / nullif(kn, 0))) / 2
                     ELSE max(abs(co / nullif(ko, 0) - cn / nullif(kn, 0))) END AS distance
         FROM cum JOIN tot USING (table_name, feature) GROUP BY 1, 2)
SELECT table_name, feature, 1 - ko / nullif(ao, 0) AS null_share, 1 - kn / nullif(an, 0) AS new_null_share, distance,
       CASE WHEN kn > 0 THEN coalesce(unseen, 0) / kn END AS unseen_share
FROM tot LEFT JOIN dist USING (table_name, feature)"""
