"""Loan approval: label, imputation, repayment features and profiling.

Applications are the labelled table (split 'train') and the table to score
(split 'test'), with repeated loan ids counted once. The label is 1 only for
an exact 'Y' status.

Imputation order matters: credit history is filled first, while the six group
keys still hold their nulls (a training row with a null key belongs to no
group, and a new row with a null key takes the default); the constant and mean
fills come after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.functions.columns import binarize_label, compound_amount, instalment, safe_ratio
from tabprop.operators.frames import dedupe, stack_splits
from tabprop.operators.impute import fill_constant, fill_group_threshold, fill_mean, fill_mode
from tabprop.operators.metrics import confusion
from tabprop.operators.profile import (density_curve, histogram, incomplete_rows, pairwise_crosstab,
                                       rates_by_feature, unpivot_text)
from tabprop.operators.quantiles import group_mode
from tabprop.sources.tables import read_table

GROUP_KEYS = ["self_employed", "property_area", "dependents", "gender", "education", "married"]
RATE_FEATURES = ["gender", "married", "dependents", "education", "self_employed", "credit_history",
                 "property_area", "loan_amount_term"]
CREDIT_FEATURES = ["self_employed", "gender", "married", "education", "dependents", "property_area"]
CROSSTAB_COLS = ["gender", "married", "dependents", "self_employed", "credit_history"]
HISTOGRAM_COLS = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term"]
INPUT_COLS = ["gender", "married", "dependents", "education", "self_employed", "applicant_income",
              "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history", "property_area"]
# Fill values for the incomplete categorical columns and the term, as the
# workload fixes them (they are also the most common values in practice).
CONSTANT_FILLS = {"gender": "Male", "married": "Yes", "dependents": "0", "self_employed": "No",
                  "loan_amount_term": 360.0}
INTEREST_RATE = 0.07
CREDIT_THRESHOLD = 0.75
MODE_FILLED = ["gender", "married", "dependents", "self_employed", "loan_amount_term"]


def training_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = dedupe(read_table(spark, data_dir, "loan_apps"), "loan_id")
    return apps.withColumn("label", binarize_label("loan_status"))


def all_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and new applications with ``split`` and ``label`` (null on test rows)."""
    stacked = stack_splits({"train": read_table(spark, data_dir, "loan_apps"),
                            "test": read_table(spark, data_dir, "new_loan_apps")})
    stacked = dedupe(stacked, "loan_id")
    return stacked.withColumn("label", F.when(F.col("split") == "train", binarize_label("loan_status")))


def label_filled_credit(apps: DataFrame) -> DataFrame:
    """Training rows with missing credit history take their label (this leaks the
    label into the feature, which is how the workload defines the fill)."""
    is_train = F.col("split") == "train" if "split" in apps.columns else F.lit(True)
    return apps.withColumn("credit_history", F.when(
        is_train & F.col("credit_history").isNull(), F.col("label").cast("double")).otherwise(F.col("credit_history")))


def fill_credit_history(apps: DataFrame) -> DataFrame:
    """Credit history filled as the workload defines, with ``filled_by``."""
    flagged = apps.withColumn("__by_label", F.col("credit_history").isNull() & (F.col("split") == "train"))
    labelled = label_filled_credit(flagged)
    train = labelled.where(F.col("split") == "train")
    filled = fill_group_threshold(labelled, "credit_history", GROUP_KEYS, train, CREDIT_THRESHOLD, 1.0, "filled_by")
    return filled.withColumn("filled_by", F.when(F.col("__by_label"), "label").otherwise(F.col("filled_by"))
                             ).drop("__by_label")


def prepare(apps: DataFrame) -> DataFrame:
    """Complete, enriched applications: credit fill, constant and mean fills, features."""
    credit = fill_credit_history(apps).drop("filled_by")
    filled = fill_mean(fill_constant(credit, CONSTANT_FILLS), ["loan_amount"], apps)
    return with_repayment_features(filled, "as_written").withColumnRenamed("emi_as_written", "loan_emi")


def with_repayment_features(df: DataFrame, *formulas: str) -> DataFrame:
    """Total income, income-to-loan ratio, term in years, compound repayment and
    the instalment(s); ``iemir`` divides income by the first instalment formula."""
    total = F.col("applicant_income") + F.col("coapplicant_income")
    years = F.col("loan_amount_term") / F.lit(12.0)
    out = df.withColumns({"total_income": total, "term_years": years})
    out = out.withColumns({
        "ilr": safe_ratio("total_income", "loan_amount"),
        "loan_repay_amount": compound_amount("loan_amount", "term_years", INTEREST_RATE),
        **{f"emi_{f}": instalment("loan_amount", "term_years", INTEREST_RATE, f) for f in formulas}})
    return out.withColumn("iemir", safe_ratio("total_income", f"emi_{formulas[0]}"))


def check_complete(df: DataFrame, cols: list[str], by: str = "split") -> None:
    """Raise when any of ``cols`` still holds a null, reporting counts per ``by``."""
    rows = [r for r in df.groupBy(by).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()
            if any(r[c] for c in cols)]
    if rows:
        raise ValueError(f"columns still incomplete after the fills: {[r.asDict() for r in rows]}")


# ---------------------------------------------------------------- queries

def loan_feature_prep(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    prepared = prepare(all_apps(spark, data_dir)).select(
        "loan_id", "split", "label", *INPUT_COLS[:10], "property_area", "total_income", "ilr", "term_years",
        "loan_repay_amount", "loan_emi", "iemir")
    prepared = prepared.select("loan_id", "split", "label", "gender", "married", "dependents", "education",
                               "self_employed", "applicant_income", "coapplicant_income", "loan_amount",
                               "loan_amount_term", "credit_history", "property_area", "total_income", "ilr",
                               "term_years", "loan_repay_amount", "loan_emi", "iemir")
    if check:
        check_complete(prepared, INPUT_COLS)
    return prepared


def loan_credit_history_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_credit_history(all_apps(spark, data_dir)).select("loan_id", "split", "credit_history", "filled_by")


def loan_group_credit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    train = label_filled_credit(training_apps(spark, data_dir))
    for k in GROUP_KEYS:
        train = train.where(F.col(k).isNotNull())
    return train.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("applications"),
                                          F.avg("credit_history").alias("credit_mean"))


def loan_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with its missing categories and term filled by the most common value of all applications."""
    apps = all_apps(spark, data_dir)
    return fill_mode(apps, MODE_FILLED, apps, "filled").select("loan_id", "split", *MODE_FILLED, "filled")


def loan_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common value of each incomplete category and the term; mean amount."""
    apps = all_apps(spark, data_dir)
    text_cols = ["gender", "married", "dependents", "self_employed"]
    one = apps.agg(*[F.mode(c, True).alias(c) for c in [*text_cols, "loan_amount_term"]],
                   F.avg("loan_amount").alias("loan_amount"))
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("fill_text"),
                     F.lit(None).cast("double").alias("fill_number")) for c in text_cols]
    rows += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("fill_text"),
                      F.col(c).cast("double").alias("fill_number")) for c in ["loan_amount_term", "loan_amount"]]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def loan_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates_by_feature(training_apps(spark, data_dir), RATE_FEATURES, "label", "applications", "approval_rate")


def credit_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = label_filled_credit(all_apps(spark, data_dir)).where(F.col("credit_history").isNotNull())
    return rates_by_feature(apps, CREDIT_FEATURES, "credit_history", "applications", "credit_mean")


def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = all_apps(spark, data_dir)
    train = F.col("split") == "train"
    return apps.agg(
        F.count_if(train).cast("bigint").alias("applications"),
        F.count_if(train & (F.col("label") == 1)).cast("bigint").alias("approved"),
        F.avg("loan_amount").alias("mean_loan_amount")).select(
        "applications", "approved", F.try_divide("approved", "applications").cast("double").alias("approval_rate"),
        "mean_loan_amount")


def loan_repayment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = with_repayment_features(all_apps(spark, data_dir), "as_written", "annuity")
    return out.select("loan_id", "split", "total_income", "ilr", "term_years", "loan_repay_amount",
                      "emi_as_written", "emi_annuity", "iemir")


def loan_histograms_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_apps(spark, data_dir)
    long = unpivot_text(train.select("label", *[F.col(c).cast("string").alias(c) for c in HISTOGRAM_COLS]),
                        HISTOGRAM_COLS, keep=["label"], name="column_name", value="x")
    long = long.withColumn("x", F.col("x").cast("double"))
    hist = histogram(long, "x", None, ["column_name", "label"], 50, "applications")
    return hist.select("column_name", "label", "bin", "bin_start", "applications", "density")


def credit_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_apps(spark, data_dir).where(F.col("credit_history").isNotNull())
    return confusion(train, "label", (F.col("credit_history") == 1).cast("int"))


def loan_ratio_density_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_apps(spark, data_dir)
    total = F.col("applicant_income") + F.col("coapplicant_income")
    ratios = train.select("label", safe_ratio(total, "loan_amount").alias("ilr"),
                          safe_ratio(total, F.col("loan_amount") * F.lit(0.0749)).alias("iemir"))
    long = ratios.select("label", F.explode(F.array(
        F.struct(F.lit("ilr").alias("ratio"), F.col("ilr").alias("v")),
        F.struct(F.lit("iemir").alias("ratio"), F.col("iemir").alias("v")))).alias("p")).select("label", "p.*")
    return density_curve(long, "v", ["ratio", "label"]).select("ratio", "label", "k", "x", "density")


def loan_pairwise_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    train = label_filled_credit(training_apps(spark, data_dir))
    return pairwise_crosstab(train, CROSSTAB_COLS, "applications")


# ------------------------------------------------- expected results as SQL (DuckDB)
# Each constant states one query's result over views named like the tables.

_LABEL_SQL = "CASE WHEN loan_status = 'Y' THEN 1 ELSE 0 END"
_TRAIN_SQL = f"la AS (SELECT *, {_LABEL_SQL} AS label FROM (SELECT DISTINCT * FROM loan_apps))"
_ALL_SQL = (f"aa AS (SELECT * FROM (SELECT DISTINCT * FROM (SELECT *, 'train' AS split, {_LABEL_SQL} AS label "
            "FROM loan_apps UNION ALL BY NAME SELECT *, 'test' AS split FROM new_loan_apps)))")
_KEYS_SQL = ", ".join(GROUP_KEYS)
_CREDIT_SQL = f"""{_ALL_SQL},
cf AS (SELECT *, CASE WHEN split = 'train' AND credit_history IS NULL THEN label::DOUBLE
                      ELSE credit_history END AS ch FROM aa),
gr AS (SELECT {_KEYS_SQL}, avg(ch) AS m FROM cf WHERE split = 'train'
       AND {" AND ".join(k + " IS NOT NULL" for k in GROUP_KEYS)} GROUP BY ALL),
filled AS (SELECT cf.*,
    CASE WHEN cf.ch IS NOT NULL THEN cf.ch WHEN gr.m IS NOT NULL THEN (CASE WHEN gr.m > {CREDIT_THRESHOLD}
         THEN 1.0 ELSE 0.0 END) ELSE 1.0 END AS credit,
    CASE WHEN cf.credit_history IS NOT NULL THEN 'given' WHEN split = 'train' THEN 'label'
         WHEN gr.m IS NOT NULL THEN 'group' ELSE 'default' END AS filled_by
    FROM cf LEFT JOIN gr USING ({_KEYS_SQL}))"""


def _unpivot_sql(src: str, cols: list[str], extra: str) -> str:
    def text(c: str) -> str:
        if c in ("credit_history", "loan_amount_term"):
            return (f"CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) "
                    f"ELSE CAST({c} AS VARCHAR) END")
        return c
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, {text(c)} AS value, {extra} FROM {src}" for c in cols)


LOAN_CREDIT_HISTORY_FILL_SQL = f"WITH {_CREDIT_SQL} SELECT loan_id, split, credit AS credit_history, filled_by FROM filled"

LOAN_GROUP_CREDIT_RATES_SQL = f"""WITH {_TRAIN_SQL},
cf AS (SELECT *, coalesce(credit_history, label::DOUBLE) AS ch FROM la)
SELECT {_KEYS_SQL}, count(*)::BIGINT AS applications, avg(ch) AS credit_mean FROM cf
WHERE {" AND ".join(k + " IS NOT NULL" for k in GROUP_KEYS)} GROUP BY ALL"""

LOAN_FEATURE_PREP_SQL = f"""WITH {_CREDIT_SQL},
mean AS (SELECT avg(loan_amount) AS m FROM aa),
f AS (SELECT loan_id, split, CASE WHEN split = 'train' THEN label END AS label,
             coalesce(gender, 'Male') AS gender, coalesce(married, 'Yes') AS married,
             coalesce(dependents, '0') AS dependents, education, coalesce(self_employed, 'No') AS self_employed,
             applicant_income, coapplicant_income, coalesce(loan_amount, mean.m) AS loan_amount,
             coalesce(loan_amount_term, 360.0) AS loan_amount_term, credit AS credit_history, property_area
      FROM filled CROSS JOIN mean),
g AS (SELECT *, applicant_income + coapplicant_income AS total_income, loan_amount_term / 12.0 AS term_years FROM f),
e AS (SELECT *, loan_amount * 0.07 * pow(1.07, term_years) / nullif(pow(1.07, term_years - 1), 0) AS loan_emi FROM g)
SELECT loan_id, split, label, gender, married, dependents, education, self_employed, applicant_income,
       coapplicant_income, loan_amount, loan_amount_term, credit_history, property_area, total_income,
       total_income / nullif(loan_amount, 0) AS ilr, term_years, loan_amount * pow(1.07, term_years)
       AS loan_repay_amount, loan_emi, total_income / nullif(loan_emi, 0) AS iemir FROM e"""

LOAN_FILL_VALUES_SQL = f"""WITH {_ALL_SQL}
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, (SELECT first(v ORDER BY n DESC, v) FROM (SELECT {c} AS v, count(*) AS n FROM aa WHERE {c} IS NOT NULL GROUP BY 1)) AS fill_text, NULL::DOUBLE AS fill_number" for c in ["gender", "married", "dependents", "self_employed"])}
UNION ALL SELECT 'loan_amount_term', NULL, (SELECT first(v ORDER BY n DESC, v) FROM (SELECT loan_amount_term AS v,
       count(*) AS n FROM aa WHERE loan_amount_term IS NOT NULL GROUP BY 1))
UNION ALL SELECT 'loan_amount', NULL, (SELECT avg(loan_amount) FROM aa)"""

LOAN_MODE_FILL_SQL = f"""WITH {_ALL_SQL},
m AS (SELECT {", ".join(f"(SELECT first({c} ORDER BY n DESC, {c}) FROM (SELECT {c}, count(*) AS n FROM aa WHERE {c} IS NOT NULL GROUP BY 1)) AS m_{c}" for c in MODE_FILLED)})
SELECT loan_id, split, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in MODE_FILLED)},
       ({" + ".join(f"({c} IS NULL AND m_{c} IS NOT NULL)::INT" for c in MODE_FILLED)})::INT AS filled FROM aa, m"""

LOAN_RATE_BY_FEATURE_SQL = f"""WITH {_TRAIN_SQL}
SELECT feature, value, count(*)::BIGINT AS applications, avg(label) AS approval_rate
FROM ({_unpivot_sql("la", RATE_FEATURES, "label")}) WHERE value IS NOT NULL GROUP BY 1, 2"""

CREDIT_RATE_BY_FEATURE_SQL = f"""WITH {_ALL_SQL},
cf AS (SELECT *, CASE WHEN split = 'train' AND credit_history IS NULL THEN label::DOUBLE
                      ELSE credit_history END AS ch FROM aa)
SELECT feature, value, count(*)::BIGINT AS applications, avg(ch) AS credit_mean
FROM ({_unpivot_sql("cf", CREDIT_FEATURES, "ch")}) WHERE value IS NOT NULL AND ch IS NOT NULL GROUP BY 1, 2"""

LOAN_SUMMARY_SQL = f"""WITH {_ALL_SQL}
SELECT count(*) FILTER (WHERE split = 'train')::BIGINT AS applications,
       count(*) FILTER (WHERE split = 'train' AND label = 1)::BIGINT AS approved,
       (count(*) FILTER (WHERE split = 'train' AND label = 1))::DOUBLE
         / count(*) FILTER (WHERE split = 'train') AS approval_rate,
       avg(loan_amount) AS mean_loan_amount FROM aa"""

LOAN_REPAYMENT_FEATURES_SQL = f"""WITH {_ALL_SQL},
g AS (SELECT loan_id, split, loan_amount, applicant_income + coapplicant_income AS total_income,
             loan_amount_term / 12.0 AS term_years FROM aa),
e AS (SELECT *, loan_amount * 0.07 * pow(1.07, term_years) / nullif(pow(1.07, term_years - 1), 0) AS w,
             loan_amount * 0.07 * pow(1.07, term_years) / nullif(pow(1.07, term_years) - 1, 0) AS a FROM g)
SELECT loan_id, split, total_income, total_income / nullif(loan_amount, 0) AS ilr, term_years,
       loan_amount * pow(1.07, term_years) AS loan_repay_amount, w AS emi_as_written, a AS emi_annuity,
       total_income / nullif(w, 0) AS iemir FROM e"""

CREDIT_RULE_ACCURACY_SQL = f"""WITH {_TRAIN_SQL},
c AS (SELECT count(*) FILTER (WHERE credit_history = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE credit_history = 1 AND label <> 1) AS fp,
             count(*) FILTER (WHERE credit_history <> 1 AND label <> 1) AS tn,
             count(*) FILTER (WHERE credit_history <> 1 AND label = 1) AS fn
      FROM la WHERE credit_history IS NOT NULL)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy FROM c"""

LOAN_PAIRWISE_CROSSTAB_SQL = f"""WITH {_TRAIN_SQL},
t AS (SELECT gender, married, dependents, self_employed,
             CAST(CAST(coalesce(credit_history, label::DOUBLE) AS BIGINT) AS VARCHAR) AS credit_history FROM la),
lv AS ({" UNION ".join(f"SELECT DISTINCT '{c}' AS col, {c} AS v FROM t WHERE {c} IS NOT NULL" for c in CROSSTAB_COLS)}),
pairs AS ({" UNION ALL ".join(f"SELECT '{a}' AS a, '{b}' AS b, {a} AS va, {b} AS vb FROM t" for a in CROSSTAB_COLS for b in CROSSTAB_COLS if a != b)}),
cnt AS (SELECT a, b, va, vb, count(*) AS n FROM pairs WHERE va IS NOT NULL AND vb IS NOT NULL GROUP BY ALL)
SELECT x.col AS col_a, y.col AS col_b, x.v AS value_a, y.v AS value_b, coalesce(cnt.n, 0)::BIGINT AS applications
FROM lv x JOIN lv y ON x.col <> y.col LEFT JOIN cnt ON cnt.a = x.col AND cnt.b = y.col AND cnt.va = x.v AND cnt.vb = y.v"""

LOAN_RATIO_DENSITY_BY_STATUS_SQL = f"""WITH {_TRAIN_SQL},
r AS (SELECT label, 'ilr' AS ratio, (applicant_income + coapplicant_income) / nullif(loan_amount, 0) AS xi FROM la
      UNION ALL SELECT label, 'iemir', (applicant_income + coapplicant_income) / nullif(loan_amount * 0.0749, 0)
      FROM la),
v AS (SELECT * FROM r WHERE xi IS NOT NULL),
s AS (SELECT ratio, label, min(xi) AS m, max(xi) AS mx, count(*) AS n, stddev_samp(xi) AS sd FROM v
      GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(xi) > 0),
g AS (SELECT ratio, label, n, sd * pow(n, -0.2) AS h, m, mx, unnest(range(100)) AS k FROM s),
g2 AS (SELECT *, m + k * (mx - m) / 99 AS x FROM g)
SELECT g2.ratio, g2.label, k::INT AS k, x, sum(exp(-0.5 * ((x - xi) / h) * ((x - xi) / h))) / (n * h * sqrt(2 * pi()))
       AS density FROM g2 JOIN v USING (ratio, label) GROUP BY g2.ratio, g2.label, k, x, n, h"""

LOAN_HISTOGRAMS_BY_STATUS_SQL = f"""WITH {_TRAIN_SQL},
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS c, label, {c} AS x FROM la WHERE {c} IS NOT NULL" for c in HISTOGRAM_COLS)}),
s AS (SELECT c, label, min(x) AS m, max(x) AS mx, count(*) AS n,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v GROUP BY ALL),
s1 AS (SELECT *, 2 * iqr / pow(n, 1.0 / 3) AS h FROM s),
s2 AS (SELECT *, greatest(1, least(50, CASE WHEN h > 0 THEN ceil((mx - m) / h) ELSE floor(sqrt(n)) END))::INT AS b
       FROM s1),
s3 AS (SELECT *, (mx - m) / b AS w FROM s2),
cnt AS (SELECT v.c, v.label, CASE WHEN w > 0 THEN least(floor((x - m) / w)::INT, b - 1) ELSE 0 END AS bin,
               count(*) AS k FROM v JOIN s3 USING (c, label) GROUP BY ALL),
g AS (SELECT c, label, m, w, n, unnest(range(b)) AS bin FROM s3)
SELECT g.c AS column_name, g.label, g.bin::INT AS bin, m + bin * w AS bin_start,
       coalesce(k, 0)::BIGINT AS applications, CASE WHEN w > 0 THEN coalesce(k, 0) / (n * w) END AS density
FROM g LEFT JOIN cnt USING (c, label, bin)"""
