"""Stroke risk: patient preparation, profiling and the tables behind the models.

Patients are the labelled table (split 'train') and the table to score (split
'test') stacked together, with repeated patient ids counted once. Statistics
used for imputation (the smoking-status mode and the BMI median per age decade)
are learned over both splits, as the preparation step of this workload defines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprop.functions.columns import band, round_even, set_where
from tabprop.operators.encode import ordinal_dictionary
from tabprop.operators.frames import dedupe, stack_splits
from tabprop.operators.metrics import roc_auc, roc_curve
from tabprop.operators.profile import (adjusted_rates, crosstab_share, density_curve, distinct_values, histogram,
                                       rate_curve, rates_by_feature, unpivot_text, value_share)
from tabprop.operators.quantiles import approx_group_median, group_median, group_mode
from tabprop.operators.sampling import holdout_split, stratified_folds
from tabprop.session import materialise
from tabprop.sources.tables import read_table

CATEGORICAL = ["gender", "hypertension", "heart_disease", "ever_married", "work_type", "residence_type",
               "smoking_status"]
MODEL_FEATURES = ["smoking_status", "age", "heart_disease", "hypertension", "htphd", "avg_glucose_level", "gender"]
CODED_FEATURES = ["residence_type", "smoking_status", "age_group", "work_type", "htphd", "gender", "ever_married"]
CHILD_AGE = 10
CHILD_STATUS = "never smoked"
HOLDOUT_SEED = 101
FOLD_SEED = 1001


def training_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe(read_table(spark, data_dir, "patients"), "id")


def all_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and new patients stacked with a ``split`` column, one row per id."""
    stacked = stack_splits({"train": read_table(spark, data_dir, "patients"),
                            "test": read_table(spark, data_dir, "new_patients")})
    return dedupe(stacked, "id")


def with_decade(df: DataFrame) -> DataFrame:
    """Age rounded to tens, halves to even (15 and 25 give 20)."""
    return df.withColumn("decade", round_even("age", -1))


def child_rule(df: DataFrame) -> DataFrame:
    """Children under ten are recorded as never having smoked, over any known value."""
    return df.withColumn("smoking_status",
                         set_where(F.col("age") < CHILD_AGE, CHILD_STATUS, "smoking_status"))


def derive_features(df: DataFrame) -> DataFrame:
    """Powers, disease interactions and age bands."""
    return df.withColumns({
        "age2": F.col("age") * F.col("age"),
        "age3": F.col("age") * F.col("age") * F.col("age"),
        "hthd": F.col("heart_disease") * F.col("hypertension"),
        "htphd": F.col("heart_disease") + F.col("hypertension"),
        "age_group": band("age", [40, 65], ["Children", "Adults", "Elderly"], "Low"),
    })


def smoking_modes(patients: DataFrame) -> DataFrame:
    """Most common smoking status per (gender, decade) after the child rule."""
    return group_mode(with_decade(child_rule(patients)), ["gender", "decade"], "smoking_status",
                      "smoking_status_mode", "patients")


def bmi_medians(patients: DataFrame) -> DataFrame:
    return group_median(with_decade(patients), ["decade"], "bmi", "median_bmi", "patients")


def prepare(patients: DataFrame) -> DataFrame:
    """The model table: derived columns, child rule, every smoking status set to
    its group's mode (rows without one keep theirs), and missing BMI filled with
    the decade median."""
    base = with_decade(child_rule(derive_features(patients)))
    # Stored, so that Spark knows how small they are and doesn't shuffle patients by decade.
    modes = materialise(smoking_modes(patients).drop("patients"))
    medians = materialise(bmi_medians(patients).drop("patients"))
    out = (base.join(modes, ["gender", "decade"], "left")
           .withColumn("smoking_status", F.coalesce("smoking_status_mode", "smoking_status"))
           .join(medians, "decade", "left")
           .withColumn("bmi", F.coalesce("bmi", "median_bmi"))
           .withColumn("bmi2", F.col("bmi") * F.col("bmi")))
    return out.select("id", "split", "gender", "age", "hypertension", "heart_disease", "ever_married",
                      "work_type", "residence_type", "avg_glucose_level", "bmi", "smoking_status", "stroke",
                      "age2", "age3", "hthd", "htphd", "age_group", "bmi2")


# ---------------------------------------------------------------- queries

def stroke_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared stroke model table for training and new patients."""
    return prepare(all_patients(spark, data_dir))


def smoking_status_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoking_modes(all_patients(spark, data_dir))


def smoking_status_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill only missing statuses with the group mode; known ones stay."""
    p = all_patients(spark, data_dir)
    modes = materialise(smoking_modes(p).drop("patients"))
    out = with_decade(child_rule(p)).join(modes, ["gender", "decade"], "left")
    return out.select("id", "split", F.coalesce("smoking_status", "smoking_status_mode").alias("smoking_status"))


def bmi_decade_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return bmi_medians(all_patients(spark, data_dir))


def approx_bmi_decade_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median BMI per decade from Spark's quantile sketch (rank error about n/10000)."""
    return approx_group_median(with_decade(all_patients(spark, data_dir)), ["decade"], "bmi", "approx_median_bmi")


def bmi_group_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    p = all_patients(spark, data_dir)
    out = with_decade(p).join(materialise(bmi_medians(p).drop("patients")), "decade", "left")
    bmi = F.coalesce("bmi", "median_bmi")
    return out.select("id", "split", bmi.alias("bmi"), (bmi * bmi).alias("bmi2"))


def smoking_share_by_gender_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    p = with_decade(child_rule(all_patients(spark, data_dir)))
    return crosstab_share(p, ["gender", "decade"], "smoking_status", "patients").select(
        "gender", "decade", "smoking_status", "patients", "share")


def stroke_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates_by_feature(training_patients(spark, data_dir), CATEGORICAL, "stroke", "patients", "stroke_rate")


def stroke_age_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stroke rates of patient groups, also as if each group had the ages of all patients."""
    aged = with_decade(training_patients(spark, data_dir).where(F.col("age").isNotNull()))
    return adjusted_rates(aged, CATEGORICAL, "stroke", "decade", "patients", "stroke_rate").withColumnRenamed("share", "age_share")


def stroke_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_curve(training_patients(spark, data_dir), "age", "stroke", 0, "age_round", "patients", "stroke_rate")


def stroke_rate_by_glucose(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_curve(training_patients(spark, data_dir), "avg_glucose_level", "stroke", 0, "glucose_round",
                      "patients", "stroke_rate")


def patient_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["stroke", "heart_disease", "hypertension", "gender", "work_type", "residence_type", "ever_married",
            "smoking_status"]
    return value_share(training_patients(spark, data_dir), cols, "patients")


def patient_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(training_patients(spark, data_dir), CATEGORICAL)


def patient_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin density histograms of age and glucose over training patients."""
    long = unpivot_text(training_patients(spark, data_dir).select(
        F.col("age").cast("string").alias("age"),
        F.col("avg_glucose_level").cast("string").alias("avg_glucose_level")),
        ["age", "avg_glucose_level"], name="column_name", value="x")
    long = long.withColumn("x", F.col("x").cast("double"))
    return histogram(long, "x", bins=100, by=["column_name"], count_name="patients")


def patient_glucose_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_curve(training_patients(spark, data_dir), "avg_glucose_level", ["stroke"])


def patient_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordinal_dictionary(prepare(all_patients(spark, data_dir)), CODED_FEATURES)


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights ``n / (classes * n_class)``, so each class weighs n / classes."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("patients"))
    totals = counts.agg(F.sum("patients").alias("__n"), F.count(F.lit(1)).alias("__k"))
    return counts.crossJoin(totals).select(
        label, "patients", (F.col("__n") / (F.col("__k") * F.col("patients"))).cast("double").alias("weight"))


def stroke_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    p = training_patients(spark, data_dir)
    counts = p.groupBy("stroke").agg(F.count(F.lit(1)).alias("patients"))
    n = p.agg(F.count(F.lit(1)).alias("__n"))
    return counts.crossJoin(n).select("stroke", "patients",
                                      (F.col("__n") / (F.lit(2.0) * F.col("patients"))).alias("weight"))


def stroke_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    p = training_patients(spark, data_dir).select("id", "stroke")
    return stratified_folds(p, "id", "stroke", 5, FOLD_SEED).select("id", "stroke", "fold")


def stroke_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_split(training_patients(spark, data_dir).select("id"), "id", 0.25, HOLDOUT_SEED)


def age_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    p = training_patients(spark, data_dir).where(F.col("age").isNotNull())
    return roc_curve(p, "stroke", "age")


def age_auc_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    p = training_patients(spark, data_dir).where(F.col("age").isNotNull())
    return roc_auc(p, "stroke", "age", by=["gender"]).select("gender", "rows", "positives", "auc")


# ------------------------------------------------- expected results as SQL (DuckDB)
# Each constant states one query's result over views named like the tables.

_TRAIN_SQL = "tp AS (SELECT DISTINCT * FROM patients)"
_ALL_SQL = ("pa AS (SELECT DISTINCT * FROM (SELECT *, 'train' AS split FROM patients "
            "UNION ALL BY NAME SELECT *, 'test' AS split FROM new_patients))")
_RULED_SQL = (f"{_ALL_SQL}, pr AS (SELECT * REPLACE (CASE WHEN age < {CHILD_AGE} THEN '{CHILD_STATUS}' "
              "ELSE smoking_status END AS smoking_status), round_even(age, -1) AS decade FROM pa)")
_MODES_SQL = ("modes AS (SELECT gender, decade, first(smoking_status ORDER BY n DESC, smoking_status) "
              "AS smoking_status_mode, sum(n)::BIGINT AS patients FROM (SELECT gender, decade, smoking_status, "
              "count(*) AS n FROM pr WHERE smoking_status IS NOT NULL AND decade IS NOT NULL "
              "AND gender IS NOT NULL GROUP BY ALL) GROUP BY ALL)")
_MEDIANS_SQL = ("meds AS (SELECT round_even(age, -1) AS decade, median(bmi) AS median_bmi, "
                "count(bmi)::BIGINT AS patients FROM pa WHERE bmi IS NOT NULL AND age IS NOT NULL GROUP BY 1)")


def _unpivot_sql(src: str, cols: list[str], name: str = "feature") -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS {name}, CAST({c} AS VARCHAR) AS value, * FROM {src}" for c in cols)


SMOKING_STATUS_GROUP_MODE_SQL = f"WITH {_RULED_SQL}, {_MODES_SQL} SELECT * FROM modes"

SMOKING_STATUS_FILL_SQL = f"""WITH {_RULED_SQL}, {_MODES_SQL}
SELECT id, split, coalesce(smoking_status, smoking_status_mode) AS smoking_status
FROM pr LEFT JOIN modes USING (gender, decade)"""

BMI_DECADE_MEDIAN_SQL = f"WITH {_ALL_SQL}, {_MEDIANS_SQL} SELECT * FROM meds"

BMI_GROUP_MEDIAN_FILL_SQL = f"""WITH {_ALL_SQL}, {_MEDIANS_SQL}
SELECT id, split, coalesce(bmi, median_bmi) AS bmi, coalesce(bmi, median_bmi) * coalesce(bmi, median_bmi) AS bmi2
FROM pa LEFT JOIN meds ON round_even(pa.age, -1) = meds.decade"""

SMOKING_SHARE_BY_GENDER_DECADE_SQL = f"""WITH {_RULED_SQL},
c AS (SELECT gender, decade, smoking_status, count(*) AS n FROM pr
      WHERE smoking_status IS NOT NULL AND decade IS NOT NULL AND gender IS NOT NULL GROUP BY ALL),
g AS (SELECT gender, decade, sum(n) AS total FROM c GROUP BY ALL),
s AS (SELECT DISTINCT smoking_status FROM pr WHERE smoking_status IS NOT NULL)
SELECT g.gender, g.decade, s.smoking_status, coalesce(c.n, 0)::BIGINT AS patients,
       coalesce(c.n, 0)::DOUBLE / g.total AS share
FROM g CROSS JOIN s LEFT JOIN c USING (gender, decade, smoking_status)"""

STROKE_FEATURE_PREP_SQL = f"""WITH {_RULED_SQL}, {_MODES_SQL}, {_MEDIANS_SQL}
SELECT id, split, gender, age, hypertension, heart_disease, ever_married, work_type, residence_type,
       avg_glucose_level, coalesce(bmi, median_bmi) AS bmi,
       coalesce(smoking_status_mode, pr.smoking_status) AS smoking_status, stroke,
       age * age AS age2, age * age * age AS age3, heart_disease * hypertension AS hthd,
       heart_disease + hypertension AS htphd,
       CASE WHEN age IS NULL THEN 'Low' WHEN age < 40 THEN 'Children' WHEN age < 65 THEN 'Adults'
            ELSE 'Elderly' END AS age_group,
       coalesce(bmi, median_bmi) * coalesce(bmi, median_bmi) AS bmi2
FROM pr LEFT JOIN modes USING (gender, decade) LEFT JOIN meds USING (decade)"""

STROKE_RATE_BY_FEATURE_SQL = f"""WITH {_TRAIN_SQL}
SELECT feature, value, count(*)::BIGINT AS patients, avg(stroke) AS stroke_rate
FROM ({_unpivot_sql("tp", CATEGORICAL)}) WHERE value IS NOT NULL GROUP BY 1, 2"""

STROKE_AGE_ADJUSTED_RATES_SQL = f"""WITH {_TRAIN_SQL},
ag AS (SELECT *, round_even(age, -1) AS decade FROM tp WHERE age IS NOT NULL),
al AS (SELECT decade, count(*) AS everyone FROM ag GROUP BY 1),
ce AS (SELECT feature, value, decade, count(*) AS n, avg(stroke) AS rate FROM ({_unpivot_sql("ag", CATEGORICAL)})
       WHERE value IS NOT NULL GROUP BY ALL),
pl AS (SELECT feature, value, avg(stroke) AS stroke_rate FROM ({_unpivot_sql("ag", CATEGORICAL)}) GROUP BY ALL)
SELECT feature, value, sum(n)::BIGINT AS patients, any_value(stroke_rate) AS stroke_rate,
       sum(rate * everyone) / sum(CASE WHEN rate IS NOT NULL THEN everyone END) AS adjusted_rate,
       sum(everyone) / (SELECT count(*) FROM ag) AS age_share
FROM ce JOIN al USING (decade) JOIN pl USING (feature, value) GROUP BY ALL"""

STROKE_RATE_BY_AGE_SQL = f"""WITH {_TRAIN_SQL}
SELECT round_even(age, 0) AS age_round, count(*)::BIGINT AS patients, avg(stroke) AS stroke_rate
FROM tp WHERE age IS NOT NULL GROUP BY 1"""

STROKE_RATE_BY_GLUCOSE_SQL = f"""WITH {_TRAIN_SQL}
SELECT round_even(avg_glucose_level, 0) AS glucose_round, count(*)::BIGINT AS patients,
       avg(stroke) AS stroke_rate FROM tp WHERE avg_glucose_level IS NOT NULL GROUP BY 1"""

PATIENT_VALUE_SHARES_SQL = f"""WITH {_TRAIN_SQL}
SELECT feature AS column_name, value, count(*)::BIGINT AS patients,
       count(*)::DOUBLE / (SELECT count(*) FROM tp) AS share
FROM ({_unpivot_sql("tp", ["stroke", "heart_disease", "hypertension", "gender", "work_type", "residence_type",
                           "ever_married", "smoking_status"])}) WHERE value IS NOT NULL GROUP BY 1, 2"""

PATIENT_DISTINCT_VALUES_SQL = f"""WITH {_TRAIN_SQL}
SELECT DISTINCT feature AS column_name, value FROM ({_unpivot_sql("tp", CATEGORICAL)})"""

PATIENT_HISTOGRAMS_SQL = f"""WITH {_TRAIN_SQL},
v AS (SELECT 'age' AS c, age AS x FROM tp WHERE age IS NOT NULL
      UNION ALL SELECT 'avg_glucose_level', avg_glucose_level FROM tp WHERE avg_glucose_level IS NOT NULL),
s AS (SELECT c, min(x) AS m, max(x) AS mx, count(*) AS n, CASE WHEN max(x) > min(x) THEN 100 ELSE 1 END AS b
      FROM v GROUP BY c),
s2 AS (SELECT *, (mx - m) / b AS w FROM s),
cnt AS (SELECT v.c, CASE WHEN w > 0 THEN least(floor((x - m) / w)::INT, b - 1) ELSE 0 END AS bin, count(*) AS k
        FROM v JOIN s2 USING (c) GROUP BY 1, 2),
g AS (SELECT c, m, w, n, unnest(range(b)) AS bin FROM s2)
SELECT g.c AS column_name, g.bin::INT AS bin, m + bin * w AS bin_start, m + (bin + 1) * w AS bin_end,
       coalesce(k, 0)::BIGINT AS patients, CASE WHEN w > 0 THEN coalesce(k, 0) / (n * w) END AS density
FROM g LEFT JOIN cnt USING (c, bin)"""

PATIENT_GLUCOSE_DENSITY_SQL = f"""WITH {_TRAIN_SQL},
v AS (SELECT stroke, avg_glucose_level AS xi FROM tp WHERE avg_glucose_level IS NOT NULL),
s AS (SELECT stroke, min(xi) AS m, max(xi) AS mx, count(*) AS n, stddev_samp(xi) AS sd FROM v GROUP BY stroke
      HAVING count(*) >= 2 AND stddev_samp(xi) > 0),
g AS (SELECT stroke, n, sd * pow(n, -0.2) AS h, m, mx, unnest(range(100)) AS k FROM s),
g2 AS (SELECT *, m + k * (mx - m) / 99 AS x FROM g)
SELECT g2.stroke, k::INT AS k, x, sum(exp(-0.5 * ((x - xi) / h) * ((x - xi) / h))) / (n * h * sqrt(2 * pi()))
       AS density FROM g2 JOIN v USING (stroke) GROUP BY g2.stroke, k, x, n, h"""

PATIENT_CATEGORY_CODES_SQL = f"""WITH prep AS ({STROKE_FEATURE_PREP_SQL}),
vocab AS (SELECT DISTINCT 'htphd' AS feature, CAST(htphd AS VARCHAR) AS value, htphd::DOUBLE AS num,
                 NULL::VARCHAR AS txt FROM prep WHERE htphd IS NOT NULL
          {"".join(f" UNION ALL SELECT DISTINCT '{c}', {c}, NULL::DOUBLE, {c} FROM prep WHERE {c} IS NOT NULL"
                   for c in CODED_FEATURES if c != "htphd")})
SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY num, txt) - 1)::INT AS code FROM vocab"""

STROKE_CLASS_WEIGHTS_SQL = f"""WITH {_TRAIN_SQL}
SELECT stroke, count(*)::BIGINT AS patients, (SELECT count(*) FROM tp) / (2.0 * count(*)) AS weight
FROM tp GROUP BY stroke"""

AGE_ROC_CURVE_SQL = f"""WITH {_TRAIN_SQL},
c AS (SELECT age, count(*) FILTER (WHERE stroke = 1) AS pos, count(*) FILTER (WHERE stroke <> 1) AS neg
      FROM tp WHERE age IS NOT NULL AND stroke IS NOT NULL GROUP BY age),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c)
SELECT age AS threshold, sum(neg) OVER (ORDER BY age DESC) / nullif(t.n, 0) AS fpr,
       sum(pos) OVER (ORDER BY age DESC) / nullif(t.p, 0) AS tpr FROM c CROSS JOIN t"""

AGE_AUC_BY_GENDER_SQL = f"""WITH {_TRAIN_SQL},
c AS (SELECT gender, age, count(*) FILTER (WHERE stroke = 1) AS pos, count(*) FILTER (WHERE stroke <> 1) AS neg
      FROM tp WHERE age IS NOT NULL AND stroke IS NOT NULL GROUP BY gender, age),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY gender ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS below FROM c)
SELECT gender, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END
       AS auc FROM cum GROUP BY gender"""
