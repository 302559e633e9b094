import pytest
from pyspark.sql import functions as F

from tabprop.plans import stroke
from tests.compare import check_query

CASES = [
    (stroke.smoking_status_group_mode, stroke.SMOKING_STATUS_GROUP_MODE_SQL),
    (stroke.smoking_status_fill, stroke.SMOKING_STATUS_FILL_SQL),
    (stroke.bmi_decade_median, stroke.BMI_DECADE_MEDIAN_SQL),
    (stroke.bmi_group_median_fill, stroke.BMI_GROUP_MEDIAN_FILL_SQL),
    (stroke.smoking_share_by_gender_decade, stroke.SMOKING_SHARE_BY_GENDER_DECADE_SQL),
    (stroke.stroke_feature_prep, stroke.STROKE_FEATURE_PREP_SQL),
    (stroke.stroke_rate_by_feature, stroke.STROKE_RATE_BY_FEATURE_SQL),
    (stroke.stroke_age_adjusted_rates, stroke.STROKE_AGE_ADJUSTED_RATES_SQL),
    (stroke.stroke_rate_by_age, stroke.STROKE_RATE_BY_AGE_SQL),
    (stroke.stroke_rate_by_glucose, stroke.STROKE_RATE_BY_GLUCOSE_SQL),
    (stroke.patient_value_shares, stroke.PATIENT_VALUE_SHARES_SQL),
    (stroke.patient_distinct_values, stroke.PATIENT_DISTINCT_VALUES_SQL),
    (stroke.patient_histograms, stroke.PATIENT_HISTOGRAMS_SQL),
    (stroke.patient_glucose_density, stroke.PATIENT_GLUCOSE_DENSITY_SQL),
    (stroke.patient_category_codes, stroke.PATIENT_CATEGORY_CODES_SQL),
    (stroke.stroke_class_weights, stroke.STROKE_CLASS_WEIGHTS_SQL),
    (stroke.age_roc_curve, stroke.AGE_ROC_CURVE_SQL),
    (stroke.age_auc_by_gender, stroke.AGE_AUC_BY_GENDER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    check_query(spark, fn, sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    check_query(spark, fn, sql, odd_dir)


def test_approx_median_within_rank_bound(spark, sf001):
    exact = {r["decade"]: r for r in stroke.bmi_decade_median(spark, sf001).collect()}
    approx = stroke.approx_bmi_decade_median(spark, sf001).collect()
    assert {r["decade"] for r in approx} == set(exact)
    prep = stroke.with_decade(stroke.all_patients(spark, sf001)).where(F.col("bmi").isNotNull())
    for r in approx:
        vals = sorted(x["bmi"] for x in prep.where(F.col("decade") == r["decade"]).select("bmi").collect())
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["approx_median_bmi"]]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= max(1, 0.01 * n)


def test_folds_are_balanced_within_class(spark, sf001):
    folds = stroke.stroke_stratified_folds(spark, sf001)
    sizes = folds.groupBy("stroke", "fold").count().collect()
    by_class = {}
    for r in sizes:
        by_class.setdefault(r["stroke"], []).append(r["count"])
    for counts in by_class.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert folds.count() == folds.select("id").distinct().count()


def test_holdout_split_size(spark, sf001):
    parts = stroke.stroke_holdout_split(spark, sf001).groupBy("part").count().collect()
    counts = {r["part"]: r["count"] for r in parts}
    n = sum(counts.values())
    assert abs(counts["validation"] - 0.25 * n) <= 0.01 * n + 10
