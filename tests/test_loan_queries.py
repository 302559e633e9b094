import pytest

from tabprop.plans import loan
from tests.compare import check_query

CASES = [
    (loan.loan_credit_history_fill, loan.LOAN_CREDIT_HISTORY_FILL_SQL),
    (loan.loan_group_credit_rates, loan.LOAN_GROUP_CREDIT_RATES_SQL),
    (loan.loan_feature_prep, loan.LOAN_FEATURE_PREP_SQL),
    (loan.loan_mode_fill, loan.LOAN_MODE_FILL_SQL),
    (loan.loan_fill_values, loan.LOAN_FILL_VALUES_SQL),
    (loan.loan_rate_by_feature, loan.LOAN_RATE_BY_FEATURE_SQL),
    (loan.credit_rate_by_feature, loan.CREDIT_RATE_BY_FEATURE_SQL),
    (loan.loan_summary, loan.LOAN_SUMMARY_SQL),
    (loan.loan_repayment_features, loan.LOAN_REPAYMENT_FEATURES_SQL),
    (loan.credit_rule_accuracy, loan.CREDIT_RULE_ACCURACY_SQL),
    (loan.loan_pairwise_crosstab, loan.LOAN_PAIRWISE_CROSSTAB_SQL),
    (loan.loan_ratio_density_by_status, loan.LOAN_RATIO_DENSITY_BY_STATUS_SQL),
    (loan.loan_histograms_by_status, loan.LOAN_HISTOGRAMS_BY_STATUS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    check_query(spark, fn, sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    check_query(spark, fn, sql, odd_dir)


def test_worked_repayment_example(spark):
    from pyspark.sql import functions as F
    from tabprop.functions.columns import compound_amount, instalment
    df = spark.createDataFrame([(100.0, 30.0)], "p double, n double")
    r = df.select(compound_amount("p", "n").alias("repay"), instalment("p", "n", formula="as_written").alias("w"),
                  instalment("p", "n").alias("a")).first()
    assert round(r["repay"], 4) == 761.2255
    assert round(r["w"], 2) == 7.49
    assert round(r["a"], 4) == 8.0586
    assert F is not None
