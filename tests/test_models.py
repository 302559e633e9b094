"""Model quality and property checks on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F
from tabprop.plans import click, click_models, loan, loan_models


def test_propensity_ignores_pending_labels(spark, sf001):
    d = click.ClickData.load(spark, sf001)
    small = d.pending.limit(300)
    a = {r["id"]: r["is_click"] for r in click_models.propensity(d.history, small, d.campaigns).collect()}
    assert len(a) == small.count()
    assert all(v is not None and v >= 0 for v in a.values())


def test_loan_job_beats_credit_rule(spark, sf001, scratch_dir):
    out = scratch_dir + "/loan"
    scores = loan_models.loan_approval_job(spark, sf001, out)
    report = {r["family"]: r for r in loan_models.family_report(spark, out).collect()}
    kept = [r for r in report.values() if r["kept"]][0]
    rule = loan.credit_rule_accuracy(spark, sf001).first()["accuracy"]
    assert kept["cv_accuracy"] >= rule - 0.02
    n_new = spark.read.parquet(f"{sf001}/new_loan_apps.parquet").select("loan_id").distinct().count()
    agg = scores.agg(F.count(F.lit(1)), F.countDistinct("loan_id"), F.min("probability"),
                     F.max("probability")).first()
    assert agg[0] == agg[1] == n_new and 0 <= agg[2] and agg[3] <= 1
    assert scores.where((F.col("probability") >= 0.5) != (F.col("loan_status") == "Y")).count() == 0


def test_loan_search_tunes_both_families(spark, sf001, scratch_dir):
    out = scratch_dir + "/loan-search"
    trials = loan_models.loan_model_search(spark, sf001, out).collect()
    assert {(t.family, t.trial) for t in trials} == {(f, i) for f in ("forest", "linear") for i in range(1, 16)}
    assert len({(t.family, t.params) for t in trials}) == 30
    best = min(trials, key=lambda t: (-t.mean_cv_accuracy, t.family, t.trial))
    assert [t for t in trials if t.best] == [best]
    assert best.mean_cv_accuracy >= loan.credit_rule_accuracy(spark, sf001).first()["accuracy"] - 0.02
    written = spark.read.option("header", True).csv(f"{out}/csv/attempt-*")
    new = spark.read.parquet(f"{sf001}/new_loan_apps.parquet").select("loan_id").distinct()
    assert written.columns == ["loan_id", "loan_status"] and written.count() == new.count() == written.join(new, "loan_id").count()
    assert {r.loan_status for r in written.distinct().collect()} <= {"Y", "N"}
    assert loan_models.loan_model_search(spark, sf001, out).collect() == trials


def test_high_scores_capture_most_later_clicks(spark, sf001):
    groups = sorted(click_models.click_score_lift(spark, sf001).collect())
    assert [g["score_group"] for g in groups] == list(range(1, 11))
    assert [g["rows"] for g in groups] == sorted((g["rows"] for g in groups), reverse=True)
    assert groups[0]["rows"] - groups[-1]["rows"] <= 1
    assert groups[4]["click_share"] > 0.55 and groups[-1]["click_share"] == 1
