"""Hand-worked cases on small rows built here (all values are made up for the tests)."""

import math

import pytest
from pyspark.sql import functions as F

from tabprop.functions.columns import (band, binarize_label, contains_any, hour_band, instalment, iso_weekday,
                                       round_even, send_hour)
from tabprop.operators.impute import fill_group_mode, fill_group_threshold
from tabprop.operators.ordering import running_totals
from tabprop.operators.profile import value_share
from tabprop.operators.quantiles import exact_quantiles, group_median, group_mode
from tabprop.plans.click import campaign_profile, first_level_scores


def test_send_time_parts(spark):
    df = spark.createDataFrame([("07-01-2018 19:55",), ("31-02-2018 10:00",), ("7-1-2018 9:55",)], "s string")
    rows = df.select(send_hour("s").alias("h"), iso_weekday("s").alias("w")).collect()
    assert (rows[0]["h"], rows[0]["w"]) == (19, 7)
    assert rows[1]["h"] is None and rows[2]["w"] is None


def test_hackathon_flag_is_case_sensitive(spark):
    df = spark.createDataFrame([("Hackathon",), ("lifehack",), ("HACK",)], "s string")
    assert [r[0] for r in df.select(contains_any("s", ["Hack", "hack"])).collect()] == [True, True, False]


def test_hour_bands_are_right_closed(spark):
    df = spark.createDataFrame([(h,) for h in [0, 1, 6, 7, 12, 18, 23]], "h int")
    assert [r[0] for r in df.select(hour_band("h")).collect()] == [None, "EM", "EM", "M", "M", "AN", "N"]
    assert df.select(hour_band("h", include_lowest=True)).first()[0] == "EM"


def test_age_bands(spark):
    df = spark.createDataFrame([(39.9,), (40.0,), (65.0,), (None,)], "a double")
    got = [r[0] for r in df.select(band("a", [40, 65], ["Children", "Adults", "Elderly"], "Low")).collect()]
    assert got == ["Children", "Adults", "Elderly", "Low"]


def test_round_half_even_to_tens(spark):
    df = spark.createDataFrame([(x,) for x in [5.0, 15.0, 25.0, 35.0, 45.0]], "a double")
    assert [r[0] for r in df.select(round_even("a", -1)).collect()] == [0.0, 20.0, 20.0, 40.0, 40.0]


def test_label_and_instalments(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), (None,)], "s string")
    assert [r[0] for r in df.select(binarize_label("s")).collect()] == [1, 0, 0, 0]
    one = spark.createDataFrame([(100.0, 30.0, 0.0)], "p double, n double, z double")
    assert one.select(instalment("z", "n")).first()[0] == 0.0
    assert one.select(instalment("p", "z")).first()[0] is None


def test_median_mode_and_shares(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (1, None)], "g int, v double")
    assert group_median(df, ["g"], "v").first()["median"] == 2.5
    q = {r["q"]: r["quantile"] for r in exact_quantiles(df, "v", [0.25, 0.75]).collect()}
    assert q == {0.25: 1.75, 0.75: 4.75}
    modes = spark.createDataFrame([(1, x) for x in ["b", "a", "b", "a", None, None, None]], "g int, v string")
    assert group_mode(modes, ["g"], "v", "m").first()["m"] == "a"
    shares = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    got = {r["value"]: r["share"] for r in value_share(shares, ["c"]).collect()}
    assert got == {"a": 0.5, "b": 0.25}



def test_descending_totals_over_text(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("name"))
    got = {r["name"]: r["place"] for r in running_totals(
        df, ["name"], {"place": F.lit(1)}, rows_per_range=50, descending=True).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(map(str, range(500)), reverse=True))}


def test_group_mode_fill_and_overwrite(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, None)], "g int, v string")
    only_missing = [r["v"] for r in fill_group_mode(df, "v", ["g"], df).orderBy(F.col("v").asc_nulls_last()).collect()]
    assert sorted(only_missing) == ["a", "a", "a", "b"]
    over = [r["v"] for r in fill_group_mode(df, "v", ["g"], df, overwrite=True).collect()]
    assert over == ["a", "a", "a", "a"]


def test_group_threshold_fill(spark):
    train = spark.createDataFrame(
        [("g75", 1.0), ("g75", 1.0), ("g75", 1.0), ("g75", 0.0), ("g80", 1.0), ("g80", 1.0), ("g80", 1.0),
         ("g80", 1.0), ("g80", 0.0)], "k string, c double")
    test = spark.createDataFrame([("g75", None), ("g80", None), ("new", None), (None, None), ("g75", 0.0)],
                                 "k string, c double")
    got = {(r["k"], r["how"]): r["c"] for r in fill_group_threshold(test, "c", ["k"], train).collect()}
    assert got == {("g75", "group"): 0.0, ("g80", "group"): 1.0, ("new", "default"): 1.0,
                   (None, "default"): 1.0, ("g75", "given"): 0.0}


def test_running_totals_are_global_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit(1).alias("one"))
    out = running_totals(df.repartition(13), ["k"], {"cum": F.col("one")}, rows_per_range=100)
    bad = out.where(F.col("cum") != F.col("k") + 1).count()
    assert bad == 0


def test_highest_earlier_value_in_one_range_and_in_many(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 3000).alias("k"))
    for size in (100, 10_000):
        out = running_totals(df, ["k"], {"cum": F.lit(1)}, ["g"], size, highest={"before": F.col("k")}).collect()
        for g in range(3):
            rows = sorted((r for r in out if r.g == g), key=lambda r: r.k)
            assert [r.cum for r in rows] == list(range(1, 1001))
            assert [r.before for r in rows] == [None, *[r.k for r in rows[:-1]]]


def test_bayes_worked_example(spark):
    campaigns = spark.createDataFrame(
        [(1, "A", 10, 5, 1, 1, "x", "s", "u"), (2, "B", 12, 7, 2, 1, "x", "s", "u"),
         (3, "A", 10, 9, 1, 1, "x", "s", "u"), (4, "C", 10, 5, 1, 1, "x", "s", "u")],
        "campaign_id long, communication_type string, total_links int, no_of_internal_links int, "
        "no_of_images int, no_of_sections int, email_body string, subject string, email_url string")
    history = spark.createDataFrame(
        [("h1", 1, 1, 1), ("h2", 1, 2, 0), ("h3", 2, 1, 1), ("h4", 2, 2, 1), ("h5", 3, 1, 0), ("h6", 3, 2, 0)],
        "id string, user_id long, campaign_id long, is_click int").withColumn("is_open", F.lit(1))
    pending = spark.createDataFrame([("p1", 1, 3), ("p2", 9, 3), ("p3", 9, 4)],
                                    "id string, user_id long, campaign_id long")
    scores = {r["id"]: r for r in first_level_scores(history, pending, campaign_profile(campaigns)).collect()}
    assert scores["p1"]["cp"] == pytest.approx(0.5) and scores["p1"]["nb"] == pytest.approx(1 / 3)
    assert scores["p2"]["cp"] == pytest.approx(2 / 3) and scores["p2"]["nb"] == pytest.approx(4 / 9)
    assert scores["p3"]["cp"] == 0 and scores["p3"]["nb"] == 0


def _newton_logistic(x, y, w, C):
    """Exact solution of |b|^2/2 + C * sum(w * logloss), intercept unpenalised."""
    import numpy as np
    X = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(X.shape[1])
    reg = np.eye(X.shape[1]) / C
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) + reg @ beta
        hess = X.T @ (X * (w * p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta
