"""More hand-worked operator cases on made-up rows, and CSV round trips."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tabprop.functions.columns import interact, powers
from tabprop.operators.frames import lookup_composite
from tabprop.operators.profile import conditional_share, density_curve, pairwise_crosstab, rate_matrix, value_share_with_base
from tabprop.operators.target import target_encode
from tabprop.sources.sinks import read_committed, write_scores
from tabprop.sources.tables import EMAIL_SENDS, read_csv


def test_lookup_composite_flags_misses(spark):
    rows = spark.createDataFrame([("a", 14.0), ("a", None), ("b", 26.0)], "g string, age double")
    table = spark.createDataFrame([("a", 10.0, 1.5), ("b", 20.0, 2.5)], "g string, decade double, v double")
    out = lookup_composite(rows, table, {"g": F.col("g"), "decade": F.bround("age", -1)}, "v", "v", 9.0)
    got = sorted((r["g"], r["v"], r["matched"]) for r in out.collect())
    assert got == [("a", 1.5, True), ("a", 9.0, False), ("b", 9.0, False)]


def test_rate_matrix_long_and_pivoted(spark):
    df = spark.createDataFrame([(1, "x", 1), (1, "x", 0), (1, "y", 1), (2, "y", 0)], "u int, c string, t int")
    long = {(r["u"], r["c"]): r["rate"] for r in rate_matrix(df, "u", "c", "t").collect()}
    assert long == {(1, "x"): 0.5, (1, "y"): 1.0, (2, "y"): 0.0}
    wide = {r["u"]: (r["x"], r["y"]) for r in rate_matrix(df, "u", "c", "t", ["x", "y"]).collect()}
    assert wide == {1: (0.5, 1.0), 2: (None, 0.0)}


def test_shares_with_base_and_condition(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1), (None, 1)], "v string, y int")
    base = spark.range(8)
    assert {r["value"]: r["share"] for r in value_share_with_base(df, ["v"], base).collect()} == {"a": 0.25, "b": 0.125}
    cond = {r["value"]: r["share"] for r in conditional_share(df, ["v"], F.col("y") == 1).collect()}
    assert cond == pytest.approx({"a": 1 / 3, "b": 1 / 3})


def test_powers_and_interactions(spark):
    df = spark.createDataFrame([(2.0, 1, 1), (None, 0, 1)], "a double, h int, d int")
    r = df.select(*powers("a", [2, 3]), interact(["h", "d"]), interact(["h", "d"], "sum")).collect()
    assert tuple(r[0]) == (4.0, 8.0, 1, 2) and r[1][0] is None and tuple(r[1])[2:] == (0, 1)


def test_target_encode_in_and_out_of_fold(spark):
    fit = spark.createDataFrame([("u1", "A", 1, 0), ("u1", "A", 0, 1), ("u2", "A", 1, 0)],
                                "u string, t string, y int, f int")
    rows = fit.unionByName(spark.createDataFrame([("u9", "A", None, 0), ("u9", "B", None, 1)],
                                                 "u string, t string, y int, f int"))
    plain = [(r["u"], r["t"], r["r"]) for r in target_encode(rows, "y", [["u"], ["t"]], fit, "r").collect()]
    assert sorted(plain) == sorted([("u1", "A", 0.5), ("u1", "A", 0.5), ("u2", "A", 1.0), ("u9", "A", 2 / 3),
                                    ("u9", "B", 0.0)])
    oof = {(r["u"], r["f"]): r["r"] for r in target_encode(fit, "y", [["u"], ["t"]], fit, "r", fold="f").collect()}
    assert oof[("u1", 0)] == 0.0 and oof[("u1", 1)] == 1.0 and oof[("u2", 0)] == 0.0


def test_csv_round_trip_keeps_quotes_newlines_and_missing_tokens(spark, tmp_path):
    # Made-up send rows with awkward text.
    path = tmp_path / "sends.csv"
    path.write_text('id,user_id,campaign_id,send_date,is_open,is_click,received_at\n'
                    'S1,1,7,"01-02-2026 10:00",NA,0,2026-02-01 10:05:00\n'
                    'S2,2,7,"a ""quoted"", text",1,1,\n')
    df = read_csv(spark, str(path), EMAIL_SENDS)
    rows = {r["id"]: r for r in df.collect()}
    assert rows["S1"]["is_open"] is None and rows["S1"]["is_click"] == 0
    assert rows["S2"]["send_date"] == 'a "quoted", text' and rows["S2"]["received_at"] is None
    out = str(tmp_path / "scores")
    scores = spark.createDataFrame([("S1", 0.25), ("S2", 1.5)], "id string, is_click double")
    write_scores(scores, "id", "is_click", out)
    back = read_committed(spark, out, "id string, is_click double", {"header": "true"})
    assert sorted(map(tuple, back.collect())) == [("S1", 0.25), ("S2", 1.5)]


def test_density_equals_the_direct_sum(spark):
    rng = random.Random(9)
    values = {"a": [rng.gauss(0, 1) for _ in range(700)] + [60.0], "b": [float(rng.randrange(5)) for _ in range(90)], "c": [1.0, 1.0]}
    rows = [(g, v) for g, found in values.items() for v in found] + [("a", None)]
    got = density_curve(spark.createDataFrame(rows, "g string, v double"), "v", ["g"]).collect()
    assert len(got) == 200 and {r.g for r in got} == {"a", "b"}
    for r in got:
        own = values[r.g]
        mean = sum(own) / len(own)
        h = math.sqrt(sum((v - mean) ** 2 for v in own) / (len(own) - 1)) * len(own) ** -0.2
        direct = sum(math.exp(-((r.x - v) / h) ** 2 / 2) for v in own) / (len(own) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(direct, rel=1e-9, abs=1e-13)


def test_crosstab_of_pairs(spark):
    df = spark.createDataFrame([("x", 1, None), ("x", 1, "p"), ("y", None, "p")], "a string, b int, c string")
    got = {tuple(r) for r in pairwise_crosstab(df, ["a", "b", "c"]).collect() if r.col_a < r.col_b}
    assert got == {("a", "b", "x", "1", 2), ("a", "b", "y", "1", 0), ("a", "c", "x", "p", 1), ("a", "c", "y", "p", 1), ("b", "c", "1", "p", 1)}
