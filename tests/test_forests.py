"""Forests grown together against forests grown alone and against hand-worked splits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprop.operators import forests
from tabprop.operators.forests import Forest, ForestGrower, bin_cuts
from tabprop.operators.row_blocks import Block, pack_rows, score_rows

SCHEMA = "id bigint, y int, fold int, a double, b double"


def scores(df, forests, parts=1):
    cuts = bin_cuts(df, ["a", "b"])
    blocks = pack_rows(df.repartition(parts), "id", "y", "fold", ["a", "b"])
    grown = ForestGrower(blocks, cuts).grow(forests)
    return {r.id: r.scores for r in score_rows(blocks, grown.predict, "id", "bigint", "y").collect()}


def made_up(count):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, count))
    y = (a * b + 0.3 * rng.normal(size=count) > 0).astype(int)
    return [(i, int(y[i]), i % 3, float(a[i]), None if i % 11 == 0 else float(b[i])) for i in range(count)]


def test_one_feature_separates(spark):
    rows = [(i, int(i >= 40), 0, float(i >= 40), float(i % 2)) for i in range(80)] + [(80, None, None, 1.0, None), (81, None, None, None, 0.0)]
    got = scores(spark.createDataFrame(rows, SCHEMA), [Forest(10, 1)])
    assert [got[i][0] for i in (0, 39, 40, 79, 80, 81)] == [0, 0, 1, 1, 1, 0]


def test_forests_grown_together_equal_forests_grown_alone(spark):
    df = spark.createDataFrame(made_up(3000), SCHEMA)
    forests = [Forest(25, 4, 0.5, 5, 0), Forest(10, 2, 0.5, 5, 0), Forest(25, 4, 1.0, 20, 1), Forest(30, 3, 0.5, 5, None)]
    together = scores(df, forests, 7)
    for j, forest in enumerate(forests):
        alone = scores(df, [forest])
        for i in alone:
            assert together[i][j] == (pytest.approx(alone[i][0]) if alone[i][0] is not None else None)
            assert (alone[i][0] is None) == (forest.held_out is not None and i % 3 != forest.held_out)


def test_held_out_rows_are_predicted_well_and_not_learned_from(spark):
    df = spark.createDataFrame(made_up(3000), SCHEMA)
    forest = [Forest(40, 6, 1.0, 5, 0)]
    got = scores(df, forest)
    labels = {i: y for i, y, fold, _, _ in made_up(3000) if fold == 0}
    assert np.mean([(got[i][0] >= 0.5) == y for i, y in labels.items()]) > 0.75
    flipped = scores(df.withColumn("y", F.when(F.col("fold") == 0, 1 - F.col("y")).otherwise(F.col("y"))), forest)
    assert flipped == got


def test_no_labels(spark):
    rows = spark.createDataFrame([(1, None, None, 1.0, 2.0)], SCHEMA)
    assert set(scores(rows, [Forest(3, 2)])) == {1}
    assert scores(rows.limit(0), [Forest(3, 2)]) == {}


def test_rows_and_positives_are_counted_in_one_go(monkeypatch):
    x = np.arange(40.0)[:, None]
    block = Block(np.arange(40), np.arange(40, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), (x[:, 0] > 19).astype(float),
                  np.zeros(40, int), np.ones(40), x)
    monkeypatch.setattr(forests, "add_up", lambda _, count, choose: {slot: choose(slot, c) for slot, c in count(block).items()})
    calls, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *a: calls.append(1) or bincount(*a))
    grown = ForestGrower(None, [np.array([9.5, 19.5, 29.5])]).grow([Forest(trees=3, depth=2)])
    assert len(calls) == 3 * 2
    assert grown.predict(block)[:, 0].tolist() == [0.0] * 20 + [1.0] * 20
