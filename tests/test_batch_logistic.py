"""Logistic models fitted together against a plain solver and against fits alone."""

import numpy as np
import pytest

from tabprop.operators import batch_logistic
from tabprop.operators.batch_logistic import LogisticModel, fit_logistics
from tabprop.operators.row_blocks import pack_rows, score_rows


def loss(x, y, w, b, model):
    z = b[0] + x @ b[1:]
    return w @ (np.logaddexp(0, z) - y * z) + model.l2 * b[1:] @ b[1:] / 2 + model.l1 * abs(b[1:]).sum()


def test_models_reach_the_minimum_together(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 3)) * (1, 40, 0.01)
    y = (x @ (1, 0.02, 30) + rng.logistic(size=900) > 0.5).astype(int)
    w = np.where(y == 1, 3.0, 1.0)
    rows = [(i, int(y[i]), i % 3, float(w[i]), *map(float, x[i])) for i in range(900)]
    df = spark.createDataFrame(rows, "id int, y int, fold int, w double, a double, b double, c double")
    blocks = pack_rows(df, "id", "y", "fold", ["a", "b", "c"], "w")
    models = [LogisticModel(1.0), LogisticModel(5.0, held_out=1), LogisticModel(0.1, features=(0, 2)), LogisticModel(0.5, l1=20.0, held_out=2)]
    fit = fit_logistics(blocks, models)
    for m, model in enumerate(models):
        mean, scale = fit.scaling[model.held_out]
        b = fit.coefficients[m].copy()
        b[1:] /= scale
        b[0] -= b[1:] @ mean
        own = np.arange(900) % 3 != model.held_out if model.held_out is not None else np.ones(900, bool)
        best = loss(x[own], y[own], w[own], b, model)
        for j in range(4):
            if j and model.features and j - 1 not in model.features:
                assert b[j] == 0
                continue
            for step in (1e-3, -1e-3):
                moved = b.copy()
                moved[j] += step / (scale[j - 1] if j else 1)
                assert loss(x[own], y[own], w[own], moved, model) >= best - 1e-9
        alone = fit_logistics(blocks, [model])
        assert alone.coefficients[0] == pytest.approx(fit.coefficients[m], abs=1e-6)
    scored = score_rows(blocks, fit.predict, "id", "int", "y").where("id = 1").first()
    assert scored.scores[0] is not None and scored.scores[1] is not None and scored.scores[3] is None


def test_separable_labels_and_missing_values(spark):
    rows = [(i, int(i >= 50), 0, float(i), None) for i in range(100)] + [(100, None, None, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, y int, fold int, a double, b double")
    blocks = pack_rows(df, "id", "y", "fold", ["a", "b"])
    fit = fit_logistics(blocks, [LogisticModel(1.0)], standardize=True)
    got = {r.id: r.scores[0] for r in score_rows(blocks, fit.predict, "id", "int", "y").collect()}
    assert got[0] < 0.1 and got[99] > 0.9 and 0.4 < got[100] < 0.6
    none = pack_rows(df.limit(0), "id", "y", "fold", ["a", "b"])
    assert score_rows(none, fit_logistics(none, [LogisticModel()]).predict, "id", "int", "y").count() == 0


def test_sums_cover_only_the_columns_that_a_model_uses(spark, monkeypatch):
    df = spark.range(0, 60).selectExpr("id", "int(id % 3 = 0) y", "0 fold", *[f"double(id * {k} % 7) f{k}" for k in range(1, 7)])
    blocks = pack_rows(df, "id", "y", "fold", [f"f{k}" for k in range(1, 7)])
    sizes, add_up = [], batch_logistic.add_up
    monkeypatch.setattr(batch_logistic, "add_up", lambda *a: sizes.append(add_up(*a)) or sizes[-1])
    fit_logistics(blocks, [LogisticModel(features=(4,)), LogisticModel()])
    assert {m: len(v) for m, v in sizes[2].items()} == {0: 1 + 2 + 4, 1: 1 + 7 + 49}


def test_penalised_step_reaches_the_minimum_where_columns_depend_on_each_other():
    x = np.random.default_rng(5).normal(size=(500, 4))
    x = np.column_stack((np.ones(500), x[:, 0], x[:, 1], x[:, 0] + x[:, 1] + 0.01 * x[:, 2]))
    h, g, l1 = x.T @ x, -x.T @ (x[:, 1] - 0.5 * x[:, 2] + 0.3 * x[:, 3]), np.array([0, 0.01, 0.01, 0.01])
    b = batch_logistic._penalised_steps(g[None], h[None], np.zeros((1, 4)), np.zeros((1, 4)), l1[None], np.ones((1, 4), bool))[0]
    slope = h @ b + g
    assert np.where(b != 0, np.abs(slope + l1 * np.sign(b)), np.maximum(np.abs(slope) - l1, 0)).max() < 1e-6
