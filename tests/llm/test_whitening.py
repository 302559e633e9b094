import numpy as np
import pytest

from tabprop.llm.whitening import _apart, bit_sliced_products, whiten


@pytest.mark.parametrize("largest", [1, 700, 2 ** 45])
def test_packed_products_are_exact(largest):
    x = np.random.default_rng(1).integers(-largest, largest + 1, (333, 5))
    sums, products = bit_sliced_products(x)
    whole = x.astype(object)
    assert (sums == whole.sum(axis=0)).all()
    assert (products == whole.T @ whole).all()


@pytest.mark.parametrize("n", [3, 10 ** 9, 10 ** 14])
def test_deviation_is_exact_beyond_64_bits(n):
    x = np.random.default_rng(2).integers(-600, 600, (50, 7))
    sums = [int(v) * n // 50 for v in x.sum(axis=0)]
    _, deviation = _apart(x, n, sums)
    assert deviation == [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, p.tolist(), "a") for i, p in enumerate(points)]
    odd = [(900, None, "b"), (901, [1.0, None] + [0.0] * 4, "b"), (902, [float("nan")] * 6, "b"),
           (903, [float("-inf")] + [0.0] * 5, "b"), (904, [], "b"), (905, [1.0], "b"), (None, points[0].tolist(), "c"), rows[1]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string").repartition(5)
    got = whiten(table, components=4).collect()

    x = np.floor(1024 * np.concatenate((points, points[:2])))
    apart = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(x))
    assert len(got) == 4 * len(x) and {r.n for r in got} == {302}
    assert max(r.identity_error for r in got) < 1e-9
    for r in got:
        if r.vec_id is not None:
            value, axis = values[-r.component], axes[:, -r.component]
            assert abs(r.whitened) == pytest.approx(abs(apart[r.vec_id] @ axis) / value ** 0.5, abs=1e-7)
            assert r.explained == pytest.approx(value / values.sum())
            assert int(r.deviation) == sum(int(v) ** 2 for v in np.rint(apart[r.vec_id] * len(x)))


def test_vectors_without_spread_give_no_axes(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 0.25])] * 3, schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)] + [(9, [1e30, 0.0])], schema)
    assert {r.component for r in whiten(line.where("vec_id < 9")).collect()} == {1}
    assert whiten(line).count() >= 10
