import numpy as np

from tabprop.llm import vector_copies
from tabprop.llm.vector_copies import near_copies


def expected(rows):
    """Links and groups by comparing all pairs."""
    usable = {i: np.array(v, float) for i, (c, v) in enumerate(rows)
              if c is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: [j for j, w in usable.items() if j != i and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.9]
            for i, v in usable.items()}
    out = []
    for i, (c, _) in enumerate(rows):
        group, rest = {i}, [i]
        while rest:
            more = set(near.get(rest.pop(), [])) - group
            group |= more
            rest += more
        ids = [rows[j][0] for j in group if rows[j][0] is not None]
        out.append((c, len(near.get(i, [])), min(ids, default=None)))
    return sorted(out, key=str)


def some_vectors(count):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(count, 16))
    for i in range(0, count, 4):  # pairs and chains just above the threshold
        away = rng.normal(size=16)
        away -= away @ points[i] / (points[i] @ points[i]) * points[i]
        points[i + 1] = points[i] / np.linalg.norm(points[i]) + 0.4 * away / np.linalg.norm(away)
    points[-count // 3:] = points[-1] + 0.02 * rng.normal(size=(count // 3, 16))  # a third are near copies of one
    return points.tolist()


def test_links_match_brute_force(spark):
    rows = [(int(i), v) for i, v in zip(np.random.default_rng(8).permutation(1200), some_vectors(1200))]
    rows += [(2000, rows[3][1])] * 3 + [(2001, [2 * x for x in rows[4][1]]), (None, rows[3][1]), (2002, None), (2003, []), (2004, [0.0] * 16),
             (2005, [float("nan")] * 16), (2006, [None] + [1.0] * 15), (2007, [1.0, 2.0]), (2008, [1.1, 2.0]), (2009, [1e100] * 16)]
    table = spark.createDataFrame([(c, v, "a") for c, v in rows], "vec_id long, embedding array<double>, node string").repartition(6)
    assert sorted(map(tuple, near_copies(table).collect()), key=str) == expected(rows)


def test_full_regions_are_searched_in_slices(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "REGION", 100)
    rows = list(enumerate(some_vectors(900)))
    got = {r.vec_id: r for r in near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    truth = {c: (n, root) for c, n, root in expected(rows)}
    assert len(got) == len(rows) and all(got[c].n_links <= truth[c][0] for c in got)
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(n for n, _ in truth.values())


def test_no_vectors(spark):
    assert near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
