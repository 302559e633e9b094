import math
import random

from tabprop.llm.neighbours import top_matches


def test_matches_brute_force(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [rng.choice(centres)[j] + rng.gauss(0, .05) for j in range(8)]) for i in range(1500)]
    rows += [(i, list(rows[i % 40][1])) for i in range(1500, 1700)]
    rows += [(1700, None), (1750, []), (1701, [None] + [1.0] * 7), (1800, [math.nan] * 8), (1850, [math.inf] * 8), (None, [9.0] * 8), (1900, [1.0])]
    rows += [rows[50], rows[50], rows[89], (100, [99.0] * 8)]  # repeated ids; of two vectors the smaller one counts
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.collect()
             if r.vec_id is not None and r.vec_id < 1700}
    whole[100] = min(whole[100], [math.floor(256 * x) for x in rows[100][1]])
    want = set()
    for q in range(0, 1700, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])}
    for blocks in ({}, {"data_block": 300, "query_block": 10}):
        assert {tuple(r) for r in top_matches(table.repartition(4), **blocks).collect()} == want
    assert top_matches(table.limit(0)).count() == 0
