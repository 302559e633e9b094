import random

from pyspark.sql import functions as F

from tabprop.llm.mixing import Share, mixed, plan_mix, targets
from tests.llm.rows import documents, prose


def sample():
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.choice((1, 5, 60, 200))), rng.choice(("a", "a", "a", "b", "c", "é", None))) for i in range(300)]
    return rows + [(300, None, "a"), (301, " \n", None), (302, "x " * 50000, "b"), (None, "no id", "only")]


def test_targets_are_met_to_the_word(spark):
    rows = sample()
    docs = documents(spark, rows + rows[:2]).withColumnRenamed("lang", "size").repartition(7)
    got = plan_mix(docs).select("source", "mix.*").collect()
    sizes = {}
    for _, text, source in rows + rows[:2]:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(s for s in sizes if s is not None) + [None]
    aims = dict(zip(order, targets([sizes[s] for s in order], [(3, 1, 2)[i % 3] for i in range(len(order))],
                                   1.5 * sum(sizes.values()), 2)))
    assert abs(sum(aims.values()) - 1.5 * sum(sizes.values())) < 1e-6
    assert len(got) == len(rows) + 2
    for source in order:
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]} and {r.target for r in own} == {aims[source]}
        assert abs(sum(r.taken for r in own) - aims[source]) <= 0.5
    assert all(0 <= r.taken <= 2 * r["size"] and 0 <= u.position <= 1 for r in got for u in r.uses)


def test_targets_share_excess_again():
    assert targets([10, 100, 100], [8, 1, 1], 120, 2) == [20.0, 50.0, 50.0]
    assert targets([], [], 0, 2) == [] and targets([0, 5], [1, 1], 7.5, 2) == [0.0, 7.5]


def test_schedule_decides_when_a_source_is_used(spark):
    rows = [(i, "w " * 10, "early" if i % 2 else "late") for i in range(400)]

    def shares(sources):
        return [Share(1, (3, 1)) if s == "early" else Share(1, (0, 1)) for s in sources]

    docs = documents(spark, rows)
    out = mixed(docs, shares=shares, budget=1.0)
    assert out.columns == docs.columns and out.count() == 400
    uses = plan_mix(docs, shares, budget=1.0).select("source", F.explode("mix.uses.position").alias("p")).collect()
    first_half = {s: sum(u.p < 0.5 for u in uses if u.source == s) for s in ("early", "late")}
    assert first_half == {"early": 150, "late": 0}
    order = [r.source for r in out.collect()]
    assert set(order[:140]) == {"early"}


def test_reruns_agree_and_empty_tables_pass(spark):
    docs = documents(spark, sample())
    runs = [sorted(map(str, plan_mix(d, columns=["doc_id"]).collect())) for d in (docs.repartition(3), docs.coalesce(1))]
    assert runs[0] == runs[1]
    assert mixed(documents(spark, [])).count() == 0


def test_mixed_documents_stay_whole(spark):
    rows = sample() + [(400, "one huge\n document " * 3000, "huge"), (401, "a\nb " * 40, "huge")]
    docs = documents(spark, rows).withColumnRenamed("lang", "mix")
    before = {(r.doc_id, r.text, r.source, r.n_chars) for r in docs.collect()}
    out = mixed(docs).collect()
    assert {(r.doc_id, r.text, r.source, r.n_chars) for r in out} <= before
    aims = {r.source: r.mix.target for r in plan_mix(documents(spark, rows)).select("source", "mix").collect()}
    for source, aim in aims.items():
        taken = [len(r.text.split()) for r in out if r.source == source]
        longest = max(len((t or "").split()) for _, t, s in rows if s == source)
        assert abs(sum(taken) - aim) <= longest / 2 + 1, source
