import random

import xxhash

from tabprop.llm.simhash import keep_first, near_duplicates
from tests.llm.rows import documents, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(fps):
    root = {i: i for i in fps}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in fps:
        for j in fps:
            if i < j and (fps[i] ^ fps[j]).bit_count() <= 4:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in fps}


def sample():
    rng = random.Random(5)
    rows = []
    for group in range(25):
        words = prose(rng, rng.choice((3, 40, 300, 900))).split(" ")
        for _ in range(rng.choice((1, 2, 12))):
            rows.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    rows += [None, "", " \n\t", "One", "one", "x " * 30000, "née\xa0Élan a b c", "a\x1cb c d e f"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_components_match_all_pairs(spark):
    rows = sample()
    fps = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_components(fps)
    got = {r.doc_id: r for r in near_duplicates(documents(spark, rows).repartition(5)).collect()}
    assert {i: r.fp % 2**64 for i, r in got.items()} == fps
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(rows) - 20


def test_one_document_of_each_group_stays(spark):
    rows = sample()
    want = plain_components({i: plain_fingerprint(t) for i, t in rows})
    docs = documents(spark, rows + rows[:3] + [(None, "no id"), (None, "no id")]).withColumnRenamed("lang", "fp")
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == sorted(
        [(False, i) for i in set(want.values())] + [(True, 0)] * 2)


def test_empty_table(spark):
    none = documents(spark, [])
    assert near_duplicates(none).count() == 0
    assert keep_first(none).count() == 0
