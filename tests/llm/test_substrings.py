import random

import pytest

from tabprop.llm.substrings import remove_repeats
from tests.llm.rows import documents, prose


def plain(rows, window=13):
    """Brute force over a dictionary of all windows."""
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - window + 1) if first[tuple(own[at:at + window])] < i
                for k in range(window)}
        out[i] = (len(own), len(gone), [w for k, w in enumerate(own) if k not in gone])
    return out


def sample():
    rng = random.Random(9)
    shared = [prose(rng, n) for n in (12, 13, 14, 60)]
    texts = [None, "", " \t ", "a " * 70000, "a " * 40, "b\xa0c \x1c d"]
    for _ in range(60):
        parts = [prose(rng, rng.randrange(1, 80)), rng.choice(shared), prose(rng, rng.randrange(0, 40)), rng.choice(shared)]
        texts.append(rng.choice(" \n\r\t") .join(parts[:rng.randrange(1, 5)]))
    texts += texts[10:20]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("cells", [1 << 23, 1 << 28])
def test_matches_brute_force(spark, cells):
    rows = sample()
    got = {r.doc_id: r for r in remove_repeats(documents(spark, rows).repartition(6), cells=cells).collect()}
    want = plain(rows)
    assert {i: (r.n_words, r.n_removed, (r.text or "").encode().split()) for i, r in got.items()} == want
    untouched = {i for i, t in rows if want[i][1] == 0}
    assert all(got[i].text == t for i, t in rows if i in untouched)


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(30))
    rows = [(None, text), (7, text), (7, text), (8, "new " + text + " end")]
    docs = documents(spark, rows).withColumnRenamed("lang", "n_words")
    got = sorted((r.doc_id is None, r.doc_id, r.text, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(False, 7, text, 0), (False, 7, text, 0), (False, 8, "new end", 30), (True, None, text, 0)]
    assert remove_repeats(documents(spark, [])).count() == 0
