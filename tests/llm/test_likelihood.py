import math
import random

import numpy as np
import xxhash

from tabprop.llm import likelihood
from tabprop.llm.common import stored
from tabprop.llm.likelihood import SIDES, SIGNS, WIDTH, common_draw, pseudo_likelihood, train, trained_blocks, word_vectors
from tests.llm.rows import documents


def test_texts_in_order_score_higher_than_shuffled_ones(spark):
    rng = random.Random(1)
    # Made-up language: a word's group follows from the group before it.
    rows, shuffled = [], set()
    for i in range(600):
        words = [f"g{k % 5}x{rng.randrange(12)}" for k in range(rng.randrange(5), 200)]
        if i % 20 == 0:
            rng.shuffle(words)
            shuffled.add(i)
        rows.append((i, " ".join(words)))
    rows += [(900, None), (901, " \n"), (902, "word"), (None, "no id"), (903, "g1x1 " * 40000)]
    got = {r.doc_id: r for r in pseudo_likelihood(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    worst = sorted((i for i in got if i is not None and i < 600), key=lambda i: got[i].per_word)[:len(shuffled)]
    assert len(set(worst) & shuffled) >= 0.9 * len(shuffled)
    assert (got[900].n_words, got[900].log_likelihood, got[900].per_word) == (0, 0.0, None)
    assert got[902].n_words == 1 and got[902].log_likelihood < 0 and got[903].n_words == 40000


def test_empty_table(spark):
    assert pseudo_likelihood(documents(spark, [])).count() == 0


def test_neighbours_decide_between_words_of_like_frequency(spark):
    rng = random.Random(3)
    # Made-up language of 6,000 about equally frequent words; a word's topic is that of its neighbours.
    rows, shuffled = [], set()
    for i in range(3000):
        topics = [rng.randrange(20) for _ in range(8)]
        words = [f"t{t}x{rng.randrange(300)}" for t in topics for _ in range(25)]
        if i % 20 == 0:
            rng.shuffle(words)
            shuffled.add(i)
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r.per_word for r in pseudo_likelihood(documents(spark, rows)).collect()}
    worst = sorted(got, key=got.get)[:len(shuffled)]
    assert len(set(worst) & shuffled) >= 0.9 * len(shuffled)


def test_words_used_once_never_share_the_count_of_others(spark):
    # Made-up text: 3,000 frequent words, and 2,000 documents of a single word that is used only there.
    rng = random.Random(4)
    rows = [(i, " ".join(f"often{rng.randrange(3000)}" for _ in range(200))) for i in range(1000)]
    rows += [(5000 + i, f"once{i}") for i in range(2000)]
    got = {r.doc_id: r.per_word for r in pseudo_likelihood(documents(spark, rows)).collect()}
    rare = [got[5000 + i] for i in range(2000)]
    assert max(rare) < -10 and max(rare) - min(rare) < 0.01


def test_scores_do_not_depend_on_the_split(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "BLOCK_BYTES", 20_000)
    rng = random.Random(5)
    # Made-up texts, some of them repeated rows.
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.8)) % 900}" for _ in range(rng.randrange(80)))) for i in range(400)]
    docs = documents(spark, rows + rows[:20] + [(None, "no id"), (7, None)])
    few, many = (sorted(map(str, pseudo_likelihood(docs.repartition(n)).collect())) for n in (2, 60))
    assert few == many and len(few) == 422


def slow_steps(words, table, noise, rate=0.15):
    """One training step word by word."""
    slope = [[0.0] * (2 * WIDTH) for _ in table]
    for at in range(2, len(words) - 2):
        sides = [(words[at + s], sign) for s, sign in zip(SIDES, SIGNS)]
        hidden = [math.tanh(sum(sign[d] * table[w][d] for w, sign in sides)) for d in range(WIDTH)]
        rivals = [words[at], *noise]
        power = [math.exp(sum(h * table[w][WIDTH + d] for d, h in enumerate(hidden))) for w in rivals]
        for place, w in enumerate(rivals):
            error = power[place] / sum(power) - (place == 0)
            for d in range(WIDTH):
                slope[w][WIDTH + d] += error * hidden[d]
                for v, sign in sides:
                    slope[v][d] += error * table[w][WIDTH + d] * (1 - hidden[d] ** 2) * sign[d]
    moved = []
    for old, new in zip(table, slope):
        halves = [math.sqrt(1 + sum(x * x for x in new[a:a + WIDTH]) / WIDTH) for a in (0, WIDTH)]
        moved.append([x - rate * g / halves[d >= WIDTH] for d, (x, g) in enumerate(zip(old, new))])
    return moved


def test_training_equals_plain_loops():
    rng = np.random.default_rng(3)
    words = np.array([0, 0, *rng.integers(1, 12, 60), 0, 0], np.int32)
    start = rng.normal(0, 0.3, (12, 2 * WIDTH)).astype("f4")
    noise = words[np.random.default_rng(0).integers(0, len(words), likelihood.NOISE)]
    got = start.copy()
    train(words, got, passes=1)
    assert np.allclose(got, slow_steps(words.tolist(), start.tolist(), noise.tolist()), atol=1e-4)


def test_scores_equal_plain_loops(spark):
    docs = documents(spark, [(1, "a b a c a b"), (2, "b a b"), (3, "c"), (4, "a b a b d")])
    got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood(docs).collect()}
    blocks = stored(trained_blocks(docs, size=30, bits=6), "word-blocks")
    merged = word_vectors(blocks)
    total, drawn = common_draw(merged)
    own = merged.where("block is not null").orderBy("shelf").collect()
    counts = [int(n) for r in own for n in np.frombuffer(r["counts"], "i8")]
    table = [[x / 32 for x in v] for r in own for v in np.frombuffer(r["vectors"], "i1").reshape(-1, 2 * WIDTH).tolist()]
    assert sum(counts) == total == 15 + 4 * 2 + 2
    for row in blocks.where("shelf is null").collect():
        words, score = [*np.frombuffer(row.words, "i4"), 0, 0], 0.0
        edge = words[0]
        words[-2:] = [edge, edge]
        for at in range(2, len(words) - 2):
            hidden = [math.tanh(sum(sign[d] * table[words[at + s]][d] for s, sign in zip(SIDES, SIGNS))) for d in range(WIDTH)]
            rivals = [math.exp(sum(h * float(x) for h, x in zip(hidden, v))) for v in drawn]
            score += math.log(counts[words[at]] / total) - math.log(sum(rivals) / len(rivals))
            score += sum(h * table[words[at]][WIDTH + d] for d, h in enumerate(hidden))
        assert math.isclose(got[row.doc_id], score, rel_tol=1e-4)
