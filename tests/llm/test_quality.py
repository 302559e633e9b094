import random

from pyspark.sql import functions as F

from tabprop.llm.quality import fit_votes, kept, with_quality
from tests.llm.rows import documents, prose


def plain_stats(text):
    words = (text or "").encode().split()
    lines = [ln for ln in (text or "").split("\n") if ln.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t\r", "a", "a b", "a b c", "a a a a a", "é<b> né#\x0bx\x0cy\r\nz\xa0q", "x " * 50000,
             "same line\nsame line\n \n \nother\nsame line"]
    texts += [prose(rng, rng.randrange(1, 200), rng.choice((3, 8, 30, 500))) for _ in range(150)]
    texts += [prose(rng, 30000, 40), prose(rng, 30000)]
    rows = list(enumerate(texts)) + [(None, "no id"), (1, "")]
    docs = documents(spark, rows).withColumnRenamed("lang", "kept").repartition(5)
    q = F.col("quality")
    got = with_quality(docs).select(
        "doc_id", q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words).collect()
    assert sorted((r[0] is None, r[0], tuple(r[1:])) for r in got if r[0] is not None) == sorted(
        (False, i, plain_stats(t)) for i, t in rows if i is not None)
    assert with_quality(documents(spark, [])).count() == 0


def test_noisy_texts_go_and_clean_ones_stay(spark):
    rng = random.Random(4)
    common = ["the", "of", "and", "to"]
    clean = [" ".join(rng.choice(common) if rng.random() < 0.3 else rng.choice("abcdefgh") + "lmno" * rng.randrange(1, 3)
                      + rng.choice("aeiou") * rng.randrange(1, 4) for _ in range(200)) for _ in range(80)]
    noisy = [t.replace(" ", " | ").replace("the", "th#") for t in clean[:12]]
    docs = documents(spark, list(enumerate(clean + noisy)))
    stay = {r.doc_id for r in with_quality(docs).where(kept(F.col("quality"))).collect()}
    assert stay == set(range(80))


def test_fit_trusts_rules_that_agree():
    # Rules 0 and 1 blame the same rows; rule 2 blames others at random.
    counts = {(1, 1, 1): 800, (-1, -1, 1): 90, (-1, 1, 1): 5, (1, 1, -1): 90, (-1, -1, -1): 10}
    prior, weights = fit_votes(counts)
    score = {p: prior + sum(w[v < 0] for v, w in zip(p, weights)) for p in counts}
    assert score[(-1, -1, 1)] < 0 < score[(1, 1, -1)] < score[(1, 1, 1)]
    assert fit_votes({})[0] > 0


def test_other_languages_stay(spark):
    rng = random.Random(5)
    # Invented sentences of common words; none of these languages has its function words listed.
    words = {"hi": "और यह एक घर के पास बड़ा पेड़ है जहाँ बच्चे हर दिन खेलते थे किताब पानी रास्ता समय लोग सुबह शहर नदी",
             "ru": "это дом где дети каждый день играли возле реки книга вода время люди утром город дорога лес стол окно",
             "pl": "dzieci każdego dnia bawiły się obok rzeki książka woda czas ludzie rano miasto droga las stół okno źródło"}
    english = "the house of children and a river where people walk to town every day with books in their hands".split()
    rows = [(i, " ".join(rng.choice(words[lang].split()) for _ in range(150))) for i, lang in enumerate(list(words) * 3)]
    rows += [(100 + i, " ".join(rng.choice(english) for _ in range(150))) for i in range(60)]
    found = with_quality(documents(spark, rows)).where(kept(F.col("quality")))
    assert {r.doc_id for r in found.collect()} >= set(range(9))
