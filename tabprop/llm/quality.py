"""Document quality by weak supervision, in DataFrame functions only.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0). Expectation-maximisation finds how often each rule is right and
how many documents are good, without labels. A document's votes then give its
probability of being good, so one doubtful sign doesn't reject it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprop.llm.common import SEPARATORS, stored

# Frequent function words of English, French, Spanish and German.
FUNCTION_WORDS = (
    "the of and to in that is for with on as was be by or "
    "le la les des et un une est dans que pour du "
    "el los las de y en por con una del "
    "der die das und den von zu mit ist ein eine auf für").split()
# Letters of their alphabets; in other languages at least one letter in a hundred is another one.
ALPHABETS = "a-zßàâäæçèéêëíîïñóôöùúûüÿœ"

POSITION_BITS = 30
STATS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_function_words", "n_alphanumeric",
         "n_foreign")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_at(words: Column, positions: Column, seed: int) -> Column:
    """Those ``positions`` whose three-word window has the same hash as that of another position.

    Hash and position share one integer, so that the sort runs on plain longs.
    """
    low = (1 << POSITION_BITS) - 1

    def packed(i: Column) -> Column:
        window = F.xxhash64(F.lit(seed), F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return window.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("bigint"))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a.bitwiseXOR(b), POSITION_BITS) == 0, F.lit(False))

    return _let(F.sort_array(F.transform(positions, packed)), lambda s: F.transform(
        F.filter(s, lambda p, i: same(p, F.get(s, i + 1)) | same(p, F.get(s, i - 1))),
        lambda p: p.bitwiseAND(F.lit(low)).cast("int")))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that the text has at least twice.

    Windows count as equal if two separate 34-bit hashes agree with others.
    """
    every = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    found = _let(_repeated_at(words, every, 1), lambda at: F.when(
        F.size(at) > 0, _repeated_at(words, at, 2)).otherwise(at))
    return _let(found, lambda at: F.size(F.array_union(F.array_union(at, F.transform(at, lambda i: i + 1)),
                                                       F.transform(at, lambda i: i + 2))))


def text_stats(text: Column) -> Column:
    """A struct of counts (bigint) over the whole text; null and blank texts have zeros.

    ``word_chars``: characters in words; ``n_symbols``: any of ``#*$%&|<>``; ``n_lines``:
    lines with a word; ``n_dup_lines``: those equal to an earlier one; ``n_foreign``: letters that
    the languages of ``FUNCTION_WORDS`` don't have, counted in texts with fewer than two such words.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed != "", F.split(trimmed, SEPARATORS)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    symbols = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", ""))
    alphanumeric = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}\p{N}]+", ""))
    foreign = F.length(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), rf"[\P{{L}}{ALPHABETS}]+", ""))
    known = F.array(*[F.lit(w) for w in FUNCTION_WORDS])
    return _let(words, lambda w: _let(lines, lambda ln: _let(F.size(F.array_intersect(known, w)), lambda common: F.struct(*[
        c.cast("bigint").alias(name) for name, c in zip(STATS, (
            F.size(w), F.length(F.array_join(w, "")), symbols, F.size(ln), F.size(ln) - F.size(F.array_distinct(ln)),
            _repeat_words(w), common, alphanumeric, F.when(common < 2, foreign).otherwise(0)))]))))


def _vote(share: Column, good: float, bad: float) -> Column:
    """Good up to one share, bad from another, else no vote."""
    return F.when(share <= good, 1).when(share >= bad, -1).otherwise(0)


def votes(s: Column) -> dict[str, Column]:
    """The rules' votes from the struct of ``text_stats``."""
    words, lines = F.greatest(s.n_words, F.lit(1)), F.greatest(s.n_lines, F.lit(1))
    mean = s.word_chars / words
    return {
        "word_length": F.when(mean.between(3, 10), 1).when((mean < 2) | (mean > 15), -1).otherwise(0),
        "symbols": _vote(s.n_symbols / words, 0.02, 0.1),
        "repeated_lines": _vote(s.n_dup_lines / lines, 0.3, 0.6),
        "repeated_words": _vote(s.n_repeat_words / words, 0.15, 0.4),
        "function_words": F.when(s.n_function_words >= 2, 1).when(100 * s.n_foreign >= s.n_alphanumeric, 0).otherwise(-1),
        "alphanumeric": _vote(1 - s.n_alphanumeric / F.greatest(s.word_chars, F.lit(1)), 0.1, 0.13),
    }


def fit_votes(counts: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Prior log-odds of good, and what each rule's good and bad vote add to it.

    A rule has two accuracies: how often it says good of good documents, and bad of
    bad ones, when it votes. So a rule that rarely blames good documents can
    outweigh several that rarely blame anything. The start (documents without a bad
    vote are good) and the bounds keep "good" from changing its meaning; a few
    imagined votes stand in for missing ones. Without rows, the start counts.
    """
    rules = len(next(iter(counts), ()))

    def weights(on_good: list[float], on_bad: list[float]) -> list[tuple[float, float]]:
        return [(math.log(g / (1 - b)), math.log((1 - g) / b)) for g, b in zip(on_good, on_bad)]

    def odds(pattern: tuple[int, ...]) -> float:
        return prior + sum(w[0] if v > 0 else w[1] for v, w in zip(pattern, by_vote) if v)

    belief = {pattern: 0.1 if -1 in pattern else 0.95 for pattern in counts}
    prior, by_vote = math.log(9), weights([0.95] * rules, [0.3] * rules)
    for _ in range(rounds if counts else 0):
        total, good = sum(counts.values()), sum(n * belief[p] for p, n in counts.items())
        share = min(max(good / total, 0.2), 0.98)
        on_good, on_bad = [], []
        for j in range(rules):
            right = [9.5, 3.0]
            cast = [10.0, 10.0]
            for pattern, n in counts.items():
                if pattern[j]:
                    p = belief[pattern]
                    cast[0] += n * p
                    cast[1] += n * (1 - p)
                    right[0] += n * p * (pattern[j] > 0)
                    right[1] += n * (1 - p) * (pattern[j] < 0)
            on_good.append(min(max(right[0] / cast[0], 0.8), 0.999))
            on_bad.append(min(max(right[1] / cast[1], 0.21), 0.99))
        prior, by_vote = math.log(share / (1 - share)), weights(on_good, on_bad)
        belief = {pattern: 1 / (1 + math.exp(-odds(pattern))) for pattern in counts}
    return prior, by_vote


def with_quality(docs: DataFrame, columns: list[str] | None = None, name: str = "quality") -> DataFrame:
    """``columns`` of ``docs`` (all, if not given) plus a struct ``name``.

    The struct has the counts of ``text_stats``, the votes and the ``probability``
    of being good, fitted to the rows that pass the base rules. The texts are read
    once: the counts are stored beside the columns. Only the numbers of rows by vote pattern, at most three to the number
    of rules, reach the driver. Rows are judged one by one, so null ids and
    repeated rows stay as they are; a null text counts as one without words. An empty
    table gives no rows.
    """
    carried = [F.col(f"`{c}`") for c in (docs.columns if columns is None else columns)]
    seen = stored(docs.select(*carried, text_stats(F.col("text")).alias(name)), "text-stats")
    cast = votes(F.col(name))
    names = [f"v{i}" for i in range(len(cast))]
    patterns = seen.where(~base_failed(F.col(name))).select(*[v.alias(n) for n, v in zip(names, cast.values())]).groupBy(*names).count().collect()
    prior, weights = fit_votes({tuple(r[:-1]): r[-1] for r in patterns})
    score = sum((F.when(v > 0, good).when(v < 0, bad).otherwise(0.0)
                 for v, (good, bad) in zip(cast.values(), weights)), F.lit(prior))
    return seen.withColumn(name, F.struct(
        *[F.col(name)[n].alias(n) for n in STATS], *[v.alias(n) for n, v in cast.items()],
        (1 / (1 + F.exp(-score))).alias("probability")))


def base_failed(quality: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (quality.n_words < 50) | (100 * quality.n_repeat_words > 50 * quality.n_words)


def kept(quality: Column, least: float = 0.5) -> Column:
    return ~base_failed(quality) & (quality.probability >= least)
