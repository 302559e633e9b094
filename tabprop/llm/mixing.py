"""Mixing of sources to target weights along a training curriculum.

Each source gets a number of words by its weight. Its documents are laid end to
end, repeated as needed, until that number is met. How fast a source is used up
may change during training: its schedule, integrated, says what part of its words
is due by any moment, and the inverse gives each document its position.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprop.llm.common import in_parts, part_totals, running_sum, word_count


@dataclass(frozen=True)
class Share:
    """A source's weight, and its relative use in equally long phases of the training."""

    weight: float
    phases: tuple[float, ...] = (1.0,)


def cyclic_shares(sources: list[str | None]) -> list[Share]:
    """Weights 3, 1, 2 in turn: the heaviest fade out, the lightest fade in."""
    turns = (Share(3, (3.0, 2.0, 1.0)), Share(1, (1.0, 2.0, 3.0)), Share(2))
    return [turns[i % 3] for i in range(len(sources))]


def targets(sizes: list[int], weights: list[float], budget: float, repeats: float) -> list[float]:
    """``budget`` shared by weight, none above ``repeats`` times its size; the excess is shared again."""
    out, free, left = [0.0] * len(sizes), set(range(len(sizes))), budget
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if total <= 0 or left * weights[i] / total > repeats * sizes[i]}
        for i in full or free:
            out[i] = float(repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def _moment(phases: Column, done: Column) -> Column:
    """The time, from 0 to 1, at which the part ``done`` of a source is used.

    ``phases`` has the part used by the start of each phase, and 1 at the end.
    """
    at = F.size(F.filter(phases, lambda p: p <= done)) - 1
    at = F.least(at, F.size(phases) - 2)
    start, end = F.get(phases, at), F.get(phases, at + 1)
    return (at + F.least(F.coalesce(F.try_divide(done - start, end - start), F.lit(0.0)), F.lit(1.0))) / (F.size(phases) - 1)


def plan_mix(docs: DataFrame, shares: Callable[[list[str | None]], list[Share]] = cyclic_shares,
             budget: float = 1.5, repeats: int = 2, columns: list[str] | None = None, name: str = "mix") -> DataFrame:
    """``columns`` of ``docs`` (all, if not given) plus a struct ``name``.

    It has ``size`` (words), ``source_size``, ``target``, ``taken`` (words, repeats
    counted) and ``uses``: for each time the document is used, the ``words`` taken and
    the ``position`` in training, 0 to 1. A source takes its target to the word, so its
    last document may be taken in part. ``budget`` is the mix's size over that of all
    sources; ``shares`` gets the sources in code-point order, null last. The number of
    sources must be small enough for the driver. Documents without words are never used.
    An empty table gives no rows.
    """
    carried = [F.col(f"`{c}`") for c in (docs.columns if columns is None else columns)]
    sized = docs.select(*carried, F.struct(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source"), F.col("doc_id").alias("id"),
        word_count(F.col("text")).alias("size")).alias("__doc")).select(
        *carried, F.col("__doc.source").alias("__source"), F.col("__doc.id").alias("__id"), F.col("__doc.size").alias("__size"))
    sized = in_parts(sized, ["__id", "__size"])
    totals = part_totals(sized, "__source", "__size")
    found = {r[0]: r[1] for r in totals.groupBy("__source").agg(F.sum("__total")).collect()}
    sources = sorted((s for s in found if s), key=lambda s: s[1:]) + [s for s in found if not s]
    plan = shares([s[1:] if s else None for s in sources])
    sizes = [found[s] for s in sources]
    aims = targets(sizes, [p.weight for p in plan], budget * sum(sizes), repeats)
    rows = []
    for source, size, aim, share in zip(sources, sizes, aims, plan):
        used = [math.fsum(share.phases[:i]) / math.fsum(share.phases) for i in range(len(share.phases))] + [1.0]
        rows.append((source, size, aim, min(round(aim), repeats * size), used))
    table = docs.sparkSession.createDataFrame(
        rows, "__source string, source_size bigint, target double, words bigint, phases array<double>")
    laid = running_sum(sized, totals, "__source", "__size", ["__id", "__size"], "__before").join(table, "__source")

    def use(turn: Column) -> Column:
        start = F.col("__before") + turn * F.col("source_size")
        words = F.greatest(F.least(F.col("__size"), F.col("words") - start), F.lit(0))
        return F.struct(words.alias("words"), _moment(F.col("phases"), F.try_divide(start, F.col("words"))).alias("position"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), use), lambda u: u.words > 0)
    taken = F.aggregate(F.col("__uses"), F.lit(0).cast("bigint"), lambda sum_, u: sum_ + u.words)
    return laid.withColumn("__uses", uses).select(*carried, F.struct(
        F.col("__size").alias("size"), "source_size", "target", taken.alias("taken"), F.col("__uses").alias("uses")).alias(name))


def mixed(docs: DataFrame, **plan) -> DataFrame:
    """``docs`` as the mix uses them, sorted by position in training; takes what ``plan_mix`` takes.

    A document used twice is there twice, always whole. The one in which a source meets its
    target is used if at least half of it is needed, so a source is off by half a document at most.
    """
    names = [F.col(f"`{c}`") for c in docs.columns]
    used = plan_mix(docs, name="__mix", **plan).select(*names, F.col("__mix.size").alias("__size"), F.explode("__mix.uses").alias("__use"))
    return used.where(2 * F.col("__use.words") >= F.col("__size")).orderBy("__use.position", "doc_id").select(*names)
