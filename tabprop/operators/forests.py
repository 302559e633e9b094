"""Random forests for many settings and folds, grown in the same passes.

Each pass over the rows gives all trees their next level: tasks count rows and positive
labels by node and feature bin, and the merged counts decide the splits, also in tasks.
How often a row is in a tree's sample comes from a hash of its key and the tree's number,
so a forest doesn't depend on partitions or on what else is grown.

Trees are shared: a forest of 20 trees is the start of one of 60, and a tree of depth 3 is
the top of one of depth 5. Only other features, leaf sizes or folds need trees of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabprop.operators.row_blocks import Block, add_up

BINS = 16
TREES_PER_SLOT = 20
COUNTS_PER_PASS = 50_000_000
# Rows and positives of a block are counted in one number: rows + PAIRED * positives. A block has far fewer rows.
PAIRED = 1 << 26
# Chances that a row is drawn at most 0, 1, 2, ... times.
DRAWS = np.cumsum([np.exp(-1.0) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)])


@dataclass(frozen=True)
class Forest:
    """Settings of a forest, and the fold it doesn't learn from (None: it learns from all)."""

    trees: int
    depth: int
    feature_share: float = 1.0
    min_rows: int = 1
    held_out: int | None = None


@dataclass
class Level:
    """Of every tree and node of one level: the feature to split, the last bin that goes left, and the
    share of positive labels in both children."""

    feature: np.ndarray
    cut: np.ndarray
    share: np.ndarray


def _draws(hashes: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in the sample of a tree."""
    x = hashes ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWS, (x >> np.uint64(11)) / float(1 << 53), side="right")


def _bins(x: np.ndarray, cuts: Sequence[np.ndarray], starts: np.ndarray) -> np.ndarray:
    """Numbers of the bins of all columns in one sequence; a column's first bin holds missing values."""
    return np.column_stack([start + np.where(np.isnan(v), 0, np.searchsorted(c, v) + 1) for v, c, start in zip(x.T, cuts, starts)])


def _next_nodes(bins: np.ndarray, node: np.ndarray, level: Level, tree: int) -> np.ndarray:
    at = bins[np.arange(len(bins)), level.feature[tree, node]]
    return 2 * node + (at > level.cut[tree, node])


def _choose(counts: np.ndarray, starts: np.ndarray, allowed: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Feature, cut and the counts (rows, positives) of both children for each tree and node.

    ``counts`` has rows and positives by tree, node and bin. The split with the purest children
    wins; a node without one sends all rows left.
    """
    n, p = counts[:, 0].astype(float), counts[:, 1].astype(float)
    ends = np.append(starts[1:], n.shape[2])
    whole = np.stack([v[..., :ends[0]].sum(axis=2) for v in (n, p)], axis=-1)

    def purity(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
        return (positives ** 2 + (rows - positives) ** 2) / np.maximum(rows, 1)

    best = purity(whole[..., 0], whole[..., 1]) + 1e-9
    out = np.zeros((*best.shape, 6))
    out[..., 1], out[..., 2:4] = n.shape[2], whole
    for f, (start, end) in enumerate(zip(starts, ends)):
        left = np.stack([np.cumsum(v[..., start:end], axis=2) for v in (n, p)], axis=-1)
        right = whole[..., None, :] - left
        worth = purity(left[..., 0], left[..., 1]) + purity(right[..., 0], right[..., 1])
        worth[np.minimum(left[..., 0], right[..., 0]) < np.maximum(least, 1)[:, None, None]] = -np.inf
        worth[~allowed[..., f]] = -np.inf
        at = worth.argmax(axis=2)[..., None]
        top = np.take_along_axis(worth, at, 2)[..., 0]
        better = top > best
        best[better] = top[better]
        sides = [np.take_along_axis(v, at[..., None], 2)[..., 0, :] for v in (left, right)]
        found = np.concatenate((np.full((*best.shape, 1), f), start + at, *sides), axis=-1)
        out[better] = found[better]
    return out


def _allowed(trees: Sequence[int], shares: Sequence[float], level: int, features: int, seed: int) -> np.ndarray:
    """The features that each node may split, drawn for every tree and level anew."""
    out = []
    for tree, share in zip(trees, shares):
        order = np.random.default_rng((seed, tree, level)).random((1 << level, features)).argsort(axis=1).argsort(axis=1)
        out.append(order < max(1, round(share * features)))
    return np.stack(out)


class ForestGrower:
    """Trees over packed rows, kept by what they can't share: features, leaf size and fold."""

    def __init__(self, blocks: DataFrame, cuts: Sequence[np.ndarray], seed: int = 1001):
        self.blocks, self.cuts, self.seed = blocks, [np.asarray(c) for c in cuts], seed
        self.starts = np.cumsum([0] + [len(c) + 2 for c in self.cuts])
        self.starts, self.n_bins = self.starts[:-1], int(self.starts[-1])

    def grow(self, forests: Sequence[Forest]) -> GrownForests:
        """All trees that ``forests`` need, level by level."""
        need: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
        for f in forests:
            kind = (f.feature_share, f.min_rows, f.held_out)
            need[kind] = [max(need[kind][0], f.trees), max(need[kind][1], f.depth)]
        trees = [(kind, t) for kind, (count, _) in need.items() for t in range(count)]
        levels: list[Level] = []
        for depth in range(max((d for _, d in need.values()), default=0)):
            size = 1 << depth
            per_pass = max(TREES_PER_SLOT, COUNTS_PER_PASS // (2 * size * self.n_bins) // TREES_PER_SLOT * TREES_PER_SLOT)
            made: dict[int, np.ndarray] = {}
            for start in range(0, len(trees), per_pass):
                slots = range(start, min(start + per_pass, len(trees)), TREES_PER_SLOT)
                made |= self._split(trees, slots, levels)
            if not made:
                return GrownForests(tuple(forests), trees, [], self.cuts, self.starts)
            found = np.concatenate([made[slot] for slot in sorted(made)])
            before = levels[-1].share if levels else np.full((len(trees), 1), 0.5)
            rows, positives = found[..., [2, 4]], found[..., [3, 5]]
            share = np.where(rows > 0, positives / np.maximum(rows, 1), before[..., None]).reshape(len(trees), -1)
            levels.append(Level(found[..., 0].astype(int), found[..., 1].astype(int), share))
        return GrownForests(tuple(forests), trees, levels, self.cuts, self.starts)

    def _split(self, trees: list, slots: range, levels: list[Level]) -> dict[int, np.ndarray]:
        cuts, starts, n_bins, seed = self.cuts, self.starts, self.n_bins, self.seed
        size = 1 << len(levels)

        def count(block: Block) -> dict[int, np.ndarray]:
            known = ~np.isnan(block.labels)
            bins, labels, folds, hashes = (v[known] for v in (_bins(block.x, cuts, starts), block.labels, block.folds, block.hashes))
            drawn: dict[int, np.ndarray] = {}
            out = {}
            for slot in slots:
                own = trees[slot:slot + TREES_PER_SLOT]
                out[slot] = np.zeros((len(own), 2, size * n_bins), np.int64)
                for i, ((_, _, fold), tree) in enumerate(own):
                    if tree not in drawn:
                        drawn[tree] = _draws(hashes, tree)
                    rows = np.flatnonzero((drawn[tree] > 0) & ((folds != fold) if fold is not None else True))
                    at, times, node = bins[rows], drawn[tree][rows], np.zeros(len(rows), int)
                    for level in levels:
                        node = _next_nodes(at, node, level, slot + i)
                    cells = (node[:, None] * n_bins + at).ravel()
                    both = np.bincount(cells, np.repeat(times * (1 + PAIRED * labels[rows]), at.shape[1]), size * n_bins)
                    out[slot][i] = np.stack(np.divmod(both.astype(np.int64), PAIRED)[::-1])
                out[slot] = out[slot].reshape(len(own), 2, size, n_bins).astype(np.int32)
            return out

        def choose(slot: int, counts: np.ndarray) -> np.ndarray:
            own = trees[slot:slot + TREES_PER_SLOT]
            allowed = _allowed([t for _, t in own], [kind[0] for kind, _ in own], len(levels), len(starts), seed)
            return _choose(counts, starts, allowed, np.array([kind[1] for kind, _ in own]))

        return add_up(self.blocks, count, choose)


@dataclass(frozen=True)
class GrownForests:
    forests: tuple[Forest, ...]
    trees: list
    levels: list[Level]
    cuts: list[np.ndarray]
    starts: np.ndarray

    def predict(self, block: Block) -> np.ndarray:
        """Each row's mean share of positives under every forest; NaN where the forest learned from the row's fold."""
        out = np.full((len(block.x), len(self.forests)), np.nan)
        if not self.levels:
            return out
        bins = _bins(block.x, self.cuts, self.starts)
        place = {tree: i for i, tree in enumerate(self.trees)}
        wanted = defaultdict(list)
        for i, f in enumerate(self.forests):
            wanted[f.feature_share, f.min_rows, f.held_out].append((i, f))
        for kind, own in wanted.items():
            rows = np.flatnonzero((block.folds == kind[2]) if kind[2] is not None else np.ones(len(bins), bool))
            total = np.zeros((max(f.depth for _, f in own) + 1, len(rows)))
            for tree in range(max(f.trees for _, f in own)):
                node = np.zeros(len(rows), int)
                for depth, level in enumerate(self.levels[:len(total) - 1]):
                    node = _next_nodes(bins[rows], node, level, place[kind, tree])
                    total[depth + 1] += level.share[place[kind, tree], node]
                for i, f in own:
                    if f.trees == tree + 1:
                        out[rows, i] = total[f.depth] / f.trees
        return out


def bin_cuts(df: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Approximate quantiles that cut each numeric column into at most ``BINS`` bins."""
    steps = [i / BINS for i in range(1, BINS)]
    return [np.unique(q) for q in df.approxQuantile(list(features), steps, 1 / (8 * BINS))]
