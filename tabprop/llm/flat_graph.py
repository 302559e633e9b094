"""A flat neighbour graph over unit vectors, and range search in it.

Vectors go to overlapping cluster shards. In a shard each vector gets edges to near and to
far members, pruned so that no edge leads where another one already leads ("robust
pruning"). The union of all shards' edges is one graph without levels. A search walks
greedily from the shards' medoids towards its query; once it meets vectors in range, it
expands all of them until no new one turns up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHARD = 1000  # vectors a shard, about
NEAR, FAR = 48, 16  # candidate edges of a vector
KEEP_NEAR, KEEP_FAR = 16, 6  # edges of a vector that survive pruning, for each shard
WIDTH = 64  # edges of a vector in the union, with those that lead back
ALPHA = 1.2
BATCH = 256


def cluster_centres(points: np.ndarray, count: int, rounds: int = 4) -> np.ndarray:
    """Unit centres of ``count`` clusters by cosine, from a start that a rerun repeats."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(points[a:a + 8192] @ centres.T).argmax(axis=1) for a in range(0, len(points), 8192)])
        order = np.argsort(nearest, kind="stable")
        firsts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        sums = np.add.reduceat(points[order], firsts, axis=0)
        length = np.linalg.norm(sums, axis=1)
        used = nearest[order][firsts][length > 0]
        centres[used] = sums[length > 0] / length[length > 0, None]
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centres of each point, the nearest one first."""
    count = min(count, len(centres))
    sims = points @ centres.T
    some = np.argpartition(-sims, count - 1, axis=1)[:, :count]
    order = np.argsort(-np.take_along_axis(sims, some, 1), axis=1, kind="stable")
    return np.take_along_axis(some, order, 1)


def robust_prune(own: np.ndarray, others: np.ndarray, names: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` of each point's candidates (-1: none), the nearest first.

    A kept candidate removes those that are closer to it, by the factor ``ALPHA``, than to the point.
    """
    sims = np.einsum("bd,bcd->bc", own, others)
    order = np.argsort(-sims, axis=1)
    others = np.take_along_axis(others, order[:, :, None], 1)
    names, apart = np.take_along_axis(names, order, 1), 2 - 2 * np.take_along_axis(sims, order, 1)
    between = 2 - 2 * others @ others.transpose(0, 2, 1)
    alive, rows = names >= 0, np.arange(len(own))
    kept = np.full((len(own), keep), -1, np.int64)
    for k in range(keep):
        pick = alive.argmax(axis=1)
        found = alive[rows, pick]
        if not found.any():
            break
        kept[found, k] = names[rows, pick][found]
        alive &= ALPHA ** 2 * between[rows, pick] > apart
        alive[rows, pick] = False
    return kept


class FlatGraph:
    """Union of the pruned graphs of overlapping shards over the rows of ``points``."""

    def __init__(self, points: np.ndarray):
        self.points = points
        n, rng = len(points), np.random.default_rng(1)
        centres = cluster_centres(points, max(1, n // SHARD))
        shards = nearest_centres(points, centres, 2)
        edges, medoids = [], []
        for shard in range(len(centres)):
            members = np.flatnonzero((shards == shard).any(axis=1))
            if len(members):
                medoids.append(members[(points[members] @ centres[shard]).argmax()])
                edges += self._shard_edges(members, rng)
        self.medoids = np.array(medoids)
        a, b = (np.concatenate(side) for side in zip(*edges)) if edges else (np.empty(0, np.int64),) * 2
        self.edges = self._union(n, a, b)

    def _shard_edges(self, members: np.ndarray, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held = self.points[members]
        near = min(NEAR, len(members) - 1)
        for start in range(0, len(members) if near else 0, BATCH):
            own = held[start:start + BATCH]
            rows = np.arange(start, start + len(own))
            sims = own @ held.T
            sims[np.arange(len(own)), rows] = -np.inf
            closest = np.argpartition(-sims, near - 1, axis=1)[:, :near]
            far = rng.integers(0, len(members), (len(own), FAR))
            far[far == rows[:, None]] = -1
            for names, keep in ((closest, KEEP_NEAR), (far, KEEP_FAR)):
                kept = robust_prune(own, held[names], names, keep)
                at, place = np.nonzero(kept >= 0)
                yield members[rows[at]], members[kept[at, place]]

    @staticmethod
    def _union(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Edges of every row, also those that lead to it; free places hold the row itself."""
        there, back = np.unique(a * n + b), np.unique(b * n + a)
        keys = np.concatenate((there, np.setdiff1d(back, there, assume_unique=True)))
        order = np.argsort(keys // n, kind="stable")  # a row's own edges come first
        source, target = keys[order] // n, keys[order] % n
        place = np.arange(len(source)) - np.searchsorted(source, source)
        table = np.repeat(np.arange(n)[:, None], WIDTH, axis=1)
        fits = place < WIDTH
        table[source[fits], place[fits]] = target[fits]
        return table

    def within(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs ``(query, row)`` with an inner product of about ``least`` or more, in batches of queries."""
        for start in range(0, len(queries), BATCH):
            at, rows = self._search(queries[start:start + BATCH], least, beam)
            yield at + start, rows

    def _search(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, count = len(self.points), len(queries)
        seen = np.zeros(count * n, bool)
        last = np.empty(count * n, np.int32)
        hits = []

        def visit(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Places in the lists of pairs not met before, and their similarities."""
            keys = at * n + rows
            fresh = np.flatnonzero(~seen[keys])
            last[keys[fresh]] = fresh  # of equal pairs the last one stays
            fresh = fresh[last[keys[fresh]] == fresh]
            seen[keys[fresh]] = True
            sims = np.einsum("ij,ij->i", queries[at[fresh]], self.points[rows[fresh]])
            near = fresh[sims >= least]
            hits.append((at[near], rows[near]))
            return fresh, sims

        every = np.arange(count)
        starts = np.tile(self.medoids, count)
        fresh, sims = visit(np.repeat(every, len(self.medoids)), starts)
        names = starts.reshape(count, -1)
        scores = np.full(names.size, -np.inf, np.float32)
        scores[fresh] = sims
        scores, opened = scores.reshape(names.shape), np.zeros(names.shape, bool)
        active = every
        while len(active):
            size = min(beam, names.shape[1])
            best = np.argpartition(-scores, size - 1, axis=1)[:, :size]
            names, scores, opened = (np.take_along_axis(x, best, 1) for x in (names, scores, opened))
            waiting = np.where(opened, -np.inf, scores)
            going = waiting.max(axis=1) > -np.inf
            active, names, scores, opened, waiting = (x[going] for x in (active, names, scores, opened, waiting))
            if not len(active):
                break
            step = min(4, size)
            picks = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            np.put_along_axis(opened, picks, True, 1)
            reached = self.edges[np.take_along_axis(names, picks, 1)].reshape(len(active), -1)
            fresh, sims = visit(np.repeat(active, reached.shape[1]), reached.ravel())
            found = np.full(reached.size, -np.inf, np.float32)
            found[fresh] = sims
            names = np.concatenate((names, reached), axis=1)
            scores = np.concatenate((scores, found.reshape(reached.shape)), axis=1)
            opened = np.concatenate((opened, np.zeros(reached.shape, bool)), axis=1)
        done = 0
        while done < len(hits):  # expand all that is in range; this appends what it finds
            at, rows = hits[done]
            for a in range(0, len(at), 16_384):
                visit(np.repeat(at[a:a + 16_384], WIDTH), self.edges[rows[a:a + 16_384]].ravel())
            done += 1
        return tuple(np.concatenate(side) for side in zip(*hits))
