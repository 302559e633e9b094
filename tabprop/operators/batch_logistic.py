"""Logistic regressions with elastic-net penalties for many feature sets, penalties and folds at once.

Newton's method needs only sums over the rows: the loss, its gradient and its second
derivatives. One pass collects them for all models; the penalised step of each is then
a small problem of its own. Models that share a pass get the coefficients they would
get alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabprop.operators.row_blocks import Block, add_up


@dataclass(frozen=True)
class LogisticModel:
    """Minimises the weighted sum of log losses plus ``l2 * |b|^2 / 2 + l1 * |b|``.

    ``features`` numbers the columns used (None: all). The model learns from the labelled
    rows outside the fold ``held_out``. The intercept isn't penalised.
    """

    l2: float = 1.0
    l1: float = 0.0
    features: tuple[int, ...] | None = None
    held_out: int | None = None


@dataclass(frozen=True)
class FittedLogistics:
    """Coefficients (first the intercept) on scaled columns, and each held-out fold's means and scales."""

    models: tuple[LogisticModel, ...]
    coefficients: np.ndarray
    scaling: dict[int | None, tuple[np.ndarray, np.ndarray]]

    def predict(self, block: Block) -> np.ndarray:
        """Each row's probability under every model; NaN where the model learned from the row or wasn't fitted."""
        out = np.full((len(block.x), len(self.models)), np.nan)
        for fold, (mean, scale) in self.scaling.items():
            rows = np.flatnonzero((block.folds == fold) if fold is not None else np.ones(len(block.x), bool))
            own = [m for m, model in enumerate(self.models) if model.held_out == fold]
            out[np.ix_(rows, own)] = 1 / (1 + np.exp(-_scaled(block.x[rows], mean, scale) @ self.coefficients[own].T))
        return out


def _scaled(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Columns less their mean over their scale, after a column of ones; a missing value counts as the mean."""
    return np.column_stack((np.ones(len(x)), np.where(np.isnan(x), 0.0, (x - mean) / scale)))


def _teaches(block: Block, fold: int | None) -> np.ndarray:
    return ~np.isnan(block.labels) & ((block.folds != fold) if fold is not None else True)


def _column_scaling(blocks: DataFrame, folds: Sequence[int | None]) -> dict:
    """Mean and deviation of every column over the rows that teach; missing values don't count."""
    def moments(block: Block, centres=None) -> dict[int, np.ndarray]:
        out = {}
        for i, fold in enumerate(folds):
            x = block.x[_teaches(block, fold)] - (0 if centres is None else centres[i])
            out[i] = np.stack([(~np.isnan(x)).sum(axis=0), np.nansum(x, axis=0), np.nansum(x * x, axis=0)])
        return out

    sums = add_up(blocks, moments)
    centres = {i: np.where(s[0] > 0, s[1] / np.maximum(s[0], 1), 0.0) for i, s in sums.items()}
    around = add_up(blocks, lambda block: moments(block, centres)) if sums else {}
    out = {}
    for i, s in around.items():
        deviation = np.sqrt(s[2] / np.maximum(s[0], 1))
        out[folds[i]] = centres[i], np.where(deviation > 0, deviation, 1.0)
    return out


def _settled(h: np.ndarray, g: np.ndarray, lasso: np.ndarray, b: np.ndarray) -> np.ndarray | None:
    """The exact minimum if its coefficients have the signs and zeros of ``b``, else None."""
    on = (b != 0) | (lasso == 0)
    out = np.zeros(len(b))
    out[on] = -np.linalg.solve(h[np.ix_(on, on)], (g + lasso * np.sign(b))[on])
    signs = (np.sign(out) == np.sign(b)) | (lasso == 0)
    return out if signs.all() and (np.abs(h @ out + g)[~on] <= lasso[~on]).all() else None


def _penalised_steps(gradient: np.ndarray, curvature: np.ndarray, at: np.ndarray, l2: np.ndarray, l1: np.ndarray,
                     used: np.ndarray) -> np.ndarray:
    """Minimum of each model's quadratic approximation plus its penalty.

    Without an absolute penalty it solves a linear system, else it descends one coordinate at a
    time, in all models together, until signs and zeros are known and a linear system gives the
    rest. Descent alone takes very long where columns depend on each other.
    """
    both = used[:, :, None] & used[:, None, :]
    h = np.where(both, curvature, 0.0) + np.eye(at.shape[1]) * np.where(used, l2 + 1e-9, 1.0)[:, :, None]
    g = np.where(used, gradient - (np.where(both, curvature, 0.0) @ at[:, :, None])[:, :, 0], 0.0)
    out = -np.linalg.solve(h, g[:, :, None])[:, :, 0]
    some = np.flatnonzero(l1.any(axis=1))
    b, h, g, lasso = at[some].copy(), h[some], g[some], np.where(used, l1, 0.0)[some]
    for sweep in range(2000 if len(some) else 0):
        before = b.copy()
        for j in range(b.shape[1]):
            pull = h[:, j, j] * b[:, j] - g[:, j] - (h[:, j] * b).sum(axis=1)
            b[:, j] = np.sign(pull) * np.maximum(np.abs(pull) - lasso[:, j], 0.0) / h[:, j, j]
        if np.abs(b - before).max() < 1e-10:
            break
        if sweep % 10 == 9:
            exact = [_settled(*model) for model in zip(h, g, lasso, b)]
            for m, found in zip(some, exact):
                if found is not None:
                    out[m] = found
            left = np.array([found is None for found in exact])
            some, b, h, g, lasso = some[left], b[left], h[left], g[left], lasso[left]
            if not len(some):
                break
    out[some] = b
    return out


def fit_logistics(blocks: DataFrame, models: Sequence[LogisticModel], standardize: bool = False,
                  rounds: int = 50, tolerance: float = 1e-6, start: FittedLogistics | None = None) -> FittedLogistics:
    """Fit all ``models`` on packed rows; each round is one pass over them.

    Missing values count as the column's mean over the rows a model learns from. With
    ``standardize`` the penalty applies to coefficients of columns with unit variance. A
    model without rows predicts NaN. ``start`` may hold one model for each held-out fold, fitted on
    the same rows; the search for the others' coefficients begins at its own.
    """
    models = tuple(models)
    scaling = start.scaling if start else _column_scaling(blocks, sorted({m.held_out for m in models}, key=str))
    if not scaling:
        return FittedLogistics(models, np.empty((len(models), 0)), {})
    width = len(next(iter(scaling.values()))[0])
    scales = np.array([np.ones(width) if standardize else scaling[m.held_out][1] for m in models])
    free = np.zeros((len(models), 1))
    l2 = np.hstack((free, np.array([m.l2 for m in models])[:, None] / scales ** 2))
    l1 = np.hstack((free, np.array([m.l1 for m in models])[:, None] / scales))
    used = np.array([[True, *((m.features is None or j in m.features) for j in range(width))] for m in models])

    columns = [np.flatnonzero(u) for u in used]

    def derivatives(block: Block, at: np.ndarray, active: Sequence[int]) -> dict[int, np.ndarray]:
        out = {}
        for fold in {models[m].held_out for m in active}:
            rows = _teaches(block, fold)
            x = np.ascontiguousarray(_scaled(block.x[rows], *scaling[fold]).T)
            y, w = block.labels[rows], block.weights[rows]
            for m in (m for m in active if models[m].held_out == fold):
                own = x[columns[m]]  # sums over columns that a model doesn't use would be the larger part of the work
                z = at[m, columns[m]] @ own
                small = np.exp(-np.abs(z))
                p = np.where(z >= 0, 1.0, small) / (1 + small)
                loss = w @ (np.maximum(z, 0) + np.log1p(small) - y * z)
                out[m] = np.concatenate(([loss], own @ (w * (p - y)), ((own * (w * p * (1 - p))) @ own.T).ravel()))
        return out

    def all_columns(m: int, sums: np.ndarray) -> np.ndarray:
        own, k = columns[m], len(columns[m])
        gradient, curvature = np.zeros(width + 1), np.zeros((width + 1, width + 1))
        gradient[own], curvature[np.ix_(own, own)] = sums[1:k + 1], sums[k + 1:].reshape(k, k)
        return np.concatenate((gradient, curvature.ravel()))

    at = np.zeros((len(models), width + 1))
    if start:
        known = {m.held_out: b for m, b in zip(start.models, start.coefficients)}
        at = np.array([known[m.held_out] for m in models]) * used
    held, value = at.copy(), np.full(len(models), np.inf)
    active = list(range(len(models)))
    for _ in range(rounds):
        sums = add_up(blocks, lambda block, at=at, active=tuple(active): derivatives(block, at, active))
        near = []
        for m in active:
            total = sums[m][0] + (l2[m] * at[m] ** 2).sum() / 2 + (l1[m] * abs(at[m])).sum()
            if total <= value[m] + 1e-9 * abs(value[m]):
                held[m], value[m] = at[m], total
                near.append(m)
            else:  # the step went too far
                at[m] = (at[m] + held[m]) / 2
        done = set()
        if near:
            found = np.array([all_columns(m, sums[m]) for m in near])
            steps = _penalised_steps(found[:, :width + 1], found[:, width + 1:].reshape(len(near), width + 1, -1), at[near],
                                     l2[near], l1[near], used[near])
            moved = np.abs(steps - at[near]).max(axis=1) > tolerance * (1 + np.abs(at[near]).max(axis=1))
            done = {m for m, more in zip(near, moved) if not more}
            at[near] = steps
        active = [m for m in active if m not in done]
        if not active:
            break
    return FittedLogistics(models, at, scaling)
