"""The eigenvalues and eigenvectors of a scatter matrix, kept up to date vector by vector.

Adding a vector to a scatter matrix is a rank-one update. In the basis of the present
eigenvectors the new matrix is ``diag(values) + z z'``, whose eigenvalues are the roots of
the secular equation ``1 + sum(z_j^2 / (values_j - root)) = 0``, one between each two
neighbouring old values.
"""

from __future__ import annotations

import numpy as np

#: Steps of the root finder, which converges quadratically, and the relative change at which it ends.
MAX_STEPS = 16
SETTLED = 1e-11
EPSILON = np.finfo(float).eps


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``gaps[i, j]``, the distance from root i up to pole j, for rising distinct poles.

    Every root is found as its distance from the nearer of its two neighbouring poles, so
    that small distances keep all their digits. Both sides of the sum are fitted by one
    pole each, which gives a quadratic equation for the next step; a step that leaves the
    interval known to hold the root is replaced by halving it.
    """
    last, rows, total = len(poles) - 1, np.arange(len(poles)), weights.sum()
    half = np.append(np.diff(poles), total) / 2
    rising = 1 + (1 / (poles - (poles + half)[:, None])) @ weights >= 0
    # The last root has no pole above it, so it is always measured from the one below.
    left = rising.copy()
    left[last] = True
    low, high = np.where(left, np.where(rising, 0, half), -half), np.where(left, np.where(rising, half, 3 * half), 0)
    away = poles - poles[np.where(left, rows, rows + 1)][:, None]
    pole_below = away.diagonal()
    pole_above = np.append(away.diagonal(1), 4 * half[last])
    before = np.tri(len(poles))
    shift = (low + high) / 2
    for _ in range(MAX_STEPS):
        inverse = 1 / (away - shift[:, None])
        value = 1 + inverse @ weights
        inverse *= inverse
        slope = inverse @ weights
        inverse *= before
        below, above, falls = pole_below - shift, pole_above - shift, inverse @ weights
        falls, rises, product = below * falls, above * (slope - falls), below * above * value
        level = value - falls - rises
        linear = level * (below + above) + below * falls + above * rises
        root = np.sqrt(np.maximum(linear**2 - 4 * level * product, 0))
        step = np.where(linear > 0, 2 * product / (np.abs(linear) + root), (linear - root) / (2 * level))
        under = value < 0
        low, high = np.where(under, shift, low), np.where(under, high, shift)
        moved = shift + step
        settled = np.abs(step) <= SETTLED * np.abs(shift)
        shift = np.where((moved > low) & (moved < high), moved, np.where(settled, shift, (low + high) / 2))
        if settled.all():
            break
    return away - shift[:, None]


class Spectrum:
    """Number, mean, eigenvalues (rising) and eigenvectors (columns) of the vectors added."""

    def __init__(self, size: int):
        self.count = 0
        self.mean = np.zeros(size)
        self.values = np.zeros(size)
        self.axes = np.eye(size)

    def add_all(self, rows: np.ndarray) -> None:
        """Take in vectors. The triangular factor of many centred rows has the same scatter
        matrix as they have, so no more updates are needed than the vectors have entries."""
        mean = rows.mean(axis=0)
        away = rows - mean
        self._take(len(rows), mean, np.linalg.qr(away, mode="r") if len(rows) > len(mean) else away)

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum by one update per axis of it."""
        self._take(other.count, other.mean, (other.axes * np.sqrt(np.maximum(other.values, 0))).T)

    def _take(self, count: int, mean: np.ndarray, vectors: np.ndarray) -> None:
        """Add ``count`` vectors with this mean, whose scatter around it is that of ``vectors``."""
        total, away = self.count + count, mean - self.mean
        if self.count and count:
            self.update(away * np.sqrt(self.count * count / total))
        for vector in vectors:
            self.update(vector)
        self.mean = self.mean + away * (count / max(total, 1))
        self.count = total

    def update(self, vector: np.ndarray) -> None:
        """Add ``vector vector'`` to the matrix."""
        push = self.axes.T @ vector
        size = push @ push
        if size == 0:
            return
        tiny = 8 * EPSILON * (self.values[-1] + size)
        self._gather_equal(push, tiny)
        # Axes that the vector hardly touches keep their value.
        moving = np.flatnonzero(push**2 > tiny * EPSILON)
        moving = moving[np.abs(push[moving]) * np.sqrt(size) > tiny]
        if not len(moving):
            return
        poles, weights = self.values[moving], push[moving] ** 2
        with np.errstate(divide="ignore", invalid="ignore"):
            gaps = _secular_roots(poles, weights)
        # Weights for which the roots found are exact, so that the new axes are at right angles.
        between = poles - poles[:, None]
        np.fill_diagonal(between, -1.0)
        exact = np.sqrt(np.abs(np.prod(gaps / between, axis=0)))
        turned = np.copysign(exact, push[moving]) / gaps
        turned /= np.sqrt((turned**2).sum(axis=1))[:, None]
        self.values[moving] = poles - gaps.diagonal()
        self.axes[:, moving] = self.axes[:, moving] @ turned.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]

    def _gather_equal(self, push: np.ndarray, tiny: float) -> None:
        """Within equal eigenvalues any axes will do: turn them so that the vector touches one."""
        near = np.diff(self.values) <= tiny
        if not near.any():
            return
        starts = np.flatnonzero(np.concatenate([[True], ~near]))
        for start, end in zip(starts, [*starts[1:], len(push)]):
            part = push[start:end]
            length = np.sqrt(part @ part)
            if end - start == 1 or length == 0:
                continue
            mirror, turned = part.copy(), -np.copysign(length, part[-1])
            mirror[-1] -= turned
            mirror /= np.sqrt(mirror @ mirror)
            axes = self.axes[:, start:end]
            axes -= 2 * np.outer(axes @ mirror, mirror)
            push[start:end] = 0
            push[end - 1] = turned
