"""Eigendecompositions that follow a matrix through symmetric rank-one updates.

``values`` are in ascending order and ``axes`` holds the unit eigenvectors as
columns. An update costs one product of two small matrices instead of a new
decomposition.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def add_rank_one(values: np.ndarray, axes: np.ndarray, weight: float, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decomposition of ``axes @ diag(values) @ axes.T + weight * outer(vector, vector)``, for ``weight`` >= 0.

    Eigenvalues that the update leaves alone are set aside first (deflation):
    those whose axis is orthogonal to ``vector``, and all but one of a run of
    equal eigenvalues, whose axes are turned so that one of them takes the whole
    of ``vector``. The others are roots of the secular equation.
    """
    z = axes.T @ vector
    size = float(z @ z)
    if weight * size == 0:
        return values, axes
    tolerance = 8 * EPS * max(float(np.abs(values).max()), weight * size)
    axes = axes.copy()
    for run in _runs(values, tolerance):
        _gather(z, axes, run)
    moving = weight * np.abs(z) * np.sqrt(size) > tolerance
    if not moving.any():
        return values, axes
    roots, inner = _secular(values[moving], z[moving], weight)
    values = values.copy()
    values[moving] = roots
    axes[:, moving] = axes[:, moving] @ inner
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


def _runs(values: np.ndarray, tolerance: float) -> list[slice]:
    """Runs of two or more eigenvalues that are equal within ``tolerance``."""
    cuts = np.flatnonzero(np.diff(values) > tolerance) + 1
    if len(cuts) == len(values) - 1:
        return []
    edges = [0, *cuts.tolist(), len(values)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def _gather(z: np.ndarray, axes: np.ndarray, run: slice) -> None:
    """Reflect the axes of ``run`` so that only the last of them has a share in ``z``."""
    part = z[run]
    length = np.sqrt(part @ part)
    if length == 0:
        return
    mirror = part.copy()
    mirror[-1] += length if part[-1] >= 0 else -length
    axes[:, run] -= np.outer(axes[:, run] @ mirror, mirror) * (2 / (mirror @ mirror))
    last = -length if part[-1] >= 0 else length
    part[:] = 0
    part[-1] = last


def _secular(d: np.ndarray, z: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Roots and eigenvectors of ``diag(d) + weight * outer(z, z)`` with distinct ``d`` and no zero in ``z``.

    Root i lies between d[i] and d[i + 1]. It is found as a distance from the
    nearer of the two, so that close eigenvalues keep their digits. Each step
    fits a function with these two poles and bisects where that leaves the bracket.
    """
    m, squares = len(d), z * z
    upper = np.append(d[1:], d[-1] + weight * squares.sum())
    middle = (d + upper) / 2
    left = 1 / weight + (squares / (d - middle[:, None])).sum(1) >= 0
    left[-1] = True
    origin = np.where(left, d, upper)
    poles = d - origin[:, None]
    below, above = d - origin, upper - origin
    low, high = np.where(left, 0.0, (below - above) / 2), np.where(left, (above - below) / 2, 0.0)
    high[-1] = above[-1]
    lower_half = np.tri(m, dtype=bool)
    at = (low + high) / 2
    for _ in range(60):
        gaps = poles - at[:, None]
        terms = squares / gaps
        value = 1 / weight + terms.sum(1)
        found = np.abs(value) <= 16 * EPS * (1 / weight + np.abs(terms).sum(1))
        if found.all():
            break
        slopes = terms / gaps
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        psi = np.where(lower_half, slopes, 0.0).sum(1)
        slope = slopes.sum(1)
        one, two = below - at, above - at
        a = (one + two) * value - one * two * slope
        b = one * two * value
        c = value - one * psi - two * (slope - psi)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = at + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        at = np.where(found, at, new)
    # The weights for which these roots are exact give orthogonal eigenvectors.
    gaps = poles - at[:, None]
    between = d - d[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(gaps / between, axis=0)))
    vectors = (np.copysign(exact, z) / gaps).T
    return origin + at, vectors / np.sqrt((vectors * vectors).sum(0))
