"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST), checked by inertia counts.

A contour around an interval of eigenvalues turns into a filter: the sum of complex shifted solves at its quadrature
points projects any block of vectors onto the eigenvectors inside. Rayleigh-Ritz extracts them from the projected
block, and repeating this sharpens them. How many eigenvalues exceed a number follows from the signs of the pivots of
the shifted matrix (Sylvester's law of inertia). These counts place the intervals in gaps of the spectrum, and tell how
many eigenvectors each must give, so none is missed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Quadrature points on the upper half of a contour, and passes over an interval at most.
POINTS, PASSES = 8, 40
#: Eigenvalues beyond the wanted ones that may be computed too, so that the last interval ends in a wide gap.
SPARE = 8


class Interval(NamedTuple):
    low: float
    high: float
    inside: int


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix similar to ``a``, by Householder reflections."""
    a = a.copy()
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (length := np.linalg.norm(v)) > 0:
            v /= length
            a[i + 1 :] -= 2 * np.outer(v, v @ a[i + 1 :])
            a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def counts_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each shift: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    positive = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - shifts - b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        positive += pivot > 0
    return positive


def intervals(a: np.ndarray, wanted: int) -> list[Interval]:
    """Intervals that hold the ``wanted`` largest eigenvalues, or some more, and end in gaps of the spectrum."""
    parts, bound = tridiagonal(a), float(np.abs(a).sum(1).max()) * 1.01
    ranks = np.arange(min(len(a), wanted + SPARE + 1))
    low, high = np.full(len(ranks), -bound), np.full(len(ranks), bound)
    for _ in range(60):
        middle = (low + high) / 2
        exceeds = counts_above(*parts, middle) > ranks
        low, high = np.where(exceeds, middle, low), np.where(exceeds, high, middle)
    values = np.append(low, -bound) if len(ranks) == len(a) else low
    gaps = values[:-1] - values[1:]
    last = wanted + int(np.argmax(gaps[wanted - 1 :]))
    if gaps[last - 1] < 1e-12 * bound:
        # no gap worth the name, so everything is computed
        return [Interval(-bound, bound, len(a))]
    groups, found = [(0, last)], []
    while groups:
        first, end = groups.pop()
        within = gaps[first : end - 1]
        if len(within) and within.max() > max(1e-9 * bound, (values[first] - values[end - 1]) / 2):
            cut = first + int(np.argmax(within)) + 1
            groups += [(first, cut), (cut, end)]
            continue
        below = gaps[end - 1] / 2
        above = min(gaps[first - 1] / 2 if first else bound, max(below, values[first] - values[end - 1]))
        found.append(Interval(values[end - 1] - below, values[first] + above, end - first))
    return found


def _pairs_inside(a: np.ndarray, part: Interval) -> tuple[np.ndarray, np.ndarray]:
    size, (low, high, inside) = len(a), part
    centre, radius = (high + low) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (nodes + 1))
    y = np.random.default_rng(0).standard_normal((size, min(size, inside + max(4, inside // 2))))
    for _ in range(PASSES):
        solves = (w / 2 * radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - a, y) for t, w in zip(turns, weights))
        q = np.linalg.qr(sum(solves).real)[0]
        ritz, inner = np.linalg.eigh(q.T @ a @ q)
        y = q @ inner
        held = np.flatnonzero((ritz > low) & (ritz < high))
        off = np.linalg.norm(a @ y[:, held] - y[:, held] * ritz[held], axis=0)
        if len(held) == inside and off.max() < 1e-15 * size:
            break
    if len(held) != inside or off.max() > 1e-10:
        raise ArithmeticError(f"{len(held)} of {inside} eigenvectors found in an interval, residual {off.max(initial=0):.1e}")
    return ritz[held], y[:, held]


def leading_eigenpairs(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix (all, if it has fewer), falling, and unit eigenvectors as columns."""
    scale = float(np.abs(a).max(initial=0))
    wanted = min(wanted, len(a))
    if not scale:
        return np.zeros(wanted), np.eye(len(a))[:, :wanted]
    a = (a + a.T) / (2 * scale)
    found = [_pairs_inside(a, part) for part in intervals(a, wanted)]
    values, vectors = np.concatenate([v for v, _ in found]), np.concatenate([y for _, y in found], axis=1)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order] * scale, vectors[:, order]
