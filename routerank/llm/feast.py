"""The largest eigenvalues of a symmetric matrix and their eigenvectors, by contour integration.

The method is FEAST. The inertia of a shifted matrix tells how many eigenvalues lie above the shift,
which cuts the wanted part of the spectrum into intervals. Solving the matrix with complex shifts
around an interval projects vectors onto its eigenvectors, and a Rayleigh-Ritz step extracts them.
The counts also prove that none is missing.
"""

from __future__ import annotations

import numpy as np

NODES = 8
PER_INTERVAL = 24
MAX_RATIO = 8
CLOSE = 1e-6
MAX_ROUNDS = 40
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of a symmetric elimination.

    Where no diagonal entry is large enough, a block of two rows is the pivot. Such a block has one
    positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = len(rest)
        i = int(np.abs(np.diag(rest)).argmax())
        off = np.abs(rest - np.diag(np.diag(rest)))
        a, b = divmod(int(off.argmax()), size)
        if abs(rest[i, i]) >= _PIVOT * off[a, b]:
            if rest[i, i] == 0:
                return above  # nothing but zeros is left
            pivot, above = [i], above + int(rest[i, i] > 0)
        else:
            pivot, above = [a, b], above + 1
        others = np.delete(np.arange(size), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _cut(matrix: np.ndarray, low: float, high: float, at_least: int, at_most: int) -> float:
    """A shift between ``low`` and ``high`` with so many eigenvalues above it, if bisection finds one.

    Otherwise eigenvalues nearly coincide there, and the shift lies a little below them.
    """
    while high - low > CLOSE * high:
        middle = (low + high) / 2
        count = count_above(matrix, middle)
        if count < at_least:
            high = middle
        else:
            low = middle
            if count <= at_most:
                break
    return low


def _project(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """Apply the contour integral of the resolvent around the interval: Gauss-Legendre on a half circle."""
    centre, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(vectors)
    for node, weight in zip(*np.polynomial.legendre.leggauss(NODES)):
        turn = np.exp(1j * np.pi * (1 + node) / 2)
        shifted = (centre + radius * turn) * np.eye(len(matrix)) - matrix
        total += weight / 2 * (radius * turn * np.linalg.solve(shifted, vectors)).real
    return total


def _ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(vectors)[0]
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ inner


def interval_vectors(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Eigenvectors, one a column, of the ``count`` eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    width = min(size, count + count // 2 + 4)
    vectors = np.random.default_rng(0).standard_normal((size, width))
    scale, last = np.abs(matrix).sum(axis=1).max(), np.inf
    for _ in range(MAX_ROUNDS):
        values, vectors = _ritz(matrix, _project(matrix, vectors, low, high))
        inside = (values > low) & (values <= high)
        found = vectors[:, inside]
        worst = np.abs(matrix @ found - found * values[inside]).max(initial=0)
        # Rounding ends the progress; what is left then is as exact as the arithmetic.
        if inside.sum() == count and worst <= 1e-12 * scale and worst >= last / 2:
            return found
        last = worst
    raise ArithmeticError(f"{inside.sum()} of {count} eigenvectors found between {low} and {high}")


def largest_eigenpairs(matrix: np.ndarray, count: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` of the largest eigenvalues, falling, and their unit eigenvectors, one a column.

    Only eigenvalues above ``least`` times the largest row sum are found; ``least`` must be positive.
    """
    high = 1.01 * float(np.abs(matrix).sum(axis=1).max(initial=0))
    bottom = least * high
    count, done = min(count, count_above(matrix, bottom)), 0
    bases = [np.empty((len(matrix), 0))]
    while done < count:
        wanted = min(count - done, PER_INTERVAL)
        low = _cut(matrix, bottom, high, done + wanted, done + wanted + wanted // 4)
        # Over a wide interval the contour can't tell small eigenvalues from those below it.
        low = max(low, high / MAX_RATIO)
        above = count_above(matrix, low)
        if above > done:
            bases.append(interval_vectors(matrix, low, high, above - done))
        high, done = low, above
    values, vectors = _ritz(matrix, np.concatenate(bases, axis=1))
    return values[::-1][:count], vectors[:, ::-1][:, :count]
