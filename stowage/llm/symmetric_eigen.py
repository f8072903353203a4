"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal.  Counting sign changes in its Sturm
sequence tells how many eigenvalues lie below a number, so bisection finds the leading ones.
Inverse iteration gives their vectors; those of a cluster of close eigenvalues are made
orthogonal to each other after every step.
"""

from __future__ import annotations

import numpy as np

TINY = np.finfo(float).tiny
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that made it."""
    a = np.array(matrix, float)
    n, reflections = len(a), []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length > 0:
            v[0] += length if v[0] >= 0 else -length
            v /= np.linalg.norm(v)
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            p -= (v @ p) * v
            rest -= 2 * (np.outer(v, p) + np.outer(p, v))
            a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1:, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each bound."""
    squares = np.concatenate(([0.0], off * off))
    least = TINY * max(1.0, squares.max())
    q, below = np.ones(len(bounds)), np.zeros(len(bounds), int)
    for d, square in zip(diagonal, squares, strict=True):
        q = d - bounds - square / q
        q = np.where(np.abs(q) < least, -least, q)  # a zero counts as below
        below += q < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues, falling, by bisection of the range that holds all."""
    reach = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
    n, count = len(diagonal), min(most, len(diagonal))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    slack = EPS * max(np.abs(low[0]), np.abs(high[0])) + TINY
    low, high = low - slack, high + slack
    wanted = n - np.arange(count)  # so many eigenvalues lie below anything above the k-th largest
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        over = count_below(diagonal, off, middle) >= wanted
        low, high = np.where(over, low, middle), np.where(over, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = b`` for a tridiagonal ``T`` by elimination with row exchanges."""
    n = len(diagonal)
    least = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) + TINY
    rows, x = np.zeros((n, 3)), np.array(b, float)
    now = np.array([diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0])
    for k in range(n - 1):
        below = np.array([off[k], diagonal[k + 1] - shift, off[k + 1] if k + 2 < n else 0.0])
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(now[0]) < least:
            now[0] = least
        factor = below[0] / now[0]
        rows[k] = now
        x[k + 1] -= factor * x[k]
        now = np.array([below[1] - factor * now[1], below[2] - factor * now[2], 0.0])
    rows[-1] = now if abs(now[0]) >= least else (least, 0.0, 0.0)
    for k in range(n - 1, -1, -1):
        if k + 1 < n:
            x[k] -= rows[k, 1] * x[k + 1]
        if k + 2 < n:
            x[k] -= rows[k, 2] * x[k + 2]
        x[k] /= rows[k, 0]
        if abs(x[k]) > 1e150:  # only the direction matters
            x /= abs(x[k])
    return x


def leading_eigenpairs(matrix: np.ndarray, most: int, steps: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    if not len(matrix):
        return np.zeros(0), np.zeros((0, 0))
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_values(diagonal, off, most)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    vectors = np.random.default_rng(1).standard_normal((len(diagonal), len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            first = k  # a new cluster begins
        for _ in range(steps):
            x = solve_shifted(diagonal, off, value, vectors[:, k] / np.linalg.norm(vectors[:, k]))
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
            vectors[:, k] = x / np.linalg.norm(x)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors
