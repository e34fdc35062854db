"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal, bisection on Sturm counts finds the leading
eigenvalues, and inverse iteration their vectors. All wanted values are treated at once.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps
# Eigenvalues closer than this share of the norm count as a cluster: their vectors are made orthogonal.
CLUSTER = 1e-3
ROUNDS = 6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit reflection vectors."""
    rest = np.array(matrix, np.float64)
    reflections = []
    for k in range(len(rest) - 2):
        column = rest[k + 1:, k].copy()
        size = np.linalg.norm(column)
        column[0] += size if column[0] >= 0 else -size
        length = np.linalg.norm(column)
        v = column / length if length else column
        reflections.append(v)
        below = rest[k + 1:, k + 1:]
        w = below @ v
        w -= (v @ w) * v
        below -= 2 * (np.outer(v, w) + np.outer(w, v))
        rest[k + 1:, k] -= 2 * v * (v @ rest[k + 1:, k])
    return np.diag(rest).copy(), np.diag(rest, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues are below each x: the negative pivots of the matrix less x."""
    least = EPSILON * EPSILON * max(float(np.abs(diagonal).max()), float(np.abs(off).max(initial=0)), np.finfo(float).tiny / EPSILON**2)
    pivot, count = np.ones_like(x), np.zeros(len(x), np.int64)
    for a, b in zip(diagonal, np.r_[0.0, off], strict=True):
        pivot = a - x - b * b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues, falling, by halving an interval around each."""
    reach = np.abs(np.r_[0.0, off]) + np.abs(np.r_[off, 0.0])
    low, high = np.full(wanted, (diagonal - reach).min()), np.full(wanted, (diagonal + reach).max())
    margin = EPSILON * len(diagonal) * np.maximum(np.abs(low), np.abs(high))
    low, high = low - margin, high + margin
    smaller = len(diagonal) - 1 - np.arange(wanted)
    while True:
        middle = (low + high) / 2
        open_ = (middle > low) & (middle < high) & (high - low > EPSILON * np.maximum(np.abs(low), np.abs(high)))
        if not open_.any():
            return middle
        above = count_below(diagonal, off, middle) <= smaller
        low, high = np.where(open_ & above, middle, low), np.where(open_ & ~above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (tridiagonal - shift) y = right for each shift and its column, with row exchanges."""
    size, y = len(diagonal), right.copy()
    upper = np.zeros((3, size, len(shifts)))
    here, beside = diagonal[0] - shifts, np.full(len(shifts), off[0] if size > 1 else 0.0)
    for i in range(size - 1):
        below = np.full(len(shifts), off[i]), diagonal[i + 1] - shifts, np.full(len(shifts), off[i + 1] if i + 2 < size else 0.0)
        swap = np.abs(below[0]) > np.abs(here)
        pivot = np.where(swap, below[0], here)
        pivot = np.where(np.abs(pivot) < least, least, pivot)
        upper[:, i] = pivot, np.where(swap, below[1], beside), np.where(swap, below[2], 0.0)
        factor = np.where(swap, here, below[0]) / pivot
        here = np.where(swap, beside, below[1]) - factor * upper[1, i]
        beside = np.where(swap, 0.0, below[2]) - factor * upper[2, i]
        y[i], y[i + 1] = np.where(swap, y[i + 1], y[i]), np.where(swap, y[i], y[i + 1])
        y[i + 1] -= factor * y[i]
    upper[0, -1] = np.where(np.abs(here) < least, least, here)
    y[-1] /= upper[0, -1]
    for i in range(size - 2, -1, -1):
        y[i] = (y[i] - upper[1, i] * y[i + 1] - (upper[2, i] * y[i + 2] if i + 2 < size else 0.0)) / upper[0, i]
    return y


def vectors_of(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of falling ``values`` as columns; those of a cluster are made orthogonal each round."""
    norm = float(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)) or 1.0
    cluster = np.cumsum(np.r_[0, -np.diff(values) > CLUSTER * norm])
    # Equal values get slightly different shifts, so that their solutions differ.
    shifts = values - np.arange(len(values)) * EPSILON * norm
    found = np.random.default_rng(0).uniform(0.5, 1.5, (len(diagonal), len(values)))
    for _ in range(ROUNDS):
        found = solve_shifted(diagonal, off, shifts, found, EPSILON * norm)
        found /= np.abs(found).max(axis=0)
        for j in range(len(values)):
            earlier = found[:, :j][:, cluster[:j] == cluster[j]]
            for _ in range(2):
                found[:, j] -= earlier @ (earlier.T @ found[:, j])
            found[:, j] /= np.linalg.norm(found[:, j])
    return found


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows."""
    wanted = min(wanted, len(matrix))
    if not wanted:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, off, reflections = tridiagonal(matrix)
    values = largest_values(diagonal, off, wanted)
    vectors = vectors_of(diagonal, off, values)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors.T
