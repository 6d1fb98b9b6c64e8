"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST).

A contour integral of the resolvent projects onto the eigenvectors whose
eigenvalues it encloses. Quadrature turns the integral into a few solves with
complex shifts, which filter a block of vectors; a Rayleigh-Ritz step in the
filtered space gives eigenpairs. The signs of the pivots of a shifted
factorisation (the matrix's inertia) tell how many eigenvalues the interval
holds, so none can be missed.
"""

from __future__ import annotations

import numpy as np

NODES = 16  # quadrature points on the upper half of the contour
ROUNDS = 60


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``."""
    a = np.array(a, dtype=float)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            a[k + 1:] -= np.outer(2 / size * v, v @ a[k + 1:])
            a[:, k + 1:] -= np.outer(a[:, k + 1:] @ v, 2 / size * v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    pivot, above = 1.0, 0
    for d, s in zip(diagonal, [0.0, *squares]):
        pivot = d - shift - s / pivot
        pivot = pivot or -1e-300
        above += pivot > 0
    return above


def largest_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Equal eigenvalues are found together, whatever their number. Each
    eigenvector's largest entry is positive.
    """
    size, bound = len(a), float(np.abs(a).sum(axis=1).max(initial=0)) or 1.0
    parts = tridiagonal(a)
    count = min(count, size)
    if not count:
        return np.empty(0), np.empty((size, 0))

    def eigenvalue(n: int) -> float:  # the n-th largest, by bisection
        low, high = -bound, bound
        while high - low > 1e-14 * bound:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(*parts, middle) >= n else (low, middle)
        return low

    inside, last = count, eigenvalue(count)
    while inside < size and last - (after := eigenvalue(inside + 1)) <= 1e-10 * bound:
        inside, last = inside + 1, after
    cut = (last + after) / 2 if inside < size else -1.5 * bound
    centre, radius = (1.5 * bound + cut) / 2, (1.5 * bound - cut) / 2

    angles, weights = np.polynomial.legendre.leggauss(NODES)
    shifts = radius * np.exp(0.5j * np.pi * (1 + angles))
    block = np.random.default_rng(0).standard_normal((size, min(size, 2 * inside + 8)))
    for _ in range(ROUNDS):
        block = sum(w * (s * np.linalg.solve((centre + s) * np.eye(size) - a, block)).real
                    for w, s in zip(weights, shifts))
        basis = np.linalg.qr(block)[0]
        values, turns = np.linalg.eigh(basis.T @ a @ basis)
        block = basis @ turns
        found = np.flatnonzero(values > cut)[::-1]
        error = np.abs(a @ block[:, found] - block[:, found] * values[found]).max(initial=0)
        if len(found) == inside and error <= 1e-14 * np.sqrt(size) * bound:
            vectors = block[:, found[:count]]
            signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
            return values[found[:count]], vectors * signs
    raise ArithmeticError(f"{inside} eigenvalues lie above {cut}, {len(found)} were found to within {error}")
