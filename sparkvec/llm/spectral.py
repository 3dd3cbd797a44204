"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar decomposition of ``a - shift * I`` tells the eigenvectors above the
shift from those below it: its orthogonal factor has the eigenvalues 1 and -1.
The two projectors that follow from it cut the space into invariant subspaces,
each of which is cut again until its matrix is diagonal.
"""

from __future__ import annotations

import numpy as np

#: Shifts that are tried in turn, in standard deviations of the eigenvalues from their mean.
_SHIFTS = (0.0, 0.13, -0.11, 0.31, -0.29, 0.53, -0.47, 0.71, -0.73, 0.97, -0.89)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix, by QR-based dynamically weighted Halley steps.

    ``low`` bounds the smallest singular value from below. Starting near the
    smallest one that doubles tell from zero, about seven steps bring it to 1.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), 1e-16
    for _ in range(20):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square**2)
        wide = np.sqrt(1 + root)
        first = wide + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * wide)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(n)]))
        step = second / third * x + (first - second / third) / np.sqrt(third) * (q[:n] @ q[n:].T)
        change = np.abs(step - x).max()
        x, low = step, min(low * (first + second * square) / (1 + third * square), 1.0 - 1e-16)
        if change < 1e-14:
            break
    return x


def _split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, the one with the larger eigenvalues first."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    for shift in _SHIFTS:
        factor = polar_factor(a - (mean + shift * spread) * np.eye(n))
        above = (factor + factor.T) / 4 + np.eye(n) / 2
        rank = round(float(np.trace(above)))
        if not 0 < rank < n:
            continue
        upper, _ = np.linalg.qr(above @ rng.standard_normal((n, rank)))
        upper, _ = np.linalg.qr(above @ upper)
        both, _ = np.linalg.qr(np.hstack([upper, rng.standard_normal((n, n - rank))]))
        lower = both[:, rank:]
        # An eigenvalue at the shift belongs to neither side: the cut fails and another shift is tried.
        if np.abs(lower.T @ a @ upper).max() <= 1e-13 * n * np.linalg.norm(a):
            return upper, lower
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors in columns), by falling eigenvalue."""
    rng = np.random.default_rng(0)
    size = np.linalg.norm(a)
    done, todo = [], [np.eye(len(a))]
    while todo:
        basis = todo.pop()
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        aside = np.abs(inner - np.diag(np.diag(inner))).max()
        parts = _split(inner, rng) if aside > 1e-16 * size else None
        if parts is None:
            done.append(basis)
        else:
            todo += [basis @ part for part in parts]
    vectors = np.hstack(done)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
