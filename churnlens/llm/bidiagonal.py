"""Singular values and right singular vectors of a triangular matrix.

Householder reflections make the matrix bidiagonal, the differential qd
algorithm with shifts finds its singular values to high relative accuracy, and
twisted factorisations give the vectors.  The matrix has as many rows as a
vector has dimensions, whatever the size of the data.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
#: Squared singular values closer than this share of themselves have their vectors made orthogonal.
CLUSTER = 1e-7


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """v and b such that x - b v (v.x) is zero from its second entry on."""
    v = x.copy()
    size = np.linalg.norm(x)
    if size == 0 or len(x) == 1:
        return v, 0.0
    v[0] += np.copysign(size, v[0])
    return v, 2 / (v @ v)


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, float]]]:
    """Diagonal and superdiagonal of U' matrix V for a square matrix, and the reflectors whose product is V."""
    a, n, right = matrix.astype(np.float64), len(matrix), []
    for i in range(n):
        v, b = _reflector(a[i:, i])
        a[i:, i:] -= b * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            v, b = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= b * np.outer(a[i:, i + 1 :] @ v, v)
            right.append((v, b))
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One differential qd transform with a shift, and its smallest remainder; None if the shift is too large."""
    new_q, new_e, d, least = [], [], q[0] - shift, q[0] - shift
    for i, e_i in enumerate(e):
        if d < 0:
            return None
        top = d + e_i
        ratio = q[i + 1] / top if top > 0 else 1.0
        new_q.append(top)
        new_e.append(e_i * ratio)
        d = d * ratio - shift if top > 0 else q[i + 1] - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first.

    Shifts only ever add up, so that small values are as accurate as large ones.
    """
    found, parts = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, total = parts.pop()
        guess = 0.0
        while len(q) > 1:
            if e[-1] <= EPS**2 * (total + q[-1]) or q[-1] == 0 == e[-1]:
                found.append(total + q.pop())
                e.pop()
                guess = 0.0
                continue
            cut = next((i for i, x in enumerate(e[:-1]) if x <= EPS**2 * min(total + q[i], total + q[i + 1])), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], total))
                q, e, guess = q[cut + 1 :], e[cut + 1 :], 0.0
                continue
            step, shift = None, guess
            while step is None:
                step = _qd_step(q, e, shift)
                if step is None:
                    shift = shift / 4 if shift > EPS * total else 0.0
            q, e, least = step
            total += shift
            # The last remainder exceeds the smallest value by little once its neighbour has faded.
            guess = max(0.0, least - e[-1]) if e[-1] < least else least / 4
        found.append(total + q[0])
    return np.sort(found)[::-1]


class _Twisted:
    """B'B - value, factorised from both ends towards each index."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n, tiny = len(diagonal), EPS**2 * value
        d, l = diagonal**2, above / diagonal[:-1]
        self.down, self.up = np.zeros(n - 1), np.zeros(n - 1)
        self.first, self.last = np.zeros(n), np.zeros(n)  # pivots from the first and from the last row
        s = np.zeros(n)
        s[0] = -value
        for i in range(n - 1):
            self.first[i] = d[i] + s[i] or tiny
            self.down[i] = d[i] * l[i] / self.first[i]
            s[i + 1] = self.down[i] * l[i] * s[i] - value
        self.first[-1] = d[-1] + s[-1] or tiny
        p = d[-1] - value
        gap = np.zeros(n)
        gap[-1] = s[-1] + d[-1]
        self.last[-1] = p or tiny
        for i in range(n - 2, -1, -1):
            self.last[i + 1] = d[i] * l[i] ** 2 + p or tiny
            ratio = d[i] / self.last[i + 1]
            self.up[i] = l[i] * ratio
            p = p * ratio - value
            gap[i] = s[i] + p + value
        self.twist = int(np.abs(gap).argmin())
        self.gap = gap[self.twist] or tiny

    def solve(self, right: np.ndarray | None = None) -> np.ndarray:
        """A unit vector that the matrix takes to a multiple of ``right``, by default of the twist's unit vector."""
        k, n = self.twist, len(self.first)
        z = np.zeros(n) if right is None else right.copy()
        if right is None:
            z[k] = 1.0
        else:
            for i in range(k):
                z[i + 1] -= self.down[i] * z[i]
            for i in range(n - 2, k - 1, -1):
                z[i] -= self.up[i] * z[i + 1]
            z[:k] /= self.first[:k]
            z[k + 1 :] /= self.last[k + 1 :]
            z[k] /= self.gap
        for i in range(k - 1, -1, -1):
            z[i] -= self.down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] -= self.up[i] * z[i]
        return z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, largest first, and the vectors of the first ``most`` that aren't zero, as columns."""
    n = len(matrix)
    diagonal, above, right = bidiagonalize(matrix)
    values = squared_singular_values(diagonal, above)
    rank = int((values > (n * EPS) ** 2 * values[0]).sum())
    diagonal[diagonal == 0] = EPS * np.sqrt(values[0]) / n
    draw, vectors = np.random.default_rng(0), np.zeros((n, min(most, rank)))
    for j in range(vectors.shape[1]):
        close = np.flatnonzero(values[:j] - values[j] <= CLUSTER * values[j])
        factors = _Twisted(diagonal, above, values[j])
        if not len(close):
            vectors[:, j] = factors.solve()
            continue
        z, others = draw.normal(size=n), vectors[:, close]
        for _ in range(4):
            for _ in range(2):
                z -= others @ (others.T @ z)
            z = factors.solve(z / np.linalg.norm(z))
        for _ in range(2):
            z -= others @ (others.T @ z)
            z /= np.linalg.norm(z)
        vectors[:, j] = z
    for i in range(len(right) - 1, -1, -1):
        v, b = right[i]
        vectors[i + 1 :] -= b * np.outer(v, v @ vectors[i + 1 :])
    return values, vectors
