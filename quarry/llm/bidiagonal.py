"""Singular values and right singular vectors of a small square matrix, accurate to the last digits.

Householder reflections bring the matrix to bidiagonal form. Its singular values are found by the
differential quotient-difference algorithm with shifts (dqds), which only adds and divides positive numbers
and so keeps small values as accurate as large ones. A vector follows from each value by two factorisations
of the shifted matrix, from the top and from the bottom, joined ("twisted") where the residual is smallest.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, upper side diagonal ``b`` and orthogonal ``v`` with ``matrix = u @ B(a, b) @ v.T``."""
    work, n = np.array(matrix, float), len(matrix)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection turns ``x`` into a multiple of the first axis; zero if nothing is to be done."""
        y = x.copy()
        y[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(y)
        return y / size if size and np.any(x[1:]) else np.zeros(len(x))

    for k in range(n - 1):
        h = reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(h, h @ work[k:, k:])
        h = reflector(work[k, k + 1 :])
        work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ h, h)
        v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return np.diag(work).copy(), np.diag(work, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transformation, or nothing if the shift exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, side in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + side)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(side * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix, largest first."""
    found, todo = [], [(list(a * a), list(b * b), 0.0)]
    while todo:
        q, e, shifted = todo.pop()
        cut = next((i for i, side in enumerate(e) if side <= EPS * EPS * (shifted + max(q[i], q[i + 1])) or side < 1e-300), None)
        if len(q) == 1:
            found.append(q[0] + shifted)
        elif cut is not None:
            todo += [(q[: cut + 1], e[:cut], shifted), (q[cut + 1 :], e[cut + 1 :], shifted)]
        else:
            if q[0] < q[-1]:  # small values come out last
                q, e = q[::-1], e[::-1]
            # The smaller eigenvalue of the last two rows is near the smallest value, often a little above it.
            half = (q[-2] + e[-1] + q[-1]) / 2
            shift = q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0)))
            for part in (1, 0.9, 0.25, 0):
                after = _sweep(q, e, part * shift)
                if after:
                    break
            todo.append((*after, shifted + part * shift))
    return np.sort(np.array(found))[::-1]


class Twisted:
    """Factorisation of ``B.T @ B - value``, joined in the row where that is closest to singular."""

    def __init__(self, a: np.ndarray, b: np.ndarray, value: float) -> None:
        n, tiny = len(a), EPS * EPS * max(np.max(a * a), 1e-280)
        diagonal = np.maximum(a * a, tiny)
        side = b * np.sign(np.where(a[:-1] == 0, 1, a[:-1])) / np.sqrt(diagonal[:-1])
        safe = lambda x: x if abs(x) > tiny else tiny
        s, p, top, bottom = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
        self.down, self.up = np.zeros(n - 1), np.zeros(n - 1)
        s[0], p[-1] = -value, diagonal[-1] - value
        for i in range(n - 1):
            top[i] = safe(s[i] + diagonal[i])
            self.down[i] = diagonal[i] * side[i] / top[i]
            s[i + 1] = self.down[i] * side[i] * s[i] - value
        for i in range(n - 2, -1, -1):
            bottom[i + 1] = safe(diagonal[i] * side[i] ** 2 + p[i + 1])
            ratio = diagonal[i] / bottom[i + 1]
            self.up[i] = side[i] * ratio
            p[i] = p[i + 1] * ratio - value
        joint = s + p + value
        self.row = int(np.argmin(np.abs(joint)))
        self.pivots = np.r_[top[: self.row], safe(joint[self.row]), bottom[self.row + 1 :]]

    def solve(self, x: np.ndarray) -> np.ndarray:
        x, r, n = x.copy(), self.row, len(x)
        for i in range(r):
            x[i + 1] -= self.down[i] * x[i]
        for i in range(n - 2, r - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        x /= self.pivots
        for i in range(r - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(r, n - 1):
            x[i + 1] -= self.up[i] * x[i]
        return x / np.linalg.norm(x)


def _block_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit vectors, one per column, for squared singular ``values`` of a matrix without zeros beside the diagonal."""
    out, rng = np.zeros((len(a), len(values))), np.random.default_rng(0)
    for j, value in enumerate(values):
        factors = Twisted(a, b, value)
        # Values that almost agree don't determine their vectors, only the space these span.
        close = out[:, :j][:, np.abs(values[:j] - value) <= 1e-3 * value]
        x = np.eye(len(a))[factors.row] if not close.shape[1] else rng.standard_normal(len(a))
        for _ in range(4 if close.shape[1] else 2):
            x = factors.solve(x - close @ (close.T @ x))
        for _ in range(2):
            x -= close @ (close.T @ x)
            x /= np.linalg.norm(x)
        out[:, j] = x
    return out


def largest_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` squared singular values of a square matrix, largest first, and their right vectors as columns.

    Values that are zero but for rounding are left out.
    """
    scale = np.max(np.abs(matrix), initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    a, b, v = bidiagonal(matrix / scale)
    cuts = np.flatnonzero(np.abs(b) <= EPS * (np.abs(a[:-1]) + np.abs(a[1:]))) + 1
    values, vectors = [], []
    for i, j in zip([0, *cuts], [*cuts, len(a)]):
        own = squared_singular_values(a[i:j], b[i : j - 1])
        own = own[own > 0]
        values.append((own, i, j))
    largest = max(own[0] for own, _, _ in values if len(own))
    least = np.sort(np.concatenate([own for own, _, _ in values]))[::-1][:most][-1]
    for k, (own, i, j) in enumerate(values):
        own = own[(own >= least) & (own > (len(a) * EPS) ** 2 * largest)]
        found = np.zeros((len(a), len(own)))
        if len(own):
            found[i:j] = _block_vectors(a[i:j], b[i : j - 1], own)
        values[k], vectors = own, [*vectors, found]
    values, vectors = np.concatenate(values), np.concatenate(vectors, axis=1)
    order = np.argsort(-values, kind="stable")[:most]
    return values[order] * scale**2, v @ vectors[:, order]
