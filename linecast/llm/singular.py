"""The largest singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal. The differential quotient-difference algorithm with shifts (dqds) finds
the squared singular values to full relative accuracy, as it never subtracts anything but the shift, and every
shift here is a proven lower bound. Twisted factorisations then give each vector directly from its value.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, superdiagonal, turn)`` with ``matrix = U @ B @ turn.T`` for some orthogonal U."""
    rest, size = matrix.astype(np.float64).copy(), len(matrix)
    turn = np.eye(size)
    for k in range(size):
        below = _reflector(rest[k:, k])
        rest[k:] -= np.outer(below, 2 * below @ rest[k:])
        if k < size - 2:
            right = _reflector(rest[k, k + 1:])
            rest[:, k + 1:] -= np.outer(2 * rest[:, k + 1:] @ right, right)
            turn[:, k + 1:] -= np.outer(2 * turn[:, k + 1:] @ right, right)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), turn


def _reflector(vector: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``vector`` into the first axis; zeros if there is nothing to turn."""
    largest = np.abs(vector).max()
    if largest == 0:
        return np.zeros(len(vector))
    mirror = vector / largest
    mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
    return mirror / np.linalg.norm(mirror)


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One dqds step: the new ``q`` and ``e``, and the lower bound for the next smallest value that its divisors give."""
    d, inverse, new_q, new_e = q[0] - shift, 0.0, [], []
    for i, rest in enumerate(e):
        inverse += 1 / d if d > 0 else np.inf
        new_q.append(d + rest)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] > 0 else 1.0
        new_e.append(rest * ratio)
        d = d * ratio - shift
    inverse += 1 / d if d > 0 else np.inf
    return [*new_q, d], new_e, 1 / inverse


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, largest first."""
    top = max(float((diagonal ** 2).max(initial=0)), float((above ** 2).max(initial=0)))
    if top == 0:
        return np.zeros(len(diagonal))
    q = np.maximum(diagonal ** 2 / top, EPS ** 4).tolist()
    e = (above ** 2 / top).tolist()
    moved, found = 0.0, []
    while q:
        if not e or e[-1] <= EPS * EPS * (moved + q[-1]) or q[-1] <= 0:
            found.append(moved + max(q.pop(), 0.0))
            e = e[:-1]
            continue
        # The unshifted step bounds the smallest value from below; a hair less keeps everything positive.
        q, e, bound = _transform(q, e, 0.0)
        shift = bound * (1 - 1e-10)
        if shift > EPS * (moved + min(q)):
            shifted = _transform(q, e, shift)
            if min(shifted[0]) >= 0:
                q, e, moved = shifted[0], shifted[1], moved + shift
    return np.sort(np.array(found))[::-1] * top


def _twisted(diagonal: np.ndarray, beside: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both factorisations of a tridiagonal matrix minus ``value``, and the pivot where they would meet at each row."""
    size, tiny = len(diagonal), max(EPS ** 2 * np.abs(diagonal).max(), 1e-300)
    down, up = diagonal - value, diagonal - value
    for i in range(1, size):
        down[i] -= beside[i - 1] ** 2 / (down[i - 1] or tiny)
        j = size - 1 - i
        up[j] -= beside[j] ** 2 / (up[j + 1] or tiny)
    meet = down + up - (diagonal - value)
    return np.where(down == 0, tiny, down), np.where(up == 0, tiny, up), meet


def _vector(beside: np.ndarray, down: np.ndarray, up: np.ndarray, at: int) -> np.ndarray:
    """The unit vector of the factorisation that is twisted at row ``at``."""
    out = np.zeros(len(down))
    out[at] = 1
    for i in range(at - 1, -1, -1):
        out[i] = -beside[i] * out[i + 1] / down[i]
    for i in range(at, len(down) - 1):
        out[i + 1] = -beside[i] * out[i] / up[i + 1]
    out /= np.abs(out).max()
    return out / np.linalg.norm(out)


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``(squares, vectors)``: all squared singular values, largest first, and the first ``count`` vectors as columns.

    Of equal singular values, any orthonormal vectors are given.
    """
    diagonal, above, turn = bidiagonalise(matrix)
    squares = squared_singular_values(diagonal, above)
    line = diagonal ** 2 + np.append(0, above ** 2)
    beside = diagonal[:-1] * above
    vectors = np.zeros((len(matrix), min(count, len(matrix))))
    for k in range(vectors.shape[1]):
        down, up, meet = _twisted(line, beside, squares[k])
        best, longest = None, 0.0
        # The smallest pivot gives the vector; equal values need another twist for what earlier vectors leave over.
        for at in np.argsort(np.abs(meet), kind="stable"):
            found = _vector(beside, down, up, at)
            for _ in range(2):
                found = found - vectors[:, :k] @ (vectors[:, :k].T @ found)
            rest = np.linalg.norm(found)
            if rest > longest:
                best, longest = found / rest, rest
            if longest > 0.5:
                break
        vectors[:, k] = best
    return squares, turn @ vectors
