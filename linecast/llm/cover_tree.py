"""Cover trees that assign whole groups of points to their nearest centre.

Every node has a point and a radius that covers all points below it. Its children lie more than half that radius
apart and each covers half of it. The points below a node stand side by side in one order, so differences of cumulative sums
give the sum of any subtree.
"""

from __future__ import annotations

import numpy as np

LEAF_POINTS = 8
CENTRE, RADIUS, LOW, HIGH, CHILD, CHILDREN = range(6)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres; exact for whole numbers while squares stay below 2**53."""
    return np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0)


class CoverTree:
    """A tree over the rows of ``points`` (doubles)."""

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: np.ndarray):
        self._points, self._order, self._nodes = points, order, nodes
        self._sums = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(points[order], axis=0)])

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        far = np.sqrt(squared_distances(points, points))
        order, nodes, at = np.arange(len(points)), [[0, 0, 0, len(points), 0, 0]], 0
        while at < len(nodes):
            centre, _, low, high, _, _ = nodes[at]
            rows = order[low:high]
            radius = nodes[at][RADIUS] = float(far[centre, rows].max())
            if len(rows) > LEAF_POINTS and radius > 0:
                nodes[at][CHILD], left, parts = len(nodes), rows, []
                while len(left):
                    near = far[centre, left] <= radius / 2
                    parts.append(left[near])
                    nodes.append([centre, 0, low, low + len(parts[-1]), 0, 0])
                    low, left = low + len(parts[-1]), left[~near]
                    centre = left[0] if len(left) else centre
                order[nodes[at][LOW]:high] = np.concatenate(parts)
                nodes[at][CHILDREN] = len(parts)
            at += 1
        return cls(points, order, np.array(nodes, np.float64))

    def to_bytes(self) -> bytes:
        return np.concatenate([self._order.astype(np.float64), self._nodes.ravel()]).tobytes()

    @classmethod
    def from_bytes(cls, points: np.ndarray, data: bytes) -> CoverTree:
        numbers = np.frombuffer(data, np.float64)
        return cls(points, numbers[:len(points)].astype(np.int64), numbers[len(points):].reshape(-1, 6))

    def _decide(self, centres: np.ndarray):
        """Yield ``(low, high, nearest centre)`` of subtrees that have one nearest centre, then of single points.

        A subtree goes to its middle's nearest centre as a whole if the second nearest is farther by more than
        the subtree's diameter. Equal distances go to the centre with the lower index.
        """
        front, single = np.zeros(1, np.int64), []
        while len(front):
            nodes = self._nodes[front]
            squares = squared_distances(self._points[nodes[:, CENTRE].astype(np.int64)], centres)
            best = squares.argmin(1)
            nearest = np.sqrt(squares[np.arange(len(best)), best])
            squares[np.arange(len(best)), best] = np.inf
            second = np.sqrt(squares.min(1))
            whole = second - nearest > 2 * nodes[:, RADIUS] + 1e-9 * (1 + nearest)
            low, high = nodes[:, LOW].astype(np.int64), nodes[:, HIGH].astype(np.int64)
            yield low[whole], high[whole], best[whole]
            leaf = ~whole & (nodes[:, CHILDREN] == 0)
            single += [np.arange(a, b) for a, b in zip(low[leaf], high[leaf])]
            inner = nodes[~whole & ~leaf]
            front = np.concatenate([np.arange(n[CHILD], n[CHILD] + n[CHILDREN], dtype=np.int64) for n in inner]
                                   or [np.zeros(0, np.int64)])
        if single:
            at = np.concatenate(single)
            yield at, at + 1, squared_distances(self._points[self._order[at]], centres).argmin(1)

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Each point's nearest centre."""
        found = np.zeros(len(self._order), np.int64)
        for low, high, best in self._decide(centres):
            counts = high - low
            at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            found[self._order[at]] = np.repeat(best, counts)
        return found

    def sums(self, centres: np.ndarray) -> np.ndarray:
        """Per centre, the sum of the points nearest to it, and in a last column their number."""
        total = np.zeros((len(centres), self._points.shape[1] + 1))
        for low, high, best in self._decide(centres):
            np.add.at(total, best, np.column_stack([self._sums[high] - self._sums[low], high - low]))
        return total
