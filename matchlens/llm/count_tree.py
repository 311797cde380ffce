"""An R-tree over count vectors, for finding pairs of sets that may overlap enough.

A set's elements are hashed into groups; the numbers per group are its point.  Two sets share
at most the sum, over the groups, of the smaller number.  With a node's largest number per
group in place of a point, the same sum bounds the overlap with every set below the node.

Counts take one byte.  What a set has beyond 255 in its groups is its excess; two sets share at most
the smaller excess on top of the sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Children of a node, pairs tested at once, and the most pairs found at once.
FANOUT, AT_ONCE, MOST_FOUND = 16, 1 << 14, 1 << 19


def _ordered(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows in an order in which neighbours lie close: halves split at the median of the widest coordinate."""
    if len(rows) <= FANOUT:
        return rows
    own = points[rows]
    rows = rows[np.argsort(own[:, np.ptp(own, axis=0).argmax()], kind="stable")]
    half = FANOUT * max(1, len(rows) // (2 * FANOUT))
    return np.concatenate([_ordered(points, rows[:half]), _ordered(points, rows[half:])])


class CountTree:
    def __init__(self, points: np.ndarray, excess: np.ndarray, percent: int):
        """``points`` has a row of counts per set; two sets link from a Jaccard similarity of ``percent`` on."""
        self.percent, self.order = percent, _ordered(points, np.arange(len(points)))
        self.points, self.excess, self.sizes = points, excess, points.sum(1, dtype=np.int64) + excess
        self.levels = [(points[self.order], excess[self.order], self.sizes[self.order])]
        while len(self.levels[-1][2]) > FANOUT:
            corners, most, least = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.maximum.reduceat(most, starts),
                                np.minimum.reduceat(least, starts)))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of rows (the first smaller) that the bound lets through."""
        found = [(row[row < other], other[row < other]) for row, other in self.near(np.arange(len(self.points)))]
        return tuple(np.concatenate(x) for x in zip(*found))

    def near(self, searched: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The searched rows with every row that the bound lets through, themselves included.

        They come in parts of bounded size, since among near copies every row is close to every other.
        """
        top = len(self.levels) - 1
        width = len(self.levels[top][2])
        step = max(1, min(AT_ONCE // width, MOST_FOUND // len(self.points)))
        for first in range(0, len(searched), step):
            rows = searched[first:first + step]
            row, node = np.repeat(rows, width), np.tile(np.arange(width), len(rows))
            for level in range(top, -1, -1):
                row, node = self._close(level, row, node)
                if level:
                    row = np.repeat(row, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    there = node < len(self.levels[level - 1][2])
                    row, node = row[there], node[there]
            yield row, self.order[node]

    def _close(self, level: int, row: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        corners, most, least = self.levels[level]
        keep = np.empty(len(row), bool)
        for i in range(0, len(row), AT_ONCE):
            r, k = row[i:i + AT_ONCE], node[i:i + AT_ONCE]
            shared = most_shared(self.points[r], corners[k], self.excess[r], most[k])
            keep[i:i + AT_ONCE] = may_link(shared, self.sizes[r], least[k], self.percent)
        return row[keep], node[keep]


def most_shared(left: np.ndarray, right: np.ndarray, excess: np.ndarray, other_excess: np.ndarray) -> np.ndarray:
    """The most elements that sets with these counts can share, row by row."""
    return np.minimum(left, right).sum(1, dtype=np.int64) + np.minimum(excess, other_excess)


def may_link(shared: np.ndarray, size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that share so many elements have the Jaccard similarity ``percent`` or more."""
    return (100 + percent) * shared.astype(np.int64) >= percent * (size + other)
