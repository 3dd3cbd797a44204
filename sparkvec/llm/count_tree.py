"""An R-tree over count vectors, for finding sets with a high Jaccard similarity.

A set becomes a point by hashing its members into ``AXES`` groups and counting
each group. Two sets share at most the sum, over the groups, of the smaller
count; a node's largest counts bound this for all points below it. What the
bound cannot rule out is verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

AXES = 128
FANOUT = 32


def least_overlap(left: int, right: np.ndarray, percent: int) -> np.ndarray:
    """Smallest intersection with which sets of these sizes reach ``percent``."""
    return -(-percent * (left + right) // (100 + percent))


def count_vectors(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The point of each set, given one array of hashes and each set's bounds in it."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    places = owner * AXES + (hashes[bounds[0] : bounds[-1]] % np.uint64(AXES)).astype(np.int64)
    return np.bincount(places, minlength=len(sizes) * AXES).reshape(-1, AXES).astype(np.int32)


class CountTree:
    """The points of some sets, packed by size."""

    def __init__(self, points: np.ndarray, percent: int) -> None:
        self.points, self.percent = points, percent
        self.sizes = points.sum(axis=1)
        self.order = np.lexsort((self.points[:, 0], self.sizes))
        levels = [(self.points[self.order], self.sizes[self.order])]
        while len(levels[-1][0]) > FANOUT:
            counts, sizes = levels[-1]
            firsts = np.arange(0, len(counts), FANOUT)
            levels.append((np.maximum.reduceat(counts, firsts), np.minimum.reduceat(sizes, firsts)))
        self.levels = levels

    def near(self, one: int) -> np.ndarray:
        """Every set that the bound allows to reach the similarity with set ``one``, itself included."""
        point, size = self.points[one], int(self.sizes[one])
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            counts, sizes = self.levels[depth]
            shared = np.minimum(counts[nodes], point).sum(axis=1)
            nodes = nodes[shared >= least_overlap(size, sizes[nodes], self.percent)]
            if depth:
                below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = below[below < len(self.levels[depth - 1][0])]
        return self.order[nodes]

    def with_partners(self, side: np.ndarray, across: bool) -> np.ndarray:
        """Sets that the bound allows to reach the similarity with another (of the other side, if ``across``)."""
        found = np.zeros(len(self.points), bool)
        for one in range(len(found)):
            near = self.near(one)
            found[one] = (side[near] != side[one]).any() if across else len(near) > 1
        return np.flatnonzero(found)


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets, as ascending arrays, share ``percent`` of their union."""
    if len(one) > len(other):
        one, other = other, one
    at = np.searchsorted(other, one)
    shared = int((other[np.minimum(at, len(other) - 1)] == one).sum())
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def spanning_links(hashes: np.ndarray, bounds: np.ndarray, percent: int, side: np.ndarray, across: bool) -> Iterator[tuple[int, int]]:
    """Similar pairs that connect all sets which similar pairs connect.

    A pair whose sets are connected already is not verified. With ``across``,
    only pairs of different sides count; pairs of one side are another task's.
    """
    tree = CountTree(count_vectors(hashes, bounds), percent)
    sets = np.split(hashes, bounds[1:-1])
    group = np.arange(len(sets))
    for one in range(len(group)):
        found = tree.near(one)
        found = found[(found < one) & (group[found] != group[one])]
        if across:
            found = found[side[found] != side[one]]
        while len(found):
            other = found[0]
            if similar(sets[one], sets[other], percent):
                yield one, int(other)
                group[group == group[other]] = group[one]
                found = found[group[found] != group[one]]
            else:
                found = found[1:]
