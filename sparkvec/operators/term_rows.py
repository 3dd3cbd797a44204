"""Sparse vectors of a block, compared by cosine with those of another block.

A few common terms make up nearly all pairs of rows that share a term. They are
held as a narrow matrix, so that one matrix product covers them. The other
terms are matched entry by entry, and few pairs share any.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from sparkvec.operators import kernels as K

COMMON_TERMS = 128
# Pairs measured exactly at a time.
EXACT_PAIRS = 1 << 18
# Above every term index, so that (row, term) packs into one key.
_TERM_SPAN = 1 << 32


def ranges(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``first[i], first[i] + 1, ...``, ``size[i]`` of them for each ``i``, and their ``i``."""
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) + np.repeat(first - (np.cumsum(size) - size), size), of


class TermRows:
    """The vectors that have a cosine, at the positions ``at``; each cell holds the indices, then their values."""

    def __init__(self, vectors: pd.Series, common: np.ndarray | None = None):
        cells = [np.asarray(v if v is not None else [], dtype=np.float64) for v in vectors]
        size = np.array([len(v) // 2 for v in cells], dtype=np.int64)
        none = [np.zeros(0)]
        term = np.concatenate(none + [v[:n] for v, n in zip(cells, size)]).astype(np.int64)
        value = np.concatenate(none + [v[n:] for v, n in zip(cells, size)])
        row = np.repeat(np.arange(len(size)), size)
        square = K.sequential_group_sums(row, value * value, len(size))
        self.at = np.flatnonzero(square > 0)
        self.square = square[self.at]
        kept = square[row] > 0
        self.term, self.value = term[kept], value[kept]
        self.start = np.r_[0, np.cumsum(size[self.at])]
        self.row = np.repeat(np.arange(len(self.at)), size[self.at])
        self.key = self.row * _TERM_SPAN + self.term
        self.unit = (self.value / np.sqrt(self.square)[self.row]).astype(np.float32)
        # More than the rounding error of a single-precision sum over the terms of a vector.
        self.slack = (size.max(initial=0) + 64) * 2.0**-23
        # Without negative values, a sum of products is 0 only if all of them are.
        self.zero_is_exact = bool((self.value >= 0).all())

        if common is None:
            terms, rows = np.unique(self.term, return_counts=True)
            common = np.sort(terms[np.argsort(-rows, kind="stable")[:COMMON_TERMS]])
        self.common = common
        place = np.searchsorted(common, self.term)
        self.rare = np.r_[common, -1][place] != self.term
        self.matrix = np.zeros((len(self.at), len(common)), dtype=np.float32)
        self.matrix[self.row[~self.rare], place[~self.rare]] = self.unit[~self.rare]

    def others(self, vectors: pd.Series) -> TermRows:
        return TermRows(vectors, self.common)

    def similarity(self, tile: slice, others: TermRows) -> np.ndarray:
        """Cosine of each row of a tile with each of the others, in single precision."""
        found = self.matrix[tile] @ others.matrix.T
        end = min(tile.stop, len(self.at))
        own = self.start[tile.start] + np.flatnonzero(self.rare[self.start[tile.start] : self.start[end]])
        own = own[np.argsort(self.term[own])]
        rare = np.flatnonzero(others.rare)
        first = np.searchsorted(self.term[own], others.term[rare])
        entry, of = ranges(first, np.searchsorted(self.term[own], others.term[rare], side="right") - first)
        entry, of = own[entry], rare[of]
        np.add.at(found.reshape(-1), (self.row[entry] - tile.start) * found.shape[1] + others.row[of], self.unit[entry] * others.unit[of])
        return found

    def products(self, rows: np.ndarray, others: TermRows, cols: np.ndarray) -> np.ndarray:
        """Exact inner products of the pairs ``rows[i], cols[i]``, summed by ascending term."""
        parts = [np.zeros(0)]
        for s in range(0, len(rows), EXACT_PAIRS):
            r, c = rows[s : s + EXACT_PAIRS], cols[s : s + EXACT_PAIRS]
            entry, pair = ranges(self.start[r], self.start[r + 1] - self.start[r])
            key = c[pair] * _TERM_SPAN + self.term[entry]
            at = np.minimum(np.searchsorted(others.key, key), len(others.key) - 1)
            both = np.flatnonzero(others.key[at] == key)
            parts.append(K.sequential_group_sums(pair[both], self.value[entry[both]] * others.value[at[both]], len(r)))
        return np.concatenate(parts)
