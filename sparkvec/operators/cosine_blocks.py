"""Cosine neighbours of a block of queries, whose candidates come a few thousand at a time.

A product in single precision shows which pairs can still matter. Only these
are measured exactly, in the order of summation of the Spark expressions, so
results equal those of a single search, ties included. Memory depends on the
number of queries in the block, not on the number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from sparkvec.operators import kernels as K
from sparkvec.operators.term_rows import TermRows

QUERY_TILE = 1024
CANDIDATE_TILE = 4096


class DenseRows:
    """The vectors that have a cosine, at the positions ``at``, ready to be compared with others."""

    #: Whether pairs of similarity 0 in single precision are at distance 1 exactly.
    zero_is_exact = False

    def __init__(self, vectors: pd.Series, dims: int):
        m = K.to_matrix(vectors, dims)
        square = K.fold_rows(m)
        self.at = np.flatnonzero(square > 0)
        self.square, m = square[self.at], m[self.at]
        self.units = (m / np.sqrt(self.square)[:, None]).astype(np.float32)
        self.by_dim = np.ascontiguousarray(m.T)
        # More than the rounding error of a single-precision product of unit vectors.
        self.slack = (dims + 64) * 2.0**-23

    def others(self, vectors: pd.Series) -> DenseRows:
        return DenseRows(vectors, len(self.by_dim))

    def similarity(self, tile: slice, others: DenseRows) -> np.ndarray:
        """Cosine of each row of a tile with each of the others, in single precision."""
        return self.units[tile] @ others.units.T

    def products(self, rows: np.ndarray, others: DenseRows, cols: np.ndarray) -> np.ndarray:
        """Exact inner products of the pairs ``rows[i], cols[i]``."""
        dot = np.zeros(len(rows))
        for a, b in zip(self.by_dim, others.by_dim):
            dot += a[rows] * b[cols]
        return dot


class CosineBlock:
    """Queries with their ``k`` nearest candidates so far, or, without ``k``, with all closer than ``radius``."""

    def __init__(self, ids: pd.Series, rows: DenseRows | TermRows, k: int | None, radius: float | None = None, *,
                 exclude_self: bool = False, upper_pairs: bool = False, conditions: list[tuple[str, np.ndarray]] = ()):
        self.rows, self.k, self.radius = rows, k, radius
        self.exclude_self, self.upper_pairs = exclude_self, upper_pairs
        every, at = ids.to_numpy(np.int64), rows.at
        self.ids, self.unmeasured = every[at], np.delete(every, at)
        self.conditions = [(kind, values[at]) for kind, values in conditions]
        if k is not None:
            self.near = np.full((len(at), k), np.inf)
            self.near_ids = np.zeros((len(at), k), dtype=np.int64)
            self.first_ids = self.first_undefined = np.zeros(0, dtype=np.int64)

    def meet(self, ids: pd.Series, vectors: pd.Series, conditions: list[np.ndarray] = ()) -> Iterator[pd.DataFrame]:
        """Take more candidates in; a block with a radius gives the matches among them."""
        by_id = np.argsort(ids.to_numpy(np.int64))
        for s in range(0, len(ids), CANDIDATE_TILE):
            part = by_id[s : s + CANDIDATE_TILE]
            every = ids.iloc[part].to_numpy(np.int64)
            others = self.rows.others(vectors.iloc[part])
            at = others.at
            if self.k is not None:
                # One more than k, as a query may have to leave itself out.
                self.first_ids = np.sort(np.r_[self.first_ids, every])[: self.k + 1]
                self.first_undefined = np.sort(np.r_[self.first_undefined, np.delete(every, at)])[: self.k + 1]
            if len(at) == 0 or self.k == 0:
                continue
            zero_is_exact = self.rows.zero_is_exact and others.zero_is_exact
            for a in range(0, len(self.ids), QUERY_TILE):
                tile = slice(a, a + QUERY_TILE)
                rows, cols = self._candidates(tile, self.rows.similarity(tile, others), zero_is_exact)
                keep = np.ones(len(rows), dtype=bool)
                if self.exclude_self:
                    keep &= self.ids[tile][rows] != every[at][cols]
                if self.upper_pairs:
                    keep &= self.ids[tile][rows] < every[at][cols]
                for (kind, asked), held in zip(self.conditions, conditions):
                    x, y = asked[tile][rows], held[part][at][cols]
                    keep &= x != y if kind == "ne" else y < x
                rows, cols = rows[keep], cols[keep]
                lengths = np.sqrt(self.rows.square[tile])[rows] * np.sqrt(others.square)[cols]
                distance = 1.0 - np.clip(self.rows.products(a + rows, others, cols) / lengths, -1.0, 1.0)
                if self.k is not None:
                    self._merge(a + rows, every[at][cols], distance)
                    continue
                close = distance < self.radius
                yield pd.DataFrame({"_qid": self.ids[tile][rows[close]], "_cid": every[at][cols[close]], "distance": distance[close]})

    def _candidates(self, tile: slice, similarity: np.ndarray, zero_is_exact: bool) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the pairs of a tile that may be among the results. Candidates come by ascending id."""
        n = similarity.shape[1]
        if self.k is None:
            least = np.full(len(similarity), 1.0 - self.radius)
        else:
            least = 1.0 - self.near[tile, -1]
            new, kth = np.flatnonzero(np.isinf(least)), self.k + self.exclude_self
            if len(new) and n > kth:
                least[new] = np.partition(similarity[new], n - kth, axis=1)[:, n - kth] - self.rows.slack
        near = similarity >= (least - self.rows.slack).astype(np.float32)[:, None]
        if self.k is not None and zero_is_exact:
            # Of candidates at distance 1, only those with the smallest ids can be among the nearest.
            far = np.flatnonzero(least <= self.rows.slack)
            zero = similarity[far] == 0
            near[far] &= ~zero | (np.cumsum(zero, axis=1, dtype=np.int32) <= self.k)
        return np.divmod(np.flatnonzero(near), n)

    def _merge(self, rows: np.ndarray, ids: np.ndarray, distance: np.ndarray) -> None:
        """Keep the ``k`` best of what the queries at ``rows`` had and these candidates."""
        changed = np.unique(rows)
        if len(changed) == 0:
            return
        had = np.isfinite(self.near[changed])
        rows = np.r_[rows, np.repeat(changed, had.sum(axis=1))]
        ids = np.r_[ids, self.near_ids[changed][had]]
        distance = np.r_[distance, self.near[changed][had]]
        order = np.lexsort((ids, distance, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = place < self.k
        self.near[changed] = np.inf
        self.near[rows[best], place[best]] = distance[order][best]
        self.near_ids[rows[best], place[best]] = ids[order][best]

    def nearest(self) -> pd.DataFrame:
        """Each query's ``k`` nearest candidates; undefined distances come last, by id."""
        found = np.isfinite(self.near)
        ids, other, distance = [np.repeat(self.ids, found.sum(axis=1))], [self.near_ids[found]], [self.near[found]]
        lacking = np.flatnonzero(found.sum(axis=1) < self.k) if len(self.first_undefined) else []
        rest = [(self.ids[i], self.first_undefined, self.k - found[i].sum()) for i in lacking]
        for query, undefined, n in rest + [(i, self.first_ids, self.k) for i in self.unmeasured]:
            last = undefined[undefined != query][:n] if self.exclude_self else undefined[:n]
            ids.append(np.full(len(last), query))
            other.append(last)
            distance.append(np.full(len(last), np.nan))
        return pd.DataFrame({"_qid": np.concatenate(ids).astype(np.int64), "_cid": np.concatenate(other).astype(np.int64), "distance": np.concatenate(distance)})
