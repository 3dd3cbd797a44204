"""NumPy kernels that score one block of queries against one block of candidates.

They run inside Spark tasks (``applyInPandas``/``mapInPandas``) on bounded
blocks. Sums are folded element by element in the same order as the Spark
expressions in :mod:`sparkvec.functions`, so the distances are bit-for-bit the
ones a single search computes and rankings agree exactly, ties included.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def to_matrix(cells: pd.Series, dims: int, dtype=np.float64) -> np.ndarray:
    """Stack a column of equal-length arrays (nulls become zero rows)."""
    n = len(cells)
    out = np.zeros((n, dims), dtype=dtype)
    for i, v in enumerate(cells.values):
        if v is not None:
            out[i] = v
    return out


def present(cells: pd.Series) -> np.ndarray:
    return np.array([v is not None for v in cells.values], dtype=bool)


# -- dense ------------------------------------------------------------------------------------


def fold_rows(m: np.ndarray) -> np.ndarray:
    """Per-row left fold of squares: ((0 + x0*x0) + x1*x1) + ..."""
    acc = np.zeros(m.shape[0])
    for j in range(m.shape[1]):
        acc += m[:, j] * m[:, j]
    return acc


def _dot(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    acc = np.zeros((q.shape[0], c.shape[0]))
    for j in range(q.shape[1]):
        acc += np.multiply.outer(q[:, j], c[:, j])
    return acc


def dense_pairwise(metric: str, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Distance matrix (len(q), len(c)); NaN where the distance is undefined."""
    if metric == "l2":
        acc = np.zeros((q.shape[0], c.shape[0]))
        for j in range(q.shape[1]):
            d = np.subtract.outer(q[:, j], c[:, j])
            acc += d * d
        return np.sqrt(acc)
    if metric == "l1":
        acc = np.zeros((q.shape[0], c.shape[0]))
        for j in range(q.shape[1]):
            acc += np.abs(np.subtract.outer(q[:, j], c[:, j]))
        return acc
    dot = _dot(q, c)
    if metric == "innerProduct":
        return 0.0 - dot
    if metric == "cosine":
        return cosine_from_dot(dot, fold_rows(q), fold_rows(c))
    raise ValueError(metric)


def cosine_from_dot(dot: np.ndarray, sq_q: np.ndarray, sq_c: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        sim = dot / (np.sqrt(sq_q)[:, None] * np.sqrt(sq_c)[None, :])
    sim = np.clip(sim, -1.0, 1.0)
    sim[(sq_q == 0)[:, None] | (sq_c == 0)[None, :]] = np.nan
    return 1.0 - sim


# Slack that covers the rounding difference between a BLAS product and the
# left fold (both within ~64 ulps of the true value; this is ~50 times that).
_REL_SLACK = 1e-12


def dense_approx(metric: str, q: np.ndarray, c: np.ndarray, sq_q: np.ndarray, sq_c: np.ndarray):
    """(key, slack): a ranking key close to the exact distance, and its error bound.

    The key orders candidates like the exact distance up to ``slack``: for l2
    it is the squared distance, for the others the distance itself (l1 is
    computed exactly). NaN marks an undefined distance.
    """
    if metric == "l1":
        return dense_pairwise("l1", q, c), np.zeros((1, 1))
    dot = q @ c.T
    nq, nc = np.sqrt(sq_q), np.sqrt(sq_c)
    if metric == "cosine":
        d = cosine_from_dot(dot, sq_q, sq_c)
        return d, np.full((1, 1), _REL_SLACK)
    if metric == "innerProduct":
        return 0.0 - dot, _REL_SLACK * (nq[:, None] * nc[None, :] + 1e-300)
    if metric == "l2":
        sq = np.maximum(sq_q[:, None] + sq_c[None, :] - 2.0 * dot, 0.0)
        return sq, _REL_SLACK * (sq_q[:, None] + sq_c[None, :] + 1e-300)
    raise ValueError(metric)


def dense_exact_pairs(metric: str, q: np.ndarray, c: np.ndarray, sq_q: np.ndarray, sq_c: np.ndarray,
                      rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Exact distances for the pairs (rows[i], cols[i]), folded like the Spark expressions."""
    acc = np.zeros(len(rows))
    if metric in ("cosine", "innerProduct"):
        for j in range(q.shape[1]):
            acc += q[rows, j] * c[cols, j]
        if metric == "innerProduct":
            return 0.0 - acc
        a, b = sq_q[rows], sq_c[cols]
        with np.errstate(divide="ignore", invalid="ignore"):
            sim = acc / (np.sqrt(a) * np.sqrt(b))
        sim = np.clip(sim, -1.0, 1.0)
        sim[(a == 0) | (b == 0)] = np.nan
        return 1.0 - sim
    if metric == "l2":
        for j in range(q.shape[1]):
            d = q[rows, j] - c[cols, j]
            acc += d * d
        return np.sqrt(acc)
    if metric == "l1":
        for j in range(q.shape[1]):
            acc += np.abs(q[rows, j] - c[cols, j])
        return acc
    raise ValueError(metric)


# -- binary ---------------------------------------------------------------------------------------


def bit_pairwise(metric: str, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Hamming or Jaccard distance between packed int64 word matrices."""
    # bitwise_count counts the bits of the absolute value of signed integers,
    # so the words are reinterpreted as unsigned first.
    q = np.ascontiguousarray(q, dtype=np.int64).view(np.uint64)
    c = np.ascontiguousarray(c, dtype=np.int64).view(np.uint64)
    if metric == "hamming":
        acc = np.zeros((q.shape[0], c.shape[0]), dtype=np.int64)
        for w in range(q.shape[1]):
            acc += np.bitwise_count(np.bitwise_xor.outer(q[:, w], c[:, w]))
        return acc.astype(np.float64)
    inter = np.zeros((q.shape[0], c.shape[0]), dtype=np.int64)
    union = np.zeros_like(inter)
    for w in range(q.shape[1]):
        inter += np.bitwise_count(np.bitwise_and.outer(q[:, w], c[:, w]))
        union += np.bitwise_count(np.bitwise_or.outer(q[:, w], c[:, w]))
    with np.errstate(divide="ignore", invalid="ignore"):
        d = 1.0 - inter.astype(np.float64) / union.astype(np.float64)
    d[union == 0] = 1.0
    return d


# -- sparse ---------------------------------------------------------------------------------------


def sequential_group_sums(keys: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum ``values`` per key in their given order (a left fold per key)."""
    acc = np.zeros(n_groups)
    if len(keys) == 0:
        return acc
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    group_of = keys[starts]
    for p in range(int(lengths.max())):
        live = lengths > p
        acc[group_of[live]] += values[starts[live] + p]
    return acc


def sparse_cosine_pairwise(q_idx, q_val, c_idx, c_val) -> np.ndarray:
    """Cosine distance between two lists of sparse vectors (indices ascending).

    The dot product sums the shared entries in ascending index order, and
    norms sum each vector's entries in order, as the Spark expressions do.
    Pairs that share no entry get distance 1; an empty vector gives NaN.
    """
    nq, nc = len(q_idx), len(c_idx)
    sq_q = np.array([_fold_sq(v) for v in q_val])
    sq_c = np.array([_fold_sq(v) for v in c_val])
    qe = _entries(q_idx, q_val, "q")
    ce = _entries(c_idx, c_val, "c")
    dot = np.zeros((nq, nc))
    if len(qe) and len(ce):
        m = qe.merge(ce, on="i")
        if len(m):
            m.sort_values(["q", "c", "i"], inplace=True, kind="stable")
            prod = m["vq"].to_numpy() * m["vc"].to_numpy()
            pair = m["q"].to_numpy() * nc + m["c"].to_numpy()
            sums = sequential_group_sums(pair, prod, nq * nc)
            dot = sums.reshape(nq, nc)
    return cosine_from_dot(dot, sq_q, sq_c)


def _fold_sq(vals) -> float:
    s = 0.0
    for x in vals:
        s += float(x) * float(x)
    return s


def _entries(idx_list, val_list, side: str) -> pd.DataFrame:
    rows, idx, val = [], [], []
    for r, (ii, vv) in enumerate(zip(idx_list, val_list)):
        n = len(ii)
        if n:
            rows.append(np.full(n, r, dtype=np.int64))
            idx.append(np.asarray(ii, dtype=np.int64))
            val.append(np.asarray(vv, dtype=np.float64))
    if not rows:
        return pd.DataFrame({side: [], "i": [], f"v{side}": []})
    return pd.DataFrame({side: np.concatenate(rows), "i": np.concatenate(idx), f"v{side}": np.concatenate(val)})


# -- selection ------------------------------------------------------------------------------------


def rank_rows(d: np.ndarray, drop: np.ndarray | None = None) -> np.ndarray:
    """Per query row, candidate positions ordered by distance, NaN last, ties by position.

    Candidates are expected in ascending key order, so ties break by key.
    Positions in ``drop`` (a boolean mask like ``d``) sort after everything.
    """
    flag = np.isnan(d).astype(np.int8)
    if drop is not None:
        flag = np.where(drop, 2, flag).astype(np.int8)
    key = np.where(np.isnan(d), 0.0, d)
    return np.lexsort((key, flag), axis=1), flag
