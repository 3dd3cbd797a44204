"""Set-at-a-time search: k-nearest-neighbour, radius and self joins.

Exact k-NN between two tables is quadratic, so it is never run as a cross
join and never emits all pairs. Both sides are hashed into bounded blocks
(per group, such as a tenant, when the join is grouped): a group with n rows
gets ``ceil(n / block_rows)`` blocks, so a hot group is simply split into
more blocks. Every (query block, candidate block) pair of a group meets in one
``cogroup().applyInPandas`` task, which scores the block pair with NumPy and
emits only each query's best ``k`` rows (or, for a radius join, only the rows
inside the radius). A window with a limit then merges the per-block winners;
Spark plans it with a partial ``WindowGroupLimit`` ahead of the shuffle.

Shuffle volume is ``|queries| * candidate_blocks + |candidates| * query_blocks``
rows; memory per task is bounded by the block sizes.

Plain cosine joins hold much larger query blocks, whose candidates stream past
them (``streamed_join``), so few copies of the rows are shuffled.

When the query side is small enough (its size is checked first), queries go
to every task as a broadcast variable and the candidates are scored where they
are read, with no shuffle of the candidate table at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvec.operators import kernels as K
from sparkvec.operators.cosine_blocks import CosineBlock, DenseRows
from sparkvec.operators.digests import DIGESTS, digested
from sparkvec.operators.term_rows import TermRows
from sparkvec.session import cut_lineage, ship_package

DEFAULT_QUERY_BLOCK = 1024
DEFAULT_CANDIDATE_BLOCK = 4096
# Queries that one task of a streamed join holds, and the fewest candidates for which another task is worth its copy of them.
HELD_QUERIES = 65_536
STREAMED_CANDIDATES = 32_768
# Tasks into which a streamed join cuts one group, unless its queries alone take more.
STREAMED_TASKS = 128
# Largest query side sent to every task as a broadcast variable, in vector elements.
BROADCAST_ELEMENTS = 2_000_000
# Most groups whose block counts (16 bytes each) are broadcast.
BROADCAST_GROUPS = 1_000_000


@dataclass
class Scoring:
    """What a block task computes.

    * ``family``: dense, bit or sparse (a sparse vector is one array: its indices,
      ascending, then their values); ``metric``: a canonical metric name,
      or None when each query carries its own in ``_metric``.
    * ``k``: rows kept per query, or None with ``per_query_limit`` (the
      query's ``_limit`` column), or None for a radius join (every row with
      ``distance < radius``; a per-query ``_max_d`` column may add a radius).
    * ``exclude_self``: drop the candidate whose id equals the query id.
    * ``upper_pairs``: keep only candidates whose id is above the query id.
    * ``filters``: (query column, candidate column, kind) pairs that must hold:
      ``eq_if_set`` (equal when the query value is not null) and
      ``true_if_set`` (candidate true when the query flag is true) and ``ne``
      (values differ; ``_cid`` names the candidate id), ``before`` (the
      candidate's time is earlier than the query's), ``from`` (it is not later)
      and ``until`` (it is later, or null).
    * ``digest``: for radius joins, a short form of the matches: ``connecting``
      gives links that connect what the matches connect, ``nearest`` each
      query's nearest match and, in ``_links``, the number of its matches.
    """

    family: str = "dense"
    metric: str | None = "cosine"
    dims: int = 64
    k: int | None = 10
    radius: float | None = None
    per_query_limit: bool = False
    per_query_radius: bool = False
    per_query_min_similarity: bool = False
    exclude_self: bool = False
    upper_pairs: bool = False
    filters: list[tuple[str, str, str]] = field(default_factory=list)
    digest: str | None = None

    @property
    def streams(self) -> bool:
        """Whether `CosineBlock` can compute this."""
        own = self.per_query_limit or self.per_query_radius or self.per_query_min_similarity
        kinds = {kind for _, _, kind in self.filters}
        plain = (self.k is None and self.radius is not None and kinds <= {"ne", "before"}) or (self.k is not None and self.radius is None and not kinds and not self.upper_pairs)
        return self.family in ("dense", "sparse") and self.metric == "cosine" and not own and plain


def _exact_matrix(s: Scoring, q: pd.DataFrame, c: pd.DataFrame, metric: str) -> np.ndarray:
    """Exact distances for the bit and sparse families (NaN where undefined)."""
    if s.family == "bit":
        words = (s.dims + 63) // 64
        d = K.bit_pairwise(metric, K.to_matrix(q["_qv"], words, np.int64), K.to_matrix(c["_cv"], words, np.int64))
    elif s.family == "sparse":
        if metric != "cosine":
            raise ValueError("block joins over sparse vectors support the cosine metric")
        (qi, qv), (ci, cv) = ([[np.split(np.asarray(v if v is not None else []), 2)[half] for v in side] for half in (0, 1)] for side in (q["_qv"], c["_cv"]))
        d = K.sparse_cosine_pairwise(qi, qv, ci, cv)
    else:
        raise ValueError(s.family)
    d[~K.present(q["_qv"]), :] = np.nan
    d[:, ~K.present(c["_cv"])] = np.nan
    return d


class _Metric:
    """Ranking key, slack and exact rescoring for one metric over one block pair.

    Dense blocks rank with one BLAS product and rescore, with the exact left
    fold, every candidate whose key is within the proven slack of the k-th;
    bit and sparse blocks are exact from the start.
    """

    def __init__(self, s: Scoring, metric: str, q: pd.DataFrame, c: pd.DataFrame, cache: dict):
        self.metric = metric
        if s.family == "dense":
            if "C" not in cache:
                cache["C"] = K.to_matrix(c["_cv"], s.dims)
                cache["sqC"] = K.fold_rows(cache["C"])
                cache["cok"] = K.present(c["_cv"])
            self.Q = K.to_matrix(q["_qv"], s.dims)
            self.sqQ = K.fold_rows(self.Q)
            self.C, self.sqC, cok = cache["C"], cache["sqC"], cache["cok"]
            qok = K.present(q["_qv"])
            self.key, slack = K.dense_approx(metric, self.Q, self.C, self.sqQ, self.sqC)
            self.key[~qok, :] = np.nan
            self.key[:, ~cok] = np.nan
            self.slack = slack
            self.dense = True
        else:
            self.key = _exact_matrix(s, q, c, metric)
            self.slack = np.zeros((1, 1))
            self.dense = False

    def slack_row(self, i: int) -> np.ndarray:
        return self.slack[i] if self.slack.shape[0] > 1 else self.slack[0]

    def key_of(self, distance: float) -> float:
        return distance * distance if (self.dense and self.metric == "l2" and distance >= 0) else distance

    def exact(self, i: int, cols: np.ndarray) -> np.ndarray:
        if not self.dense:
            return self.key[i, cols]
        rows = np.full(len(cols), i)
        return K.dense_exact_pairs(self.metric, self.Q, self.C, self.sqQ, self.sqC, rows, cols)


def _exact_many(mt: _Metric, picks: list[np.ndarray]) -> list[np.ndarray]:
    """Exact distances for every (query row, picked columns), computed in one pass."""
    sizes = [len(p) for p in picks]
    if sum(sizes) == 0:
        return [np.zeros(0) for _ in picks]
    rows = np.repeat(np.arange(len(picks)), sizes)
    cols = np.concatenate(picks)
    if mt.dense:
        vals = K.dense_exact_pairs(mt.metric, mt.Q, mt.C, mt.sqQ, mt.sqC, rows, cols)
    else:
        vals = mt.key[rows, cols]
    return np.split(vals, np.cumsum(sizes)[:-1])


def _passes(ex: np.ndarray, radius: float | None, min_sim: float) -> np.ndarray:
    keep = ~np.isnan(ex)
    with np.errstate(invalid="ignore"):
        if radius is not None:
            keep &= ex < radius
        if not np.isnan(min_sim):
            keep &= (1.0 - ex) >= min_sim
    return keep


def score_blocks(s: Scoring, q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
    """Score one block pair; returns (_qid, _cid, distance[, _limit])."""
    empty = pd.DataFrame({"_qid": pd.Series([], dtype="int64"), "_cid": pd.Series([], dtype="int64"),
                          "distance": pd.Series([], dtype="float64")})
    if s.per_query_limit:
        empty["_limit"] = pd.Series([], dtype="int32")
    if len(q) == 0 or len(c) == 0:
        return empty
    q = q.reset_index(drop=True)
    c = c.sort_values("_cid", kind="stable").reset_index(drop=True)
    qid = q["_qid"].to_numpy(np.int64)
    cid = c["_cid"].to_numpy(np.int64)
    nq = len(q)

    drop = np.zeros((nq, len(c)), dtype=bool)
    if s.exclude_self:
        drop |= qid[:, None] == cid[None, :]
    if s.upper_pairs:
        drop |= cid[None, :] <= qid[:, None]
    for qcol, ccol, kind in s.filters:
        qv, cv = q[qcol].to_numpy(object), c[ccol].to_numpy(object)
        if kind == "eq_if_set":
            setq = np.array([v is not None and v == v for v in qv])
            eq = np.equal.outer(qv, cv) & np.array([v is not None for v in cv])[None, :]
            drop |= setq[:, None] & ~eq
        elif kind == "true_if_set":
            on = np.array([v is True for v in qv])
            ok = np.array([v is True for v in cv])
            drop |= on[:, None] & ~ok[None, :]
        elif kind == "ne":
            drop |= np.equal.outer(qv, cv).astype(bool)
        elif kind in ("before", "from", "until"):
            qt = pd.to_datetime(pd.Series(qv)).to_numpy("datetime64[us]")[:, None]
            ct = pd.to_datetime(pd.Series(cv)).to_numpy("datetime64[us]")[None, :]
            drop |= ~{"before": ct < qt, "from": ct <= qt, "until": (ct > qt) | np.isnat(ct)}[kind]
        else:
            raise ValueError(kind)

    radius = np.full(nq, np.inf)
    if s.radius is not None:
        radius[:] = s.radius
    if s.per_query_radius:
        pr = q["_max_d"].to_numpy(np.float64)
        radius = np.where(np.isnan(pr), radius, np.minimum(radius, pr))
    has_radius = np.isfinite(radius) | (s.radius is not None)
    min_sim = q["_min_sim"].to_numpy(np.float64) if s.per_query_min_similarity else np.full(nq, np.nan)
    unlimited = s.k is None and not s.per_query_limit
    limits = q["_limit"].to_numpy(np.int64) if s.per_query_limit else np.full(nq, s.k or 0, dtype=np.int64)

    if s.metric:
        groups = {s.metric: np.arange(nq)}
    else:
        mcol = q["_metric"].to_numpy(object)
        groups = {m: np.flatnonzero(mcol == m) for m in sorted({x for x in mcol if x is not None})}

    out_q, out_c, out_d, out_l = [], [], [], []
    cache: dict = {}
    for metric, rows in groups.items():
        if len(rows) == 0:
            continue
        mt = _Metric(s, metric, q.iloc[rows], c, cache)
        # Phase 1: per query, the candidate columns whose key can still make the cut.
        picks, fins = [], []
        for li, gi in enumerate(rows):
            key = mt.key[li]
            slack = mt.slack_row(li)
            ok = ~drop[gi]
            with np.errstate(invalid="ignore"):
                if has_radius[gi]:
                    ok = ok & (key < mt.key_of(radius[gi]) + slack)
                if not np.isnan(min_sim[gi]):
                    ok = ok & (key <= (1.0 - min_sim[gi]) + slack)
            fin_cols = np.flatnonzero(ok & ~np.isnan(key))
            lim = None if unlimited else int(limits[gi])
            if lim is not None and len(fin_cols) > lim > 0:
                kth = np.partition(key[fin_cols], lim - 1)[lim - 1]
                sl = slack[fin_cols] if np.ndim(slack) and len(slack) > 1 else np.ravel(slack)[0]
                sel = fin_cols[key[fin_cols] <= kth + sl]
            elif lim is not None and lim <= 0:
                sel = fin_cols[:0]
            else:
                sel = fin_cols
            picks.append(sel)
            fins.append((fin_cols, ok))
        # Phase 2: exact distances of all picked pairs at once.
        exact = _exact_many(mt, picks)
        # Phase 3: exact thresholds, order and page per query.
        for li, gi in enumerate(rows):
            sel, ex = picks[li], exact[li]
            fin_cols, ok = fins[li]
            thresholds = has_radius[gi] or not np.isnan(min_sim[gi])
            keep = _passes(ex, radius[gi] if has_radius[gi] else None, min_sim[gi])
            cols, ex = sel[keep], ex[keep]
            if unlimited:
                out_q.append(np.full(len(cols), qid[gi]))
                out_c.append(cid[cols])
                out_d.append(ex)
                continue
            lim = int(limits[gi])
            if lim <= 0:
                continue
            if thresholds and len(cols) < lim and len(sel) < len(fin_cols):
                # A threshold edge may hide a qualifying row outside the picks: check them all.
                ex_all = mt.exact(li, fin_cols)
                keep = _passes(ex_all, radius[gi] if has_radius[gi] else None, min_sim[gi])
                cols, ex = fin_cols[keep], ex_all[keep]
            order = np.lexsort((cid[cols], ex))[:lim]
            cols, ex = cols[order], ex[order]
            if not thresholds and len(cols) < lim:
                nulls = np.flatnonzero(ok & np.isnan(mt.key[li]))[: lim - len(cols)]
                cols = np.concatenate([cols, nulls])
                ex = np.concatenate([ex, np.full(len(nulls), np.nan)])
            out_q.append(np.full(len(cols), qid[gi]))
            out_c.append(cid[cols])
            out_d.append(ex)
            out_l.append(np.full(len(cols), lim))
    if not out_q or sum(len(x) for x in out_q) == 0:
        return empty
    res = pd.DataFrame({"_qid": np.concatenate(out_q).astype(np.int64), "_cid": np.concatenate(out_c).astype(np.int64),
                        "distance": np.concatenate(out_d).astype(np.float64)})
    if s.per_query_limit:
        res["_limit"] = np.concatenate(out_l).astype(np.int32)
    return res


def _out_schema(s: Scoring) -> T.StructType:
    fields = [T.StructField("_qid", T.LongType()), T.StructField("_cid", T.LongType()),
              T.StructField("distance", T.DoubleType())]
    if s.per_query_limit:
        fields.append(T.StructField("_limit", T.IntegerType()))
    if s.digest == "nearest":
        fields.append(T.StructField("_links", T.LongType()))
    return T.StructType(fields)


def _prepare(df: DataFrame, idc: str, vec: Column | str, group: str | None, extra: list[str], side: str) -> DataFrame:
    v = F.col(vec) if isinstance(vec, str) else vec
    g = F.col(group) if group else F.lit(0).cast("bigint")
    cols = [g.alias("_g"), F.col(idc).cast("bigint").alias(f"_{side}id"), v.alias(f"_{side}v")]
    cols += [F.col(c) for c in extra]
    out = df.select(*cols)
    return out.where(F.col("_g").isNotNull())


def _with_block_counts(q: DataFrame, c: DataFrame, query_block: int, candidate_block: int, grouped: bool, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides with the number of query and candidate blocks of each row's group.

    With ``tasks``, candidate blocks grow beyond ``candidate_block`` where a group would have more pairs of blocks.

    Without groups the two counts are literals. With groups they are joined
    by group; up to ``BROADCAST_GROUPS`` of them are broadcast, so that a hot
    group's rows stay spread until they are dealt to its blocks.
    """
    def blocks(n: Column, size: int) -> Column:
        return F.greatest(F.ceil(n / size), F.lit(1)).cast("int")

    def candidate_blocks(nq: Column, nc: Column) -> Column:
        n = blocks(nc, candidate_block)
        return F.least(n, F.ceil(tasks / blocks(nq, query_block)).cast("int")) if tasks else n

    if not grouped:
        nq, nc = F.lit(q.count()), F.lit(c.count())
        counts = {"_nqb": blocks(nq, query_block), "_ncb": candidate_blocks(nq, nc)}
        return q.withColumns(counts), c.withColumns(counts)
    qn = q.groupBy("_g").agg(F.count(F.lit(1)).alias("_nq"))
    cn = c.groupBy("_g").agg(F.count(F.lit(1)).alias("_nc"))
    counts = cut_lineage(qn.join(cn, "_g").select("_g", blocks(F.col("_nq"), query_block).alias("_nqb"), candidate_blocks(F.col("_nq"), F.col("_nc")).alias("_ncb")))
    if counts.count() <= BROADCAST_GROUPS:
        counts = F.broadcast(counts)
    return q.join(counts, "_g"), c.join(counts, "_g")


def with_blocks(q: DataFrame, c: DataFrame, query_block: int, candidate_block: int, *, grouped: bool,
                query_key: list[str] | None = None, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides dealt to blocks: rows of equal ``_g, _qb, _cb`` meet in one task.

    A query goes to one query block, by ``query_key`` (its id unless given), and
    to every candidate block of its group; candidates likewise, by ``_cid``.
    """
    q, c = _with_block_counts(q, c, query_block, candidate_block, grouped, tasks)
    qb = q.select(
        "*",
        F.pmod(F.xxhash64(*(query_key or ["_qid"])), F.col("_nqb")).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.col("_ncb") - 1)).alias("_cb"),
    ).drop("_nqb", "_ncb")
    cb = c.select(
        "*",
        F.pmod(F.xxhash64("_cid"), F.col("_ncb")).cast("int").alias("_cb"),
        F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1)).alias("_qb"),
    ).drop("_nqb", "_ncb")
    return qb, cb


def block_join(
    queries: DataFrame,
    candidates: DataFrame,
    scoring: Scoring,
    *,
    query_id: str,
    candidate_id: str,
    query_vector: Column | str,
    candidate_vector: Column | str,
    group: str | None = None,
    candidate_group: str | None = None,
    query_columns: list[str] | None = None,
    candidate_columns: list[str] | None = None,
    query_block: int = DEFAULT_QUERY_BLOCK,
    candidate_block: int = DEFAULT_CANDIDATE_BLOCK,
) -> DataFrame:
    """Blocked join; returns ``(_qid, _cid, distance[, _limit])`` before the final merge.

    Query ids must be unique. Vectors must already be null where invalid.
    """
    ship_package(queries.sparkSession)
    q = _prepare(queries, query_id, query_vector, group, query_columns or [], "q")
    c = _prepare(candidates, candidate_id, candidate_vector, candidate_group or group, candidate_columns or [], "c")
    s = scoring
    if s.streams and query_block == DEFAULT_QUERY_BLOCK and candidate_block == DEFAULT_CANDIDATE_BLOCK:
        return streamed_join(q, c, s, grouped=group is not None)
    qb, cb = with_blocks(q, c, query_block, candidate_block, grouped=group is not None)

    def run(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        found = score_blocks(s, qpdf, cpdf)
        return DIGESTS[s.digest](found) if s.digest else found

    keys = ["_g", "_qb", "_cb"]
    return qb.groupBy(*keys).cogroup(cb.groupBy(*keys)).applyInPandas(run, schema=_out_schema(s))


def _cosine_block(s: Scoring, q: pd.DataFrame, columns: list[str]) -> CosineBlock:
    conditions = [(kind, q[c].to_numpy()) for (_, _, kind), c in zip(s.filters, columns)]
    rows = TermRows(q["_qv"]) if s.family == "sparse" else DenseRows(q["_qv"], s.dims)
    return CosineBlock(q["_qid"], rows, s.k, s.radius, exclude_self=s.exclude_self, upper_pairs=s.upper_pairs, conditions=conditions)


def streamed_join(q: DataFrame, c: DataFrame, s: Scoring, *, grouped: bool) -> DataFrame:
    """`block_join` for a scoring that streams: blocks are large, so rows are copied to few of them.

    ``q`` and ``c`` are as `_prepare` gives them. A radius join has no bound on
    its matches; it reads candidates batch by batch and passes matches on.
    """
    q, c = with_blocks(q, c, HELD_QUERIES, STREAMED_CANDIDATES, grouped=grouped, tasks=STREAMED_TASKS)
    keys, columns = ["_g", "_qb", "_cb"], [f"_f{i}" for i in range(len(s.filters))]
    asked = q.select(*keys, F.lit(0).alias("_side"), "_qid", "_qv", *[F.col(a).alias(f) for (a, _, _), f in zip(s.filters, columns)])
    held = c.select(*keys, F.lit(1).alias("_side"), F.col("_cid").alias("_qid"), F.col("_cv").alias("_qv"), *[F.col(b).alias(f) for (_, b, _), f in zip(s.filters, columns)])

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, block = [], None
        for rows in batches:
            candidates = rows[rows["_side"] == 1]
            if len(candidates) < len(rows):
                queries.append(rows[rows["_side"] == 0])
            if len(candidates) and queries:
                block = block or _cosine_block(s, pd.concat(queries), columns)
                yield from block.meet(candidates["_qid"], candidates["_qv"], [candidates[f].to_numpy() for f in columns])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from digested(matches(batches), DIGESTS[s.digest]) if s.digest else matches(batches)

    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        block = _cosine_block(s, queries, [])
        list(block.meet(candidates["_cid"], candidates["_cv"]))
        return block.nearest()

    if s.k is not None:  # few rows come out, so a block needs no stream
        return q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInPandas(best, schema=_out_schema(s))
    # Sorted by side, a block's queries come before its candidates.
    dealt = asked.unionByName(held).repartition(*keys).sortWithinPartitions(*keys, "_side")
    return dealt.groupBy(*keys).applyInPandas(run, schema=_out_schema(s))


def broadcast_join(
    queries: DataFrame,
    candidates: DataFrame,
    scoring: Scoring,
    *,
    query_id: str,
    candidate_id: str,
    query_vector: Column | str,
    candidate_vector: Column | str,
    query_columns: list[str] | None = None,
    candidate_columns: list[str] | None = None,
    max_elements: int = BROADCAST_ELEMENTS,
) -> DataFrame | None:
    """Ungrouped join with the query side as a broadcast variable, or None when it is too big.

    The query count is checked first; only a query side below
    ``max_elements`` vector elements is collected and broadcast. Candidates
    are scored batch by batch where they are read (``mapInPandas``), keeping
    each query's best rows per batch.
    """
    ship_package(queries.sparkSession)
    q = _prepare(queries, query_id, query_vector, None, query_columns or [], "q").drop("_g")
    n = q.count()
    if n * max(scoring.dims, 1) > max_elements:
        return None
    qpdf = q.toPandas()
    spark = candidates.sparkSession
    bq = spark.sparkContext.broadcast(qpdf)
    c = _prepare(candidates, candidate_id, candidate_vector, None, candidate_columns or [], "c").drop("_g")
    s = scoring

    def run(batches):
        qp = bq.value
        if s.streams and not s.filters:
            block = _cosine_block(s, qp, [])
            for cpdf in batches:
                yield from block.meet(cpdf["_cid"], cpdf["_cv"])
            if s.k is not None:
                yield block.nearest()
            return
        for cpdf in batches:
            for c0 in range(0, len(cpdf), DEFAULT_CANDIDATE_BLOCK):
                cpart = cpdf.iloc[c0 : c0 + DEFAULT_CANDIDATE_BLOCK]
                for q0 in range(0, len(qp), DEFAULT_QUERY_BLOCK):
                    yield score_blocks(s, qp.iloc[q0 : q0 + DEFAULT_QUERY_BLOCK], cpart)

    return c.mapInPandas(run, schema=_out_schema(s))


def merge_top(scored: DataFrame, k: int | None, *, per_query_limit: bool = False) -> DataFrame:
    """Keep each query's best rows across blocks: ``(_qid, rank, _cid, distance)``."""
    w = Window.partitionBy("_qid").orderBy(F.asc_nulls_last("distance"), F.asc("_cid"))
    ranked = scored.withColumn("rank", F.row_number().over(w))
    if per_query_limit:
        ranked = ranked.where(F.col("rank") <= F.col("_limit"))
    else:
        ranked = ranked.where(F.col("rank") <= k)
    cols = ["_qid", F.col("rank").cast("int").alias("rank"), "_cid", "distance"]
    if per_query_limit:
        cols.append("_limit")
    return ranked.select(*cols)


def knn(
    queries: DataFrame,
    candidates: DataFrame,
    scoring: Scoring,
    *,
    query_id: str,
    candidate_id: str,
    query_vector: Column | str,
    candidate_vector: Column | str,
    group: str | None = None,
    use_broadcast: bool = True,
    **kw,
) -> DataFrame:
    """Exact per-query top-k (or radius matches): ``(_qid, rank, _cid, distance)``.

    Radius joins (``scoring.k is None`` without per-query limits) return
    ``(_qid, _cid, distance)`` with no cap, or the scoring's digest of these rows.
    """
    ship_package(queries.sparkSession)
    scored = None
    if group is None and use_broadcast and not scoring.digest and not kw.get("candidate_group"):
        bkw = {k: v for k, v in kw.items() if k in ("query_columns", "candidate_columns")}
        scored = broadcast_join(queries, candidates, scoring, query_id=query_id, candidate_id=candidate_id,
                                query_vector=query_vector, candidate_vector=candidate_vector, **bkw)
    if scored is None:
        scored = block_join(queries, candidates, scoring, query_id=query_id, candidate_id=candidate_id,
                            query_vector=query_vector, candidate_vector=candidate_vector, group=group, **kw)
    if scoring.digest == "nearest":
        best = F.min(F.struct("distance", "_cid")).alias("_best")
        return scored.groupBy("_qid").agg(best, F.sum("_links").alias("_links")).select("_qid", "_best._cid", "_best.distance", "_links")
    if scoring.k is None and not scoring.per_query_limit:
        return scored
    return merge_top(scored, scoring.k, per_query_limit=scoring.per_query_limit)
