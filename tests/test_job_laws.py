"""Jobs without reference SQL, checked by brute force, exact round trips and their laws."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sparkvec.operators.joins import Scoring, knn
from sparkvec.plans import aggregate_jobs as A
from sparkvec.plans import feed_jobs as FJ
from sparkvec.plans import join_jobs as J
from sparkvec.plans import search_jobs as S


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def _latest(arts: pd.DataFrame) -> pd.DataFrame:
    return arts.sort_values(["article_id", "version"]).groupby("article_id").tail(1)


def _valid(v, n=64):
    return v is not None and len(v) == n and np.all(np.isfinite(np.asarray(v, dtype=np.float64)))


def test_dense_export_round_trip(spark, sf001):
    got = FJ.export_dense_text(spark, sf001).join(FJ.merge_article_changes(spark, sf001), "article_id").collect()
    assert got
    for r in got:
        text = r["vector_text"]
        assert text.startswith("[") and text.endswith("]") and " " not in text
        parsed = np.array([np.float32(x) for x in text[1:-1].split(",")], dtype=np.float32)
        assert np.array_equal(parsed, np.array(r["embedding"], dtype=np.float32))
        for part in text[1:-1].split(","):
            assert np.format_float_positional(np.float32(part), unique=True, trim="-") == part


def test_sparse_vectors_and_export(spark, sf001):
    tw = _table(sf001, "term_weights")
    ok = tw.term_index.between(1, 30000) & tw.weight.notna() & np.isfinite(tw.weight) & (tw.weight != 0)
    best = tw[ok].groupby(["article_id", "term_index"]).weight.max().reset_index().sort_values(["article_id", "term_index"])
    want = {a: (g.term_index.tolist(), g.weight.astype(np.float32).tolist()) for a, g in best.groupby("article_id")}
    got = {r["article_id"]: r for r in FJ.load_sparse_vectors(spark, sf001).collect()}
    assert set(got) == set(tw.article_id.unique())
    for a, r in got.items():
        assert r["dimensions"] == 30000
        assert (list(r["indices"]), [np.float32(x) for x in r["values"]]) == want.get(a, ([], []))
    for r in FJ.export_sparse_text(spark, sf001).collect():
        body, dims = r["vector_text"][1:].split("}/")
        assert dims == "30000"
        entries = [e.split(":") for e in body.split(",")] if body else []
        idx = [int(i) for i, _ in entries]
        vals = [np.float32(v) for _, v in entries]
        assert (idx, vals) == want.get(r["article_id"], ([], []))


def test_bit_vectors_round_trip(spark, odd_dir):
    imgs = _table(odd_dir, "image_fingerprints")
    packed = {r["image_id"]: r for r in FJ.export_bit_text(spark, odd_dir).collect()}
    for row in imgs.itertuples():
        t = row.bits.strip() if row.bits is not None else None
        valid = t is not None and len(t) == 256 and set(t) <= {"0", "1"}
        assert (row.image_id in packed) == valid
        if valid:
            assert packed[row.image_id]["bits_text"] == t


def test_half_vectors_laws(spark, sf001):
    kept = {(r["article_id"], r["version"]): r["embedding_half"] for r in FJ.load_half_vectors(spark, sf001).collect()}
    clean = FJ.load_articles_job(spark, sf001).select("article_id", "version", "embedding").collect()
    for r in clean:
        v = np.array(r["embedding"], dtype=np.float32)
        with np.errstate(over="ignore"):
            h = v.astype(np.float16)
        key = (r["article_id"], r["version"])
        if np.all(np.isfinite(h)):
            got = np.array(kept[key], dtype=np.float32)
            assert np.array_equal(got, h.astype(np.float32))
            assert np.array_equal(got.astype(np.float16).astype(np.float32), got)
        else:
            assert key not in kept


def test_tenant_outliers_brute_force(spark, sf001):
    arts = _latest(_table(sf001, "articles"))
    arts = arts[arts.tenant_id.notna() & arts.embedding.map(_valid)]
    got = {(r["tenant_id"], r["rank"]): (r["article_id"], r["distance"]) for r in A.tenant_outliers(spark, sf001).collect()}
    for t, g in arts.groupby("tenant_id"):
        m = np.stack(g.embedding.map(lambda v: np.asarray(v, dtype=np.float64)).to_numpy())
        c = m.mean(axis=0)
        d = 1 - (m @ c) / (np.linalg.norm(m, axis=1) * np.linalg.norm(c))
        order = np.lexsort((g.article_id.to_numpy(), -d))[:5]
        for rank, i in enumerate(order, 1):
            aid, dist = got[(int(t), rank)]
            assert dist == pytest.approx(d[i], abs=1e-9)
            if aid != g.article_id.iloc[i]:
                assert abs(d[i] - dist) < 1e-9


def test_centroid_quantiles_within_error(spark, sf001):
    q = {r["tenant_id"]: r for r in A.centroid_distance_quantiles(spark, sf001).collect()}
    dists = A._distances_to_centroid(spark, sf001).toPandas()
    for t, g in dists.groupby("tenant_id"):
        d = np.sort(g.distance.to_numpy())
        n = len(d)
        assert q[t]["n"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            pos = np.flatnonzero(d == q[t][col]) + 1
            assert len(pos) and np.min(np.abs(pos - math.ceil(p * n))) <= max(1, 0.01 * n)


def test_tenant_similarity_brute_force(spark, sf001):
    cents = A.avg_vector(spark, sf001).where("tenant_id IS NOT NULL AND n > 0").toPandas()
    m = np.stack(cents.centroid.map(np.asarray).to_numpy())
    ids = cents.tenant_id.to_numpy()
    got = {(r["tenant_id"], r["rank"]): r for r in J.tenant_similarity(spark, sf001).collect()}
    norms = np.linalg.norm(m, axis=1)
    for i, t in enumerate(ids):
        d = 1 - (m @ m[i]) / (norms * norms[i])
        d[i] = np.inf
        order = np.lexsort((ids, d))[:5]
        for rank, j in enumerate(order, 1):
            r = got[(t, rank)]
            assert r["distance"] == pytest.approx(d[j], abs=1e-12)


def test_near_duplicate_groups_are_components(spark, sf001):
    pairs = J.near_duplicate_articles(spark, sf001).toPandas()
    groups = {r["article_id"]: (r["group_id"], r["size"]) for r in J.near_duplicate_groups(spark, sf001).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in zip(pairs.article_a, pairs.article_b):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in parent:
        comps.setdefault(find(v), []).append(v)
    want = {v: (min(c), len(c)) for c in comps.values() for v in c}
    assert groups == want


def test_sparse_related_brute_force(spark, sf0001):
    got = J.sparse_related_articles(spark, sf0001).toPandas()
    terms = FJ.load_sparse_vectors(spark, sf0001).toPandas()
    corpus = FJ.merge_article_changes(spark, sf0001).select("article_id", "tenant_id").toPandas()
    el = terms.merge(corpus[corpus.tenant_id.notna()], on="article_id")
    for t, g in el.groupby("tenant_id"):
        idx = g.article_id.to_numpy()
        dense = np.zeros((len(g), 30001))
        for r, (ii, vv) in enumerate(zip(g.indices, g["values"])):
            dense[r, np.asarray(ii, dtype=int)] = np.asarray(vv, dtype=np.float64)
        norms = np.linalg.norm(dense, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            sims = (dense @ dense.T) / np.outer(norms, norms)
        for r, a in enumerate(idx):
            d = 1 - sims[r]
            keyd = np.where(np.isnan(d), np.inf, d)
            keyd[r] = np.nan
            order = [j for j in np.lexsort((idx, np.isnan(keyd), keyd)) if j != r][:10]
            mine = got[got.article_id == a].sort_values("rank")
            assert list(mine.neighbor_id) == [idx[j] for j in order] or np.allclose(
                mine.distance.fillna(9).to_numpy(), np.where(np.isinf(keyd[order]), 9, keyd[order]), atol=1e-12)


def test_blocked_join_matches_broadcast_and_block_sizes(spark, sf001):
    qs, corpus = J.logged_queries(spark, sf001), J.latest_corpus(spark, sf001)
    base = dict(query_id="request_id", candidate_id="article_id", query_vector="query_vector", candidate_vector="embedding")
    want = sorted(map(tuple, knn(qs, corpus, Scoring(metric="l2", k=7), **base).collect()))
    blocked = knn(qs, corpus, Scoring(metric="l2", k=7), use_broadcast=False, query_block=7, candidate_block=50, **base)
    assert sorted(map(tuple, blocked.collect())) == want


def test_knn_rows_equal_single_search(spark, odd_dir):
    q = J.logged_queries(spark, odd_dir).orderBy("request_id").first()
    mine = [tuple(r)[1:] for r in J.knn_join(spark, odd_dir).where(f"request_id = {q.request_id}").orderBy("rank").collect()]
    single = [tuple(r) for r in S.nearest_dense(spark, odd_dir, q=list(q.query_vector)).collect()]
    assert mine == single


def _exact_over_corpus(spark, folder):
    corpus = FJ.merge_article_changes(spark, folder).select("article_id", "embedding")
    out = knn(J.logged_queries(spark, folder), corpus, Scoring(metric="cosine", k=10), query_id="request_id",
              candidate_id="article_id", query_vector="query_vector", candidate_vector="embedding")
    return sorted(map(tuple, out.collect()))


def test_nearest_half_equals_search_on_rounded_values(spark, odd_dir):
    arts = _latest(_table(odd_dir, "articles"))
    q = np.asarray(S.PROBE_64, dtype=np.float64).astype(np.float16).astype(np.float64)
    rows = []
    for a, v in zip(arts.article_id, arts.embedding):
        d = None
        if _valid(v):
            with np.errstate(over="ignore"):
                h = np.asarray(v, dtype=np.float32).astype(np.float16)
            if np.all(np.isfinite(h)):
                x = h.astype(np.float64)
                nx, nq = np.sqrt(np.dot(x, x)), np.sqrt(np.dot(q, q))
                d = None if nx == 0 else 1 - max(-1.0, min(1.0, np.dot(x, q) / (nx * nq)))
        rows.append((d is None, d if d is not None else 0.0, int(a)))
    want = sorted(rows)[:10]
    got = S.nearest_half(spark, odd_dir).orderBy("rank").collect()
    assert [r["article_id"] for r in got] == [a for _, _, a in want]
    for r, (_, d, _) in zip(got, want):
        assert r["distance"] == pytest.approx(d, abs=1e-12)
