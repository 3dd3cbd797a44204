"""Cosine joins whose candidates stream past blocks of queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkvec.operators import joins
from sparkvec.operators.components import connected_components
from sparkvec.operators.digests import connecting, digested
from sparkvec.operators.joins import Scoring, knn, score_blocks

COLUMNS = {"query_id": "id", "candidate_id": "id", "query_vector": "v", "candidate_vector": "v"}


def vectors(n: int, seed: int) -> pd.DataFrame:
    """Clustered vectors in three groups, with nulls, zeros and many copies of one vector."""
    r = np.random.default_rng(seed)
    v = list((r.normal(size=(5, 64))[r.integers(0, 5, n)] + 0.5 * r.normal(size=(n, 64))).astype(np.float32))
    v[0], v[1], v[10:40] = None, np.zeros(64, np.float32), [v[50]] * 30
    return pd.DataFrame({"id": r.permutation(n), "g": r.integers(0, 3, n), "v": [None if x is None else x.tolist() for x in v]})


def expected(rows: pd.DataFrame, s: Scoring) -> set:
    out = set()
    for _, part in rows.groupby("g"):
        found = score_blocks(s, part.rename(columns={"id": "_qid", "v": "_qv"}), part.rename(columns={"id": "_cid", "v": "_cv"}))
        out |= set(found.fillna(-1.0).itertuples(index=False, name=None))
    return out


@pytest.mark.parametrize("scoring", [
    Scoring(k=5, exclude_self=True), Scoring(k=5), Scoring(k=200), Scoring(k=0), Scoring(k=None, radius=0.9), Scoring(k=None, radius=0.3, upper_pairs=True)])
def test_streamed_blocks_equal_one_block(spark, monkeypatch, scoring):
    monkeypatch.setattr(joins, "HELD_QUERIES", 60)
    monkeypatch.setattr(joins, "STREAMED_CANDIDATES", 40)
    rows = vectors(400, 1)
    df = spark.createDataFrame(rows, "id long, g long, v array<float>")
    found = knn(df, df, scoring, group="g", **COLUMNS).toPandas()[["_qid", "_cid", "distance"]]
    assert len(found) == len(found.drop_duplicates(["_qid", "_cid"]))
    assert set(found.fillna(-1.0).itertuples(index=False, name=None)) == expected(rows, scoring)


def test_large_joins_copy_rows_to_few_blocks(spark, monkeypatch):
    """Copies are what a join shuffles; here the vectors are left out, as only rows are counted."""
    dealt = []

    def counted(*args, **kw):
        dealt.append([side.count() for side in blocks(*args, **kw)])
        raise InterruptedError

    blocks = joins.with_blocks
    monkeypatch.setattr(joins, "with_blocks", counted)
    queries, candidates = (spark.range(n).withColumn("v", F.lit(None).cast("array<float>")) for n in (20_000, 400_000))
    with pytest.raises(InterruptedError):
        joins.block_join(queries, candidates, Scoring(), **COLUMNS)
    asked, held = dealt[0]
    assert asked <= 20 * 20_000 and held == 400_000


def test_rows_by_terms_stream_past_large_blocks(spark, monkeypatch):
    """Sparse vectors are compared with few copies of the rows, and equal the comparison of every pair."""
    monkeypatch.setattr(joins, "HELD_QUERIES", 60)
    monkeypatch.setattr(joins, "STREAMED_CANDIDATES", 40)
    monkeypatch.setattr("sparkvec.operators.term_rows.COMMON_TERMS", 3)
    r = np.random.default_rng(4)
    sets = [np.unique(r.zipf(1.5, r.integers(0, 8)) % 60 + 1) for _ in range(300)]
    for sign in (1, -1):
        v = [np.r_[t, r.integers(1, 9, len(t)) / 4 * np.where(np.arange(len(t)) % 3, 1, sign)].tolist() for t in sets]
        rows = pd.DataFrame({"id": r.permutation(300), "g": r.integers(0, 3, 300), "v": v[:290] + v[:9] + [None]})
        df = spark.createDataFrame(rows, "id long, g long, v array<double>")
        for k in (1, 5, 200):
            scoring = Scoring(family="sparse", k=k, exclude_self=True)
            assert scoring.streams
            found = knn(df, df, scoring, group="g", **COLUMNS).toPandas()[["_qid", "_cid", "distance"]]
            assert set(found.fillna(-1.0).itertuples(index=False, name=None)) == expected(rows, scoring)


def test_digests_of_many_matches_stay_small(spark, monkeypatch):
    """A digest has as many rows as there are rows that match, and tells groups, nearest matches and counts."""
    monkeypatch.setattr(joins, "HELD_QUERIES", 60)
    monkeypatch.setattr(joins, "STREAMED_CANDIDATES", 40)
    monkeypatch.setattr("sparkvec.operators.digests.GATHERED", 50)
    rows = vectors(400, 2)
    df = spark.createDataFrame(rows, "id long, g long, v array<float>")
    every = pd.DataFrame(sorted(expected(rows, Scoring(k=None, radius=0.3, exclude_self=True))), columns=["q", "c", "d"])

    near = knn(df, df, Scoring(k=None, radius=0.3, exclude_self=True, digest="nearest"), group="g", **COLUMNS)
    want = every.sort_values(["q", "d", "c"]).groupby("q").agg(c=("c", "first"), d=("d", "first"), n=("c", "size")).reset_index()
    assert sorted(map(tuple, near.collect())) == sorted(want.itertuples(index=False, name=None))

    links = knn(df, df, Scoring(k=None, radius=0.3, upper_pairs=True, digest="connecting"), group="g", **COLUMNS)
    groups = [{r.vertex: r.component for r in connected_components(e, "q", "c").collect()}
              for e in (links.select(F.col("_qid").alias("q"), F.col("_cid").alias("c")), spark.createDataFrame(every[["q", "c"]]))]
    assert groups[0] == groups[1] and groups[0]


def test_copies_leave_a_task_as_one_link_each():
    """Of 300 equal rows, 299 links remain, not 44,850 matches."""
    a, b = np.triu_indices(300, 1)
    found = pd.DataFrame({"_qid": a, "_cid": b, "distance": 0.0})
    links = pd.concat(digested((found[i::50] for i in range(50)), connecting))
    assert sorted(links["_qid"]) == list(range(1, 300)) and set(links["_cid"]) == {0}
