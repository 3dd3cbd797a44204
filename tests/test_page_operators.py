"""Diverse pages and nearest sets against brute force, in one block and in many."""

import random

import numpy as np
import pandas as pd
import pytest

from sparkvec.functions.bits import python_words
from sparkvec.operators import diverse
from sparkvec.operators.diverse import diverse_pages
from sparkvec.operators.image_sets import nearest_sets


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors of three groups, with copies, opposite ones, a zero vector and missing ones."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    made = {i: ("abc"[i % 3], (centres[i % 6] + rng.normal(scale=0.4, size=8)).tolist()) for i in range(240)}
    made |= {300 + i: made[i] for i in range(0, 60)} | {400 + i: ("a", (-np.array(made[i][1])).tolist()) for i in range(9)}
    return made | {500: ("a", [0.0] * 8), 501: ("a", None), 502: (None, [1.0] * 8)}


def greedy(query, items, k, weight):
    """The page by its definition: every candidate scored for every place."""
    def sim(a, b):
        return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))

    page, left = [], dict(items)
    while left and len(page) < k:
        scores = {i: weight * sim(query, v) - (1 - weight) * max((sim(v, items[p]) for p, _ in page), default=0.0) for i, v in left.items()}
        best = min(scores, key=lambda i: (-round(scores[i], 11), i))
        page.append((best, scores[best]))
        left.pop(best)
    return page


@pytest.mark.parametrize("weight, k, pool, block", [(0.5, 6, 100, 4096), (0.7, 12, 3, 20), (1.0, 5, 4, 30), (0.0, 4, 8, 50), (0.3, 500, 100, 4096)])
def test_pages_equal_the_greedy_choice(spark, vectors, weight, k, pool, block):
    items = spark.createDataFrame([(i, g, v) for i, (g, v) in vectors.items()], "item_id long, group string, vector array<float>")
    asked = [0, 7, 500, 501, 502] if k > 100 else [0, 1, 2, 7, 44, 401, 500, 501, 502]
    queries = items.where(items.item_id.isin(asked)).withColumnRenamed("item_id", "query_id")
    got = {}
    for r in diverse_pages(queries, items, k=k, weight=weight, pool=pool, item_block=block, query_block=3).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.item_id, r.score))
    single = {i: (g, np.array(v, dtype=np.float32).astype(float)) for i, (g, v) in vectors.items() if v and any(v) and g}
    want = {q: greedy(single[q][1], {i: v for i, (g, v) in single.items() if g == single[q][0]}, k, weight) for q in asked if q in single}
    assert got.keys() == want.keys()
    for q, page in want.items():
        assert [i for i, _ in got[q]] == [i for i, _ in page]
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in page], abs=1e-9)


def test_few_candidates_are_scored_exactly(monkeypatch):
    """Of a large block, only candidates that can be in the pool are scored in double precision."""
    rng, scored = np.random.default_rng(1), []
    scores = diverse._scores
    monkeypatch.setattr(diverse, "_scores", lambda query, page, items, weight: scored.append(len(items)) or scores(query, page, items, weight))
    v = list(rng.normal(size=(20_000, 64)))
    asked = pd.DataFrame({"_qid": [1, 2], "_qv": v[:2], "page": [[], [{"item_id": 5, "vector": v[5]}]]})
    found = diverse._best_in_block(asked, pd.DataFrame({"_cid": range(20_000), "_cv": v}), 0.5, 100)
    assert max(scored) < 200
    for query, page, n in ((0, [], 1), (1, [v[5]], 100)):
        want, _ = scores(v[query], page, np.vstack(v), 0.5)
        if page:
            want[5] = -np.inf
        assert list(found[found.query_id == query + 1].item_id) == list(np.argsort(-want)[:n])


def test_pages_refuse_bad_settings(spark):
    empty = spark.createDataFrame([], "query_id long, item_id long, group string, vector array<float>")
    assert diverse_pages(empty, empty).count() == 0
    with pytest.raises(ValueError):
        diverse_pages(empty, empty, weight=1.5)


@pytest.mark.parametrize("query_block, item_block", [(1024, 4096), (3, 7)])
def test_sets_are_as_far_apart_as_their_closest_pair(spark, query_block, item_block):
    rng = random.Random(2)
    members = [(m, rng.randrange(30) if m % 4 else 5, rng.getrandbits(12)) for m in range(150)]  # set 5 is large
    group = {s: s % 2 for s in range(30)} | {3: None}
    rows = [(s, m, group[s], python_words(f"{b:012b}")) for m, s, b in members]
    items = spark.createDataFrame(rows, "set_id long, member_id long, group int, words array<long>")
    queries = items.selectExpr("set_id AS query_id", "group", "words", "int(set_id % 5) AS limit")
    found = nearest_sets(queries, items, dimensions=12, query_block=query_block, item_block=item_block).collect()
    want = set()
    for q in {s for _, s, _ in members if group[s] is not None}:
        pairs = [((a ^ b).bit_count(), s, m) for _, own, a in members if own == q for m, s, b in members if s != q and group[s] == group[q]]
        nearest = sorted((min((d, m) for d, other, m in pairs if other == s)[0], s, min((d, m) for d, other, m in pairs if other == s)[1]) for s in {s for _, s, _ in pairs})
        want |= {(q, rank, s, m, d) for rank, (d, s, m) in enumerate(nearest[: q % 5], 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
