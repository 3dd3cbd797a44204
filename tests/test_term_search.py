"""Search by terms against the same vectors written out in full."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from sparkvec.operators.term_search import METRICS, _nearest_in_block, nearest_by_terms, places_in_groups


def distance(metric, a, b):
    terms = sorted(set(a) | set(b))
    x, y = [a.get(t, 0.0) for t in terms], [b.get(t, 0.0) for t in terms]
    dot = sum(p * q for p, q in zip(x, y))
    if metric == "cosine":
        return 1 - dot / (math.sqrt(sum(p * p for p in x)) * math.sqrt(sum(q * q for q in y))) if a and b else None
    if metric == "innerProduct":
        return -dot
    return math.sqrt(sum((p - q) ** 2 for p, q in zip(x, y))) if metric == "l2" else sum(abs(p - q) for p, q in zip(x, y))


@pytest.fixture(scope="module")
def vectors():
    """Short vectors over few terms, with copies, empty ones and groups of one."""
    rng = random.Random(3)
    made = {i: (i % 3, {rng.randrange(1, 30): rng.randrange(1, 9) / 4 for _ in range(rng.randrange(6))}) for i in range(120)}
    made |= {200 + i: made[i] for i in range(20)}
    return made | {300: (7, {1: 1.0}), 301: (None, {1: 1.0})}


def test_only_the_best_rows_leave_a_block():
    """All 5,000 items share a term with the query; a few are passed on."""
    held = pd.DataFrame({"_cid": range(5000), "indices": [np.array([1, 2])] * 5000, "values": [np.array([1.0, i], dtype=np.float32) for i in range(5000)]})
    held["square"], held["total"] = 1.0 + held["_cid"] ** 2.0, 1.0 + held["_cid"]
    asked = pd.DataFrame({"_qid": range(4), "metric": METRICS, "limit": 3, "indices": [np.array([1])] * 4, "values": [np.array([1.0])] * 4, "square": 1.0, "total": 1.0})
    found = _nearest_in_block(asked, held)
    assert {0, 1, 2} == set(found[found.query_id == 0].item_id[:3]) and len(found[found.query_id < 3]) <= 15


@pytest.mark.parametrize("blocks", [{}, {"query_block": 5, "item_block": 9}])
@pytest.mark.parametrize("limit", [1, 7, 500])
def test_equals_the_full_vectors(spark, vectors, limit, blocks):
    def row(v):
        return sorted(v), [v[t] for t in sorted(v)]

    items = [(i, g, *row(v)) for i, (g, v) in vectors.items()]
    queries = [(1000 * m + i, vectors[i][0], metric, limit, i if i % 2 else None, *row(vectors[i][1])) for m, metric in enumerate(METRICS) for i in [*range(0, 120, 9), 200, 300, 301]]
    vector = "indices array<int>, values array<float>"
    got = nearest_by_terms(
        spark.createDataFrame(queries, f"query_id long, group int, metric string, limit int, excluded long, {vector}"),
        spark.createDataFrame(items, f"item_id long, group int, {vector}"), **blocks).collect()
    want = {}
    for query, group, metric, _, excluded, *_ in queries:
        others = [(distance(metric, vectors[query % 1000][1], v), i) for i, (g, v) in vectors.items() if g == group and g is not None and i != excluded]
        others.sort(key=lambda p: (p[0] is None, round(p[0] or 0, 12), p[1]))
        want |= {(query, rank): (i, d) for rank, (d, i) in enumerate(others[:limit], 1)}
    assert {(r.query_id, r["rank"]): r.item_id for r in got} == {k: i for k, (i, _) in want.items()}
    for r in got:
        assert r.distance == pytest.approx(want[r.query_id, r["rank"]][1], abs=1e-12)


def test_places_of_a_large_group_are_counted_in_parts(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 50 = 0, 'b', 'a') AS g", "(id * 7919) % 5000 AS o")
    got = places_in_groups(rows, ["g"], ["o"]).orderBy("g", "o").collect()
    assert [r.place for r in got] == [*range(1, 4901), *range(1, 101)]
