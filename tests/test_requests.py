"""Request validation and per-request settings, on requests built here."""

import datetime as dt

from pyspark.sql import functions as F

from sparkvec.plans import request_jobs as R
from sparkvec.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)
Q = [1.0] + [0.0] * 63


def _requests(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(request_id=i + 1, tenant_id=1, requested_at=T0, received_at=T0, mode="nearest", metric=None,
                    k=None, page_offset=None, max_distance=None, min_similarity=None, published_only=None,
                    category=None, query_vector=Q)
        base.update(r)
        full.append(tuple(base[f.name] for f in SCHEMAS["search_requests"].fields))
    return spark.createDataFrame(full, SCHEMAS["search_requests"])


def test_reasons_and_defaults(spark):
    # Requests and tenants made up for the test.
    tenants = spark.createDataFrame([(1, "t", "free", "l2", 3, T0)], SCHEMAS["tenants"])
    reqs = _requests(spark, [
        {},                                             # tenant defaults: l2, k = 3
        {"query_vector": Q[:63]},                       # wrong length
        {"metric": "inner_product"},                    # not a metric name
        {"metric": "L1 ", "min_similarity": 0.5},       # similarity needs cosine
        {"mode": "within"},                             # radius search without a radius
        {"k": -1},                                      # negative page size
        {"metric": " Cosine", "k": 0},                  # valid, empty page
        {"tenant_id": 2},                               # unknown tenant: cosine, k = 10
    ])
    checked = {r["request_id"]: r for r in R.checked_search_requests(reqs, tenants).collect()}
    assert [checked[i]["reason"] for i in range(1, 9)] == [
        None, "query_vector", "metric", "min_similarity", "max_distance", "negative_page", None, None]
    assert (checked[1]["_metric"], checked[1]["_k"]) == ("l2", 3)
    assert (checked[7]["_metric"], checked[7]["_k"]) == ("cosine", 0)
    assert (checked[8]["_metric"], checked[8]["_k"]) == ("cosine", 10)


def test_answers_follow_each_request(spark):
    tenants = spark.createDataFrame([(1, "t", "free", None, None, T0)], SCHEMAS["tenants"])
    vecs = [[1.0, 0.0], [0.9, 0.1], [0.0, 1.0], [-1.0, 0.0], [0.5, 0.5]]
    corpus = spark.createDataFrame(
        [(10 + i, 1, [float(x) for x in v] + [0.0] * 62, "news" if i % 2 == 0 else "blog", i != 1)
         for i, v in enumerate(vecs)],
        "article_id bigint, tenant_id bigint, embedding array<float>, category string, published boolean",
    )
    reqs = _requests(spark, [
        {"k": 2, "page_offset": 1},                     # second and third nearest
        {"published_only": True, "k": 2},               # article 11 is unpublished
        {"category": "news"},                           # only even articles
        {"max_distance": 0.5},                          # strict radius
        {"metric": "innerProduct", "k": 1},             # negated dot ranks
    ])
    out = R.answer_requests(R.checked_search_requests(reqs, tenants), corpus)
    got = {}
    for r in out.orderBy("request_id", "rank").collect():
        got.setdefault(r["request_id"], []).append(r["article_id"])
    assert got[1] == [11, 14]
    assert got[2] == [10, 14]
    assert got[3] == [10, 14, 12]
    assert got[4] == [10, 11, 14]
    assert got[5] == [10]
    sims = out.where("request_id = 5").select(F.col("similarity")).collect()
    assert sims[0][0] is None
