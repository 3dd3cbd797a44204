"""Rank changes by half precision, and image search through inverted lists."""

from collections import defaultdict

import pytest

from sparkvec.plans import join_jobs, search_jobs


def test_half_ranks(spark, sf0001):
    half = defaultdict(list)
    for r in join_jobs.knn_join_half(spark, sf0001).orderBy("rank").collect():
        half[r["request_id"]].append(r)
    full = {(r["request_id"], r["article_id"]): r["rank"] for r in join_jobs.knn_join(spark, sf0001).collect()}
    assert half and all(r["full_rank"] == full.get((i, r["article_id"])) for i, rows in half.items() for r in rows)
    query = join_jobs.logged_queries(spark, sf0001).where(f"request_id = {min(half)}").first()
    page = search_jobs.nearest_half(spark, sf0001, q=query["query_vector"]).collect()
    assert [(r["article_id"], r["distance"]) for r in page] == [(r["article_id"], r["distance"]) for r in half[min(half)]]
