"""Filtered search through inverted lists against pandas, over whole tables."""

import numpy as np
import pytest

from sparkvec.plans import request_jobs as R
from sparkvec.plans import sqltext as Q
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def eligible(sf001):
    """The articles that each request may find, nearest first."""
    sql = (
        f"WITH {Q.CORPUS}, req AS (SELECT * FROM search_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1), "
        f"v AS (SELECT * FROM req WHERE {Q.valid('query_vector', 64)}) "
        "SELECT v.request_id, list(c.article_id ORDER BY d ASC NULLS LAST, c.article_id) FILTER (WHERE c.article_id IS NOT NULL) AS ids FROM v LEFT JOIN LATERAL "
        f"(SELECT article_id, {Q.cosine('v.query_vector', 'corpus.embedding', 64)} AS d FROM corpus WHERE corpus.tenant_id = v.tenant_id "
        "AND (v.published_only IS NOT TRUE OR published) AND (v.category IS NULL OR corpus.category = v.category)) c ON true GROUP BY ALL")
    return {r.request_id: [] if r.ids is None or np.ndim(r.ids) == 0 else list(r.ids) for r in duck(sf001, sql).itertuples()}


@pytest.mark.parametrize(("job", "sql"), [(R.replay_search_requests, R.REPLAY_SEARCH_REQUESTS_SQL), (R.answer_similar_by_terms, R.ANSWER_SIMILAR_BY_TERMS_SQL)])
def test_request_jobs_equal_their_reference(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql), ["request_id", "rank"], 1e-7)
