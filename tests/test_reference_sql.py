"""Every job that has reference SQL returns exactly what DuckDB computes from the same tables.

Distances are compared bit for bit (both engines fold sums left to right in
element order); aggregates over many rows are compared within 1e-12, since
their row order is up to the engine.
"""

import pytest

from sparkvec.plans import aggregate_jobs as A
from sparkvec.plans import feed_jobs as FJ
from sparkvec.plans import join_jobs as J
from sparkvec.plans import request_jobs as R
from sparkvec.plans import search_jobs as S
from sparkvec.plans import vector_jobs as V
from tests.oracle import assert_same, duck

EXACT = [
    (FJ.load_articles_job, FJ.LOAD_ARTICLES_SQL, ["article_id", "version"]),
    (FJ.audit_article_vectors, FJ.AUDIT_ARTICLE_VECTORS_SQL, ["article_id", "version"]),
    (FJ.audit_summary_job, FJ.AUDIT_SUMMARY_SQL, ["tenant_id"]),
    (FJ.merge_article_changes, FJ.MERGE_ARTICLE_CHANGES_SQL, ["article_id"]),
    (FJ.vector_dimensions, FJ.VECTOR_DIMENSIONS_SQL, ["dimensions"]),
    (FJ.export_bit_text, FJ.EXPORT_BIT_TEXT_SQL, ["image_id"]),
    (V.subvector, V.SUBVECTOR_SQL, ["article_id"]),
    (V.binary_quantize, V.BINARY_QUANTIZE_SQL, ["article_id"]),
    (V.vector_add, V.VECTOR_ADD_SQL, ["article_id"]),
    (V.vector_multiply, V.VECTOR_MULTIPLY_SQL, ["article_id"]),
    (V.vector_concat, V.VECTOR_CONCAT_SQL, ["article_id"]),
    (V.vector_norm, V.VECTOR_NORM_SQL, ["article_id"]),
    (V.vector_normalize, V.VECTOR_NORMALIZE_SQL, ["article_id"]),
    (V.vector_subtract, V.VECTOR_SUBTRACT_SQL, ["article_id", "version"]),
    (V.embedding_version_drift, V.EMBEDDING_VERSION_DRIFT_SQL, ["article_id", "version"]),
    (V.dense_pair_distances, V.DENSE_PAIR_DISTANCES_SQL, ["request_id", "article_id"]),
    (V.sparse_distances, V.SPARSE_DISTANCES_SQL, ["article_id"]),
    (FJ.load_sparse_vectors, V.LOAD_SPARSE_VECTORS_SQL, ["article_id"]),
    (V.bit_pair_distances, J.BIT_PAIR_DISTANCES_SQL, ["image_a", "image_b"]),
    (S.nearest_sparse, V.NEAREST_SPARSE_SQL, ["rank"]),
    (S.nearest_where_comparison, S.NEAREST_WHERE_COMPARISON_SQL, ["rank"]),
    (J.knn_join, J.KNN_JOIN_SQL, ["request_id", "rank"]),
    (J.knn_join_grouped, J.KNN_JOIN_GROUPED_SQL, ["request_id", "rank"]),
    (J.radius_join, J.RADIUS_JOIN_SQL, ["request_id", "article_id"]),
    (J.related_articles, J.RELATED_ARTICLES_SQL, ["article_id", "rank"]),
    (J.near_duplicate_articles, J.NEAR_DUPLICATE_ARTICLES_SQL, ["article_a", "article_b"]),
    (J.similar_images, J.SIMILAR_IMAGES_SQL, ["image_id", "rank"]),
    (J.near_duplicate_images, J.NEAR_DUPLICATE_IMAGES_SQL, ["image_a", "image_b"]),
    (R.answer_search_requests, R.ANSWER_SEARCH_REQUESTS_SQL, ["request_id", "rank"]),
    (R.answer_similar_requests, R.ANSWER_SIMILAR_REQUESTS_SQL, ["request_id", "rank"]),
    (R.answer_similar_by_images, R.ANSWER_SIMILAR_BY_IMAGES_SQL, ["request_id", "rank"]),
    (R.judged_search_quality, R.JUDGED_SEARCH_QUALITY_SQL, ["request_id"]),
]
CLOSE = [
    (A.avg_vector, A.AVG_VECTOR_SQL, ["tenant_id"]),
    (A.sum_vector, A.SUM_VECTOR_SQL, ["category"]),
    (A.avg_vector_rollup, A.AVG_VECTOR_ROLLUP_SQL, ["level", "tenant_id", "published"]),
]


@pytest.mark.parametrize("job,sql,key", EXACT, ids=[c[0].__name__ for c in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_exact(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), key)


@pytest.mark.parametrize("job,sql,key", CLOSE, ids=[c[0].__name__ for c in CLOSE])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_close(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), key, tol=1e-12)
