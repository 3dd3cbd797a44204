"""Single-query search jobs against their DuckDB reference SQL, and search laws."""

import pytest

from sparkvec.plans import search_jobs as S
from tests.oracle import assert_same, duck

CASES = [
    ("nearest_dense", S.nearest_dense, S.NEAREST_DENSE_SQL, ["rank"]),
    ("nearest_by_column", S.nearest_by_column, S.NEAREST_BY_COLUMN_SQL, ["rank"]),
    ("within_distance", S.within_distance_job, S.WITHIN_DISTANCE_SQL, ["rank"]),
    ("nearest_filtered", S.nearest_filtered, S.NEAREST_FILTERED_SQL, ["rank"]),
    ("nearest_where_boolean", S.nearest_where_boolean, S.NEAREST_WHERE_BOOLEAN_SQL, ["rank"]),
    ("nearest_where_membership", S.nearest_where_membership, S.NEAREST_WHERE_MEMBERSHIP_SQL, ["rank"]),
    ("nearest_where_null", S.nearest_where_null, S.NEAREST_WHERE_NULL_SQL, ["rank"]),
    ("nearest_where_pattern", S.nearest_where_pattern, S.NEAREST_WHERE_PATTERN_SQL, ["rank"]),
    ("nearest_select", S.nearest_select, S.NEAREST_SELECT_SQL, ["article_id"]),
    ("similar_to", S.similar_to_job, S.SIMILAR_TO_SQL, ["rank"]),
    ("nearest_hamming", S.nearest_hamming, S.NEAREST_HAMMING_SQL, ["rank"]),
    ("nearest_jaccard", S.nearest_jaccard, S.NEAREST_JACCARD_SQL, ["rank"]),
    ("quantized_rerank_search", S.quantized_rerank_search, S.QUANTIZED_RERANK_SEARCH_SQL, ["rank"]),
    ("nearest_expression", S.nearest_expression, S.NEAREST_EXPRESSION_SQL, ["rank"]),
    ("similar_to_multi_field", S.similar_to_multi_field, S.SIMILAR_TO_MULTI_FIELD_SQL, ["rank"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), key)
