"""Physical plan shapes that the jobs rely on for scale."""

from sparkvec.plans import aggregate_jobs as A
from sparkvec.plans import join_jobs as J
from sparkvec.plans import search_jobs as S


def formatted(df) -> str:
    df.collect()
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_single_search_is_a_bounded_top_k_without_python(spark, sf001):
    plan = formatted(S.nearest_dense(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "Pandas" not in plan
    # Only the columns the ranking needs are read.
    assert "ReadSchema: struct<article_id:bigint,version:int,embedding:array<float>>" in plan


def test_request_filters_reach_the_scan(spark, sf001):
    plan = formatted(S.quantized_rerank_search(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "title" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = formatted(A.tenant_outliers(spark, sf001))
    before_exchange = plan.split("Exchange")[0]
    assert "WindowGroupLimit" in before_exchange
    assert plan.count("WindowGroupLimit") >= 2


def test_knn_join_scores_where_the_corpus_is_read(spark, sf001):
    plan = formatted(J.knn_join(spark, sf001))
    assert "MapInPandas" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_grouped_join_has_no_cross_product(spark, sf001):
    plan = formatted(J.related_articles(spark, sf001))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
