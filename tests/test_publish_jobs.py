"""Jobs that publish tables: what they write, reruns, and feeds in several files."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from sparkvec.operators import joins
from sparkvec.operators.joins import Scoring, knn
from sparkvec.plans import feed_jobs, join_jobs, publish_jobs, request_jobs
from sparkvec.session import work_folder
from sparkvec.sources.store import published_path, read_published
from sparkvec.sources.tables import SchemaMismatch


def rows(df) -> list[str]:
    return sorted(repr(tuple(r)) for r in df.select(*sorted(df.columns)).collect())


@pytest.fixture
def split_feed(sf0001):
    """A folder whose article feed comes in two files; the second one is delivered by the returned function."""
    folder = tempfile.mkdtemp(prefix="sparkvec-feed-test-")
    table = pq.read_table(os.path.join(sf0001, "articles.parquet"))
    half = table.num_rows // 2
    os.makedirs(os.path.join(folder, "articles.parquet"))
    os.symlink(os.path.join(sf0001, "article_deletions.parquet"), os.path.join(folder, "article_deletions.parquet"))
    # The later half comes first: the order of arrival must not matter.
    pq.write_table(table.slice(half), os.path.join(folder, "articles.parquet", "a.parquet"))

    def deliver(drop=()):
        pq.write_table(table.slice(0, half).drop(list(drop)), os.path.join(folder, "articles.parquet", "b.parquet"))

    return folder, deliver


def test_one_differing_file_is_refused(spark, split_feed):
    folder, deliver = split_feed
    deliver(drop=["title_embedding"])
    with pytest.raises(SchemaMismatch):
        publish_jobs.publish_article_versions(spark, folder)


def test_changes_are_applied_once_and_in_any_order(spark, sf0001, split_feed):
    folder, deliver = split_feed
    root = work_folder(spark, "changes-test")
    first = rows(publish_jobs.apply_article_changes(spark, folder, root))
    path = published_path(spark, f"{root}/corpus")
    assert rows(publish_jobs.apply_article_changes(spark, folder, root)) == first
    assert published_path(spark, f"{root}/corpus") == path
    deliver()
    both = publish_jobs.apply_article_changes(spark, folder, root)
    assert rows(both) == rows(feed_jobs.merge_article_changes(spark, sf0001)) != first
    assert read_published(spark, f"{root}/applied_articles").count() == 2
    assert rows(read_published(spark, f"{root}/quarantine")) == rows(feed_jobs.audit_article_vectors(spark, sf0001))


@pytest.mark.parametrize("job,view,tables", [
    (publish_jobs.publish_half_vectors, feed_jobs.load_half_vectors, ["article_half", "article_half_quarantine"]),
    (publish_jobs.publish_bit_vectors, feed_jobs.load_bit_vectors, ["image_bits", "image_bits_quarantine"]),
    (publish_jobs.publish_bit_text, feed_jobs.export_bit_text, ["export_bits"]),
    (publish_jobs.publish_related_articles, join_jobs.related_articles, ["related_articles"]),
    (publish_jobs.publish_search_answers, request_jobs.answer_search_requests, ["search_answers", "search_rejected"]),
])
def test_published_tables(spark, sf0001, job, view, tables):
    root = work_folder(spark, "publish-jobs-test")
    assert rows(job(spark, sf0001, root)) == rows(view(spark, sf0001))
    assert all(published_path(spark, f"{root}/{name}") for name in tables)


def test_image_index_is_published(spark, sf0001):
    root = work_folder(spark, "image-index-test")
    index = publish_jobs.publish_image_index(spark, sf0001, root)
    assert index.count() == feed_jobs.load_bit_vectors(spark, sf0001).count()
    assert read_published(spark, f"{root}/params").first()["metric"] == "hamming"


def test_joins_in_blocks_without_groups_have_no_cross_product(spark, sf0001):
    queries, corpus = join_jobs.logged_queries(spark, sf0001), join_jobs.latest_corpus(spark, sf0001)
    columns = {"query_id": "request_id", "candidate_id": "article_id", "query_vector": "query_vector", "candidate_vector": "embedding"}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        blocked = joins.block_join(queries, corpus, Scoring(metric="cosine", k=3), query_block=7, candidate_block=50, **columns)
        plan = blocked._jdf.queryExecution().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        got = rows(joins.merge_top(blocked, 3))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == rows(knn(queries, corpus, Scoring(metric="cosine", k=3), **columns))
