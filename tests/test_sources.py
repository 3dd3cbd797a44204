"""Checked reading, publishing and the wide-vector aggregate."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkvec.operators.aggregates import avg_vector, grouped_vector_mean
from sparkvec.plans import feed_jobs as FJ
from sparkvec.session import work_folder
from sparkvec.sources.store import published_path, read_published
from sparkvec.sources.tables import SchemaMismatch, read_table


def test_feed_with_other_columns_is_refused(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="sparkvec-schema-test-")
    t = pq.read_table(os.path.join(sf0001, "articles.parquet"))
    # A feed with a column retyped, made up for the test (as a producer might deliver it by mistake).
    bad = t.set_column(t.schema.get_field_index("version"), "version", t.column("version").cast(pa.int64()))
    pq.write_table(bad, os.path.join(folder, "articles.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "articles")
    pq.write_table(t.drop(["title_embedding"]), os.path.join(folder, "articles.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "articles")


def test_publish_rerun_and_metadata(spark, sf0001):
    root = work_folder(spark, "publish-test")
    assert published_path(spark, f"{root}/article_versions") is None
    first = FJ.write_load_articles(spark, sf0001, root)
    second = FJ.write_load_articles(spark, sf0001, root)
    assert first["article_versions"] != second["article_versions"]
    assert os.path.isdir(first["article_versions"])
    got = read_published(spark, f"{root}/article_versions")
    assert published_path(spark, f"{root}/article_versions") == second["article_versions"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, FJ.load_articles_job(spark, sf0001).collect()), key=repr)
    assert got.schema["embedding"].metadata == {"vector": {"kind": "dense", "dimensions": 64}}
    rows = got.groupBy("article_id", "version").count().where("count > 1").count()
    assert rows == 0


def test_wide_vector_mean_matches_column_form(spark):
    rng = np.random.default_rng(2)
    data = [(int(g), [float(x) for x in rng.standard_normal(40)]) for g in rng.integers(0, 5, 60)]
    data += [(9, None), (None, [1.0] * 40)]
    df = spark.createDataFrame(data, "g int, v array<double>")
    wide = {r["g"]: (r["n"], r["vector"]) for r in grouped_vector_mean(df, ["g"], "v").collect()}
    narrow = {r["g"]: (r["n"], r["c"]) for r in df.groupBy("g").agg(
        F.count("v").alias("n"),
        avg_vector("v", 40).alias("c")).collect()}
    assert set(wide) == set(narrow)
    for g, (n, vec) in narrow.items():
        assert wide[g][0] == n
        if vec is None:
            assert wide[g][1] is None
        else:
            assert np.allclose(wide[g][1], vec, rtol=0, atol=1e-12)


def test_text_loaders_round_trip(spark, sf0001):
    from sparkvec.sources import exports as X
    from sparkvec.sources import loaders as L

    dense = FJ.export_dense_text(spark, sf0001).join(FJ.merge_article_changes(spark, sf0001), "article_id")
    got = dense.select("embedding", L.parse_dense_text("vector_text").alias("back")).collect()
    assert got and all(r["embedding"] == r["back"] for r in got)
    vecs = FJ.load_sparse_vectors(spark, sf0001)
    text = X.export_sparse(vecs, "article_id").join(vecs, "article_id")
    back = text.select("indices", "values", L.parse_sparse_text("vector_text").alias("s")).collect()
    assert all(r["s"]["indices"] == r["indices"] and r["s"]["values"] == r["values"] and r["s"]["dimensions"] == 30000
               for r in back)
    df = spark.createDataFrame([([0.0, 1.5, 0.0, -2.0],)], "v array<float>")
    s = df.select(L.sparse_from_dense("v").alias("s")).first()["s"]
    assert (s["dimensions"], s["indices"], s["values"]) == (4, [2, 4], [1.5, -2.0])
    m = spark.createDataFrame([({10: 1.0, 2: 3.0, 5: 0.0},)], "m map<int,float>")
    s = m.select(L.sparse_from_map("m", 30).alias("s")).first()["s"]
    assert (s["dimensions"], s["indices"], s["values"]) == (30, [2, 10], [3.0, 1.0])

