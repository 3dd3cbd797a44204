"""The article store's tables, written and read back.

Each job publishes its table, and the side tables that belong to it, under
``out_root`` and returns the published rows. Without ``out_root`` it takes a
new folder of the shared work area. A run that stops half-way is never seen by
readers, and a rerun publishes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvec.functions.dense import is_valid
from sparkvec.operators.columns import tag_vector
from sparkvec.plans import feed_jobs, index_jobs, join_jobs, request_jobs
from sparkvec.plans.feed_jobs import CORPUS_COLUMNS
from sparkvec.session import work_folder
from sparkvec.sources import corpus as C
from sparkvec.sources.store import publish, published_path, read_published
from sparkvec.sources.tables import check_files, read_table


def publish_article_versions(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean article versions; versions with a bad embedding go to quarantine with the reason."""
    check_files(read_table(spark, tables_dir, "articles"), "articles")
    paths = feed_jobs.write_load_articles(spark, tables_dir, out_root or work_folder(spark, "article_versions"))
    return spark.read.parquet(paths["article_versions"])


def _not_applied(spark: SparkSession, tables_dir: str, name: str, root: str) -> DataFrame:
    """Rows of the feed's files that no earlier run has applied.

    The file names are literals, so that Spark skips those files without opening them.
    """
    feed = check_files(read_table(spark, tables_dir, name), name)
    if published_path(spark, f"{root}/applied_{name}") is None:
        return feed
    done = [r["file_path"] for r in read_published(spark, f"{root}/applied_{name}").collect()]
    return feed.where(~F.col("_metadata.file_path").isin(done))


def _with_earlier(spark: SparkSession, new: DataFrame, root: str) -> DataFrame:
    """``new`` and what is published at ``root``, each row once."""
    if published_path(spark, root) is not None:
        new = new.unionByName(read_published(spark, root))
    return new.distinct()


def apply_article_changes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the feed files not applied yet to the corpus table and return it.

    The state keeps each article's highest valid version and latest deletion,
    deleted articles included, so changes may arrive in any order. Which files
    are applied is published last: after a stop in between, the next run applies
    them again, which changes nothing. Feed files must not change once delivered.
    """
    root = out_root or work_folder(spark, "corpus")
    articles = _not_applied(spark, tables_dir, "articles", root)
    deletions = _not_applied(spark, tables_dir, "article_deletions", root)
    if published_path(spark, f"{root}/corpus") is not None and articles.isEmpty() and deletions.isEmpty():
        return read_published(spark, f"{root}/corpus")

    versions = articles.where(is_valid("embedding", C.EMBEDDING_DIMENSIONS)).select(*CORPUS_COLUMNS)
    removed = deletions.select("article_id", "deleted_at")
    if published_path(spark, f"{root}/state") is not None:
        state = read_published(spark, f"{root}/state")
        versions = versions.unionByName(state.where(F.col("version").isNotNull()).select(*CORPUS_COLUMNS))
        removed = removed.unionByName(state.where(F.col("deleted_at").isNotNull()).select("article_id", "deleted_at"))
    latest = removed.groupBy("article_id").agg(F.max("deleted_at").alias("deleted_at"))
    publish(C.latest_versions(versions).join(latest, "article_id", "full"), f"{root}/state")

    live = F.col("version").isNotNull() & (F.col("deleted_at").isNull() | (F.col("deleted_at") < F.col("updated_at")))
    corpus = read_published(spark, f"{root}/state").where(live).select(*CORPUS_COLUMNS)
    publish(tag_vector(corpus, "embedding", "dense", C.EMBEDDING_DIMENSIONS), f"{root}/corpus")
    bad = C.quarantined_versions(articles)
    publish(_with_earlier(spark, bad, f"{root}/quarantine"), f"{root}/quarantine")
    for name, rows in (("articles", articles), ("article_deletions", deletions)):
        files = rows.select(F.col("_metadata.file_path").alias("file_path"))
        publish(_with_earlier(spark, files, f"{root}/applied_{name}"), f"{root}/applied_{name}")
    return read_published(spark, f"{root}/corpus")


def publish_half_vectors(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Embeddings in half precision; versions that overflow it go to quarantine."""
    paths = feed_jobs.write_half_vectors(spark, tables_dir, out_root or work_folder(spark, "half_vectors"))
    return spark.read.parquet(paths["half"])


def publish_sparse_vectors(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One sparse term vector per article."""
    paths = feed_jobs.write_sparse_vectors(spark, tables_dir, out_root or work_folder(spark, "sparse_vectors"))
    return spark.read.parquet(paths["sparse"])


def publish_bit_vectors(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Packed image fingerprints; malformed ones go to quarantine with the reason."""
    paths = feed_jobs.write_bit_vectors(spark, tables_dir, out_root or work_folder(spark, "bit_vectors"))
    return spark.read.parquet(paths["bits"])


def _published(rows: DataFrame, name: str, out_root: str | None) -> DataFrame:
    spark = rows.sparkSession
    return spark.read.parquet(publish(rows, f"{out_root or work_folder(spark, name)}/{name}"))


def publish_dense_text(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The corpus embeddings as text."""
    return _published(feed_jobs.export_dense_text(spark, tables_dir), "export_dense", out_root)


def publish_sparse_text(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The sparse term vectors as text."""
    return _published(feed_jobs.export_sparse_text(spark, tables_dir), "export_sparse", out_root)


def publish_bit_text(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The image fingerprints as bit strings."""
    return _published(feed_jobs.export_bit_text(spark, tables_dir), "export_bits", out_root)


def publish_related_articles(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Each article's most similar articles of its tenant."""
    return _published(join_jobs.related_articles(spark, tables_dir), "related_articles", out_root)


def publish_sparse_related_articles(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Each article's lexically closest articles of its tenant."""
    return _published(join_jobs.sparse_related_articles(spark, tables_dir), "sparse_related_articles", out_root)


def publish_search_answers(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Answers to the logged searches; rejected requests go to a side table with the reason."""
    paths = request_jobs.write_search_answers(spark, tables_dir, out_root or work_folder(spark, "search_answers"))
    return spark.read.parquet(paths["answers"])


def publish_similar_answers(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Answers to the more-like-this requests; rejected ones go to a side table with the reason."""
    paths = request_jobs.write_similar_answers(spark, tables_dir, out_root or work_folder(spark, "similar_answers"))
    return spark.read.parquet(paths["answers"])


def publish_article_index(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """An inverted-list index over the corpus by cosine distance: centroids, assignments and parameters."""
    paths = index_jobs.write_ivf_index(spark, tables_dir, out_root or work_folder(spark, "article_index"), metric="cosine")
    # There are at most as many centroids as lists.
    centroids = F.broadcast(spark.read.parquet(paths["centroids"]))
    return spark.read.parquet(paths["assignments"]).join(centroids, "list_id").select("article_id", "list_id", "centroid", "distance")


def publish_image_index(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """An inverted-list index over image fingerprints by Hamming distance: centroids, assignments and parameters."""
    paths = index_jobs.write_bit_ivf_index(spark, tables_dir, out_root or work_folder(spark, "image_index"), metric="hamming")
    centroids = F.broadcast(spark.read.parquet(paths["centroids"]))
    return spark.read.parquet(paths["assignments"]).join(centroids, "list_id").select("image_id", "list_id", "centroid", "distance")
