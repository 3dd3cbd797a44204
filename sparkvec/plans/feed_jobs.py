"""Jobs that load, validate, merge and export the article store's vector feeds.

The ``*_job`` functions take ``(spark, tables_dir)`` and return the table
lazily; the ``write_*`` functions run the same job and publish its tables
(plus quarantine side tables) under an output root with
:mod:`sparkvec.sources.store`, so a rerun after a stop publishes the same
table again and never sees a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvec.operators.columns import tag_vector
from sparkvec.plans import sqltext as Q
from sparkvec.sources import corpus as C
from sparkvec.sources import exports as X
from sparkvec.sources import loaders as L
from sparkvec.sources.store import publish
from sparkvec.sources.tables import read_table

# Column order of clean article tables (load_articles, the corpus).
CORPUS_COLUMNS = [
    "article_id", "version", "tenant_id", "title", "category", "lang", "published",
    "updated_at", "ingested_at", "embedding", "title_embedding",
]


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "articles")


def corpus_of(spark: SparkSession, tables_dir: str, columns: list[str] = CORPUS_COLUMNS) -> DataFrame:
    """The current corpus: one row per live article, its highest valid version."""
    out = C.current_corpus(_feed(spark, tables_dir), read_table(spark, tables_dir, "article_deletions"), columns)
    return tag_vector(out, "embedding", "dense", C.EMBEDDING_DIMENSIONS)


def load_articles_job(spark, tables_dir) -> DataFrame:
    """Clean article versions whose 64-element embeddings pass validation."""
    return L.load_articles(_feed(spark, tables_dir)).select(*CORPUS_COLUMNS)


def audit_article_vectors(spark, tables_dir) -> DataFrame:
    """Every article version whose embedding fails validation, with the first failed check."""
    return L.audit_vectors(_feed(spark, tables_dir))


def audit_summary_job(spark, tables_dir) -> DataFrame:
    """Per tenant: versions, failures, failures by reason, and the failing share."""
    return L.audit_summary(_feed(spark, tables_dir))


def merge_article_changes(spark, tables_dir) -> DataFrame:
    """Upserts and deletions applied: the current searchable corpus."""
    return corpus_of(spark, tables_dir)


def load_half_vectors(spark, tables_dir) -> DataFrame:
    """Valid embeddings rounded to half precision; overflowing versions are quarantined."""
    kept, _ = L.half_vectors(_feed(spark, tables_dir))
    return kept


def load_sparse_vectors(spark, tables_dir) -> DataFrame:
    """One sparse term vector per article from (article, term index, weight) triples."""
    return L.sparse_vectors(read_table(spark, tables_dir, "term_weights"))


def load_bit_vectors(spark, tables_dir) -> DataFrame:
    """Packed 256-bit fingerprints; malformed strings are quarantined."""
    packed, _ = L.bit_vectors(read_table(spark, tables_dir, "image_fingerprints"))
    return packed


def export_dense_text(spark, tables_dir) -> DataFrame:
    """The corpus embeddings as ``[e1,...,e64]`` text."""
    return X.export_dense(corpus_of(spark, tables_dir), "article_id", "embedding")


def export_sparse_text(spark, tables_dir) -> DataFrame:
    """Sparse term vectors as ``{i:v,...}/30000`` text."""
    return X.export_sparse(load_sparse_vectors(spark, tables_dir), "article_id")


def export_bit_text(spark, tables_dir) -> DataFrame:
    """Packed fingerprints rendered back to bit strings."""
    return X.export_bits(load_bit_vectors(spark, tables_dir), "image_id")


def vector_dimensions(spark, tables_dir) -> DataFrame:
    """Census of embedding lengths over distinct versions (null embeddings form one group)."""
    versions = C.distinct_versions(_feed(spark, tables_dir).select("article_id", "version", "embedding"))
    return (
        versions.select("article_id", F.array_size("embedding").cast("int").alias("dimensions"))
        .groupBy("dimensions")
        .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("article_id").alias("articles"))
    )


# -- writers ----------------------------------------------------------------------------------


def write_load_articles(spark, tables_dir, out_root: str) -> dict[str, str]:
    """Publish the clean versions table and its quarantine table."""
    feed = _feed(spark, tables_dir)
    return {
        "article_versions": publish(L.load_articles(feed).select(*CORPUS_COLUMNS), f"{out_root}/article_versions"),
        "quarantine": publish(L.audit_vectors(feed), f"{out_root}/article_quarantine"),
    }


def write_corpus(spark, tables_dir, out_root: str) -> dict[str, str]:
    """Publish the current corpus and the quarantine of invalid versions."""
    return {
        "corpus": publish(corpus_of(spark, tables_dir), f"{out_root}/corpus"),
        "quarantine": publish(L.audit_vectors(_feed(spark, tables_dir)), f"{out_root}/article_quarantine"),
    }


def write_half_vectors(spark, tables_dir, out_root: str) -> dict[str, str]:
    kept, bad = L.half_vectors(_feed(spark, tables_dir))
    return {
        "half": publish(kept, f"{out_root}/article_half"),
        "quarantine": publish(bad, f"{out_root}/article_half_quarantine"),
    }


def write_sparse_vectors(spark, tables_dir, out_root: str) -> dict[str, str]:
    return {"sparse": publish(load_sparse_vectors(spark, tables_dir), f"{out_root}/article_terms")}


def write_bit_vectors(spark, tables_dir, out_root: str) -> dict[str, str]:
    packed, bad = L.bit_vectors(read_table(spark, tables_dir, "image_fingerprints"))
    return {
        "bits": publish(packed, f"{out_root}/image_bits"),
        "quarantine": publish(bad, f"{out_root}/image_bits_quarantine"),
    }


def write_exports(spark, tables_dir, out_root: str) -> dict[str, str]:
    """Write the three text exports, each to its own new folder."""
    return {
        "dense": publish(export_dense_text(spark, tables_dir), f"{out_root}/export_dense"),
        "sparse": publish(export_sparse_text(spark, tables_dir), f"{out_root}/export_sparse"),
        "bits": publish(export_bit_text(spark, tables_dir), f"{out_root}/export_bits"),
    }


# -- reference SQL (DuckDB) -----------------------------------------------------------------------

_REASON = (
    "CASE WHEN embedding IS NULL THEN 'null' WHEN len(embedding) <> 64 THEN 'dimensions' "
    "WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN 'null_element' "
    "WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite' END"
)

LOAD_ARTICLES_SQL = f"WITH {Q.VALID_VERSIONS} SELECT {', '.join(CORPUS_COLUMNS)} FROM valid_versions"

AUDIT_ARTICLE_VECTORS_SQL = (
    "SELECT DISTINCT article_id, version, tenant_id, reason, n_elements FROM ("
    f"SELECT article_id, version, tenant_id, {_REASON} AS reason, CAST(len(embedding) AS INTEGER) AS n_elements "
    "FROM articles) WHERE reason IS NOT NULL"
)

AUDIT_SUMMARY_SQL = (
    "WITH v AS (SELECT DISTINCT article_id, version, tenant_id, reason FROM ("
    f"SELECT article_id, version, tenant_id, {_REASON} AS reason FROM articles)) "
    "SELECT tenant_id, count(*) AS versions, count(reason) AS invalid, "
    "count(*) FILTER (WHERE reason = 'null') AS null_vectors, "
    "count(*) FILTER (WHERE reason = 'dimensions') AS bad_dimensions, "
    "count(*) FILTER (WHERE reason = 'null_element') AS null_elements, "
    "count(*) FILTER (WHERE reason = 'not_finite') AS non_finite, "
    "count(reason) / count(*) AS invalid_share FROM v GROUP BY tenant_id"
)

MERGE_ARTICLE_CHANGES_SQL = f"WITH {Q.CORPUS} SELECT {', '.join(CORPUS_COLUMNS)} FROM corpus"

VECTOR_DIMENSIONS_SQL = (
    "SELECT CAST(len(embedding) AS INTEGER) AS dimensions, count(*) AS versions, "
    "count(DISTINCT article_id) AS articles FROM (SELECT DISTINCT article_id, version, embedding FROM articles) "
    "GROUP BY 1"
)

EXPORT_BIT_TEXT_SQL = (
    "SELECT image_id, trim(bits, ' \t\n\r') AS bits_text FROM image_fingerprints "
    "WHERE bits IS NOT NULL AND length(trim(bits, ' \t\n\r')) = 256 "
    "AND regexp_full_match(trim(bits, ' \t\n\r'), '[01]*')"
)
