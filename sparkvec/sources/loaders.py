"""Bulk loading and validation of vector columns.

Each loader turns a raw feed into a typed vector table, records the vector
kind and width in the column metadata, and splits off the rows that fail
validation with a reason, so nothing is silently coerced or dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvec.functions import bits as B
from sparkvec.functions import dense as D
from sparkvec.operators.columns import tag_vector
from sparkvec.sources.corpus import EMBEDDING_DIMENSIONS, distinct_versions, quarantined_versions, valid_versions
from sparkvec.sources.tables import ARTICLE_COLUMNS

SPARSE_DIMENSIONS = 30000
FINGERPRINT_BITS = 256


# -- dense ------------------------------------------------------------------------------


def load_articles(articles: DataFrame) -> DataFrame:
    """Clean article versions: one row per (article_id, version) with a valid embedding.

    Every column is copied unchanged; the embedding is tagged dense, width 64.
    """
    out = valid_versions(articles).select(*ARTICLE_COLUMNS)
    return tag_vector(out, "embedding", "dense", EMBEDDING_DIMENSIONS)


def audit_vectors(articles: DataFrame) -> DataFrame:
    """Versions whose embedding fails validation: (article_id, version, tenant_id, reason, n_elements)."""
    return quarantined_versions(articles).select("article_id", "version", "tenant_id", "reason", "n_elements")


def audit_summary(articles: DataFrame) -> DataFrame:
    """Per tenant_id (null is a group), versions and failures split by reason.

    Counts come from one aggregate over distinct versions, so repeated
    deliveries count once and tenants with no failures show zeros.
    """
    checked = distinct_versions(
        articles.select("article_id", "version", "tenant_id", D.invalid_reason("embedding", EMBEDDING_DIMENSIONS).alias("reason"))
    )

    def n(reason: str):
        return F.sum(F.when(F.col("reason") == reason, 1).otherwise(0)).cast("bigint")

    agg = checked.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint").alias("invalid"),
        n("null").alias("null_vectors"),
        n("dimensions").alias("bad_dimensions"),
        n("null_element").alias("null_elements"),
        n("not_finite").alias("non_finite"),
    )
    return agg.withColumn("invalid_share", F.col("invalid") / F.col("versions"))


def half_vectors(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) half-precision embeddings of the valid versions.

    ``kept`` holds (article_id, version, embedding_half) with each element
    rounded to binary16 and stored as float; ``quarantined`` the versions
    with an element that rounds beyond 65504, reason ``half_overflow``.
    """
    rounded = load_articles(articles).select("article_id", "version", D.round_half("embedding").alias("embedding_half"))
    fits = D.fits_half("embedding_half")
    kept = tag_vector(rounded.where(fits), "embedding_half", "half", EMBEDDING_DIMENSIONS)
    bad = rounded.where(~fits).select("article_id", "version", F.lit("half_overflow").alias("reason"))
    return kept, bad


# -- sparse -----------------------------------------------------------------------------


def sparse_vectors(term_weights: DataFrame, dimensions: int = SPARSE_DIMENSIONS) -> DataFrame:
    """One sparse vector per article_id from (article_id, term_index, weight) triples.

    An entry counts when the index is in 1..dimensions and the weight is
    non-null, finite and non-zero; for a repeated (article, index) the largest
    weight wins. One aggregate on article_id gathers the counting entries (an
    article's entries are bounded by the vocabulary); they are then sorted by
    (index, weight descending) and the first entry of each index is kept. An
    article whose entries all drop gets two empty arrays.
    """
    w = F.col("weight")
    ok = (
        F.col("term_index").between(1, dimensions)
        & w.isNotNull() & ~F.isnan(w) & (F.abs(w.cast("double")) != F.lit(float("inf"))) & (w != 0)
    )
    entry = F.struct(F.col("term_index").alias("i"), F.col("weight").alias("v"))
    gathered = term_weights.groupBy("article_id").agg(F.collect_list(F.when(ok, entry)).alias("_e"))

    def by_index_then_weight_desc(a: Column, b: Column) -> Column:
        return (
            F.when(a["i"] < b["i"], -1).when(a["i"] > b["i"], 1)
            .when(a["v"] > b["v"], -1).when(a["v"] < b["v"], 1).otherwise(0)
        )

    ordered = gathered.withColumn("_e", F.array_sort("_e", by_index_then_weight_desc))
    firsts = F.filter("_e", lambda x, j: (j == 0) | (F.element_at(F.col("_e"), j)["i"] != x["i"]))
    out = ordered.withColumn("_e", firsts).select(
        "article_id",
        F.lit(dimensions).alias("dimensions"),
        F.col("_e.i").cast("array<int>").alias("indices"),
        F.col("_e.v").cast("array<float>").alias("values"),
    )
    return tag_vector(out, "indices", "sparse", dimensions)


# -- binary -----------------------------------------------------------------------------


def bit_vectors(images: DataFrame, dimensions: int = FINGERPRINT_BITS) -> tuple[DataFrame, DataFrame]:
    """(packed, quarantined) fingerprints.

    ``packed`` holds (image_id, dimensions, words) for bits that, trimmed, are
    exactly ``dimensions`` characters of 0 and 1; ``quarantined`` holds
    (image_id, reason) with reason 'null', 'length' or 'character'.
    """
    reason = B.bits_reason("bits", dimensions)
    checked = images.withColumn("_reason", reason)
    packed = checked.where(F.col("_reason").isNull()).select(
        "image_id", F.lit(dimensions).alias("dimensions"), B.pack_bits(B.trim_bits("bits"), dimensions).alias("words")
    )
    bad = checked.where(F.col("_reason").isNotNull()).select("image_id", F.col("_reason").alias("reason"))
    return tag_vector(packed, "words", "bit", dimensions), bad


def valid_images(images: DataFrame, dimensions: int = FINGERPRINT_BITS) -> DataFrame:
    """Images with valid bits, keeping their other columns, plus packed ``words``."""
    reason = B.bits_reason("bits", dimensions)
    return images.where(reason.isNull()).withColumn("words", B.pack_bits(B.trim_bits("bits"), dimensions))


# -- text and other shapes ---------------------------------------------------------------


def parse_dense_text(text: Column | str) -> Column:
    """``[0.1,0.2,...]`` text to ``array<float>`` (null for null or unparsable text)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, "array<float>")


def parse_sparse_text(text: Column | str) -> Column:
    """``{i:v,...}/n`` text to ``struct<dimensions:int, indices:array<int>, values:array<float>>``.

    Entries are sorted by index; the text form is the one written by
    :func:`sparkvec.sources.exports.export_sparse`.
    """
    c = F.col(text) if isinstance(text, str) else text
    body = F.regexp_extract(c, r"^\{(.*)\}/\d+$", 1)
    dims = F.regexp_extract(c, r"/(\d+)$", 1).cast("int")
    pairs = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ","))
    entries = F.array_sort(F.transform(pairs, lambda p: F.struct(
        F.split(p, ":")[0].cast("int").alias("i"), F.split(p, ":")[1].cast("float").alias("v"))))
    return F.struct(dims.alias("dimensions"), entries["i"].alias("indices"), entries["v"].alias("values"))


def sparse_from_dense(v: Column | str) -> Column:
    """Dense array to ``struct<dimensions, indices, values>`` keeping the non-zero elements (one-based)."""
    c = F.col(v) if isinstance(v, str) else v
    kept = F.filter(F.transform(c, lambda x, i: F.struct((i + 1).alias("i"), x.cast("float").alias("v"))),
                    lambda e: e["v"] != 0)
    return F.struct(F.size(c).alias("dimensions"), kept["i"].alias("indices"), kept["v"].alias("values"))


def sparse_from_map(m: Column | str, dimensions: int) -> Column:
    """``map<int, float>`` of one-based index to value, to a sparse struct (zeros dropped, sorted)."""
    c = F.col(m) if isinstance(m, str) else m
    kept = F.filter(F.array_sort(F.map_entries(c)), lambda e: e["value"] != 0)
    return F.struct(F.lit(dimensions).alias("dimensions"), kept["key"].cast("array<int>").alias("indices"),
                    kept["value"].cast("array<float>").alias("values"))
