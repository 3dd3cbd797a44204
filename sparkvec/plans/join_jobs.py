"""Set-at-a-time search jobs: k-NN, radius, related-rows and near-duplicate joins.

All of them run on the blocked join of :mod:`sparkvec.operators.joins`, so
no job forms a cross product or all pairs of a group; per-tenant joins split
a hot tenant into more blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvec.functions import dense as D
from sparkvec.functions.metrics import DEFAULT_LIMIT, resolve_metric
from sparkvec.operators.joins import Scoring, knn
from sparkvec.plans import sqltext as Q
from sparkvec.plans.feed_jobs import corpus_of
from sparkvec.plans.vector_jobs import first_received
from sparkvec.session import cut_lineage
from sparkvec.sources import corpus as C
from sparkvec.sources import loaders as L
from sparkvec.sources.tables import read_table

E = C.EMBEDDING_DIMENSIONS


def _null_nan(df: DataFrame) -> DataFrame:
    return df.withColumn("distance", F.when(~F.isnan("distance"), F.col("distance")))


def logged_queries(spark, tables_dir) -> DataFrame:
    """One query per request_id with a valid vector, from its earliest-received copy."""
    reqs = read_table(spark, tables_dir, "search_requests")
    first = first_received(reqs, ["tenant_id", "query_vector"])
    return first.where(D.is_valid("query_vector", E))


def latest_corpus(spark, tables_dir) -> DataFrame:
    """Each article once, by its highest-version row; invalid embeddings nulled."""
    rows = C.latest_versions(read_table(spark, tables_dir, "articles"), columns=["tenant_id", "embedding"])
    return rows.withColumn("embedding", F.when(D.is_valid("embedding", E), F.col("embedding")))


def _pairs(out: DataFrame, qname: str, cname: str) -> DataFrame:
    return _null_nan(out).select(F.col("_qid").alias(qname), "rank", F.col("_cid").alias(cname), "distance")


def knn_join(spark, tables_dir, k: int = DEFAULT_LIMIT, metric: str = "cosine") -> DataFrame:
    """For every logged query vector, the k nearest articles of the whole corpus."""
    m = resolve_metric(metric, "dense")
    out = knn(logged_queries(spark, tables_dir), latest_corpus(spark, tables_dir), Scoring(metric=m, k=k),
              query_id="request_id", candidate_id="article_id", query_vector="query_vector",
              candidate_vector="embedding")
    return _pairs(out, "request_id", "article_id")


def knn_join_half(spark, tables_dir, k: int = DEFAULT_LIMIT, metric: str = "cosine") -> DataFrame:
    """`knn_join` over half-precision vectors, with each article's rank at full precision (null beyond ``k``)."""
    queries = logged_queries(spark, tables_dir).withColumn("query_vector", D.round_half("query_vector")).where(D.fits_half("query_vector"))
    corpus = latest_corpus(spark, tables_dir).withColumn("embedding", D.round_half("embedding"))
    corpus = corpus.withColumn("embedding", F.when(D.fits_half("embedding"), F.col("embedding")))
    out = knn(queries, corpus, Scoring(metric=resolve_metric(metric, "dense"), k=k), query_id="request_id",
              candidate_id="article_id", query_vector="query_vector", candidate_vector="embedding")
    full = knn_join(spark, tables_dir, k, metric).select("request_id", "article_id", F.col("rank").alias("full_rank"))
    return _pairs(out, "request_id", "article_id").join(full, ["request_id", "article_id"], "left").select(
        "request_id", "rank", "article_id", "distance", "full_rank")


def knn_join_grouped(spark, tables_dir, k: int = DEFAULT_LIMIT, metric: str = "cosine") -> DataFrame:
    """For every logged query vector, the k nearest articles of the requesting tenant."""
    m = resolve_metric(metric, "dense")
    out = knn(logged_queries(spark, tables_dir), latest_corpus(spark, tables_dir), Scoring(metric=m, k=k),
              query_id="request_id", candidate_id="article_id", query_vector="query_vector",
              candidate_vector="embedding", group="tenant_id")
    return _pairs(out, "request_id", "article_id")


def radius_join(spark, tables_dir, radius: float = 0.9, metric: str = "cosine") -> DataFrame:
    """Every (logged query, article) pair closer than ``radius``; no cap per query."""
    m = resolve_metric(metric, "dense")
    out = knn(logged_queries(spark, tables_dir), latest_corpus(spark, tables_dir),
              Scoring(metric=m, k=None, radius=radius), query_id="request_id", candidate_id="article_id",
              query_vector="query_vector", candidate_vector="embedding")
    return _null_nan(out).select(F.col("_qid").alias("request_id"), F.col("_cid").alias("article_id"), "distance")


def related_articles(spark, tables_dir, k: int = DEFAULT_LIMIT) -> DataFrame:
    """For every live article, its k most similar other articles of the same tenant (cosine)."""
    corpus = cut_lineage(corpus_of(spark, tables_dir, ["article_id", "tenant_id", "embedding"]))
    out = knn(corpus, corpus, Scoring(metric="cosine", k=k, exclude_self=True), query_id="article_id",
              candidate_id="article_id", query_vector="embedding", candidate_vector="embedding", group="tenant_id")
    return _pairs(out, "article_id", "neighbor_id")


def sparse_related_articles(spark, tables_dir, k: int = DEFAULT_LIMIT) -> DataFrame:
    """For every live article with terms, its k lexically closest articles of the same tenant."""
    terms = L.sparse_vectors(read_table(spark, tables_dir, "term_weights"))
    corpus = C.current_corpus(read_table(spark, tables_dir, "articles"), read_table(spark, tables_dir, "article_deletions"), ["article_id", "tenant_id"])
    vector = F.concat(F.col("indices").cast("array<double>"), F.col("values").cast("array<double>"))
    eligible = cut_lineage(corpus.join(terms, "article_id").select("article_id", "tenant_id", vector.alias("terms")))
    out = knn(eligible, eligible, Scoring(family="sparse", metric="cosine", dims=L.SPARSE_DIMENSIONS, k=k,
                                          exclude_self=True),
              query_id="article_id", candidate_id="article_id", query_vector="terms", candidate_vector="terms",
              group="tenant_id")
    return _pairs(out, "article_id", "neighbor_id")


def _valid_images(spark, tables_dir) -> DataFrame:
    return L.valid_images(read_table(spark, tables_dir, "image_fingerprints"))


def similar_images(spark, tables_dir, k: int = 5) -> DataFrame:
    """For every valid fingerprint, the k nearest other images of the same tenant by Hamming distance."""
    imgs = _valid_images(spark, tables_dir).select("image_id", "tenant_id", "words")
    out = knn(imgs, imgs, Scoring(family="bit", metric="hamming", dims=L.FINGERPRINT_BITS, k=k, exclude_self=True),
              query_id="image_id", candidate_id="image_id", query_vector="words", candidate_vector="words",
              group="tenant_id")
    return _null_nan(out).select(
        F.col("_qid").alias("image_id"), "rank", F.col("_cid").alias("neighbor_image_id"),
        F.col("distance").cast("int").alias("distance"),
    )


def _near_duplicates(corpus: DataFrame, threshold: float, digest: str | None = None) -> DataFrame:
    return knn(corpus, corpus, Scoring(metric="cosine", k=None, radius=threshold, upper_pairs=True, digest=digest),
               query_id="article_id", candidate_id="article_id", query_vector="embedding",
               candidate_vector="embedding", group="tenant_id")


def near_duplicate_articles(spark, tables_dir, threshold: float = 0.05) -> DataFrame:
    """Pairs of live articles of one tenant with cosine distance below ``threshold`` (a < b)."""
    corpus = cut_lineage(corpus_of(spark, tables_dir, ["article_id", "tenant_id", "embedding"]))
    out = _near_duplicates(corpus, threshold)
    pairs = out.select(F.col("_qid").alias("article_a"), F.col("_cid").alias("article_b"), "distance")
    tenant = corpus.select(F.col("article_id").alias("article_a"), "tenant_id")
    return pairs.join(tenant, "article_a").select("article_a", "article_b", "tenant_id", "distance")


def tenant_similarity(spark, tables_dir, k: int = 5) -> DataFrame:
    """For each tenant, the k other tenants with the closest content centroids (cosine)."""
    from sparkvec.plans.aggregate_jobs import tenant_centroids

    cents = tenant_centroids(spark, tables_dir).where(F.col("tenant_id").isNotNull() & (F.col("n") > 0))
    out = knn(cents, cents, Scoring(metric="cosine", k=k, exclude_self=True), query_id="tenant_id",
              candidate_id="tenant_id", query_vector="centroid", candidate_vector="centroid", use_broadcast=False)
    return _pairs(out, "tenant_id", "other_tenant_id")


def near_duplicate_groups(spark, tables_dir, threshold: float = 0.05) -> DataFrame:
    """Clusters of reposted articles: connected components of the near-duplicate pair graph.

    An article reposted n times has n * n / 2 pairs, so only links that connect
    the same articles leave the tasks that compare them.
    """
    from sparkvec.operators.components import connected_components

    corpus = cut_lineage(corpus_of(spark, tables_dir, ["article_id", "tenant_id", "embedding"]))
    comp = connected_components(_near_duplicates(corpus, threshold, digest="connecting"), "_qid", "_cid")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("article_id"), F.col("component").alias("group_id"), "size"
    )


def near_duplicate_images(spark, tables_dir, max_bits: int = 8) -> DataFrame:
    """Pairs of valid fingerprints of one tenant fewer than ``max_bits`` bits apart (image_a < image_b).

    Exact by the pigeonhole principle: cut the 256 bits into ``max_bits``
    segments; two strings that differ in at most ``max_bits - 1`` positions
    agree on at least one whole segment. Candidates are therefore an
    equi-join on (tenant, segment number, segment bits), and each candidate
    pair is then checked with its exact Hamming distance.
    """
    from sparkvec.functions import bits as B

    if max_bits <= 0:
        return spark.createDataFrame([], "image_a bigint, image_b bigint, tenant_id bigint, distance int")
    nbits = L.FINGERPRINT_BITS
    segments = min(max_bits, nbits + 1)
    bounds = [(s * nbits) // segments for s in range(segments + 1)]
    imgs = _valid_images(spark, tables_dir).where(F.col("tenant_id").isNotNull()).select(
        "image_id", "tenant_id", "words", B.trim_bits("bits").alias("_t")
    )
    seg = F.explode(F.array(*[
        F.struct(F.lit(s).alias("n"), F.substring("_t", bounds[s] + 1, bounds[s + 1] - bounds[s]).alias("bits"))
        for s in range(segments)
    ])).alias("seg")
    keyed = imgs.select("image_id", "tenant_id", seg).select("image_id", "tenant_id", "seg.n", "seg.bits")
    a = keyed.select(F.col("image_id").alias("image_a"), "tenant_id", "n", "bits")
    b = keyed.select(F.col("image_id").alias("image_b"), "tenant_id", "n", "bits")
    cand = a.join(b, ["tenant_id", "n", "bits"]).where(F.col("image_a") < F.col("image_b")).select(
        "image_a", "image_b", "tenant_id"
    ).distinct()
    wa = imgs.select(F.col("image_id").alias("image_a"), F.col("words").alias("wa"))
    wb = imgs.select(F.col("image_id").alias("image_b"), F.col("words").alias("wb"))
    scored = cand.join(wa, "image_a").join(wb, "image_b").select(
        "image_a", "image_b", "tenant_id", B.hamming_distance("wa", "wb").cast("int").alias("distance")
    )
    return scored.where(F.col("distance") < max_bits)


# -- reference SQL (DuckDB): brute force over all pairs ------------------------------------------



_QUERIES = (
    "req AS (SELECT request_id, tenant_id, query_vector FROM search_requests "
    "QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1), "
    f"qv AS (SELECT * FROM req WHERE {Q.valid('query_vector', 64)})"
)
_LATEST_NULLED = (
    f"{Q.LATEST_ARTICLES}, lc AS (SELECT article_id, tenant_id, CASE WHEN {Q.valid('embedding', 64)} "
    "THEN embedding END AS embedding FROM latest)"
)
_COS_QC = f"CASE WHEN c.embedding IS NOT NULL THEN {Q.cosine('q.query_vector', 'c.embedding', 64)} END"


def _ranked(inner: str, part: str, order: str, k: int, cols: str) -> str:
    return (
        f"SELECT {cols} FROM (SELECT *, CAST(row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS INTEGER) "
        f"AS rank FROM ({inner})) WHERE rank <= {k}"
    )


KNN_JOIN_SQL = f"WITH {_QUERIES}, {_LATEST_NULLED} " + _ranked(
    f"SELECT q.request_id, c.article_id, {_COS_QC} AS distance FROM qv q, lc c",
    "request_id", "distance ASC NULLS LAST, article_id", 10, "request_id, rank, article_id, distance",
)
KNN_JOIN_GROUPED_SQL = f"WITH {_QUERIES}, {_LATEST_NULLED} " + _ranked(
    f"SELECT q.request_id, c.article_id, {_COS_QC} AS distance FROM qv q JOIN lc c ON c.tenant_id = q.tenant_id",
    "request_id", "distance ASC NULLS LAST, article_id", 10, "request_id, rank, article_id, distance",
)
RADIUS_JOIN_SQL = (
    f"WITH {_QUERIES}, {_LATEST_NULLED} SELECT * FROM (SELECT q.request_id, c.article_id, {_COS_QC} AS distance "
    "FROM qv q, lc c) WHERE distance < 0.9"
)
_COS_AB = f"{Q.cosine('a.embedding', 'b.embedding', 64)}"
RELATED_ARTICLES_SQL = f"WITH {Q.CORPUS} " + _ranked(
    f"SELECT a.article_id, b.article_id AS neighbor_id, {_COS_AB} AS distance FROM corpus a JOIN corpus b "
    "ON a.tenant_id = b.tenant_id AND a.article_id <> b.article_id",
    "article_id", "distance ASC NULLS LAST, neighbor_id", 10, "article_id, rank, neighbor_id, distance",
)
NEAR_DUPLICATE_ARTICLES_SQL = (
    f"WITH {Q.CORPUS} SELECT * FROM (SELECT a.article_id AS article_a, b.article_id AS article_b, a.tenant_id, "
    f"{_COS_AB} AS distance FROM corpus a JOIN corpus b ON a.tenant_id = b.tenant_id "
    "AND a.article_id < b.article_id) WHERE distance < 0.05"
)
_VALID_IMAGES = (
    "vi AS (SELECT image_id, article_id, tenant_id, t FROM (SELECT *, regexp_replace(bits, '^\\s+|\\s+$', '', 'g') AS t "
    "FROM image_fingerprints WHERE bits IS NOT NULL) WHERE length(t) = 256 AND regexp_full_match(t, '[01]*'))"
)
_HAM = "bit_count(xor(a.t::BIT, b.t::BIT))"
SIMILAR_IMAGES_SQL = f"WITH {_VALID_IMAGES} " + _ranked(
    f"SELECT a.image_id, b.image_id AS neighbor_image_id, CAST({_HAM} AS INTEGER) AS distance FROM vi a JOIN vi b "
    "ON a.tenant_id = b.tenant_id AND a.image_id <> b.image_id",
    "image_id", "distance ASC, neighbor_image_id", 5, "image_id, rank, neighbor_image_id, distance",
)
NEAR_DUPLICATE_IMAGES_SQL = (
    f"WITH {_VALID_IMAGES} SELECT * FROM (SELECT a.image_id AS image_a, b.image_id AS image_b, a.tenant_id, "
    f"CAST({_HAM} AS INTEGER) AS distance FROM vi a JOIN vi b ON a.tenant_id = b.tenant_id "
    "AND a.image_id < b.image_id) WHERE distance < 8"
)
BIT_PAIR_DISTANCES_SQL = (
    f"WITH {_VALID_IMAGES} SELECT a.image_id AS image_a, b.image_id AS image_b, a.article_id, "
    f"CAST({_HAM} AS INTEGER) AS hamming, CASE WHEN bit_count((a.t::BIT) | (b.t::BIT)) = 0 THEN 1.0 ELSE "
    "1.0 - bit_count((a.t::BIT) & (b.t::BIT)) / bit_count((a.t::BIT) | (b.t::BIT)) END AS jaccard "
    "FROM vi a JOIN vi b ON a.article_id = b.article_id AND a.image_id < b.image_id"
)
