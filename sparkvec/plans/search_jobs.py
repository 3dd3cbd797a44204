"""Single-query search jobs over the article store.

Each job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
Parquet tables under ``tables_dir`` and returns a lazy DataFrame. Unless a job
says otherwise, an article counts once, by its row with the highest version,
and ranking is by ascending distance, nulls last, ties by ``article_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvec.functions import bits as B
from sparkvec.functions import dense as D
from sparkvec.functions.metrics import DEFAULT_LIMIT
from sparkvec.operators.columns import tag_vector
from sparkvec.operators.search import nearest, similar_to, within_distance
from sparkvec.plans import sqltext as Q
from sparkvec.sources.corpus import EMBEDDING_DIMENSIONS, TITLE_DIMENSIONS
from sparkvec.sources.loaders import sparse_vectors
from sparkvec.sources.tables import read_table

LATEST = ("article_id", "version")

# Default probe vectors: exact binary fractions, so they are the same in float and double.
PROBE_64 = [((i % 7) - 3) / 8 for i in range(EMBEDDING_DIMENSIONS)]
PROBE_16 = [((i % 5) - 2) / 4 for i in range(TITLE_DIMENSIONS)]
# Default sparse probe: {term index: weight} over frequent terms.
PROBE_SPARSE = {18580: 1.0, 3000: 0.5, 15869: 0.25, 5819: 2.0, 7052: 1.0}
# Default binary probe: 256 bits, alternating runs of eight.
PROBE_BITS = ("0" * 8 + "1" * 8) * 16
DEFAULT_TENANT = 100007


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_vector(read_table(spark, tables_dir, "articles"), "embedding", "dense", EMBEDDING_DIMENSIONS)


def _page(df: DataFrame) -> DataFrame:
    return df.select("rank", "article_id", "distance")


def nearest_dense(spark, tables_dir, q: Sequence[float] = PROBE_64, metric: str = "cosine",
                  k: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """One page of articles ranked by distance from ``q`` under a dense metric."""
    arts = _articles(spark, tables_dir)
    return _page(nearest(arts, q, by="embedding", metric=metric, k=k, offset=offset, key="article_id",
                         select=["article_id"], latest=LATEST, dimensions=EMBEDDING_DIMENSIONS))


def nearest_half(spark, tables_dir, q: Sequence[float] = PROBE_64, metric: str = "cosine",
                 k: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """As :func:`nearest_dense`, with query and embeddings rounded to half precision."""
    arts = tag_vector(read_table(spark, tables_dir, "articles"), "embedding", "half", EMBEDDING_DIMENSIONS)
    return _page(nearest(arts, q, by="embedding", metric=metric, k=k, offset=offset, key="article_id",
                         select=["article_id"], latest=LATEST, dimensions=EMBEDDING_DIMENSIONS))


def nearest_by_column(spark, tables_dir, q: Sequence[float] = PROBE_16, metric: str = "cosine",
                      k: int = DEFAULT_LIMIT, offset: int = 0, by: str = "title_embedding") -> DataFrame:
    """Rank by the 16-element title embedding instead of the main embedding."""
    arts = tag_vector(_articles(spark, tables_dir), "title_embedding", "dense", TITLE_DIMENSIONS)
    from sparkvec.operators.columns import declared_dimensions, resolve_column

    col, _ = resolve_column(arts, by)
    return _page(nearest(arts, q, by=col, metric=metric, k=k, offset=offset, key="article_id",
                         select=["article_id"], latest=LATEST, dimensions=declared_dimensions(arts, col)))


def nearest_select(spark, tables_dir, q: Sequence[float] = PROBE_64, k: int = DEFAULT_LIMIT,
                   offset: int = 0, metric: str = "cosine") -> DataFrame:
    """A page carrying chosen article columns plus distance and cosine similarity."""
    arts = _articles(spark, tables_dir)
    return nearest(arts, q, by="embedding", metric=metric, k=k, offset=offset, key="article_id",
                   select=["article_id", "title", "published"], include_similarity=True,
                   latest=LATEST, dimensions=EMBEDDING_DIMENSIONS, with_rank=False)


def within_distance_job(spark, tables_dir, q: Sequence[float] = PROBE_64, max_distance: float = 0.9,
                        metric: str = "cosine", k: int = DEFAULT_LIMIT) -> DataFrame:
    """Radius search: distance strictly below ``max_distance``, nearest first, capped at k."""
    arts = _articles(spark, tables_dir)
    return _page(within_distance(arts, q, max_distance=max_distance, by="embedding", metric=metric, k=k,
                                 key="article_id", select=["article_id"], latest=LATEST,
                                 dimensions=EMBEDDING_DIMENSIONS))


def similar_to_job(spark, tables_dir, source: int | None = None, metric: str = "cosine",
                   k: int = DEFAULT_LIMIT) -> DataFrame:
    """Articles nearest to one stored article's embedding, that article left out.

    ``source`` defaults to the lowest article_id of the feed.
    """
    arts = _articles(spark, tables_dir)
    if source is None:
        source = arts.agg(F.min("article_id")).first()[0]
    return _page(similar_to(arts, {"article_id": source}, by="embedding", metric=metric, k=k,
                            key="article_id", select=["article_id"], latest=LATEST,
                            dimensions=EMBEDDING_DIMENSIONS))


def similar_to_multi_field(spark, tables_dir, tenant_id: int = DEFAULT_TENANT, title: str | None = None,
                           k: int = DEFAULT_LIMIT) -> DataFrame:
    """More-like-this for the record (tenant_id, title), excluding every matching row.

    ``title`` defaults to the title of the tenant's lowest article_id.
    """
    arts = _articles(spark, tables_dir)
    if title is None:
        row = latest_of(arts).where(F.col("tenant_id") == tenant_id).orderBy("article_id").select("title").first()
        title = row[0] if row else ""
    return _page(similar_to(arts, {"tenant_id": tenant_id, "title": title}, by="embedding", k=k,
                            key="article_id", select=["article_id"], latest=LATEST,
                            dimensions=EMBEDDING_DIMENSIONS))


def latest_of(arts: DataFrame) -> DataFrame:
    from sparkvec.sources.corpus import latest_versions

    return latest_versions(arts)


def nearest_filtered(spark, tables_dir, q: Sequence[float] = PROBE_64, tenant_id: int = DEFAULT_TENANT,
                     k: int = DEFAULT_LIMIT, min_similarity: float | None = 0.0) -> DataFrame:
    """A page within one tenant's published articles, with an optional similarity floor."""
    arts = _articles(spark, tables_dir)
    where = (F.col("tenant_id") == tenant_id) & (F.col("published") == F.lit(True))
    out = nearest(arts, q, by="embedding", k=k, key="article_id", select=["article_id"], where=where,
                  min_similarity=min_similarity, include_similarity=True, latest=LATEST,
                  dimensions=EMBEDDING_DIMENSIONS)
    return out.select("rank", "article_id", "distance", "similarity")


def nearest_where_boolean(spark, tables_dir, q: Sequence[float] = PROBE_64, k: int = DEFAULT_LIMIT,
                          since: str = "2025-06-01 00:00:00", category: str = "engineering") -> DataFrame:
    """Filter ``updated_at >= since AND (published OR lang = 'de') AND NOT category = c``."""
    arts = _articles(spark, tables_dir)
    t = F.to_timestamp(F.lit(since))
    where = (F.col("updated_at") >= t) & ((F.col("published") == F.lit(True)) | (F.col("lang") == "de")) & ~(
        F.col("category") == F.lit(category)
    )
    return _page(nearest(arts, q, by="embedding", k=k, key="article_id", select=["article_id"], where=where,
                         latest=LATEST, dimensions=EMBEDDING_DIMENSIONS))


DEFAULT_TENANT_LIST = [100007, 100014, 100025, 100083, 100094]
DEFAULT_EXCLUDED_LANGS = ["de", "fr"]


def nearest_where_membership(spark, tables_dir, q: Sequence[float] = PROBE_64, k: int = DEFAULT_LIMIT,
                             tenants: Sequence[int] = tuple(DEFAULT_TENANT_LIST),
                             excluded_langs: Sequence[str | None] = tuple(DEFAULT_EXCLUDED_LANGS)) -> DataFrame:
    """``tenant_id IN L AND lang NOT IN M`` with SQL null logic."""
    arts = _articles(spark, tables_dir)
    in_l = F.col("tenant_id").isin(list(tenants)) if tenants else F.lit(False)
    not_m = ~F.col("lang").isin(list(excluded_langs)) if excluded_langs else F.col("lang").isNotNull()
    return _page(nearest(arts, q, by="embedding", k=k, key="article_id", select=["article_id"],
                         where=in_l & not_m, latest=LATEST, dimensions=EMBEDDING_DIMENSIONS))


def nearest_where_null(spark, tables_dir, q: Sequence[float] = PROBE_64, k: int = DEFAULT_LIMIT) -> DataFrame:
    """Uncategorised articles whose publication state is known."""
    arts = _articles(spark, tables_dir)
    where = F.col("category").isNull() & F.col("published").isNotNull()
    return _page(nearest(arts, q, by="embedding", k=k, key="article_id", select=["article_id"], where=where,
                         latest=LATEST, dimensions=EMBEDDING_DIMENSIONS))


def nearest_where_pattern(spark, tables_dir, q: Sequence[float] = PROBE_64, k: int = DEFAULT_LIMIT,
                          pattern: str = "%guide%", case_sensitive: bool = False) -> DataFrame:
    """Titles matching a SQL LIKE pattern, case-sensitive or not."""
    arts = _articles(spark, tables_dir)
    title = F.col("title")
    where = title.like(pattern) if case_sensitive else title.ilike(pattern)
    return _page(nearest(arts, q, by="embedding", k=k, key="article_id", select=["article_id"], where=where,
                         latest=LATEST, dimensions=EMBEDDING_DIMENSIONS))


def nearest_where_comparison(spark, tables_dir, q: Sequence[float] = PROBE_64, k: int = DEFAULT_LIMIT,
                             after: str = "2025-01-01 00:00:00", until: str = "2026-01-01 00:00:00", below_version: int = 3,
                             other_than_lang: str = "de", pattern: str = "%a%") -> DataFrame:
    """Articles changed in a time window, seldom edited, not in one language, titles matched case-sensitively."""
    changed = F.col("updated_at")
    where = (
        (changed > F.to_timestamp(F.lit(after))) & (changed <= F.to_timestamp(F.lit(until)))
        & (F.col("version") < below_version) & (F.col("lang") != other_than_lang) & F.col("title").like(pattern)
    )
    return _page(nearest(_articles(spark, tables_dir), q, by="embedding", k=k, key="article_id", select=["article_id"],
                         where=where, latest=LATEST, dimensions=EMBEDDING_DIMENSIONS))


def nearest_expression(spark, tables_dir, tenant_id: int = DEFAULT_TENANT, k: int = DEFAULT_LIMIT) -> DataFrame:
    """A tenant's most typical articles: ranked by cosine distance to its published centroid.

    The query vector is itself a query over the table: the element-wise mean
    of the tenant's valid, published embeddings. It is one bounded row, fetched
    once and then used as the literal query.
    """
    from sparkvec.operators.aggregates import avg_vector

    arts = _articles(spark, tables_dir)
    # Tenant and publication state are those of each article's latest row.
    latest = latest_of(arts.select("article_id", "version", "tenant_id", "published", "embedding"))
    pub = latest.where((F.col("tenant_id") == tenant_id) & (F.col("published") == F.lit(True))
                       & D.is_valid("embedding", EMBEDDING_DIMENSIONS))
    row = pub.agg(avg_vector("embedding", EMBEDDING_DIMENSIONS).alias("c")).first()
    centroid = row["c"] if row else None
    cand = arts
    if centroid is None:
        cand, centroid = arts.where(F.lit(False)), [1.0] * EMBEDDING_DIMENSIONS
    return _page(nearest(cand, centroid, by="embedding", k=k, key="article_id", select=["article_id"],
                         where=F.col("tenant_id") == tenant_id, latest=LATEST, dimensions=EMBEDDING_DIMENSIONS))


def nearest_sparse(spark, tables_dir, q=PROBE_SPARSE, metric: str = "cosine", k: int = DEFAULT_LIMIT) -> DataFrame:
    """Articles ranked by distance between their sparse term vectors and a sparse query."""
    from sparkvec.sources.loaders import SPARSE_DIMENSIONS

    vecs = sparse_vectors(read_table(spark, tables_dir, "term_weights"))
    table = vecs.select("article_id", F.struct("dimensions", "indices", "values").alias("terms"))
    return _page(nearest(table, q, by="terms", metric=metric, k=k, key="article_id", select=["article_id"],
                         dimensions=SPARSE_DIMENSIONS))


def _images(spark, tables_dir) -> DataFrame:
    """Every image, with its packed fingerprint or null when the bits are invalid."""
    from sparkvec.sources.loaders import FINGERPRINT_BITS

    imgs = read_table(spark, tables_dir, "image_fingerprints")
    reason = B.bits_reason("bits", FINGERPRINT_BITS)
    packed = F.struct(F.lit(FINGERPRINT_BITS).alias("dimensions"),
                      B.pack_bits(B.trim_bits("bits"), FINGERPRINT_BITS).alias("words"))
    return imgs.select("image_id", F.when(reason.isNull(), packed).alias("fingerprint"))


def nearest_hamming(spark, tables_dir, q: str = PROBE_BITS, k: int = DEFAULT_LIMIT) -> DataFrame:
    """Images whose fingerprints differ from ``q`` in the fewest bits."""
    out = nearest(_images(spark, tables_dir), q, by="fingerprint", metric="hamming", k=k, key="image_id",
                  select=["image_id"], dimensions=256)
    return out.select("rank", "image_id", "distance")


def nearest_jaccard(spark, tables_dir, q: str = PROBE_BITS, k: int = DEFAULT_LIMIT) -> DataFrame:
    """Images whose set bits overlap most with ``q``, by Jaccard distance."""
    out = nearest(_images(spark, tables_dir), q, by="fingerprint", metric="jaccard", k=k, key="image_id",
                  select=["image_id"], dimensions=256)
    return out.select("rank", "image_id", "distance")


def quantized_rerank_search(spark, tables_dir, q: Sequence[float] = PROBE_64, k: int = DEFAULT_LIMIT,
                            shortlist: int = 100) -> DataFrame:
    """Shortlist by Hamming distance of sign-bit codes, then rerank by exact cosine distance.

    The shortlist is a bounded top-``shortlist`` (``TakeOrderedAndProject``),
    so the exact rerank touches ``shortlist`` rows only.
    """
    from sparkvec.operators.search import check_dense_query

    if shortlist < k:
        raise ValueError("shortlist must be at least k")
    vals = check_dense_query(q, EMBEDDING_DIMENSIONS)
    arts = _articles(spark, tables_dir)
    latest = latest_of(arts.select("article_id", "version", "embedding"))
    valid = latest.where(D.is_valid("embedding", EMBEDDING_DIMENSIONS))
    q_code = B.words_literal("".join("1" if x > 0 else "0" for x in vals))
    coded = valid.withColumn("_h", B.hamming_distance(B.quantize_words("embedding", EMBEDDING_DIMENSIONS), q_code))
    short = coded.orderBy("_h", "article_id").limit(shortlist).drop("_h")
    return _page(nearest(short, vals, by="embedding", metric="cosine", k=k, key="article_id",
                         select=["article_id"], dimensions=EMBEDDING_DIMENSIONS))


# -- reference SQL (DuckDB), one per job, for the default parameters ----------------------------

_Q64 = Q.vec(PROBE_64)


def _dense_page_sql(where: str = "TRUE", metric: str = "cosine", k: int = DEFAULT_LIMIT, offset: int = 0,
                    q: str = _Q64, column: str = "embedding", dims: int = 64, source: str = "latest") -> str:
    d = f"CASE WHEN {Q.valid(column, dims)} THEN {Q.distance(metric, column, 'q', dims)} END"
    inner = f"SELECT article_id, {d} AS distance FROM {source}, (SELECT {q} AS q) WHERE {where}"
    return f"WITH {Q.LATEST_ARTICLES} " + Q.page(inner, "distance ASC NULLS LAST, article_id", offset, k)


NEAREST_DENSE_SQL = _dense_page_sql()
NEAREST_BY_COLUMN_SQL = _dense_page_sql(q=Q.vec(PROBE_16), column="title_embedding", dims=16)
WITHIN_DISTANCE_SQL = (
    f"WITH {Q.LATEST_ARTICLES}, scored AS (SELECT article_id, CASE WHEN {Q.valid('embedding', 64)} THEN "
    f"{Q.cosine('embedding', 'q', 64)} END AS distance FROM latest, (SELECT {_Q64} AS q)) "
    + Q.page("SELECT * FROM scored WHERE distance < 0.9", "distance ASC NULLS LAST, article_id", 0, 10)
)
NEAREST_FILTERED_SQL = (
    f"WITH {Q.LATEST_ARTICLES}, scored AS (SELECT article_id, CASE WHEN {Q.valid('embedding', 64)} THEN "
    f"{Q.cosine('embedding', 'q', 64)} END AS distance FROM latest, (SELECT {_Q64} AS q) "
    f"WHERE tenant_id = {DEFAULT_TENANT} AND published = TRUE) "
    + Q.page("SELECT *, 1.0 - distance AS similarity FROM scored WHERE 1.0 - distance >= 0.0",
             "distance ASC NULLS LAST, article_id", 0, 10, "rank, article_id, distance, similarity")
)
NEAREST_WHERE_BOOLEAN_SQL = _dense_page_sql(
    "updated_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND (published = TRUE OR lang = 'de') "
    "AND NOT (category = 'engineering')"
)
NEAREST_WHERE_MEMBERSHIP_SQL = _dense_page_sql(
    f"tenant_id IN ({', '.join(map(str, DEFAULT_TENANT_LIST))}) AND lang NOT IN "
    f"({', '.join(repr(x) for x in DEFAULT_EXCLUDED_LANGS)})"
)
NEAREST_WHERE_NULL_SQL = _dense_page_sql("category IS NULL AND published IS NOT NULL")
NEAREST_WHERE_PATTERN_SQL = _dense_page_sql("lower(title) LIKE lower('%guide%') ESCAPE '\\'")
NEAREST_WHERE_COMPARISON_SQL = _dense_page_sql(
    "updated_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' AND updated_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' "
    "AND version < 3 AND lang <> 'de' AND title LIKE '%a%' ESCAPE '\\'"
)
NEAREST_SELECT_SQL = (
    f"WITH {Q.LATEST_ARTICLES}, scored AS (SELECT article_id, title, published, CASE WHEN "
    f"{Q.valid('embedding', 64)} THEN {Q.cosine('embedding', 'q', 64)} END AS distance "
    f"FROM latest, (SELECT {_Q64} AS q)) "
    + Q.page("SELECT *, 1.0 - distance AS similarity FROM scored", "distance ASC NULLS LAST, article_id", 0, 10,
             "article_id, title, published, distance, similarity")
)
SIMILAR_TO_SQL = (
    f"WITH {Q.LATEST_ARTICLES}, src AS (SELECT embedding AS q FROM latest WHERE article_id = "
    f"(SELECT min(article_id) FROM articles) AND {Q.valid('embedding', 64)}) "
    + Q.page(f"SELECT article_id, CASE WHEN {Q.valid('embedding', 64)} THEN {Q.cosine('embedding', 'q', 64)} END "
             "AS distance FROM latest, src WHERE article_id <> (SELECT min(article_id) FROM articles)",
             "distance ASC NULLS LAST, article_id", 0, 10)
)

_VALID_BITS = (
    "img AS (SELECT image_id, CASE WHEN length(t) = 256 AND regexp_full_match(t, '[01]*') THEN t END AS t "
    "FROM (SELECT image_id, regexp_replace(bits, '^\\s+|\\s+$', '', 'g') AS t FROM image_fingerprints))"
)
_QBITS = f"'{PROBE_BITS}'::BIT"
NEAREST_HAMMING_SQL = f"WITH {_VALID_BITS} " + Q.page(
    f"SELECT image_id, CAST(bit_count(xor(t::BIT, {_QBITS})) AS DOUBLE) AS distance FROM img",
    "distance ASC NULLS LAST, image_id", 0, 10, "rank, image_id, distance",
)
NEAREST_JACCARD_SQL = f"WITH {_VALID_BITS} " + Q.page(
    f"SELECT image_id, CASE WHEN t IS NULL THEN NULL WHEN bit_count(t::BIT | {_QBITS}) = 0 THEN 1.0 "
    f"ELSE 1.0 - bit_count(t::BIT & {_QBITS}) / bit_count(t::BIT | {_QBITS}) END AS distance FROM img",
    "distance ASC NULLS LAST, image_id", 0, 10, "rank, image_id, distance",
)
_SIGN_Q = "".join("1" if x > 0 else "0" for x in PROBE_64)
QUANTIZED_RERANK_SEARCH_SQL = (
    f"WITH {Q.LATEST_ARTICLES}, v AS (SELECT article_id, embedding FROM latest WHERE {Q.valid('embedding', 64)}), "
    "coded AS (SELECT article_id, embedding, bit_count(xor(array_to_string(list_transform(embedding, "
    f"lambda x: CASE WHEN x > 0 THEN '1' ELSE '0' END), '')::BIT, '{_SIGN_Q}'::BIT)) AS h FROM v), "
    "short AS (SELECT * FROM coded ORDER BY h, article_id LIMIT 100) "
    + Q.page(f"SELECT article_id, {Q.cosine('embedding', 'q', 64)} AS distance FROM short, (SELECT {_Q64} AS q)",
             "distance ASC NULLS LAST, article_id", 0, 10)
)
NEAREST_EXPRESSION_SQL = (
    f"WITH {Q.LATEST_ARTICLES}, pub AS (SELECT embedding FROM latest WHERE tenant_id = {DEFAULT_TENANT} "
    f"AND published = TRUE AND {Q.valid('embedding', 64)}), "
    "c AS (SELECT [" + ", ".join(f"avg(embedding[{i}]::DOUBLE)" for i in range(1, 65)) + "] AS q FROM pub "
    "HAVING count(*) > 0) "
    + Q.page(f"SELECT article_id, CASE WHEN {Q.valid('embedding', 64)} THEN {Q.cosine('embedding', 'q', 64)} END "
             f"AS distance FROM latest, c WHERE tenant_id = {DEFAULT_TENANT}", "distance ASC NULLS LAST, article_id", 0, 10)
)
SIMILAR_TO_MULTI_FIELD_SQL = (
    f"WITH {Q.LATEST_ARTICLES}, rec AS (SELECT title FROM latest WHERE tenant_id = {DEFAULT_TENANT} "
    "ORDER BY article_id LIMIT 1), "
    f"src AS (SELECT l.embedding AS q FROM latest l, rec WHERE l.tenant_id = {DEFAULT_TENANT} AND l.title = rec.title "
    f"AND {Q.valid('l.embedding', 64)} ORDER BY l.article_id LIMIT 1) "
    + Q.page(f"SELECT l.article_id, CASE WHEN {Q.valid('l.embedding', 64)} THEN {Q.cosine('l.embedding', 'q', 64)} END "
             f"AS distance FROM latest l, src, rec WHERE NOT (l.tenant_id = {DEFAULT_TENANT} AND l.title = rec.title)",
             "distance ASC NULLS LAST, article_id", 0, 10)
)
