"""Answering the logged search and more-like-this requests in batch.

Every request carries its own metric, page, thresholds and filters. Requests
are validated first (rejected ones go to a side table with a reason); the
accepted ones are answered together by one blocked join per tenant, where
each block task applies each query's own metric, filters, thresholds and page
size, so a tenant making many requests is split into more query blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.functions import dense as D
from sparkvec.functions.metrics import DEFAULT_LIMIT, DEFAULT_METRIC, metric_from_text
from sparkvec.operators.diverse import diverse_pages
from sparkvec.operators.image_sets import nearest_sets
from sparkvec.operators.joins import Scoring, knn
from sparkvec.operators.term_search import nearest_by_terms
from sparkvec.plans import sqltext as _Q
from sparkvec.plans.feed_jobs import corpus_of
from sparkvec.plans.vector_jobs import DENSE_PAIR_DISTANCES_SQL, dense_pair_distances, first_received
from sparkvec.session import cut_lineage
from sparkvec.sources import corpus as C
from sparkvec.sources import loaders as L
from sparkvec.sources.store import publish
from sparkvec.sources.tables import SCHEMAS, read_table

E = C.EMBEDDING_DIMENSIONS


def _with_defaults(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Join each request to its tenant's defaults.

    The tenants table is promised to stay at most a few thousand rows, so it
    is broadcast.
    """
    t = tenants.select("tenant_id", "default_metric", "default_limit")
    return requests.join(F.broadcast(t), "tenant_id", "left")


def _effective(requests: DataFrame) -> DataFrame:
    metric = F.when(F.col("metric").isNotNull(), metric_from_text(F.col("metric"))).otherwise(
        F.coalesce(metric_from_text(F.col("default_metric")), F.lit(DEFAULT_METRIC))
    )
    k = F.coalesce(F.col("k"), F.col("default_limit"), F.lit(DEFAULT_LIMIT))
    return requests.withColumn("_metric", metric).withColumn("_k", k)


def checked_search_requests(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each request_id once (earliest-received copy), with its effective settings and ``reason``.

    ``reason`` is null for a valid request, else the first failed check:
    query_vector, metric, min_similarity, max_distance, negative_page.
    """
    cols = [f.name for f in SCHEMAS["search_requests"].fields if f.name != "request_id"]
    first = first_received(requests, cols)
    r = _effective(_with_defaults(first, tenants))
    reason = (
        F.when(~D.is_valid("query_vector", E), F.lit("query_vector"))
        .when(F.col("_metric").isNull(), F.lit("metric"))
        .when(F.col("min_similarity").isNotNull() & (F.col("_metric") != "cosine"), F.lit("min_similarity"))
        .when((F.col("mode") == "within") & F.col("max_distance").isNull(), F.lit("max_distance"))
        .when((F.col("_k") < 0) | (F.coalesce(F.col("page_offset"), F.lit(0)) < 0), F.lit("negative_page"))
    )
    return r.withColumn("reason", reason).withColumn("_offset", F.coalesce(F.col("page_offset"), F.lit(0)))


def answer_requests(checked: DataFrame, corpus: DataFrame, *, at: str | None = None) -> DataFrame:
    """Answer the valid rows of :func:`checked_search_requests` against ``corpus``.

    With ``at``, a time column of the requests, ``corpus`` holds the versions of
    :func:`sparkvec.sources.corpus.version_spans`, and each request searches those visible then.
    """
    asked, spans = ([at], ["visible_from", "visible_to"]) if at else ([], [])
    valid = checked.where(F.col("reason").isNull() & (F.col("_k") > 0)).select(
        "request_id", "tenant_id", "query_vector", "_metric",
        (F.col("_offset") + F.col("_k")).cast("int").alias("_limit"),
        F.col("max_distance").alias("_max_d"), F.col("min_similarity").alias("_min_sim"),
        "category", "published_only", "_offset", *asked,
    )
    cands = corpus.select("article_id", "tenant_id", "embedding", "category", "published", *spans)
    scoring = Scoring(
        metric=None, k=None, per_query_limit=True, per_query_radius=True, per_query_min_similarity=True,
        filters=[("category", "category", "eq_if_set"), ("published_only", "published", "true_if_set"),
                 *([(at, "visible_from", "from"), (at, "visible_to", "until")] if at else [])],
    )
    out = knn(valid, cands, scoring, query_id="request_id", candidate_id="article_id",
              query_vector="query_vector", candidate_vector="embedding", group="tenant_id",
              query_columns=["_metric", "_limit", "_max_d", "_min_sim", "category", "published_only", *asked],
              candidate_columns=["category", "published", *spans])
    page = valid.select(F.col("request_id").alias("_qid"), "_offset", "_metric")
    ranked = out.join(page, "_qid").where(F.col("rank") > F.col("_offset"))
    dist = F.when(~F.isnan("distance"), F.col("distance"))
    return ranked.select(
        F.col("_qid").alias("request_id"),
        (F.col("rank") - F.col("_offset")).cast("int").alias("rank"),
        F.col("_cid").alias("article_id"),
        dist.alias("distance"),
        F.when(F.col("_metric") == "cosine", F.lit(1.0) - dist).alias("similarity"),
    )


def answer_search_requests(spark, tables_dir) -> DataFrame:
    """Every logged search request answered once with its own metric, page, thresholds and filters."""
    checked = checked_search_requests(read_table(spark, tables_dir, "search_requests"),
                                      read_table(spark, tables_dir, "tenants"))
    return answer_requests(checked, corpus_of(spark, tables_dir))


def replay_search_requests(spark, tables_dir) -> DataFrame:
    """Every logged search request answered from the corpus as it stood when the request was made.

    Like `answer_search_requests`, with the ``version`` of each article that was ranked.
    """
    checked = cut_lineage(checked_search_requests(read_table(spark, tables_dir, "search_requests"), read_table(spark, tables_dir, "tenants")))
    versions = C.version_spans(read_table(spark, tables_dir, "articles"), read_table(spark, tables_dir, "article_deletions"))
    versions = cut_lineage(versions.select("article_id", "version", "tenant_id", "embedding", "category", "published", "visible_from", "visible_to"))
    found = answer_requests(checked, versions, at="requested_at").join(checked.select("request_id", "requested_at"), "request_id")
    spans = versions.select("article_id", "version", "visible_from", "visible_to")
    ranked = (F.col("visible_from") <= F.col("requested_at")) & (F.col("visible_to").isNull() | (F.col("visible_to") > F.col("requested_at")))
    return found.join(spans, "article_id").where(ranked).select("request_id", "rank", "article_id", "version", "distance", "similarity")


def rejected_search_requests(spark, tables_dir) -> DataFrame:
    """The side table of requests that cannot be answered, with the reason."""
    checked = checked_search_requests(read_table(spark, tables_dir, "search_requests"),
                                      read_table(spark, tables_dir, "tenants"))
    return checked.where(F.col("reason").isNotNull()).select("request_id", "tenant_id", "reason")


def write_search_answers(spark, tables_dir, out_root: str) -> dict[str, str]:
    """Publish the answers and the rejected requests."""
    checked = checked_search_requests(read_table(spark, tables_dir, "search_requests"),
                                      read_table(spark, tables_dir, "tenants"))
    return {
        "answers": publish(answer_requests(checked, corpus_of(spark, tables_dir)), f"{out_root}/search_answers"),
        "rejected": publish(checked.where(F.col("reason").isNotNull()).select("request_id", "tenant_id", "reason"),
                            f"{out_root}/search_rejected"),
    }


# -- more-like-this ---------------------------------------------------------------------------


def checked_similar_requests(requests: DataFrame, tenants: DataFrame, corpus: DataFrame) -> DataFrame:
    """Requests with the source vector, effective settings and ``reason`` (null when answerable).

    Reasons: source (missing, not in the corpus, or another tenant's), metric.
    """
    src = corpus.select(F.col("article_id").alias("source_article_id"),
                        F.col("tenant_id").alias("_src_tenant"), F.col("embedding").alias("_qv"))
    r = _effective(_with_defaults(requests, tenants)).join(src, "source_article_id", "left")
    reason = (
        F.when(F.col("_qv").isNull(), F.lit("source"))
        .when(F.col("tenant_id").isNull() | F.col("_src_tenant").isNull()
              | (F.col("tenant_id") != F.col("_src_tenant")), F.lit("source"))
        .when(F.col("_metric").isNull(), F.lit("metric"))
        .when(F.col("_k") < 0, F.lit("negative_page"))
    )
    return r.withColumn("reason", reason)


def answer_similar(checked: DataFrame, corpus: DataFrame) -> DataFrame:
    valid = checked.where(F.col("reason").isNull() & (F.col("_k") > 0)).select(
        "request_id", "tenant_id", "_qv", "_metric", F.col("_k").cast("int").alias("_limit"), "source_article_id"
    )
    cands = corpus.select("article_id", "tenant_id", "embedding")
    scoring = Scoring(metric=None, k=None, per_query_limit=True, filters=[("source_article_id", "_cid", "ne")])
    out = knn(valid, cands, scoring, query_id="request_id", candidate_id="article_id", query_vector="_qv",
              candidate_vector="embedding", group="tenant_id",
              query_columns=["_metric", "_limit", "source_article_id"])
    return out.select(
        F.col("_qid").alias("request_id"), "rank", F.col("_cid").alias("article_id"),
        F.when(~F.isnan("distance"), F.col("distance")).alias("distance"),
    )


def answer_similar_requests(spark, tables_dir) -> DataFrame:
    """Every more-like-this request: the tenant's other articles ranked by distance to the source."""
    corpus = corpus_of(spark, tables_dir)
    checked = checked_similar_requests(read_table(spark, tables_dir, "similar_requests"),
                                       read_table(spark, tables_dir, "tenants"), corpus)
    return answer_similar(checked, corpus)


def answer_similar_by_terms(spark, tables_dir) -> DataFrame:
    """Every more-like-this request by the words of its source: the tenant's other articles by distance of term vectors."""
    corpus = cut_lineage(corpus_of(spark, tables_dir).select("article_id", "tenant_id", "embedding"))
    vectors = L.sparse_vectors(read_table(spark, tables_dir, "term_weights")).select("article_id", "indices", "values")
    items = cut_lineage(corpus.select("article_id", "tenant_id").join(vectors, "article_id"))
    checked = checked_similar_requests(read_table(spark, tables_dir, "similar_requests"), read_table(spark, tables_dir, "tenants"), corpus)
    valid = checked.where(F.col("reason").isNull()).join(items.select(F.col("article_id").alias("source_article_id"), "indices", "values"), "source_article_id")
    queries = valid.select(F.col("request_id").alias("query_id"), F.col("tenant_id").alias("group"), F.col("_metric").alias("metric"),
                           F.col("_k").alias("limit"), F.col("source_article_id").alias("excluded"), "indices", "values")
    found = nearest_by_terms(queries, items.select(F.col("article_id").alias("item_id"), F.col("tenant_id").alias("group"), "indices", "values"))
    return found.select(F.col("query_id").alias("request_id"), "rank", F.col("item_id").alias("article_id"), "distance")


def _sources_asked_for(spark, tables_dir, corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answerable more-like-this requests whatever their metric, and each source once with its longest ``limit``."""
    checked = checked_similar_requests(read_table(spark, tables_dir, "similar_requests"), read_table(spark, tables_dir, "tenants"), corpus)
    valid = cut_lineage(checked.where((F.col("reason").isNull() | (F.col("reason") == "metric")) & (F.col("_k") > 0)).select(
        "request_id", "tenant_id", "source_article_id", F.col("_k").alias("limit")))
    return valid, valid.groupBy(F.col("source_article_id").alias("article_id"), "tenant_id").agg(F.max("limit").alias("limit"))


def answer_similar_by_images(spark, tables_dir) -> DataFrame:
    """Every more-like-this request by looks: the tenant's other articles by their image closest to one of the source's."""
    corpus = cut_lineage(corpus_of(spark, tables_dir).select("article_id", "tenant_id", "embedding"))
    images = L.valid_images(read_table(spark, tables_dir, "image_fingerprints")).select("article_id", "image_id", "words")
    held = cut_lineage(corpus.select("article_id", "tenant_id").join(images, "article_id"))
    requests, sources = _sources_asked_for(spark, tables_dir, corpus)
    asked = sources.join(held.select("article_id", "words"), "article_id")
    found = nearest_sets(
        asked.select(F.col("article_id").alias("query_id"), F.col("tenant_id").alias("group"), "limit", "words"),
        held.select(F.col("article_id").alias("set_id"), F.col("image_id").alias("member_id"), F.col("tenant_id").alias("group"), "words"),
        dimensions=L.FINGERPRINT_BITS)
    pages = requests.join(found.withColumnRenamed("query_id", "source_article_id"), "source_article_id").where(F.col("rank") <= F.col("limit"))
    return pages.select("request_id", "rank", F.col("set_id").alias("article_id"), F.col("member_id").alias("image_id"), "distance")


def diverse_search_requests(spark, tables_dir, k: int = DEFAULT_LIMIT, weight: float = 0.5) -> DataFrame:
    """For every logged query vector, a page of the tenant's articles close to it but unlike each other."""
    requests = first_received(read_table(spark, tables_dir, "search_requests"), ["tenant_id", "query_vector"]).where(D.is_valid("query_vector", E))
    pages = diverse_pages(
        requests.select(F.col("request_id").alias("query_id"), F.col("tenant_id").alias("group"), F.col("query_vector").alias("vector")),
        corpus_of(spark, tables_dir).select(F.col("article_id").alias("item_id"), F.col("tenant_id").alias("group"), F.col("embedding").alias("vector")),
        k=k, weight=weight)
    return pages.select(F.col("query_id").alias("request_id"), "rank", F.col("item_id").alias("article_id"), "score", "similarity")


def write_similar_answers(spark, tables_dir, out_root: str) -> dict[str, str]:
    corpus = corpus_of(spark, tables_dir)
    checked = checked_similar_requests(read_table(spark, tables_dir, "similar_requests"),
                                       read_table(spark, tables_dir, "tenants"), corpus)
    return {
        "answers": publish(answer_similar(checked, corpus), f"{out_root}/similar_answers"),
        "rejected": publish(checked.where(F.col("reason").isNotNull()).select("request_id", "tenant_id", "reason"),
                            f"{out_root}/similar_rejected"),
    }


# -- quality against human grades ------------------------------------------------------------------


def judged_search_quality(spark, tables_dir) -> DataFrame:
    """Precision of the answered search requests against human relevance grades."""
    answers = answer_search_requests(spark, tables_dir).select("request_id", "article_id")
    judgments = read_table(spark, tables_dir, "pair_judgments").dropDuplicates()
    grades = judgments.groupBy("request_id", "article_id").agg(
        F.count("grade").alias("_graded"), F.avg("grade").alias("_mean")
    )
    logged = read_table(spark, tables_dir, "search_requests").select("request_id").distinct()
    asked = judgments.select("request_id").distinct().join(logged, "request_id")
    scored = answers.join(grades, ["request_id", "article_id"], "left")
    per_request = scored.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("returned"),
        F.sum(F.when(F.col("_graded") > 0, 1).otherwise(0)).alias("judged"),
        F.sum(F.when(F.col("_mean") >= 2, 1).otherwise(0)).alias("relevant"),
    )
    out = asked.join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("returned"), F.lit(0)).cast("int").alias("returned"),
        F.coalesce(F.col("judged"), F.lit(0)).cast("int").alias("judged"),
        F.coalesce(F.col("relevant"), F.lit(0)).cast("int").alias("relevant"),
    )
    return out.withColumn(
        "precision", F.when(F.col("returned") > 0, F.col("relevant") / F.col("returned"))
    )


def similarity_floor_curve(spark, tables_dir) -> DataFrame:
    """Precision and recall of judged pairs at each minimum similarity from 0 to 95 percent.

    Pairs are counted once, by the highest floor that they reach; running sums
    over these 21 counts give every row. A pair is relevant when its mean grade is 2 or more.
    """
    grades = read_table(spark, tables_dir, "pair_judgments").dropDuplicates().groupBy("request_id", "article_id").agg(F.avg("grade").alias("mean"))
    pairs = dense_pair_distances(spark, tables_dir).select("request_id", "article_id", "cosine_similarity")
    graded = pairs.join(grades.where(F.col("mean").isNotNull()), ["request_id", "article_id"]).where(F.col("cosine_similarity").isNotNull())
    reached = sum((F.col("cosine_similarity") >= F.lit(percent / 100)).cast("int") for percent in range(0, 100, 5))
    counts = graded.groupBy(reached.alias("floors")).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("mean") >= 2, 1)).alias("good"))
    filled = spark.range(21).select(F.col("id").cast("int").alias("floors")).join(counts, "floors", "left").fillna(0, ["n", "good"])
    upwards = Window.partitionBy(F.lit(0)).orderBy(F.desc("floors"))
    curve = filled.select("floors", F.sum("n").over(upwards).alias("kept"), F.sum("good").over(upwards).alias("relevant_kept"),
                          F.sum("good").over(Window.partitionBy(F.lit(0))).alias("relevant"))
    return curve.where(F.col("floors") > 0).select(
        ((F.col("floors") - 1) * 5).alias("floor_percent"), "kept", "relevant_kept",
        F.when(F.col("kept") > 0, F.col("relevant_kept") / F.col("kept")).alias("precision"),
        F.when(F.col("relevant") > 0, F.col("relevant_kept") / F.col("relevant")).alias("recall"))


# -- reference SQL (DuckDB): every request against every candidate, then ranked -------------------


def _canon(x: str) -> str:
    return (
        f"(CASE lower(trim({x})) WHEN 'cosine' THEN 'cosine' WHEN 'l2' THEN 'l2' "
        f"WHEN 'innerproduct' THEN 'innerProduct' WHEN 'l1' THEN 'l1' END)"
    )


def _by_metric(a: str, b: str) -> str:
    return (
        f"CASE m WHEN 'cosine' THEN {_Q.cosine(a, b, 64)} WHEN 'l2' THEN {_Q.l2(a, b, 64)} "
        f"WHEN 'l1' THEN {_Q.l1(a, b, 64)} ELSE 0.0 - {_Q.dot(a, b, 64)} END"
    )


ANSWER_SEARCH_REQUESTS_SQL = (
    f"WITH {_Q.CORPUS}, "
    "req AS (SELECT * FROM search_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1), "
    "r AS (SELECT req.*, t.default_metric, t.default_limit FROM req LEFT JOIN tenants t USING (tenant_id)), "
    f"e AS (SELECT *, CASE WHEN metric IS NOT NULL THEN {_canon('metric')} ELSE coalesce({_canon('default_metric')}, 'cosine') END AS m, "
    "coalesce(k, default_limit, 10) AS kk, coalesce(page_offset, 0) AS off FROM r), "
    f"v AS (SELECT * FROM e WHERE {_Q.valid('query_vector', 64)} AND m IS NOT NULL "
    "AND NOT (min_similarity IS NOT NULL AND m <> 'cosine') AND NOT (mode = 'within' AND max_distance IS NULL) "
    "AND kk >= 0 AND off >= 0), "
    "s AS (SELECT v.request_id, c.article_id, v.m, v.kk, v.off, v.max_distance, v.min_similarity, "
    f"{_by_metric('v.query_vector', 'c.embedding')} AS distance FROM v JOIN corpus c ON c.tenant_id = v.tenant_id "
    "WHERE (v.published_only IS NOT TRUE OR c.published = TRUE) AND (v.category IS NULL OR c.category = v.category)), "
    "f AS (SELECT * FROM s WHERE (max_distance IS NULL OR distance < max_distance) "
    "AND (min_similarity IS NULL OR 1.0 - distance >= min_similarity)), "
    "rk AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance ASC NULLS LAST, article_id) AS pos FROM f) "
    "SELECT request_id, CAST(pos - off AS INTEGER) AS rank, article_id, distance, "
    "CASE WHEN m = 'cosine' THEN 1.0 - distance END AS similarity FROM rk WHERE pos > off AND pos <= off + kk"
)

REPLAY_SEARCH_REQUESTS_SQL = (
    f"WITH versions AS (SELECT DISTINCT ON (article_id, version) * FROM articles WHERE {_Q.valid('embedding', 64)}), "
    "req AS (SELECT * FROM search_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1), "
    "r AS (SELECT req.*, t.default_metric, t.default_limit FROM req LEFT JOIN tenants t USING (tenant_id)), "
    f"e AS (SELECT *, CASE WHEN metric IS NOT NULL THEN {_canon('metric')} ELSE coalesce({_canon('default_metric')}, 'cosine') END AS m, "
    "coalesce(k, default_limit, 10) AS kk, coalesce(page_offset, 0) AS off FROM r), "
    f"v AS (SELECT * FROM e WHERE {_Q.valid('query_vector', 64)} AND m IS NOT NULL "
    "AND NOT (min_similarity IS NOT NULL AND m <> 'cosine') AND NOT (mode = 'within' AND max_distance IS NULL) "
    "AND kk >= 0 AND off >= 0), "
    # The corpus of each request: the highest version that had arrived, unless it had been deleted since it was written.
    "seen AS (SELECT v.request_id, v.requested_at, a.article_id, max(a.version) AS version FROM v JOIN versions a "
    "ON a.ingested_at <= v.requested_at GROUP BY ALL), "
    "past AS (SELECT s.request_id, a.* FROM seen s JOIN versions a USING (article_id, version) WHERE NOT EXISTS (SELECT 1 FROM article_deletions d "
    "WHERE d.article_id = s.article_id AND d.deleted_at >= a.updated_at AND d.deleted_at <= s.requested_at)), "
    "s AS (SELECT v.request_id, c.article_id, c.version, v.m, v.kk, v.off, v.max_distance, v.min_similarity, "
    f"{_by_metric('v.query_vector', 'c.embedding')} AS distance FROM v JOIN past c ON c.request_id = v.request_id AND c.tenant_id = v.tenant_id "
    "WHERE (v.published_only IS NOT TRUE OR c.published = TRUE) AND (v.category IS NULL OR c.category = v.category)), "
    "f AS (SELECT * FROM s WHERE (max_distance IS NULL OR distance < max_distance) "
    "AND (min_similarity IS NULL OR 1.0 - distance >= min_similarity)), "
    "rk AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance ASC NULLS LAST, article_id) AS pos FROM f) "
    "SELECT request_id, CAST(pos - off AS INTEGER) AS rank, article_id, version, distance, "
    "CASE WHEN m = 'cosine' THEN 1.0 - distance END AS similarity FROM rk WHERE pos > off AND pos <= off + kk"
)

ANSWER_SIMILAR_REQUESTS_SQL = (
    f"WITH {_Q.CORPUS}, "
    "r AS (SELECT q.*, t.default_metric, t.default_limit FROM similar_requests q LEFT JOIN tenants t USING (tenant_id)), "
    f"e AS (SELECT r.*, CASE WHEN metric IS NOT NULL THEN {_canon('metric')} ELSE coalesce({_canon('default_metric')}, 'cosine') END AS m, "
    "coalesce(k, default_limit, 10) AS kk, s.embedding AS qv FROM r JOIN corpus s ON s.article_id = r.source_article_id "
    "AND s.tenant_id = r.tenant_id), "
    "v AS (SELECT * FROM e WHERE m IS NOT NULL AND kk > 0), "
    f"s AS (SELECT v.request_id, c.article_id, v.kk, {_by_metric('v.qv', 'c.embedding')} AS distance FROM v "
    "JOIN corpus c ON c.tenant_id = v.tenant_id AND c.article_id <> v.source_article_id), "
    "rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance ASC NULLS LAST, article_id) AS INTEGER) AS rank FROM s) "
    "SELECT request_id, rank, article_id, distance FROM rk WHERE rank <= kk"
)

# Distances from sums over shared terms are rounded for ranking, as equal ones may differ in their last bits.
def _in_order(term: str) -> str:
    """DuckDB sum of ``term`` over a pair's entries in the order of their index, as the distance expressions add up."""
    return f"list_reduce(list({term} ORDER BY i), lambda s, x: s + x)"


ANSWER_SIMILAR_BY_TERMS_SQL = (
    f"WITH {_Q.CORPUS}, "
    "terms AS (SELECT article_id, term_index AS i, CAST(max(weight) AS DOUBLE) AS w FROM term_weights "
    "WHERE term_index BETWEEN 1 AND 30000 AND isfinite(weight) AND weight <> 0 GROUP BY ALL), "
    "held AS (SELECT DISTINCT article_id FROM term_weights), "
    "r AS (SELECT q.*, t.default_metric, t.default_limit FROM similar_requests q LEFT JOIN tenants t USING (tenant_id)), "
    f"e AS (SELECT r.request_id, r.tenant_id, source_article_id, CASE WHEN metric IS NOT NULL THEN {_canon('metric')} ELSE coalesce({_canon('default_metric')}, 'cosine') END AS m, "
    "coalesce(k, default_limit, 10) AS kk FROM r JOIN corpus s ON s.article_id = r.source_article_id "
    "AND s.tenant_id = r.tenant_id JOIN held h ON h.article_id = s.article_id), "
    "p AS (SELECT e.*, c.article_id FROM e JOIN corpus c ON c.tenant_id = e.tenant_id "
    "AND c.article_id <> e.source_article_id JOIN held h ON h.article_id = c.article_id WHERE m IS NOT NULL AND kk > 0), "
    "v AS (SELECT request_id, p.article_id, i, w AS x, 0::DOUBLE AS y FROM p JOIN terms a ON a.article_id = p.source_article_id "
    "UNION ALL SELECT request_id, p.article_id, i, 0::DOUBLE, w FROM p JOIN terms b ON b.article_id = p.article_id), "
    "u AS (SELECT request_id, article_id, i, sum(x) AS x, sum(y) AS y FROM v GROUP BY ALL), "
    f"f AS (SELECT request_id, article_id, {_in_order('x * y')} AS dot, {_in_order('x * x')} AS sq, {_in_order('y * y')} AS csq, "
    f"{_in_order('abs(x - y)')} AS l1, {_in_order('(x - y) * (x - y)')} AS l2 FROM u GROUP BY ALL), "
    "d AS (SELECT p.*, CASE m WHEN 'cosine' THEN CASE WHEN sq > 0 AND csq > 0 THEN 1 - greatest(least(dot / (sqrt(sq) * sqrt(csq)), 1), -1) END "
    "WHEN 'l2' THEN sqrt(coalesce(l2, 0)) WHEN 'l1' THEN coalesce(l1, 0) ELSE 0 - coalesce(dot, 0) END AS distance "
    "FROM p LEFT JOIN f USING (request_id, article_id)), "
    "rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance ASC NULLS LAST, article_id) AS INTEGER) AS rank FROM d) "
    "SELECT request_id, rank, article_id, distance FROM rk WHERE rank <= kk"
)

ANSWER_SIMILAR_BY_IMAGES_SQL = (
    f"WITH {_Q.CORPUS}, "
    "im AS (SELECT c.article_id, tenant_id, image_id, t::BIT AS b FROM corpus c JOIN (SELECT article_id, image_id, "
    "regexp_replace(bits, '^\\s+|\\s+$', '', 'g') AS t FROM image_fingerprints WHERE bits IS NOT NULL) i ON i.article_id = c.article_id "
    "WHERE length(t) = 256 AND regexp_full_match(t, '[01]*')), "
    "r AS (SELECT request_id, tenant_id, source_article_id, coalesce(k, default_limit, 10) AS kk FROM similar_requests LEFT JOIN tenants USING (tenant_id)), "
    "d AS (SELECT request_id, kk, c.article_id, c.image_id, bit_count(xor(s.b, c.b)) AS distance FROM r JOIN im s ON s.article_id = r.source_article_id "
    "AND s.tenant_id = r.tenant_id JOIN im c ON c.tenant_id = s.tenant_id AND c.article_id <> s.article_id), "
    "best AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY request_id, article_id ORDER BY distance, image_id) = 1), "
    "rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance, article_id) AS INTEGER) AS rank FROM best) "
    "SELECT request_id, rank, article_id, image_id, CAST(distance AS INTEGER) AS distance FROM rk WHERE rank <= kk"
)

JUDGED_SEARCH_QUALITY_SQL = (
    f"WITH ans AS ({ANSWER_SEARCH_REQUESTS_SQL}), "
    "j AS (SELECT DISTINCT * FROM pair_judgments), "
    "g AS (SELECT request_id, article_id, count(grade) AS graded, avg(grade) AS mean FROM j GROUP BY 1, 2), "
    "asked AS (SELECT DISTINCT request_id FROM j WHERE request_id IN (SELECT request_id FROM search_requests)), "
    "per AS (SELECT a.request_id, count(*) AS returned, sum(CASE WHEN g.graded > 0 THEN 1 ELSE 0 END) AS judged, "
    "sum(CASE WHEN g.mean >= 2 THEN 1 ELSE 0 END) AS relevant FROM ans a LEFT JOIN g USING (request_id, article_id) GROUP BY 1) "
    "SELECT asked.request_id, CAST(coalesce(returned, 0) AS INTEGER) AS returned, CAST(coalesce(judged, 0) AS INTEGER) AS judged, "
    "CAST(coalesce(relevant, 0) AS INTEGER) AS relevant, CASE WHEN coalesce(returned, 0) > 0 THEN relevant / returned END AS precision "
    "FROM asked LEFT JOIN per USING (request_id)"
)


SIMILARITY_FLOOR_CURVE_SQL = (
    f"WITH pairs AS ({DENSE_PAIR_DISTANCES_SQL}), "
    "g AS (SELECT request_id, article_id, avg(grade) AS mean FROM (SELECT DISTINCT * FROM pair_judgments) GROUP BY ALL HAVING count(grade) > 0), "
    "j AS (SELECT cosine_similarity AS s, mean >= 2 AS good FROM pairs JOIN g USING (request_id, article_id) WHERE cosine_similarity IS NOT NULL), "
    "f AS (SELECT CAST(range * 5 AS INTEGER) AS floor_percent FROM range(20)), "
    "c AS (SELECT floor_percent, count(s) AS kept, count(s) FILTER (WHERE good) AS relevant_kept FROM f LEFT JOIN j ON s >= floor_percent / 100 GROUP BY ALL) "
    "SELECT *, CASE WHEN kept > 0 THEN relevant_kept / kept END AS precision, "
    "relevant_kept / nullif((SELECT count(*) FROM j WHERE good), 0) AS recall FROM c"
)


def rejected_similar_requests(spark, tables_dir) -> DataFrame:
    """The side table of more-like-this requests that cannot be answered, with the reason."""
    corpus = corpus_of(spark, tables_dir)
    checked = checked_similar_requests(read_table(spark, tables_dir, "similar_requests"),
                                       read_table(spark, tables_dir, "tenants"), corpus)
    return checked.where(F.col("reason").isNotNull()).select("request_id", "tenant_id", "reason")
