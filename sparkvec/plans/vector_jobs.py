"""Per-article vector transforms and pairwise distance reports.

These are projections over the latest article rows (one hash aggregate on
article_id, map-side combined) or equi-joins on a key, so they scale with the
feed and stay inside JVM expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvec.functions import bits as B
from sparkvec.functions import dense as D
from sparkvec.functions import sparse as S
from sparkvec.operators.search import check_sparse_query
from sparkvec.plans import sqltext as Q
from sparkvec.plans.search_jobs import PROBE_SPARSE
from sparkvec.sources import corpus as C
from sparkvec.sources import loaders as L
from sparkvec.sources.tables import read_table

E, T16 = C.EMBEDDING_DIMENSIONS, C.TITLE_DIMENSIONS


def _latest(spark, tables_dir, columns) -> DataFrame:
    return C.latest_versions(read_table(spark, tables_dir, "articles"), columns=columns)


def _latest_valid(spark, tables_dir) -> DataFrame:
    return _latest(spark, tables_dir, ["embedding"]).where(D.is_valid("embedding", E))


def _latest_pairs(spark, tables_dir) -> DataFrame:
    both = _latest(spark, tables_dir, ["embedding", "title_embedding"])
    return both.where(D.is_valid("embedding", E) & D.is_valid("title_embedding", T16))


def subvector(spark, tables_dir, start: int = 1, n: int = 16) -> DataFrame:
    """Elements start .. start+n-1 of each valid embedding, cut at element 64."""
    if start < 1 or n < 1 or start > E:
        raise ValueError("subvector needs 1 <= start <= 64 and n >= 1")
    return _latest_valid(spark, tables_dir).select("article_id", D.subvector("embedding", start, n).alias("part"))


def binary_quantize(spark, tables_dir) -> DataFrame:
    """64-character sign code of each valid embedding ('1' where the element is above 0)."""
    return _latest_valid(spark, tables_dir).select("article_id", D.binary_quantize_text("embedding").alias("bits"))


def vector_add(spark, tables_dir) -> DataFrame:
    """Title embedding plus the first 16 elements of the main embedding."""
    return _latest_pairs(spark, tables_dir).select(
        "article_id", D.add("title_embedding", D.subvector("embedding", 1, T16)).alias("blended")
    )


def vector_multiply(spark, tables_dir) -> DataFrame:
    """Element-wise product of the title embedding and the first 16 main elements."""
    return _latest_pairs(spark, tables_dir).select(
        "article_id", D.multiply("title_embedding", D.subvector("embedding", 1, T16)).alias("product")
    )


def vector_concat(spark, tables_dir) -> DataFrame:
    """Main embedding followed by the title embedding (80 elements)."""
    return _latest_pairs(spark, tables_dir).select(
        "article_id", D.concat("embedding", "title_embedding").alias("combined")
    )


def vector_normalize(spark, tables_dir) -> DataFrame:
    """Each valid embedding scaled to unit length (zero vectors unchanged)."""
    return _latest_valid(spark, tables_dir).select("article_id", D.normalize("embedding").alias("unit"))


def vector_norm(spark, tables_dir) -> DataFrame:
    """Euclidean length of every article's embedding, null when it is invalid."""
    return _latest(spark, tables_dir, ["embedding"]).select(
        "article_id", F.when(D.is_valid("embedding", E), D.norm("embedding")).alias("norm")
    )


def _consecutive(spark, tables_dir) -> DataFrame:
    """(article_id, version, prev, cur, prev_at, cur_at) for valid versions v and v-1."""
    valid = L.load_articles(read_table(spark, tables_dir, "articles")).select(
        "article_id", "version", "embedding", "updated_at"
    )
    prev = valid.select(
        "article_id", (F.col("version") + 1).alias("version"),
        F.col("embedding").alias("prev"), F.col("updated_at").alias("prev_at"),
    )
    return valid.join(prev, ["article_id", "version"]).select(
        "article_id", "version", "prev", F.col("embedding").alias("cur"), "prev_at", F.col("updated_at").alias("cur_at")
    )


def vector_subtract(spark, tables_dir) -> DataFrame:
    """Element-wise change of the embedding from version v-1 to v."""
    return _consecutive(spark, tables_dir).select("article_id", "version", D.subtract("cur", "prev").alias("delta"))


def embedding_version_drift(spark, tables_dir) -> DataFrame:
    """Cosine and Euclidean distance between consecutive valid versions, and seconds between them."""
    pairs = _consecutive(spark, tables_dir)
    seconds = F.floor(
        (F.unix_micros("cur_at") - F.unix_micros("prev_at")).cast("double") / F.lit(1_000_000.0)
    ).cast("bigint")
    return pairs.select(
        "article_id", "version",
        D.cosine_distance("cur", "prev").alias("cosine_distance"),
        D.l2_distance("cur", "prev").alias("l2_distance"),
        seconds.alias("seconds"),
    )


def first_received(requests: DataFrame, columns: list[str]) -> DataFrame:
    """Each request_id once, from its earliest-received copy (retries carry the same values)."""
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("received_at"))
    return requests.groupBy("request_id").agg(picked.alias("_r")).select("request_id", "_r.*")


def dense_pair_distances(spark, tables_dir) -> DataFrame:
    """Every dense measure for each judged (request, article) pair."""
    pairs = read_table(spark, tables_dir, "pair_judgments").select("request_id", "article_id").distinct()
    reqs = first_received(read_table(spark, tables_dir, "search_requests"), ["query_vector"])
    arts = _latest(spark, tables_dir, ["embedding"]).select("article_id", "embedding")
    joined = pairs.join(reqs, "request_id", "left").join(arts, "article_id", "left")
    a, b = F.col("query_vector"), F.col("embedding")
    ok = D.is_valid(a, E) & D.is_valid(b, E)
    sim = D.cosine_similarity(a, b)
    return joined.select(
        "request_id", "article_id",
        F.when(ok, D.l2_distance(a, b)).alias("l2"),
        F.when(ok, D.l1_distance(a, b)).alias("l1"),
        F.when(ok, D.dot(a, b)).alias("inner_product"),
        F.when(ok, D.negative_inner_product(a, b)).alias("negative_inner_product"),
        F.when(ok, sim).alias("cosine_similarity"),
        F.when(ok, F.lit(1.0) - sim).alias("cosine_distance"),
    )


def sparse_distances(spark, tables_dir, q: Mapping[int, float] = PROBE_SPARSE) -> DataFrame:
    """Every sparse measure between each article's term vector and the sparse query ``q``."""
    entries = check_sparse_query(q, L.SPARSE_DIMENSIONS)
    vecs = L.sparse_vectors(read_table(spark, tables_dir, "term_weights"))
    a, b = S.Sparse("indices", "values"), S.Sparse.literal(entries)
    sim = S.sparse_cosine_similarity(a, b)
    return vecs.select(
        "article_id",
        S.sparse_dot(a, b).alias("inner_product"),
        S.sparse_negative_inner_product(a, b).alias("negative_inner_product"),
        S.sparse_l1_distance(a, b).alias("l1"),
        S.sparse_l2_distance(a, b).alias("l2"),
        sim.alias("cosine_similarity"),
        (F.lit(1.0) - sim).alias("cosine_distance"),
    )


def bit_pair_distances(spark, tables_dir) -> DataFrame:
    """Hamming and Jaccard distance for every two valid images of the same article."""
    imgs = L.valid_images(read_table(spark, tables_dir, "image_fingerprints")).where(F.col("article_id").isNotNull())
    a = imgs.select(F.col("image_id").alias("image_a"), "article_id", F.col("words").alias("wa"))
    b = imgs.select(F.col("image_id").alias("image_b"), "article_id", F.col("words").alias("wb"))
    pairs = a.join(b, "article_id").where(F.col("image_a") < F.col("image_b"))
    return pairs.select(
        "image_a", "image_b", "article_id",
        B.hamming_distance("wa", "wb").cast("int").alias("hamming"),
        B.jaccard_distance("wa", "wb").alias("jaccard"),
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

_LATEST_VALID = f"{Q.LATEST_ARTICLES}, lv AS (SELECT * FROM latest WHERE {Q.valid('embedding', 64)})"
_LATEST_PAIRS = f"{Q.LATEST_ARTICLES}, lp AS (SELECT * FROM latest WHERE {Q.valid('embedding', 64)} AND {Q.valid('title_embedding', 16)})"

SUBVECTOR_SQL = f"WITH {_LATEST_VALID} SELECT article_id, embedding[1:16] AS part FROM lv"
BINARY_QUANTIZE_SQL = (
    f"WITH {_LATEST_VALID} SELECT article_id, "
    "array_to_string(list_transform(embedding, lambda x: CASE WHEN x > 0 THEN '1' ELSE '0' END), '') AS bits FROM lv"
)
VECTOR_ADD_SQL = (
    f"WITH {_LATEST_PAIRS} SELECT article_id, list_transform(range(1, 17), "
    "lambda i: CAST(title_embedding[i]::DOUBLE + embedding[i]::DOUBLE AS FLOAT)) AS blended FROM lp"
)
VECTOR_MULTIPLY_SQL = (
    f"WITH {_LATEST_PAIRS} SELECT article_id, list_transform(range(1, 17), "
    "lambda i: CAST(title_embedding[i]::DOUBLE * embedding[i]::DOUBLE AS FLOAT)) AS product FROM lp"
)
VECTOR_CONCAT_SQL = f"WITH {_LATEST_PAIRS} SELECT article_id, list_concat(embedding, title_embedding) AS combined FROM lp"
VECTOR_NORM_SQL = (
    f"WITH {Q.LATEST_ARTICLES} SELECT article_id, CASE WHEN {Q.valid('embedding', 64)} THEN "
    f"sqrt({Q.sqnorm('embedding', 64)}) END AS norm FROM latest"
)
VECTOR_NORMALIZE_SQL = (
    f"WITH {_LATEST_VALID}, n AS (SELECT article_id, embedding, {Q.sqnorm('embedding', 64)} AS s FROM lv) "
    "SELECT article_id, CASE WHEN s = 0 THEN embedding ELSE "
    "list_transform(embedding, lambda x: CAST(x::DOUBLE / sqrt(s) AS FLOAT)) END AS unit FROM n"
)
_CONSECUTIVE = (
    f"{Q.VALID_VERSIONS}, pairs AS (SELECT c.article_id, c.version, p.embedding AS prev, c.embedding AS cur, "
    "p.updated_at AS prev_at, c.updated_at AS cur_at FROM valid_versions c JOIN valid_versions p "
    "ON c.article_id = p.article_id AND c.version = p.version + 1)"
)
VECTOR_SUBTRACT_SQL = (
    f"WITH {_CONSECUTIVE} SELECT article_id, version, list_transform(range(1, 65), "
    "lambda i: CAST(cur[i]::DOUBLE - prev[i]::DOUBLE AS FLOAT)) AS delta FROM pairs"
)
EMBEDDING_VERSION_DRIFT_SQL = (
    f"WITH {_CONSECUTIVE} SELECT article_id, version, {Q.cosine('cur', 'prev', 64)} AS cosine_distance, "
    f"{Q.l2('cur', 'prev', 64)} AS l2_distance, "
    "CAST(floor((epoch_us(cur_at) - epoch_us(prev_at)) / 1000000.0) AS BIGINT) AS seconds FROM pairs"
)
_SIM = Q.clamp_sim(Q.dot("a", "b", 64), Q.sqnorm("a", 64), Q.sqnorm("b", 64))
DENSE_PAIR_DISTANCES_SQL = (
    f"WITH {Q.LATEST_ARTICLES}, pairs AS (SELECT DISTINCT request_id, article_id FROM pair_judgments), "
    "req AS (SELECT request_id, query_vector FROM search_requests QUALIFY row_number() OVER "
    "(PARTITION BY request_id ORDER BY received_at) = 1), "
    "j AS (SELECT p.request_id, p.article_id, r.query_vector AS a, l.embedding AS b, "
    f"({Q.valid('r.query_vector', 64)} AND {Q.valid('l.embedding', 64)}) AS ok "
    "FROM pairs p LEFT JOIN req r USING (request_id) LEFT JOIN latest l USING (article_id)) "
    f"SELECT request_id, article_id, CASE WHEN ok THEN {Q.l2('a', 'b', 64)} END AS l2, "
    f"CASE WHEN ok THEN {Q.l1('a', 'b', 64)} END AS l1, CASE WHEN ok THEN {Q.dot('a', 'b', 64)} END AS inner_product, "
    f"CASE WHEN ok THEN 0.0 - {Q.dot('a', 'b', 64)} END AS negative_inner_product, "
    f"CASE WHEN ok THEN {_SIM} END AS cosine_similarity, CASE WHEN ok THEN 1.0 - {_SIM} END AS cosine_distance FROM j"
)

SPARSE_VECTORS_CTE = (
    "kept AS (SELECT article_id, term_index, max(weight) AS w FROM term_weights WHERE term_index BETWEEN 1 AND 30000 "
    "AND weight IS NOT NULL AND NOT isnan(weight) AND NOT isinf(weight) AND weight <> 0 GROUP BY 1, 2), "
    "lists AS (SELECT article_id, list(term_index ORDER BY term_index) AS indices, "
    "list(w ORDER BY term_index) AS vals FROM kept GROUP BY 1), "
    "sv AS (SELECT a.article_id, 30000 AS dimensions, coalesce(l.indices, []::INTEGER[]) AS indices, "
    "coalesce(l.vals, []::FLOAT[]) AS vals FROM (SELECT DISTINCT article_id FROM term_weights) a "
    "LEFT JOIN lists l USING (article_id))"
)
LOAD_SPARSE_VECTORS_SQL = f"WITH {SPARSE_VECTORS_CTE} SELECT article_id, dimensions, indices, vals AS \"values\" FROM sv"


def _sparse_parts(q: dict) -> dict:
    """DuckDB expressions of the sparse measures between ``sv`` rows and the literal query ``q``."""
    items = sorted((int(i), float(v)) for i, v in q.items() if float(v) != 0.0)
    qmap = "MAP {" + ", ".join(f"{i}: {v!r}::DOUBLE" for i, v in items) + "}"
    qidx = "[" + ", ".join(str(i) for i, _ in items) + "]"
    qsq = 0.0
    for _, v in items:
        qsq += v * v
    a_at = "coalesce(vals[list_position(indices, j)]::DOUBLE, 0.0)"
    b_at = f"coalesce({qmap}[j], 0.0)"
    union = f"list_sort(list_distinct(list_concat(indices, {qidx})))"
    dot = (f"coalesce(list_reduce(list_transform(range(1, len(indices) + 1), lambda p: vals[p]::DOUBLE * "
           f"coalesce({qmap}[indices[p]], 0.0)), lambda s, x: s + x), 0.0)")
    sq = "coalesce(list_reduce(list_transform(vals, lambda x: x::DOUBLE * x::DOUBLE), lambda s, x: s + x), 0.0)"
    l1 = (f"coalesce(list_reduce(list_transform({union}, lambda j: abs({a_at} - {b_at})), "
          "lambda s, x: s + x), 0.0)")
    l2 = (f"sqrt(coalesce(list_reduce(list_transform({union}, lambda j: ({a_at} - {b_at}) * ({a_at} - {b_at})), "
          "lambda s, x: s + x), 0.0))")
    sim = f"(({dot}) / (sqrt({sq}) * sqrt({qsq!r})))"
    clamped = (f"CASE WHEN ({sq}) = 0 OR {qsq!r} = 0 THEN NULL WHEN {sim} > 1 THEN 1.0 WHEN {sim} < -1 THEN -1.0 "
               f"ELSE {sim} END")
    return {"dot": dot, "l1": l1, "l2": l2, "sim": clamped}


_SP = _sparse_parts(PROBE_SPARSE)
SPARSE_DISTANCES_SQL = (
    f"WITH {SPARSE_VECTORS_CTE} SELECT article_id, {_SP['dot']} AS inner_product, "
    f"0.0 - {_SP['dot']} AS negative_inner_product, {_SP['l1']} AS l1, {_SP['l2']} AS l2, "
    f"{_SP['sim']} AS cosine_similarity, 1.0 - {_SP['sim']} AS cosine_distance FROM sv"
)
NEAREST_SPARSE_SQL = f"WITH {SPARSE_VECTORS_CTE} " + Q.page(
    f"SELECT article_id, 1.0 - {_SP['sim']} AS distance FROM sv", "distance ASC NULLS LAST, article_id", 0, 10
)
