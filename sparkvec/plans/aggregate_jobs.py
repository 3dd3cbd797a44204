"""Vector aggregates over the article store: centroids, sums, rollups, outliers, quantiles.

All inputs are the latest article rows; only embeddings of 64 non-null finite
elements take part. Aggregates are hash aggregates with map-side partial
aggregation, so a tenant holding a large share of the rows is combined on
every map task before its single reduce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.functions import dense as D
from sparkvec.operators.aggregates import avg_vector as avg_vec
from sparkvec.operators.aggregates import sum_vector as sum_vec
from sparkvec.plans import sqltext as Q
from sparkvec.sources import corpus as C
from sparkvec.sources.tables import read_table

E = C.EMBEDDING_DIMENSIONS


def _latest(spark, tables_dir, columns) -> DataFrame:
    out = C.latest_versions(read_table(spark, tables_dir, "articles"), columns=columns)
    # Invalid embeddings become null so that the aggregates skip them.
    return out.withColumn("embedding", F.when(D.is_valid("embedding", E), F.col("embedding")))


def tenant_centroids(spark, tables_dir) -> DataFrame:
    """(tenant_id, n, centroid) over the latest rows; null tenant_id is one group."""
    rows = _latest(spark, tables_dir, ["tenant_id", "embedding"])
    return rows.groupBy("tenant_id").agg(F.count("embedding").alias("n"), avg_vec("embedding", E).alias("centroid"))


def avg_vector(spark, tables_dir) -> DataFrame:
    """Centroid (element-wise mean) of each tenant's valid embeddings."""
    return tenant_centroids(spark, tables_dir)


def sum_vector(spark, tables_dir) -> DataFrame:
    """Element-wise sum of valid embeddings per category exactly as stored."""
    rows = _latest(spark, tables_dir, ["category", "embedding"])
    return rows.groupBy("category").agg(F.count("embedding").alias("n"), sum_vec("embedding", E).alias("total"))


def avg_vector_rollup(spark, tables_dir) -> DataFrame:
    """Centroids per (tenant, published), per tenant, and overall, labelled by level."""
    rows = _latest(spark, tables_dir, ["tenant_id", "published", "embedding"])
    g = F.col("_g")
    level = F.when(g == 0, "tenant_published").when(g == 1, "tenant").otherwise("all")
    return (
        rows.rollup("tenant_id", "published")
        .agg(F.grouping_id().alias("_g"), F.count("embedding").alias("n"), avg_vec("embedding", E).alias("centroid"))
        .select(level.alias("level"), "tenant_id", "published", "n", "centroid")
    )


def _distances_to_centroid(spark, tables_dir) -> DataFrame:
    """(tenant_id, article_id, distance) for valid embeddings of non-null tenants, null distances left out."""
    rows = _latest(spark, tables_dir, ["tenant_id", "embedding"]).where(
        F.col("tenant_id").isNotNull() & F.col("embedding").isNotNull()
    )
    cents = rows.groupBy("tenant_id").agg(avg_vec("embedding", E).alias("centroid"))
    scored = rows.join(cents, "tenant_id").select(
        "tenant_id", "article_id", D.cosine_distance("embedding", "centroid").alias("distance")
    )
    return scored.where(F.col("distance").isNotNull())


def tenant_outliers(spark, tables_dir, k: int = 5) -> DataFrame:
    """Per tenant, the k articles farthest from the tenant centroid (rank 1 is the farthest).

    The per-tenant top-k is a ranked window with a limit, which Spark plans
    with a partial ``WindowGroupLimit`` before the shuffle: each map task
    forwards at most k rows per tenant.
    """
    scored = _distances_to_centroid(spark, tables_dir)
    w = Window.partitionBy("tenant_id").orderBy(F.desc("distance"), F.asc("article_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("tenant_id", F.col("rank").cast("int").alias("rank"), "article_id", "distance")
    )


def centroid_distance_quantiles(spark, tables_dir, accuracy: int = 10000) -> DataFrame:
    """Per tenant, approximate 0.5/0.9/0.99 quantiles of distances to the centroid, and exact n.

    ``percentile_approx`` keeps a mergeable sketch per tenant (partial
    aggregation), returns actual data values, and has rank error at most
    n / accuracy.
    """
    scored = _distances_to_centroid(spark, tables_dir)
    qs = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return scored.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")).select(
        "tenant_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------------

_LATEST_NULLED = (
    f"{Q.LATEST_ARTICLES}, lr AS (SELECT article_id, tenant_id, category, published, "
    f"CASE WHEN {Q.valid('embedding', 64)} THEN embedding END AS embedding FROM latest)"
)


def _mean_sql(fn: str) -> str:
    parts = ", ".join(f"{fn}(embedding[{i}]::DOUBLE)" for i in range(1, 65))
    return f"CASE WHEN count(embedding) > 0 THEN [{parts}] END"


AVG_VECTOR_SQL = f"WITH {_LATEST_NULLED} SELECT tenant_id, count(embedding) AS n, {_mean_sql('avg')} AS centroid FROM lr GROUP BY tenant_id"
SUM_VECTOR_SQL = f"WITH {_LATEST_NULLED} SELECT category, count(embedding) AS n, {_mean_sql('sum')} AS total FROM lr GROUP BY category"
AVG_VECTOR_ROLLUP_SQL = (
    f"WITH {_LATEST_NULLED} SELECT CASE grouping(tenant_id, published) WHEN 0 THEN 'tenant_published' "
    "WHEN 1 THEN 'tenant' ELSE 'all' END AS level, tenant_id, published, count(embedding) AS n, "
    f"{_mean_sql('avg')} AS centroid FROM lr GROUP BY ROLLUP (tenant_id, published)"
)
