"""Result pages that balance closeness to the query against repetition.

A page is filled place by place. Each place goes to the candidate with the best
score ``weight * sim(query, a) - (1 - weight) * m``, where ``m`` is the largest
similarity of ``a`` to the page so far. From the second place on ``m`` can only
grow, so scores only fall. One pass over all candidates therefore serves several
places: it keeps each query's best candidates, the pool, and everything outside
the pool stays behind the pool's last score at that time. Places are filled from
the pool for as long as their score is ahead of it, then another pass follows.
The first candidate of a pass is always ahead, so every pass fills a place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.functions import dense as D
from sparkvec.operators import kernels as K
from sparkvec.operators.joins import with_blocks
from sparkvec.session import cut_lineage, ship_package

# Queries whose products with a block are taken at once.
QUERY_TILE = 16
PAGE = "array<struct<item_id: long, score: double, similarity: double, vector: array<double>>>"
SCORED = "query_id long, item_id long, score double"


def _similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with each of ``b``, summed in the same order wherever the two vectors meet."""
    lengths = np.multiply.outer(np.sqrt(K.fold_rows(a)), np.sqrt(K.fold_rows(b)))
    return np.clip(-K.dense_pairwise("innerProduct", a, b) / lengths, -1.0, 1.0)


def _units(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt(K.fold_rows(vectors))[:, None]).astype(np.float32)


def _scores(query: np.ndarray, page: list, items: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """``score`` and similarity to the query of each item, given the vectors on the page."""
    sims = _similarity(np.vstack([query, *page]), items)
    shown = sims[1:].max(axis=0) if page else 0.0
    return weight * sims[0] - (1 - weight) * shown, sims[0]


def _best_in_block(asked: pd.DataFrame, held: pd.DataFrame, weight: float, pool: int) -> pd.DataFrame:
    """Each query's best ``pool`` candidates of a block that are not on its page (one for an empty page).

    Products in single precision show which candidates can be among them; only those are scored exactly.
    """
    ids, vectors = held["_cid"].to_numpy(), np.vstack(held["_cv"].to_numpy()).astype(np.float64)
    units = _units(vectors).T
    slack = 2 * (len(units) + 64) * 2.0**-23
    queries, items, scores = [], [], []
    for at, (query, vector, page) in enumerate(zip(asked["_qid"], asked["_qv"], asked["page"])):
        shown, most = [p["vector"] for p in page], pool if len(page) else 1
        if at % QUERY_TILE == 0:
            tile = asked.iloc[at : at + QUERY_TILE]
            ahead = _units(np.vstack([v for q, on in zip(tile["_qv"], tile["page"]) for v in (q, *(p["vector"] for p in on))])) @ units
        sims, ahead = np.split(ahead, [1 + len(shown)])
        rough = weight * sims[0] - (1 - weight) * (sims[1:].max(axis=0) if shown else 0.0)
        if shown:
            rough[np.isin(ids, [p["item_id"] for p in page])] = -np.inf
        least = np.partition(rough, -most)[-most] - slack if len(ids) > most else -np.inf
        close = np.flatnonzero((rough >= least) & (rough > -np.inf))
        score, _ = _scores(vector, shown, vectors[close], weight)
        best = np.lexsort((ids[close], -score))[:most]
        queries.append(np.full(len(best), query))
        items.append(ids[close[best]])
        scores.append(score[best])
    return pd.DataFrame({"query_id": np.concatenate(queries), "item_id": np.concatenate(items), "score": np.concatenate(scores)})


def _fill(query: np.ndarray, page: list, pool: list, k: int, weight: float, whole: bool) -> list:
    """The page after taking all places that the pool decides; ``whole`` if nothing lies outside the pool."""
    page, items = list(page), np.vstack([p["vector"] for p in pool]).astype(np.float64)
    ids = np.array([p["item_id"] for p in pool])
    last = max((-p["score"], p["item_id"]) for p in pool)
    free = np.ones(len(ids), dtype=bool)
    score, similarity = _scores(query, [p["vector"] for p in page], items, weight)
    shown = _similarity(np.vstack([p["vector"] for p in page]), items).max(axis=0) if page else None
    among = _similarity(items, items) if page else None
    while len(page) < k and free.any():
        at = min(np.flatnonzero(free), key=lambda i: (-score[i], ids[i]))
        if not whole and (-score[at], ids[at]) > last:
            break
        page.append({"item_id": int(ids[at]), "score": float(score[at]), "similarity": float(similarity[at]), "vector": items[at]})
        free[at] = False
        if len(page) == 1:
            break
        shown = np.maximum(shown, among[at])
        score = weight * similarity - (1 - weight) * shown
    return page


def diverse_pages(queries: DataFrame, items: DataFrame, *, k: int = 10, weight: float = 0.5, pool: int = 100,
                  query_block: int = 4096, item_block: int = 65_536) -> DataFrame:
    """A page of up to ``k`` items of each query's group: ``query_id, rank, item_id, score, similarity``.

    ``queries`` have a unique ``query_id``, ``group`` and ``vector``; ``items`` a
    unique ``item_id``, ``group`` and ``vector``. Equal scores go to the smaller
    ``item_id``. With weight 1 a page is the plain cosine ranking. Vectors of
    zero length and rows without a vector or group take no part. ``pool``
    changes the number of passes, never the pages.
    """
    if not 0 <= weight <= 1 or k < 0 or pool < 2:
        raise ValueError("weight must be from 0 to 1, k at least 0 and pool at least 2")
    ship_package(queries.sparkSession)

    vector = F.col("vector").cast("array<double>")
    usable = F.col("group").isNotNull() & (D.squared_norm("vector") > 0)
    held = cut_lineage(items.where(usable).select(F.col("group").alias("_g"), F.col("item_id").alias("_cid"), F.col("vector").alias("_cv")))
    pages = cut_lineage(queries.where(usable).select(
        F.col("group").alias("_g"), F.col("query_id").alias("_qid"), vector.alias("_qv"), F.array().cast(PAGE).alias("page"), F.lit(k > 0).alias("open")))
    schema, keys = pages.schema, ["_g", "_qb", "_cb"]

    def best(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or offered.empty:
            return pd.DataFrame({"query_id": [], "item_id": [], "score": []}).astype({"query_id": "int64", "item_id": "int64"})
        return _best_in_block(asked, offered, weight, pool)

    def fill(batches):
        for rows in batches:
            before = rows["page"]
            rows["page"] = [
                list(page) if found is None else _fill(query, page, found, k, weight, whole=len(page) > 0 and len(found) < pool)
                for query, page, found in zip(rows["_qv"], before, rows["pool"])]
            rows["open"] = [len(old) < len(new) < k for old, new in zip(before, rows["page"])]
            yield rows[schema.names]

    while not pages.where("open").isEmpty():
        asked, offered = with_blocks(pages.where("open"), held, query_block, item_block, grouped=True)
        found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(best, SCORED)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
        top = found.withColumn("at", F.row_number().over(order)).where(F.col("at") <= pool)
        # Vectors follow only the candidates that made it into a pool.
        top = top.join(held.select(F.col("_cid").alias("item_id"), F.col("_cv").alias("vector")), "item_id")
        pools = top.groupBy(F.col("query_id").alias("_qid")).agg(F.collect_list(F.struct("item_id", "score", "vector")).alias("pool"))
        pages = cut_lineage(pages.join(pools, "_qid", "left").mapInPandas(fill, schema))

    places = pages.select(F.col("_qid").alias("query_id"), F.posexplode("page").alias("place", "p"))
    return places.select("query_id", (F.col("place") + 1).alias("rank"), "p.item_id", "p.score", "p.similarity")
