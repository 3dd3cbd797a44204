"""Nearest sets of binary vectors, such as articles by their images.

Two sets are as far apart as their closest pair. Members are dealt to bounded
blocks one by one, so a set of any size is spread over many tasks. Each pair of
blocks keeps, for each asking set, the best sets by the pairs seen there: a set
that belongs among the overall best is also among the best of the block that
holds its closest pair, as no block makes any other set look nearer than it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.operators import kernels as K
from sparkvec.operators.joins import with_blocks
from sparkvec.session import ship_package

FOUND = "query_id long, set_id long, member_id long, distance int, limit int"


def _starts(ids: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])


def nearest_in_blocks(asked: pd.DataFrame, held: pd.DataFrame, words: int) -> pd.DataFrame:
    """Each asking set's nearest other sets, judged by the members in these two blocks."""
    asked = asked.sort_values("_qid", kind="stable")
    held = held.sort_values(["set_id", "_cid"], kind="stable")
    apart = K.bit_pairwise("hamming", K.to_matrix(asked["_qv"], words, np.int64), K.to_matrix(held["_cv"], words, np.int64)).astype(np.int64)
    rows, columns = _starts(asked["_qid"].to_numpy()), _starts(held["set_id"].to_numpy())
    closest = np.minimum.reduceat(apart, rows, axis=0)
    nearest = np.minimum.reduceat(closest, columns, axis=1)
    sets, members = held["set_id"].to_numpy()[columns], held["_cid"].to_numpy()
    ends = np.r_[columns[1:], len(held)]
    found = []
    for i, (query, limit) in enumerate(zip(asked["_qid"].to_numpy()[rows], asked["limit"].to_numpy()[rows])):
        order = np.lexsort((sets, nearest[i]))
        best = order[sets[order] != query][:limit]
        first = [members[columns[s] + np.argmin(closest[i, columns[s] : ends[s]])] for s in best]
        found.append(pd.DataFrame({"query_id": query, "set_id": sets[best], "member_id": first, "distance": nearest[i, best], "limit": limit}))
    return pd.concat(found, ignore_index=True).astype({"member_id": "int64"})


def nearest_sets(queries: DataFrame, items: DataFrame, *, dimensions: int, query_block: int = 1024, item_block: int = 4096) -> DataFrame:
    """Each asking set's nearest other sets of its group: ``query_id, rank, set_id, member_id, distance``.

    ``queries`` hold a row for each member of an asking set: ``query_id``,
    ``group``, ``limit`` and packed ``words``; ``items`` likewise ``set_id``,
    ``member_id``, ``group`` and ``words``. A set never finds itself. ``distance``
    is the number of differing bits of the closest pair, and ``member_id`` the
    found set's member in it, the smallest on ties. Equally distant sets come by
    ``set_id``. Rows without a group find nothing and are not found.
    """
    ship_package(queries.sparkSession)
    n_words = (dimensions + 63) // 64
    asked = queries.where((F.col("limit") > 0) & F.col("group").isNotNull()).select(
        F.col("group").alias("_g"), F.col("query_id").alias("_qid"), F.col("words").alias("_qv"), F.col("limit").cast("int").alias("limit"))
    held = items.where(F.col("group").isNotNull()).select(
        F.col("group").alias("_g"), F.col("member_id").alias("_cid"), "set_id", F.col("words").alias("_cv"))
    keys = ["_g", "_qb", "_cb"]
    asked, held = with_blocks(asked, held, query_block, item_block, grouped=True, query_key=["_qid", "_qv"])

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in FOUND.split(", ")})
        return nearest_in_blocks(a, b, n_words)

    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(run, FOUND)
    pairs = found.groupBy("query_id", "set_id").agg(
        F.min(F.struct("distance", "member_id")).alias("pair"), F.max("limit").alias("limit"))
    order = Window.partitionBy("query_id").orderBy("pair.distance", "set_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= F.col("limit"))
    return ranked.select("query_id", "rank", "set_id", "pair.member_id", "pair.distance")
