"""Nearest rows by sparse vectors, through an inverted index of their terms.

Queries and items of a group meet in blocks. A block's items are indexed by
term, so a query reads just the postings of its own terms, and only its best
rows leave the block. Rows that share no term with a query still rank, at a
distance that depends on their own length alone. They are therefore put in
order once for all queries of a block, and a query reads just the head of it.

Sums of products and lengths give a pair's distance up to rounding. Every row
that may be among the best is then measured exactly, entry by entry.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.functions.sparse import Sparse, sparse_distance, sparse_squared_norm
from sparkvec.operators.joins import with_blocks
from sparkvec.operators.term_rows import ranges
from sparkvec.session import cut_lineage, ship_package

METRICS = ("cosine", "l2", "l1", "innerProduct")
#: More than the relative rounding error of sums over a whole vocabulary.
SLACK = 1e-9


def places_in_groups(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 1, in the order of ``order`` within each group.

    Rows are dealt by range, so a large group is spread over many tasks: each
    numbers its own part, and the sizes of the parts before it are added.
    """
    dealt = rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id())
    dealt = cut_lineage(dealt)
    within = dealt.withColumn("place", F.row_number().over(Window.partitionBy(*group, "part").orderBy(*order)))
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(*group, "part").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    return within.join(parts, [*group, "part"]).withColumn("place", F.col("place") + F.col("before")).drop("part", "before")


def _measured(rows: DataFrame) -> DataFrame:
    """``rows`` with the squared length ``square`` and absolute sum ``total`` of their vector."""
    total = F.aggregate("values", F.lit(0.0), lambda s, v: s + F.abs(v.cast("double")))
    return rows.withColumns({"square": sparse_squared_norm(Sparse("indices", "values")), "total": total})


class _Postings:
    """The items of a block, by term."""

    def __init__(self, held: pd.DataFrame):
        self.ids, self.square, self.total = (held[c].to_numpy() for c in ("_cid", "square", "total"))
        term, value = (np.concatenate(held[c].to_numpy()) for c in ("indices", "values"))
        by_term = np.argsort(term, kind="stable")
        self.term, self.value = term[by_term], value[by_term].astype(np.float64)
        self.row = np.repeat(np.arange(len(held)), held["indices"].str.len())[by_term]
        self.orders = {}

    def order(self, metric: str, square: float) -> np.ndarray:
        """All items, by their distance from a query with which they share no term."""
        name = "filled" if metric == "cosine" and square > 0 else metric
        if name not in self.orders:
            height = {"filled": self.square <= 0, "l2": self.square, "l1": self.total}.get(name, np.zeros(len(self.ids)))
            self.orders[name] = np.lexsort((self.ids, height))
        return self.orders[name]

    def nearest(self, metric: str, n: int, indices: np.ndarray, values: np.ndarray, square: float, total: float) -> np.ndarray:
        """Ids of all items that may be among the ``n`` nearest."""
        first = np.searchsorted(self.term, indices)
        entry, of = ranges(first, np.searchsorted(self.term, indices, side="right") - first)
        row, x, y = self.row[entry], self.value[entry], values.astype(np.float64)[of]
        shares = np.bincount(row, minlength=len(self.ids)) > 0
        rows = np.flatnonzero(shares)
        sums = np.bincount(row, np.abs(x - y) - np.abs(x) - np.abs(y) if metric == "l1" else x * y, len(self.ids))[rows]
        if metric == "cosine":
            lengths = square * self.square[rows]
            key = np.where(lengths > 0, -sums / np.sqrt(np.where(lengths > 0, lengths, 1.0)), np.inf)
        else:
            key = {"l2": square + self.square[rows] - 2 * sums, "l1": total + self.total[rows] + sums}.get(metric, -sums)
        if len(rows) > n:
            slack = SLACK * (1 + square + self.square[rows] + total + self.total[rows])
            rows = rows[key <= np.partition(key, n - 1)[n - 1] + slack]
        apart = self.order(metric, square)[: n + shares.sum()]
        return self.ids[np.r_[rows, apart[~shares[apart]][:n]]]


def _nearest_in_block(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    found = []
    if len(asked) and len(held):
        postings = _Postings(held)
        # One more than the limit, as a query may have to leave an item out.
        found = [postings.nearest(m, n + 1, *q) for m, n, *q in zip(*(asked[c] for c in ("metric", "limit", "indices", "values", "square", "total")))]
    ids = np.concatenate([np.zeros(0, dtype=np.int64), *found])
    return pd.DataFrame({"query_id": np.repeat(asked["_qid"].to_numpy()[: len(found)], [len(f) for f in found]), "item_id": ids})


def nearest_by_terms(queries: DataFrame, items: DataFrame, *, query_block: int = 4096, item_block: int = 65_536) -> DataFrame:
    """Each query's nearest items of its group: ``query_id, rank, item_id, distance``.

    ``queries`` have a unique ``query_id``, ``group``, ``metric`` (one of
    ``METRICS``), ``limit``, ``excluded`` (an item to leave out, or null) and the
    sparse vector ``indices, values``; ``items`` have a unique ``item_id``,
    ``group`` and vector. Distances are those of the vectors written out in full,
    undefined ones (the cosine of an empty vector) come last, ties by ``item_id``.
    """
    ship_package(queries.sparkSession)
    queries = cut_lineage(_measured(queries.where((F.col("limit") > 0) & F.col("group").isNotNull())))
    items = cut_lineage(_measured(items.join(queries.select("group").distinct(), "group", "left_semi")))
    asked = queries.drop("excluded").withColumnsRenamed({"group": "_g", "query_id": "_qid"})
    asked, held = with_blocks(asked, items.withColumnsRenamed({"group": "_g", "item_id": "_cid"}), query_block, item_block, grouped=True)
    keys = ["_g", "_qb", "_cb"]
    pairs = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(_nearest_in_block, "query_id long, item_id long")
    pairs = pairs.join(queries.select("query_id", "metric", "limit", "excluded", F.col("indices").alias("q_indices"), F.col("values").alias("q_values")), "query_id")
    pairs = pairs.where(~F.col("item_id").eqNullSafe(F.col("excluded")))
    pairs = pairs.join(items.select("item_id", "indices", "values"), "item_id")
    a, b = Sparse("q_indices", "q_values"), Sparse("indices", "values")
    distance = F.coalesce(*[F.when(F.col("metric") == m, sparse_distance(m, a, b)) for m in METRICS])
    order = Window.partitionBy("query_id").orderBy(F.asc_nulls_last("distance"), "item_id")
    ranked = pairs.select("query_id", "item_id", "limit", distance.alias("distance")).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= F.col("limit")).select("query_id", "rank", "item_id", "distance")
