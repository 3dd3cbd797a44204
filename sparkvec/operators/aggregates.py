"""Element-wise vector aggregates: centroid (mean) and sum.

For a known width the aggregate is an ordinary aggregate ``Column`` — one
``avg``/``sum`` per element inside ``F.array`` — so it works with ``groupBy``,
``rollup`` and ``cube`` and runs as one partial + final hash aggregate: every
map task combines its rows first, so a hot group never lands whole on one
task. For very wide vectors :func:`grouped_vector_mean` aggregates per
(group, position) instead, which keeps the aggregation buffer small.

Null vectors are skipped; a group with no vector gives null, not an array of
nulls. Callers pass only valid vectors (null out the rest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(v: Column | str) -> Column:
    return F.col(v) if isinstance(v, str) else v


def avg_vector(v: Column | str, dimensions: int) -> Column:
    """Element-wise mean in double, ``array<double>``; null for a group without vectors."""
    c = _c(v)
    return F.when(F.count(c) > 0, F.array(*[F.avg(c[i].cast("double")) for i in range(dimensions)]))


def sum_vector(v: Column | str, dimensions: int) -> Column:
    """Element-wise sum in double, ``array<double>``; null for a group without vectors."""
    c = _c(v)
    return F.when(F.count(c) > 0, F.array(*[F.sum(c[i].cast("double")) for i in range(dimensions)]))


def grouped_vector_mean(df: DataFrame, keys: Sequence[str], column: str, how: str = "avg") -> DataFrame:
    """Mean (or sum) per group for vectors of any width, via ``posexplode_outer``.

    Returns ``keys`` plus ``n`` (non-null vectors) and ``vector``. Groups whose
    vectors are all null keep a row with a null vector.
    """
    if not keys:
        raise ValueError("grouped_vector_mean needs at least one key")
    agg = F.avg if how == "avg" else F.sum
    exploded = df.select(*keys, F.posexplode_outer(column).alias("pos", "x"))
    counts = df.groupBy(*keys).agg(F.count(column).alias("n"))
    per_pos = exploded.where(F.col("pos").isNotNull()).groupBy(*keys, "pos").agg(agg(F.col("x").cast("double")).alias("x"))
    vectors = per_pos.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("_v"))
    vectors = vectors.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_v")
    cond = None
    for i, k in enumerate(keys):
        term = counts[k].eqNullSafe(vectors[f"_k{i}"])
        cond = term if cond is None else cond & term
    joined = counts.join(vectors, cond, "left")
    return joined.select(*keys, "n", F.when(F.col("n") > 0, F.col("_v.x")).alias("vector"))
