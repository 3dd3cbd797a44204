"""Exact single-query search: ranked pages, radius search and more-like-this.

``nearest`` filters, ranks by ascending distance and returns one page. The
plan is a scan with pushed filters, a projected distance and a
``TakeOrderedAndProject`` top-k: every task keeps its best ``offset + k`` rows
and one small merge follows, so nothing but the page reaches a single task.

When the table is a change feed (``latest=(key, version)``), only the highest
version of each key counts. The distance and the filter outcome are computed
per row *before* the shuffle that picks the latest version, so the exchange
carries a few narrow columns instead of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.functions import bits as B
from sparkvec.functions import dense as D
from sparkvec.functions import sparse as S
from sparkvec.functions.metrics import DEFAULT_LIMIT, resolve_metric
from sparkvec.operators.columns import declared_dimensions, resolve_column

RESERVED = ("distance", "similarity")


# -- query checks -----------------------------------------------------------------------


def check_dense_query(q: Sequence[float], dimensions: int | None) -> list[float]:
    """The query as floats; refuses a wrong length or a non-finite element."""
    vals = [float(x) for x in q]
    if dimensions is not None and len(vals) != dimensions:
        raise ValueError(f"query has {len(vals)} dimensions, expected {dimensions}")
    if not all(math.isfinite(x) for x in vals):
        raise ValueError("query has a non-finite element")
    return vals


def round_half_query(vals: Sequence[float]) -> list[float]:
    """Round a query to binary16; refuses values that round beyond 65504."""
    h = np.asarray(vals, dtype=np.float64).astype(np.float16)
    if not np.all(np.isfinite(h)):
        raise ValueError("query has an element beyond half precision")
    return [float(x) for x in h.astype(np.float64)]


def check_sparse_query(q, dimensions: int) -> dict[int, float]:
    """``{index: value}`` or ``(indices, values)``; indices one-based and distinct."""
    if isinstance(q, Mapping):
        items = list(q.items())
    else:
        idx, val = q
        items = list(zip(idx, val, strict=True))
    out: dict[int, float] = {}
    for i, v in items:
        i, v = int(i), float(v)
        if not 1 <= i <= dimensions:
            raise ValueError(f"sparse index {i} outside 1..{dimensions}")
        if i in out:
            raise ValueError(f"sparse index {i} given twice")
        if not math.isfinite(v):
            raise ValueError("sparse query has a non-finite value")
        out[i] = v
    return out


def check_bit_query(q: str, dimensions: int) -> str:
    if not isinstance(q, str) or len(q) != dimensions or set(q) - {"0", "1"}:
        raise ValueError(f"bit query must be {dimensions} characters of 0 and 1")
    return q


# -- distance to a query ------------------------------------------------------------------


def round_half_column(df: DataFrame, column: str, dimensions: int | None) -> DataFrame:
    """Replace ``column`` by its half-precision rounding, computed once per row (null when invalid)."""
    v = F.col(column)
    ok = D.is_valid(v, dimensions) if dimensions else D.has_bad_element(v) == F.lit(False)
    return df.withColumn(column, F.when(ok, D.round_half(v)))


def query_distance(
    df: DataFrame, column: str, family: str, metric: str, query, dimensions: int | None
) -> Column:
    """Distance from each row's ``column`` to ``query``; null for an invalid row vector."""
    v = F.col(column)
    if family in ("dense", "half"):
        if isinstance(query, Column):
            # An expression as the query: no checks, distances against it directly.
            q = query
            sq_q = None
        else:
            vals = check_dense_query(query, dimensions)
            if family == "half":
                vals = round_half_query(vals)
            q = D.literal(vals)
            sq_q = F.lit(D.python_squared_norm(vals))
        dims = dimensions
        if family == "half":
            # The column holds vectors already rounded to half precision by
            # round_half_column (null where the stored vector is invalid).
            ok = v.isNotNull() & D.fits_half(v)
        else:
            ok = D.is_valid(v, dims) if dims else F.lit(True)
        from sparkvec.functions.metrics import dense_distance

        return F.when(ok, dense_distance(metric, v, q, sq_b=sq_q))
    if family == "sparse":
        dims = dimensions or 0
        entries = check_sparse_query(query, dims) if dims else dict(query)
        a = S.Sparse(v["indices"], v["values"])
        return F.when(v.isNotNull(), S.sparse_distance(metric, a, S.Sparse.literal(entries)))
    if family == "bit":
        dims = dimensions or len(query)
        q = B.words_literal(check_bit_query(query, dims))
        from sparkvec.functions.metrics import bit_distance

        return F.when(v.isNotNull() & (v["dimensions"] == dims), bit_distance(metric, v["words"], q))
    raise ValueError(f"unknown family {family}")


# -- ranked search ------------------------------------------------------------------------


def _as_condition(where) -> Column | None:
    if where is None:
        return None
    return F.expr(where) if isinstance(where, str) else where


def _order(key: str | None) -> list[Column]:
    order = [F.asc_nulls_last("distance")]
    if key is not None:
        order.append(F.asc(key))
    return order


def nearest(
    df: DataFrame,
    vector,
    *,
    by: str | None = None,
    metric: str | None = None,
    k: int | None = DEFAULT_LIMIT,
    offset: int = 0,
    where=None,
    select: Sequence[str] | None = None,
    include_distance: bool = True,
    include_similarity: bool = False,
    max_distance: float | None = None,
    min_similarity: float | None = None,
    key: str | None = None,
    dimensions: int | None = None,
    latest: tuple[str, str] | None = None,
    with_rank: bool = True,
) -> DataFrame:
    """Rows ranked by ascending distance to ``vector``, one page of them.

    * ``by`` names the vector column (optional when there is only one).
    * ``metric`` defaults to cosine; it must suit the column's family.
    * ``where`` (Column or SQL text) filters before the page is cut.
    * ``max_distance`` keeps ``distance < max_distance`` (strict);
      ``min_similarity`` keeps ``1 - distance >= min_similarity`` (cosine only).
    * ``key`` breaks ties, so pages are stable and concatenate.
    * ``k=None`` returns every row that qualifies (no rank column).
    * ``latest=(key, version)`` ranks only the highest version of each key.

    Rows whose vector is null or invalid get a null distance and rank last.
    """
    column, family = resolve_column(df, by)
    metric = resolve_metric(metric, family)
    if (include_similarity or min_similarity is not None) and metric != "cosine":
        raise ValueError("similarity is defined for the cosine metric only")
    if k is not None and k < 0 or offset < 0:
        raise ValueError("k and offset must not be negative")
    dims = dimensions if dimensions is not None else declared_dimensions(df, column)
    if family == "sparse" and dims is None:
        raise ValueError("sparse search needs dimensions=")
    if family == "half":
        df = round_half_column(df, column, dims)
    cols = list(select) if select is not None else list(df.columns)
    for name in RESERVED:
        if name in cols and (name == "distance" and include_distance or name == "similarity" and include_similarity):
            raise ValueError(f"the table already has a column named {name!r}")
    dist = query_distance(df, column, family, metric, vector, dims)
    cond = _as_condition(where)

    if latest is not None:
        lkey, lver = latest
        carry = [c for c in dict.fromkeys(cols + ([key] if key else [])) if c not in (lkey, lver)]
        scored = df.select(
            F.col(lkey), F.col(lver),
            (F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True)).alias("_passes"),
            dist.alias("distance"), *[F.col(c) for c in carry],
        )
        picked = F.max_by(F.struct("_passes", "distance", *carry), lver)
        ranked = (
            scored.groupBy(lkey).agg(F.max(lver).alias(lver), picked.alias("_r"))
            .select(lkey, lver, "_r.*").where("_passes").drop("_passes")
        )
    else:
        base = df.where(cond) if cond is not None else df
        ranked = base.select(*[F.col(c) for c in dict.fromkeys(cols + ([key] if key else []))], dist.alias("distance"))

    order = _order(key)
    if k is None:
        out = ranked.orderBy(*order).offset(offset) if offset else ranked.orderBy(*order)
        if max_distance is not None:
            out = out.where(F.col("distance") < F.lit(float(max_distance)))
        if min_similarity is not None:
            out = out.where(F.lit(1.0) - F.col("distance") >= F.lit(float(min_similarity)))
    else:
        out = ranked.orderBy(*order)
        if offset:
            out = out.offset(offset)
        out = out.limit(k)
        # Thresholds only cut the tail of the ranking, so applying them to the
        # page gives the same rows as applying them first, without repeating
        # the distance expression under the filter.
        if max_distance is not None:
            out = out.where(F.col("distance") < F.lit(float(max_distance)))
        if min_similarity is not None:
            out = out.where(F.lit(1.0) - F.col("distance") >= F.lit(float(min_similarity)))
        if with_rank:
            out = out.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))
    proj = [F.col(c) for c in cols]
    if k is not None and with_rank:
        proj = [F.col("rank")] + proj
    if include_distance:
        proj.append(F.col("distance"))
    if include_similarity:
        proj.append((F.lit(1.0) - F.col("distance")).alias("similarity"))
    return out.select(*proj)


def within_distance(df: DataFrame, vector, *, max_distance: float, k: int | None = DEFAULT_LIMIT, **kw) -> DataFrame:
    """Radius search: rows with ``distance < max_distance``, nearest first, capped at ``k``.

    ``k=None`` returns every match.
    """
    if max_distance is None:
        raise ValueError("within_distance needs max_distance")
    return nearest(df, vector, max_distance=max_distance, k=k, **kw)


def record_match(record: Mapping[str, object]) -> Column:
    """``c1 = v1 AND c2 = v2 ...`` for a non-empty record."""
    if not record:
        raise ValueError("the record names no field")
    cond = None
    for c, v in record.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return cond


def source_vector(df: DataFrame, record: Mapping[str, object], column: str, dimensions: int | None,
                  key: str | None, latest: tuple[str, str] | None = None):
    """The stored vector of the lowest-key row matching ``record``, or None.

    One bounded lookup (a single vector) runs on the cluster and returns to
    the caller; rows whose vector is invalid cannot be the source.
    """
    for c in record:
        if c not in df.columns:
            raise ValueError(f"unknown field {c!r} in record")
    rows = df
    if latest is not None:
        lkey, lver = latest
        rows = rows.where(record_match(record)) if all(c == lkey for c in record) else rows
        keep = [c for c in dict.fromkeys([*record, column] + ([key] if key else [])) if c not in (lkey, lver)]
        from sparkvec.sources.corpus import latest_versions

        rows = latest_versions(rows, lkey, lver, keep)
    ok = D.is_valid(column, dimensions) if dimensions else F.col(column).isNotNull()
    found = rows.where(record_match(record) & ok)
    if key is not None:
        found = found.orderBy(key)
    hit = found.select(column).limit(1).collect()
    return list(hit[0][0]) if hit else None


def similar_to(
    df: DataFrame,
    record: Mapping[str, object],
    *,
    by: str | None = None,
    metric: str | None = None,
    k: int | None = DEFAULT_LIMIT,
    key: str | None = None,
    dimensions: int | None = None,
    where=None,
    latest: tuple[str, str] | None = None,
    **kw,
) -> DataFrame:
    """More-like-this: rank rows by distance to the vector of the row named by ``record``.

    Every row matching ``record`` is left out (a row whose match is unknown
    too, by SQL's three-valued NOT). ``where`` narrows the candidates but not
    the source lookup. No matching source row, or one with an invalid vector,
    gives an empty result.
    """
    column, family = resolve_column(df, by)
    if family not in ("dense", "half"):
        raise ValueError("similar_to works on dense and half columns")
    dims = dimensions if dimensions is not None else declared_dimensions(df, column)
    q = source_vector(df, record, column, dims, key, latest)
    exclude = ~record_match(record)
    cond = _as_condition(where)
    cond = exclude if cond is None else (exclude & cond)
    if q is None:
        return nearest(df.where(F.lit(False)), [0.0] * (dims or 1), by=column, metric=metric, k=k,
                       key=key, dimensions=dims, where=cond, latest=latest, **kw)
    return nearest(df, q, by=column, metric=metric, k=k, key=key, dimensions=dims, where=cond,
                   latest=latest, **kw)
