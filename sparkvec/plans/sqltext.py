"""Building blocks for the DuckDB reference SQL kept beside each job.

Each job module states, as a top-level constant, a DuckDB query over the same
Parquet tables (registered as views under their table names) that computes
what the job returns. The tests run both and compare. The snippets below fold
sums left to right in element order, as the Spark expressions do, so the two
engines agree to the last bit.
"""

from __future__ import annotations

from collections.abc import Sequence


def vec(values: Sequence[float]) -> str:
    """A DuckDB ``DOUBLE[]`` literal."""
    return "[" + ", ".join(repr(float(x)) for x in values) + "]::DOUBLE[]"


def valid(e: str, dims: int) -> str:
    return (
        f"({e} IS NOT NULL AND len({e}) = {dims} AND NOT list_bool_or(list_transform({e}, "
        f"lambda x: x IS NULL OR isnan(x) OR isinf(x))))"
    )


def fold(term: str, dims: int) -> str:
    """Left fold over positions 1..dims of ``term`` (written with the index ``i``)."""
    return f"list_reduce(list_transform(range(1, {dims + 1}), lambda i: {term}), lambda s, x: s + x)"


def dot(a: str, b: str, dims: int) -> str:
    return fold(f"{a}[i]::DOUBLE * {b}[i]::DOUBLE", dims)


def sqnorm(a: str, dims: int) -> str:
    return fold(f"{a}[i]::DOUBLE * {a}[i]::DOUBLE", dims)


def l2(a: str, b: str, dims: int) -> str:
    return "sqrt(" + fold(f"({a}[i]::DOUBLE - {b}[i]::DOUBLE) * ({a}[i]::DOUBLE - {b}[i]::DOUBLE)", dims) + ")"


def l1(a: str, b: str, dims: int) -> str:
    return fold(f"abs({a}[i]::DOUBLE - {b}[i]::DOUBLE)", dims)


def clamp_sim(dot_ab: str, sq_a: str, sq_b: str) -> str:
    sim = f"(({dot_ab}) / (sqrt({sq_a}) * sqrt({sq_b})))"
    return (
        f"(CASE WHEN ({sq_a}) = 0 OR ({sq_b}) = 0 THEN NULL WHEN {sim} > 1 THEN 1.0 "
        f"WHEN {sim} < -1 THEN -1.0 ELSE {sim} END)"
    )


def cosine(a: str, b: str, dims: int) -> str:
    return f"(1.0 - {clamp_sim(dot(a, b, dims), sqnorm(a, dims), sqnorm(b, dims))})"


def distance(metric: str, a: str, b: str, dims: int) -> str:
    if metric == "cosine":
        return cosine(a, b, dims)
    if metric == "l2":
        return l2(a, b, dims)
    if metric == "l1":
        return l1(a, b, dims)
    if metric == "innerProduct":
        return f"(0.0 - {dot(a, b, dims)})"
    raise ValueError(metric)


LATEST_ARTICLES = (
    "latest AS (SELECT * FROM articles "
    "QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY version DESC) = 1)"
)

VALID_VERSIONS = (
    "valid_versions AS (SELECT DISTINCT ON (article_id, version) * FROM articles WHERE "
    + valid("embedding", 64)
    + ")"
)

CORPUS = (
    VALID_VERSIONS
    + ", chosen AS (SELECT * FROM valid_versions "
    "QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY version DESC) = 1), "
    "gone AS (SELECT article_id, max(deleted_at) AS deleted_at FROM article_deletions GROUP BY article_id), "
    "corpus AS (SELECT c.* FROM chosen c LEFT JOIN gone g USING (article_id) "
    "WHERE g.deleted_at IS NULL OR g.deleted_at < c.updated_at)"
)


def page(inner: str, order: str, offset: int, k: int, cols: str = "rank, article_id, distance") -> str:
    """Rank ``inner`` by ``order`` and keep positions offset+1 .. offset+k."""
    return (
        f"SELECT {cols} FROM (SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank "
        f"FROM ({inner})) WHERE rank > {offset} AND rank <= {offset + k}"
    )
