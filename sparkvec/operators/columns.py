"""Vector column discovery and metadata.

A DataFrame is searchable when it has at least one vector column:

* dense: ``array<float>`` or ``array<double>``
* half: a dense column whose metadata says ``{"vector": {"kind": "half"}}``
* sparse: ``struct<dimensions:int, indices:array<int>, values:array<float>>``
* bit: ``struct<dimensions:int, words:array<bigint>>``

Declared dimensions and the kind live in the column metadata as
``{"vector": {"kind": ..., "dimensions": n}}``; derived columns lose metadata,
so writers set it again with :func:`tag_vector`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def tag_vector(df: DataFrame, column: str, kind: str, dimensions: int) -> DataFrame:
    """Record the vector kind and width in ``column``'s metadata."""
    return df.withMetadata(column, {"vector": {"kind": kind, "dimensions": int(dimensions)}})


def _family(field: T.StructField) -> str | None:
    meta = (field.metadata or {}).get("vector") or {}
    dt = field.dataType
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, (T.FloatType, T.DoubleType)):
        return "half" if meta.get("kind") == "half" else "dense"
    if isinstance(dt, T.StructType):
        names = set(dt.fieldNames())
        if {"dimensions", "indices", "values"} <= names:
            return "sparse"
        if {"dimensions", "words"} <= names:
            return "bit"
    return None


def vector_columns(df: DataFrame) -> dict[str, str]:
    """Vector column name to family, in schema order."""
    out = {}
    for f in df.schema.fields:
        fam = _family(f)
        if fam:
            out[f.name] = fam
    return out


def declared_dimensions(df: DataFrame, column: str) -> int | None:
    meta = (df.schema[column].metadata or {}).get("vector") or {}
    d = meta.get("dimensions")
    return int(d) if d is not None else None


def resolve_column(df: DataFrame, by: str | None) -> tuple[str, str]:
    """The vector column to rank by, and its family.

    ``by`` may be omitted only when there is exactly one vector column; an
    unknown, ambiguous or non-vector name raises ``ValueError``.
    """
    cols = vector_columns(df)
    if not cols:
        raise ValueError("the table has no vector column")
    if by is None:
        if len(cols) != 1:
            raise ValueError(f"several vector columns {sorted(cols)}; name one with by=")
        by = next(iter(cols))
    if by not in df.columns:
        raise ValueError(f"unknown column {by!r}")
    if by not in cols:
        raise ValueError(f"column {by!r} is not a vector column")
    return by, cols[by]
