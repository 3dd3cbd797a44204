"""Column expressions over sparse vectors.

A sparse vector is held in two parallel columns: ``indices`` (``array<int>``,
one-based, ascending, no repeats) and ``values`` (``array<float>``), plus a
declared ``dimensions``. Absent entries count as zero.

Sums run in ascending index order over the entries that can contribute, which
is exactly the order of the same computation on the vectors written out in full
(adding a zero term never changes a double sum), so sparse and dense results are
equal bit for bit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkvec.functions.dense import clamp_similarity


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


class Sparse:
    """A sparse vector given by an indices column and a values column."""

    def __init__(self, indices: Column | str, values: Column | str):
        self.indices = _c(indices)
        self.values = _c(values)

    @classmethod
    def literal(cls, entries: Mapping[int, float]) -> Sparse:
        """A literal sparse vector from ``{index: value}`` (zeros are dropped)."""
        items = sorted((int(i), float(v)) for i, v in entries.items() if float(v) != 0.0)
        idx = F.array(*[F.lit(i) for i, _ in items]).cast("array<int>")
        val = F.array(*[F.lit(v) for _, v in items]).cast("array<double>")
        return cls(idx, val)

    def as_map(self) -> Column:
        return F.map_from_arrays(self.indices, self.values)

    def entries(self) -> Column:
        return F.arrays_zip(self.indices.alias("i"), self.values.alias("v"))


def _lookup(m: Column, i: Column) -> Column:
    return F.coalesce(F.try_element_at(m, i).cast("double"), F.lit(0.0))


def sparse_dot(a: Sparse, b: Sparse) -> Column:
    """Inner product over shared indices, in ascending index order."""
    mb = b.as_map()
    return F.aggregate(
        a.entries(),
        F.lit(0.0).cast("double"),
        lambda s, e: s + e["v"].cast("double") * _lookup(mb, e["i"]),
    )


def sparse_squared_norm(a: Sparse) -> Column:
    return F.aggregate(a.values, F.lit(0.0).cast("double"), lambda s, x: s + x.cast("double") * x.cast("double"))


def _union_fold(a: Sparse, b: Sparse, term) -> Column:
    ma, mb = a.as_map(), b.as_map()
    union = F.array_sort(F.array_union(a.indices, b.indices))
    return F.aggregate(
        union,
        F.lit(0.0).cast("double"),
        lambda s, i: s + term(_lookup(ma, i), _lookup(mb, i)),
    )


def sparse_l2_distance(a: Sparse, b: Sparse) -> Column:
    return F.sqrt(_union_fold(a, b, lambda x, y: (x - y) * (x - y)))


def sparse_l1_distance(a: Sparse, b: Sparse) -> Column:
    return _union_fold(a, b, lambda x, y: F.abs(x - y))


def sparse_cosine_similarity(a: Sparse, b: Sparse) -> Column:
    """Cosine in [-1, 1]; null when either vector has no entries."""
    return clamp_similarity(sparse_dot(a, b), sparse_squared_norm(a), sparse_squared_norm(b))


def sparse_cosine_distance(a: Sparse, b: Sparse) -> Column:
    return F.lit(1.0) - sparse_cosine_similarity(a, b)


def sparse_negative_inner_product(a: Sparse, b: Sparse) -> Column:
    return F.lit(0.0) - sparse_dot(a, b)


def sparse_distance(metric: str, a: Sparse, b: Sparse) -> Column:
    from sparkvec.functions.metrics import resolve_metric

    m = resolve_metric(metric, "sparse")
    return {
        "cosine": sparse_cosine_distance,
        "l2": sparse_l2_distance,
        "l1": sparse_l1_distance,
        "innerProduct": sparse_negative_inner_product,
    }[m](a, b)


def sparse_text(indices: Column | str, values_text: Column, dimensions: int | Column) -> Column:
    """``{i:v,...}/dimensions`` from indices and already formatted values."""
    dims = F.lit(dimensions) if isinstance(dimensions, int) else dimensions
    body = F.array_join(
        F.zip_with(_c(indices), values_text, lambda i, v: F.concat(i.cast("string"), F.lit(":"), v)), ","
    )
    return F.concat(F.lit("{"), body, F.lit("}/"), dims.cast("string"))
