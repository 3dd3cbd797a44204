"""Metric names, vector families and the distance dispatcher.

Smaller is always closer. The ``innerProduct`` metric ranks by the negated dot
product, so aligned vectors have negative distances.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkvec.functions import bits, dense

# Ranking metrics and the vector families that support each.
DENSE_METRICS = ("cosine", "l2", "innerProduct", "l1")
BIT_METRICS = ("hamming", "jaccard")
FAMILY_METRICS = {
    "dense": DENSE_METRICS,
    "half": DENSE_METRICS,
    "sparse": DENSE_METRICS,
    "bit": BIT_METRICS,
}
DEFAULT_METRIC = "cosine"
DEFAULT_LIMIT = 10

_BY_LOWER = {m.lower(): m for m in DENSE_METRICS + BIT_METRICS}


def resolve_metric(metric: str | None, family: str = "dense") -> str:
    """Canonical metric name, checked against the family; ``None`` means cosine.

    Names compare case-insensitively after trimming. Cosine stays the default
    even for binary vectors, where it is refused rather than replaced.
    """
    if family not in FAMILY_METRICS:
        raise ValueError(f"unknown vector family {family!r}")
    name = DEFAULT_METRIC if metric is None else _BY_LOWER.get(str(metric).strip().lower())
    if name is None:
        raise ValueError(f"unknown metric {metric!r}")
    if name not in FAMILY_METRICS[family]:
        raise ValueError(f"metric {name!r} does not apply to {family} vectors")
    return name


def metric_from_text(text: Column) -> Column:
    """Canonical dense metric name for raw client text, or null when it names none."""
    key = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    out = F.lit(None).cast("string")
    for m in reversed(DENSE_METRICS):
        out = F.when(key == m.lower(), F.lit(m)).otherwise(out)
    return out


def dense_distance(metric: str, a, b, sq_b: Column | None = None) -> Column:
    """Distance between dense vectors ``a`` and ``b`` under ``metric``.

    ``sq_b`` is an optional precomputed squared norm of ``b`` (used by cosine).
    """
    m = resolve_metric(metric, "dense")
    if m == "cosine":
        return dense.cosine_distance(a, b, sq_b=sq_b)
    if m == "l2":
        return dense.l2_distance(a, b)
    if m == "l1":
        return dense.l1_distance(a, b)
    return dense.negative_inner_product(a, b)


def bit_distance(metric: str, a, b) -> Column:
    m = resolve_metric(metric, "bit")
    if m == "hamming":
        return bits.hamming_distance(a, b).cast("double")
    return bits.jaccard_distance(a, b)
