"""Column expressions over dense vectors.

A dense vector is an ``array<float>`` (or ``array<double>``) column. Every
function here returns a plain :class:`~pyspark.sql.Column`, so it runs inside
the JVM, composes with ``select``/``where``/``orderBy`` and is planned by
Catalyst like any built-in expression.

Arithmetic is done in double and sums are left folds in element order
(``((0 + x0) + x1) + ...``).  The NumPy kernels in
:mod:`sparkvec.operators.kernels` use the same order, so a distance computed by
a batch join is bit-for-bit the distance a single search computes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Vec = Column | str | Sequence[float]

INF = float("inf")


def as_column(v: Vec) -> Column:
    """A column name, a Column, or a Python sequence of numbers (a literal vector)."""
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return literal(v)


def literal(values: Sequence[float]) -> Column:
    """A literal ``array<double>`` holding ``values``."""
    return F.array(*[F.lit(float(x)).cast("double") for x in values]).cast("array<double>")


def _d(x: Column) -> Column:
    return x.cast("double")


def has_bad_element(v: Vec) -> Column:
    """True when some element is null, NaN or infinite."""
    return F.exists(as_column(v), lambda x: x.isNull() | F.isnan(x) | (F.abs(_d(x)) == F.lit(INF)))


def is_valid(v: Vec, dimensions: int) -> Column:
    """True when the vector is non-null, has ``dimensions`` elements, all non-null and finite.

    Never null: a null vector gives false.
    """
    c = as_column(v)
    return F.coalesce(
        c.isNotNull() & (F.size(c) == dimensions) & ~has_bad_element(c), F.lit(False)
    )


def invalid_reason(v: Vec, dimensions: int) -> Column:
    """The first failed check of :func:`is_valid` as text, or null for a valid vector.

    Reasons, in the order they are tested: ``null``, ``dimensions`` (length
    other than ``dimensions``; an empty array counts), ``null_element``,
    ``not_finite`` (NaN or an infinity).
    """
    c = as_column(v)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.size(c) != dimensions, F.lit("dimensions"))
        .when(F.exists(c, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(c, lambda x: F.isnan(x) | (F.abs(_d(x)) == F.lit(INF))), F.lit("not_finite"))
    )


def dot(a: Vec, b: Vec) -> Column:
    """Inner product a.b in double."""
    products = F.zip_with(as_column(a), as_column(b), lambda x, y: _d(x) * _d(y))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda s, x: s + x)


def squared_norm(v: Vec) -> Column:
    """Sum of squared elements in double."""
    return F.aggregate(as_column(v), F.lit(0.0).cast("double"), lambda s, x: s + _d(x) * _d(x))


def norm(v: Vec) -> Column:
    """Euclidean length."""
    return F.sqrt(squared_norm(v))


def l2_distance(a: Vec, b: Vec) -> Column:
    """Euclidean distance (not squared)."""
    diffs = F.zip_with(as_column(a), as_column(b), lambda x, y: _d(x) - _d(y))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0).cast("double"), lambda s, x: s + x * x))


def l1_distance(a: Vec, b: Vec) -> Column:
    """Manhattan distance: summed absolute differences."""
    diffs = F.zip_with(as_column(a), as_column(b), lambda x, y: F.abs(_d(x) - _d(y)))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda s, x: s + x)


def inner_product(a: Vec, b: Vec) -> Column:
    """Dot product; larger means more aligned."""
    return dot(a, b)


def negative_inner_product(a: Vec, b: Vec) -> Column:
    """Negated dot product, the distance the ``innerProduct`` metric ranks by.

    Written as ``0 - a.b`` so a zero product gives ``0.0``, never ``-0.0``.
    """
    return F.lit(0.0) - dot(a, b)


def clamp_similarity(dot_ab: Column, sq_a: Column, sq_b: Column) -> Column:
    """a.b / (|a| |b|) clamped to [-1, 1]; null when either norm is zero."""
    sim = dot_ab / (F.sqrt(sq_a) * F.sqrt(sq_b))
    return (
        F.when((sq_a == 0) | (sq_b == 0), F.lit(None).cast("double"))
        .when(sim > 1.0, F.lit(1.0))
        .when(sim < -1.0, F.lit(-1.0))
        .otherwise(sim)
    )


def cosine_similarity(a: Vec, b: Vec, sq_a: Column | None = None, sq_b: Column | None = None) -> Column:
    """Cosine of the angle, in [-1, 1]; null for a zero vector.

    ``sq_a``/``sq_b`` may pass precomputed squared norms (for a literal query
    the norm is folded in Python, which Catalyst cannot do for lambdas).
    """
    sq_a = squared_norm(a) if sq_a is None else sq_a
    sq_b = squared_norm(b) if sq_b is None else sq_b
    return clamp_similarity(dot(a, b), sq_a, sq_b)


def cosine_distance(a: Vec, b: Vec, sq_a: Column | None = None, sq_b: Column | None = None) -> Column:
    """One minus the cosine, in [0, 2]; null for a zero vector."""
    return F.lit(1.0) - cosine_similarity(a, b, sq_a, sq_b)


def python_squared_norm(values: Sequence[float]) -> float:
    """Squared norm folded in the same order as :func:`squared_norm`."""
    s = 0.0
    for x in values:
        s += float(x) * float(x)
    return s


# -- element-wise arithmetic and transforms ---------------------------------------


def add(a: Vec, b: Vec) -> Column:
    """Element-wise sum, computed in double and stored as ``array<float>``."""
    return F.zip_with(as_column(a), as_column(b), lambda x, y: (_d(x) + _d(y)).cast("float"))


def subtract(a: Vec, b: Vec) -> Column:
    """Element-wise difference a - b as ``array<float>``."""
    return F.zip_with(as_column(a), as_column(b), lambda x, y: (_d(x) - _d(y)).cast("float"))


def multiply(a: Vec, b: Vec) -> Column:
    """Element-wise product (not a scaling, not a dot product) as ``array<float>``."""
    return F.zip_with(as_column(a), as_column(b), lambda x, y: (_d(x) * _d(y)).cast("float"))


def concat(a: Vec, b: Vec) -> Column:
    """Concatenation; the dimensions add."""
    return F.concat(as_column(a), as_column(b))


def normalize(v: Vec) -> Column:
    """Scale to unit Euclidean length; a zero vector is returned unchanged.

    The norm is computed once, in the finish lambda of the fold.
    """
    c = as_column(v)
    return F.aggregate(
        c,
        F.lit(0.0).cast("double"),
        lambda s, x: s + _d(x) * _d(x),
        lambda s: F.when(s == 0, F.transform(c, lambda x: x.cast("float"))).otherwise(
            F.transform(c, lambda x: (_d(x) / F.sqrt(s)).cast("float"))
        ),
    )


def dimensions(v: Vec) -> Column:
    """Number of elements; null for a null vector."""
    return F.size(as_column(v))


def subvector(v: Vec, start: int, n: int) -> Column:
    """Elements ``start`` to ``start + n - 1`` (one-based), cut at the end of the vector."""
    if start < 1 or n < 1:
        raise ValueError("subvector needs start >= 1 and n >= 1")
    return F.slice(as_column(v), start, n)


def binary_quantize_text(v: Vec) -> Column:
    """One character per element: '1' where the element is above 0, else '0'."""
    return F.array_join(F.transform(as_column(v), lambda x: F.when(x > 0, "1").otherwise("0")), "")


# -- half precision ---------------------------------------------------------------

HALF_MAX = 65504.0


def round_half(v: Vec) -> Column:
    """Round each element to the nearest IEEE binary16 value (ties to even).

    The step of binary16 near x is ``u = 2^(max(floor(log2|x|), -14) - 10)``, so
    ``rint(x / u) * u`` is the rounded value; subnormals and signed zero are
    kept. The result is ``array<float>`` and values beyond 65504 come out as
    they round (for example 65536), so callers can test :func:`fits_half`.
    """

    def one(x: Column) -> Column:
        xd = _d(x)
        e = F.greatest(F.floor(F.log2(F.abs(xd))), F.lit(-14)) - 10
        u = F.pow(F.lit(2.0), e)
        return F.when(xd == 0, xd).otherwise(F.rint(xd / u) * u).cast("float")

    return F.transform(as_column(v), one)


def fits_half(v: Vec) -> Column:
    """True when every element of ``v`` (already rounded) is within ±65504."""
    return F.forall(as_column(v), lambda x: F.abs(_d(x)) <= HALF_MAX)
