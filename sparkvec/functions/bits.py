"""Column expressions over binary vectors.

A binary vector is packed into ``words`` (``array<bigint>``) with a declared
``dimensions``: character ``i`` of the bit string is bit ``63 - (i mod 64)`` of
word ``i div 64``, so the first bit is the sign bit of word 0, and the last word
is zero padded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space (Java regular expression class \s).
_EDGE_SPACE = r"^\s+|\s+$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trim_bits(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, new lines)."""
    return F.regexp_replace(_c(text), _EDGE_SPACE, "")


def bits_reason(text: Column | str, dimensions: int) -> Column:
    """Why a bit string is not a valid vector: 'null', 'length' or 'character', else null."""
    t = trim_bits(text)
    return (
        F.when(_c(text).isNull(), F.lit("null"))
        .when(F.length(t) != dimensions, F.lit("length"))
        .when(~t.rlike("^[01]*$"), F.lit("character"))
    )


def pack_bits(text: Column | str, dimensions: int) -> Column:
    """Pack an already trimmed and validated bit string into ``array<bigint>`` words."""
    t = _c(text)
    n_words = (dimensions + 63) // 64
    words = []
    for w in range(n_words):
        chunk = F.rpad(F.substring(t, 64 * w + 1, 64), 64, "0")
        # Base -10 renders the unsigned 64-bit value as a signed decimal.
        words.append(F.conv(chunk, 2, -10).cast("bigint"))
    return F.array(*words)


def unpack_bits(words: Column | str, dimensions: int | Column) -> Column:
    """Render words back to a string of '0' and '1' of the given length."""
    text = F.array_join(F.transform(_c(words), lambda w: F.lpad(F.bin(w), 64, "0")), "")
    dims = F.lit(dimensions) if isinstance(dimensions, int) else dimensions
    return F.substring(text, F.lit(1), dims)


def words_literal(bits: str) -> Column:
    """Literal words for a Python bit string of 0 and 1."""
    return F.array(*[F.lit(w).cast("bigint") for w in python_words(bits)])


def python_words(bits: str) -> list[int]:
    """Signed 64-bit words of a bit string, packed as :func:`pack_bits` does."""
    out = []
    for start in range(0, len(bits), 64):
        chunk = bits[start : start + 64].ljust(64, "0")
        u = int(chunk, 2)
        out.append(u - (1 << 64) if u >= (1 << 63) else u)
    return out


def hamming_distance(a: Column | str, b: Column | str) -> Column:
    """Number of differing bits (an int)."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x
    )


def _pop(a: Column | str, b: Column | str, op: str) -> Column:
    f = (lambda x, y: F.bit_count(x.bitwiseAND(y))) if op == "and" else (lambda x, y: F.bit_count(x.bitwiseOR(y)))
    return F.aggregate(F.zip_with(_c(a), _c(b), f), F.lit(0), lambda s, x: s + x)


def jaccard_distance(a: Column | str, b: Column | str) -> Column:
    """1 - |a and b| / |a or b| in double; 1 when both are all zeros."""
    inter = _pop(a, b, "and")
    union = _pop(a, b, "or")
    return F.when(union == 0, F.lit(1.0)).otherwise(F.lit(1.0) - inter.cast("double") / union.cast("double"))


def quantize_words(v: Column | str, dimensions: int) -> Column:
    """Dense vector to packed words, one bit per element set where the element is above 0."""
    from sparkvec.functions.dense import binary_quantize_text

    return pack_bits(binary_quantize_text(v), dimensions)
