"""Text renderings of vector columns for bulk transfer to other systems.

* dense: ``[0.1,0.2,0.3]``
* sparse: ``{1:1,3:2,5:3}/5``, entries in ascending index order
* binary: the bit string, first bit first

Float elements are written as the shortest decimal that reads back as the
same 32-bit float (whole numbers without a decimal point), so parsing the
text restores the stored values exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvec.functions import bits as B
from sparkvec.functions.sparse import sparse_text


def shortest_float_text(x: float) -> str:
    """Shortest decimal that reads back as the same 32-bit float."""
    return np.format_float_positional(np.float32(x), unique=True, trim="-")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _float_texts(arrays: pd.Series) -> pd.Series:
    return arrays.map(lambda a: None if a is None else [shortest_float_text(x) for x in a])


def float_texts(v: Column | str) -> Column:
    """Each element of a float array as its shortest round-trip text."""
    from pyspark.sql import SparkSession

    from sparkvec.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return _float_texts(F.col(v) if isinstance(v, str) else v)


def dense_text(v: Column | str) -> Column:
    """``[e1,e2,...]`` with no spaces."""
    return F.concat(F.lit("["), F.array_join(float_texts(v), ","), F.lit("]"))


def export_dense(df: DataFrame, key: str, column: str) -> DataFrame:
    return df.select(key, dense_text(column).alias("vector_text"))


def export_sparse(df: DataFrame, key: str, indices: str = "indices", values: str = "values",
                  dimensions: str = "dimensions") -> DataFrame:
    return df.select(key, sparse_text(indices, float_texts(values), F.col(dimensions)).alias("vector_text"))


def export_bits(df: DataFrame, key: str, words: str = "words", dimensions: str = "dimensions") -> DataFrame:
    return df.select(key, B.unpack_bits(words, F.col(dimensions)).alias("bits_text"))


def write_text_export(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write an export to a new folder ``path`` (an existing folder is refused)."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path
