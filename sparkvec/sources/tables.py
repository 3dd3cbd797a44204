"""Declared schemas of the content-store tables and a checked Parquet reader.

Feeds are read with the schema declared here. A file whose column names or
types differ is refused with :class:`SchemaMismatch` rather than coerced, so a
producer that changes its output is caught at the door.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_F, _D, _I, _L, _S, _B, _TS = (
    T.FloatType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.StringType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tenants": _schema(
        ("tenant_id", _L), ("tenant_name", _S), ("plan", _S), ("default_metric", _S),
        ("default_limit", _I), ("created_at", _TS),
    ),
    "articles": _schema(
        ("article_id", _L), ("tenant_id", _L), ("version", _I), ("title", _S), ("category", _S),
        ("lang", _S), ("published", _B), ("updated_at", _TS), ("ingested_at", _TS),
        ("embedding", T.ArrayType(_F)), ("title_embedding", T.ArrayType(_F)),
    ),
    "article_deletions": _schema(("article_id", _L), ("tenant_id", _L), ("deleted_at", _TS), ("reason", _S)),
    "term_weights": _schema(("article_id", _L), ("term_index", _I), ("weight", _F)),
    "image_fingerprints": _schema(
        ("image_id", _L), ("article_id", _L), ("tenant_id", _L), ("bits", _S), ("captured_at", _TS),
    ),
    "search_requests": _schema(
        ("request_id", _L), ("tenant_id", _L), ("requested_at", _TS), ("received_at", _TS), ("mode", _S),
        ("metric", _S), ("k", _I), ("page_offset", _I), ("max_distance", _D), ("min_similarity", _D),
        ("published_only", _B), ("category", _S), ("query_vector", T.ArrayType(_F)),
    ),
    "similar_requests": _schema(
        ("request_id", _L), ("tenant_id", _L), ("source_article_id", _L), ("k", _I), ("metric", _S),
        ("requested_at", _TS),
    ),
    "pair_judgments": _schema(
        ("request_id", _L), ("article_id", _L), ("rater", _S), ("grade", _I), ("judged_at", _TS),
    ),
}

# The article columns every corpus table carries, in order.
ARTICLE_COLUMNS = [f.name for f in SCHEMAS["articles"].fields]


class SchemaMismatch(ValueError):
    """A feed's columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Refuse ``df`` unless its column names and types equal the declared ones."""
    want, got = _shape(SCHEMAS[name]), _shape(df.schema)
    if want != got:
        raise SchemaMismatch(f"{name}: expected columns {want}, found {got}")
    return df


def check_files(df: DataFrame, name: str) -> DataFrame:
    """Refuse ``df``, as read from Parquet, unless every one of its files has the declared columns and types.

    Spark takes a table's schema from one file and fills columns that another
    file lacks with nulls. Only the files' footers are read here.
    """
    spark, files = df.sparkSession, df.inputFiles()

    def check(path: str) -> None:
        check_schema(spark.read.parquet(unquote(path)), name)

    if len(files) > 1:
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(check, files))
    return df


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; declared tables are schema-checked."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in SCHEMAS:
        check_schema(df, name)
    return df
