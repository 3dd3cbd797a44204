"""Boilerplate lines: those that one site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvec.llm.shared import unused


def _line_keys(host: Column, text: Column) -> Column:
    """A hash of host and trimmed line for every line; null for a blank one."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(host, F.trim(line))))


def boilerplate_lines(documents: DataFrame, *, host_col: str, text_col: str = "text", ratio: float = 0.01, least_pages: int = 3) -> DataFrame:
    """``line_key, pages, host_pages`` of lines on more than ``ratio`` of their host's pages.

    Pages with equal text count once, so copies of a page don't turn its text
    into boilerplate. Few site lines stand on every page: most belong to one
    section or template, hence the low ratio. Only lines on ``least_pages``
    pages or more count, as on a small site every line has a high share. Rows
    without a host form one site.
    """
    host, text = F.col(host_col), F.col(text_col)
    pages = documents.select(host.alias("host"), F.xxhash64(text).alias("page"), F.array_compact(F.array_distinct(_line_keys(host, text))).alias("lines"))
    totals = pages.groupBy("host", "page").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("host_pages"))
    lines = pages.select("host", "page", F.explode("lines").alias("line_key")).distinct()
    counts = lines.groupBy("line_key").agg(F.first("host").alias("host"), F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    return counts.join(totals, counts["host"].eqNullSafe(totals["host"])).where(F.col("pages") > ratio * F.col("host_pages")).select("line_key", "pages", "host_pages")


def without_boilerplate(documents: DataFrame, *, host_col: str = "source", text_col: str = "text", dropped_col: str | None = None, **options) -> DataFrame:
    """``documents`` with boilerplate lines taken out of the texts.

    Options are those of `boilerplate_lines`. All rows stay, repeated ones and
    those left without text too; null texts stay null. With ``dropped_col``,
    a column of that name (replaced if there) counts the lines taken out.
    """
    host, text = F.col(host_col), F.col(text_col)
    known = boilerplate_lines(documents, host_col=host_col, text_col=text_col, **options).select("line_key")
    row_key = F.xxhash64(host, text)
    row, drop = unused("_row", documents.columns), unused("_drop", documents.columns)
    hits = documents.select(row_key.alias(row), F.explode(F.array_distinct(_line_keys(host, text))).alias("line_key")).join(known, "line_key")
    drops = hits.groupBy(row).agg(F.collect_set("line_key").alias(drop))
    found = documents.withColumn(row, row_key).join(drops, row, "left")
    pairs = F.arrays_zip(F.split(text, "\n").alias("line"), _line_keys(host, text).alias("key"))
    kept = F.filter(pairs, lambda x: x["key"].isNull() | ~F.array_contains(drop, F.coalesce(x["key"], F.lit(0))))
    cleaned = F.when(F.col(drop).isNull(), text).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    columns = [cleaned.alias(c) if c == text_col else F.col(c) for c in documents.columns if c != dropped_col]
    if dropped_col:
        columns.append(F.when(F.col(drop).isNull(), 0).otherwise(F.size(F.split(text, "\n")) - F.size(kept)).cast("long").alias(dropped_col))
    return found.select(*columns)
