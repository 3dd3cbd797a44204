"""Benchmark passages in training documents, found by winnowing.

Both sides keep, of every window of consecutive word k-grams, the one with the
smallest hash. Equal passages choose equal k-grams, so any passage of ``span``
words that both hold shares at least one fingerprint. Fingerprints are joined,
and each hit is extended: it counts only where all ``span`` words around it are
equal. A benchmark text shorter than ``span`` is one window of its own length,
whose fingerprint is the whole of it.

Only document fingerprints that pass a filter of bounded size over those of the
benchmark are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvec.llm.shared import map_batches, set_filter, unused, written
from sparkvec.llm.spans import ALPHANUMERIC, Words, run_hashes, split_words

#: Words in a fingerprinted k-gram.
GRAM = 5

PRINTS = "array<struct<gram:long,place:int,passage:long,start:int,length:int>>"
_FIELDS = [("gram", pa.int64()), ("place", pa.int32()), ("passage", pa.int64()), ("start", pa.int32()), ("length", pa.int32())]


def _rows_of_runs(words: Words, k: int) -> np.ndarray:
    """Row of the run of ``k`` words that starts at each word; -1 where it leaves the row."""
    rows = words.row_of_word()
    out = np.full(len(rows), -1)
    n = len(rows) - k + 1
    if n > 0:
        out[:n] = np.where(rows[:n] == rows[k - 1 :], rows[:n], -1)
    return out


def _winnowed(words: Words, span: int, keep) -> list[np.ndarray]:
    """Fingerprints with every passage of ``span`` words around them."""
    gram = min(GRAM, span)
    window = span - gram + 1
    grams, passages = run_hashes(words.hashes, gram), run_hashes(words.hashes, span)
    if not len(passages):
        return [np.zeros(0, np.int64)] * 6
    row = _rows_of_runs(words, span)[: len(passages)]
    least = np.lib.stride_tricks.sliding_window_view(grams, window).argmin(axis=1) + np.arange(len(passages))
    chosen = np.unique(least[row >= 0])
    chosen = chosen[keep(grams[chosen].view(np.int64))]
    # The passage that starts ``place`` words before a chosen k-gram holds it.
    place = np.tile(np.arange(window), len(chosen))
    chosen = np.repeat(chosen, window)
    start = chosen - place
    inside = (start >= 0) & (start < len(passages))
    inside[inside] = (row[start[inside]] >= 0) & (words.row_of_word()[chosen[inside]] == row[start[inside]])
    start, place, chosen = start[inside], place[inside], chosen[inside]
    rows = row[start]
    return [rows, grams[chosen].view(np.int64), place, passages[start].view(np.int64), start - words.bounds[rows], np.full(len(rows), span)]


def _short(words: Words, length: int, keep) -> list[np.ndarray]:
    """Every run of ``length`` words, as a fingerprint of itself."""
    runs = run_hashes(words.hashes, length).view(np.int64)
    rows = _rows_of_runs(words, length)[: len(runs)]
    at = np.flatnonzero(rows >= 0)
    at = at[keep(runs[at])]
    rows = rows[at]
    return [rows, runs[at], np.full(len(at), -1), runs[at], at - words.bounds[rows], np.full(len(at), length)]


def _listed(parts: list[list[np.ndarray]], n_rows: int) -> pa.Array:
    columns = [np.concatenate(x) for x in zip(*parts)]
    order = np.argsort(columns[0], kind="stable")
    bounds = np.searchsorted(columns[0][order], np.arange(n_rows + 1)).astype(np.int32)
    fields = [pa.array(c[order]).cast(kind) for c, (_, kind) in zip(columns[1:], _FIELDS)]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, [name for name, _ in _FIELDS]))


def _everything(values: np.ndarray) -> np.ndarray:
    return np.ones(len(values), bool)


def benchmark_prints(benchmark: DataFrame, span: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(prints of each distinct text, ids of each distinct text), the texts named by their words."""

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in split_words(batch.column("text"), ALPHANUMERIC):
            n = words.counts
            wholes = [int(run_hashes(words.hashes[a:b], b - a).view(np.int64)[0]) if b > a else None for a, b in zip(words.bounds[:-1], words.bounds[1:])]
            parts = [_winnowed(words, span, _everything)]
            for length in np.unique(n[(n > 0) & (n < span)]):
                short = _short(words, int(length), _everything)
                parts.append([c[n[short[0]] == length] for c in short])
            ids = batch.column("item_id").slice(words.first_row, len(n))
            yield pa.RecordBatch.from_arrays([ids, pa.array(wholes, pa.int64()), _listed(parts, len(n))], ["item_id", "passages_of", "prints"])

    items = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    found = written(map_batches(items, convert, f"item_id {id_type}, passages_of long, prints {PRINTS}").where("passages_of is not null"), "benchmark-prints")
    prints = found.select("passages_of", F.explode("prints").alias("p")).select("passages_of", "p.gram", "p.place", "p.passage", "p.length").distinct()
    return prints, found.select("passages_of", "item_id").distinct()


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, *, span: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row for each document: what it shares with the benchmark.

    ``doc_id, row_key, n_words, n_hit, n_items, items_sha256, contaminated``:
    ``n_hit`` counts the words inside any passage of ``span`` words (or a whole
    shorter item) of the benchmark, ``n_items`` the items with such a passage,
    and ``items_sha256`` digests their ids, sorted as text and joined by commas.
    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Null and empty texts have none, on either side, and repeated
    rows are judged one by one. ``row_key`` is a hash of id and text. Other
    columns are not read.
    """
    prints, names = benchmark_prints(benchmark, span, item_id_col, item_text_col)
    known = documents.sparkSession.sparkContext.broadcast(set_filter(prints.select("gram").distinct()))
    short: Sequence[int] = sorted(r[0] for r in prints.where(F.col("length") < span).select("length").distinct().collect())

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in split_words(batch.column("text"), ALPHANUMERIC):
            n = len(words.counts)
            parts = [_winnowed(words, span, known.value.may_hold), *(_short(words, length, known.value.may_hold) for length in short)]
            own = batch.slice(words.first_row, n)
            yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("row_key"), pa.array(words.counts), _listed(parts, n)], ["doc_id", "row_key", "n_words", "prints"])

    texts = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = written(
        map_batches(texts, convert, f"doc_id {id_type}, row_key long, n_words long, prints {PRINTS}").withColumn("row", F.monotonically_increasing_id()), "document-prints")

    hits = described.select("row", F.explode("prints").alias("p")).select("row", "p.*").join(prints, ["gram", "place", "passage", "length"])
    by_row = hits.groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("passages"), F.array_sort(F.collect_set("passages_of")).alias("texts"))
    covered = F.array_distinct(F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    by_row = written(by_row.select("row", F.size(covered).cast("long").alias("n_hit"), "texts"), "benchmark-hits")
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    items = (
        by_row.select("texts").distinct().select("texts", F.explode("texts").alias("passages_of")).join(names, "passages_of")
        .groupBy("texts").agg(ids.alias("ids")).select("texts", F.size("ids").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "ids"), 256).alias("items_sha256")))
    found = by_row.join(items, "texts").select("row", "n_hit", "n_items", "items_sha256")
    return described.join(found, "row", "left").select(
        "doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without the rows that hold a benchmark passage."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    key = unused("_key", documents.columns)
    hit = benchmark_hits(documents, benchmark, **options).where("contaminated").select(F.col("row_key").alias(key)).distinct()
    return documents.withColumn(key, F.xxhash64(id_col, text_col)).join(hit, key, "left_anti").select(*documents.columns)
