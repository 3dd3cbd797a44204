"""The best documents for each of many queries, by best-first search over ranges of documents.

Documents are indexed in shards: for each query term the documents that hold
it, in order, and how much each gains by it. A sparse table over these gains
names the greatest one between any two documents. Summed over a query's terms,
these bound the score of every document in a range. The search takes the ranges
with the highest bounds first, scores the document that a range owes its
greatest gain to, and goes on with the two ranges beside it, until no range can
hold a better document than those already found.

Scores are whole numbers, so every order of work gives the same ranking.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.llm.shared import map_batches, prepare_workers, written
from sparkvec.llm.spans import ALPHANUMERIC, split_words

#: Query texts that are searched for at once, in characters; more take further passes over the documents.
BLOCK_CHARACTERS = 20_000_000
#: Ranges that a query opens in one step of the search.
OPENED = 32


@dataclass
class Queries:
    """The distinct terms of some queries: ``terms`` ascending, and each query's places among them."""

    ids: pa.Array
    terms: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Queries:
        hashes, rows = [], []
        texts = table["text"].combine_chunks()
        for words in split_words(texts, ALPHANUMERIC):
            hashes.append(words.hashes)
            rows.append(words.first_row + words.row_of_word())
        terms, places = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_inverse=True)
        pairs = np.unique(np.stack([np.concatenate(rows or [np.zeros(0, np.int64)]), places]), axis=1)
        return cls(table["id"].combine_chunks(), terms, pairs[1], np.searchsorted(pairs[0], np.arange(len(texts) + 1)))


@dataclass
class Shard:
    """Postings of some documents, by term and then document: ``keys`` are ``term * documents + document``."""

    documents: int
    keys: np.ndarray
    gains: np.ndarray

    def __post_init__(self) -> None:
        """Level k of the sparse table holds, for each posting, the best of it and the next 2**k - 1."""
        self.best = [np.arange(len(self.keys), dtype=np.int32)]
        self.terms = self.keys // self.documents
        longest = int(np.bincount(self.terms).max()) if len(self.keys) else 0
        while 2 << (len(self.best) - 1) <= longest:
            step, last = 1 << (len(self.best) - 1), self.best[-1]
            left, right = last[:-step], last[step:]
            self.best.append(np.where(self.gains[right] > self.gains[left], right, left))

    def greatest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting with the greatest gain in every non-empty run of postings of one term."""
        out = np.empty(len(start), np.int64)
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            left, right = self.best[k][start[at]], self.best[k][end[at] - (1 << int(k))]
            out[at] = np.where(self.gains[right] > self.gains[left], right, left)
        return out



class Runs:
    """Runs of postings, from ``start`` to ``end``, in arrays that grow as more are added."""

    def __init__(self) -> None:
        self.start, self.end, self.used = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32), 0

    def add(self, start: np.ndarray, end: np.ndarray) -> int:
        """The place of the first one added."""
        first, self.used = self.used, self.used + len(start)
        if self.used > len(self.start):
            more = np.zeros(max(self.used, 2 * len(self.start)) - len(self.start), np.int32)
            self.start, self.end = np.concatenate([self.start, more]), np.concatenate([self.end, more])
        self.start[first : self.used], self.end[first : self.used] = start, end
        return first


@dataclass
class Ranges:
    """Ranges of documents that queries have yet to look at.

    A range is what its query's terms have between two documents: for each term
    found there, a run of postings. ``first`` and ``sizes`` are the place and
    number of its runs. ``most`` is the sum of the runs' greatest gains, which no
    document's score exceeds, and ``split`` the document with the greatest one.
    """

    query: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    most: np.ndarray
    split: np.ndarray

    @classmethod
    def of(cls, shard: Shard, runs: Runs, query: np.ndarray, owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> Ranges:
        """Ranges of the non-empty runs among those given; ``owner`` ascends and names each run's range."""
        some = np.flatnonzero(end > start)
        owner, start, end = owner[some], start[some], end[some]
        if not len(owner):
            return cls(query[:0], some, some, some, some)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(first, len(owner)))
        best = shard.greatest(start, end)
        gains = shard.gains[best]
        top = np.flatnonzero(gains == np.repeat(np.maximum.reduceat(gains, first), sizes))
        split = shard.keys[best[top[np.searchsorted(top, first)]]] % shard.documents
        return cls(query[owner[first]], runs.add(start, end) + first, sizes, np.add.reduceat(gains, first), split)

    def take(self, rows: np.ndarray) -> Ranges:
        return Ranges(*(column[rows] for column in vars(self).values()))

    def __add__(self, other: Ranges) -> Ranges:
        return Ranges(*(np.concatenate(pair) for pair in zip(vars(self).values(), vars(other).values())))

    def opened(self, shard: Shard, runs: Runs) -> tuple[np.ndarray, Ranges]:
        """(the score of each range's ``split``, the ranges on both sides of it)."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = _spread(self.first, self.sizes)
        start, end = runs.start[place], runs.end[place]
        wanted = shard.terms[start] * shard.documents + self.split[owner]
        at = np.searchsorted(shard.keys, wanted)
        held = shard.keys[np.minimum(at, len(shard.keys) - 1)] == wanted
        gains = np.where(held, shard.gains[np.minimum(at, len(shard.keys) - 1)], 0)
        scores = np.add.reduceat(gains, np.cumsum(self.sizes) - self.sizes)
        sides = Ranges.of(shard, runs, np.concatenate([self.query, self.query]), np.concatenate([owner, owner + len(self.sizes)]),
                          np.concatenate([start, at + held]), np.concatenate([at, end]))
        return scores, sides


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``sizes[i]`` places, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class BestFirst:
    """The ``k`` best documents found so far for each query, over any number of shards."""

    def __init__(self, queries: Queries, k: int) -> None:
        self.queries, self.k = queries, k
        n = len(queries.ids)
        self.scores = np.zeros((n, k), np.int64)
        self.documents = np.zeros((n, k), np.int64)
        self.missing = np.ones((n, k), bool)
        self.unnamed = np.zeros((n, k), bool)

    def _keep(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        """Merge new documents, each with its query; equal scores go to the smaller id, then to rows without one."""
        touched = np.unique(query)
        rows = np.concatenate([np.repeat(touched, self.k), query])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.documents[touched].ravel(), ids])
        unnamed = np.concatenate([self.unnamed[touched].ravel(), unnamed])
        missing = np.concatenate([self.missing[touched].ravel(), np.zeros(len(query), bool)])
        order = np.lexsort((ids, unnamed, missing, -scores, rows))
        first = np.searchsorted(rows[order], touched)
        chosen = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.documents[touched] = scores[chosen], ids[chosen]
        self.unnamed[touched], self.missing[touched] = unnamed[chosen], missing[chosen]

    def search(self, shard: Shard, ids: np.ndarray, unnamed: np.ndarray) -> None:
        """Take in the documents of one shard; ``unnamed`` marks those with a null id."""
        if not len(shard.keys):
            return
        starts = np.searchsorted(shard.keys, np.arange(len(self.queries.terms) + 1) * shard.documents)
        sizes = np.diff(self.queries.bounds)
        query, term = np.arange(len(sizes)), self.queries.places
        runs = Runs()
        ranges = Ranges.of(shard, runs, query, np.repeat(query, sizes), starts[term], starts[term + 1])
        while True:
            # A range that can only equal the last document kept stays open: its own may have a smaller id.
            ranges = ranges.take(np.flatnonzero((ranges.most > 0) & (ranges.most >= self.scores[ranges.query, -1])))
            if not len(ranges.query):
                return
            order = np.lexsort((-ranges.most, ranges.query))
            query = ranges.query[order]
            place = np.arange(len(order)) - np.searchsorted(query, query)
            now = ranges.take(order[place < OPENED])
            scores, sides = now.opened(shard, runs)
            self._keep(now.query, scores, ids[now.split], unnamed[now.split])
            ranges = ranges.take(order[place >= OPENED]) + sides

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(~self.missing)
        documents = pa.array(self.documents[query, place], mask=self.unnamed[query, place])
        return pa.RecordBatch.from_arrays([pa.array(query), documents, pa.array(self.scores[query, place])], ["query", "doc_id", "score"])


def _shards(documents: DataFrame, queries: Queries) -> DataFrame:
    """The documents of each batch as one row, with what they hold of the queries' terms.

    ``ids`` and ``lengths`` (in terms) are those of the documents, ``keys`` and
    ``found`` the postings, ordered as in `Shard`, and how often the term occurs.
    """
    terms = documents.sparkSession.sparkContext.broadcast(queries.terms)
    schema = "ids array<long>, lengths array<long>, keys array<long>, found array<long>"

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known, n = terms.value, batch.num_rows
        lengths, keys, found = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for words in split_words(batch.column(1), ALPHANUMERIC):
            lengths.append(words.counts)
            at = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
            held = np.flatnonzero(known[at] == words.hashes) if len(known) else at[:0]
            key, times = np.unique(at[held] * n + words.first_row + words.row_of_word()[held], return_counts=True)
            keys.append(key)
            found.append(times)
        if n:
            keys, found = np.concatenate(keys), np.concatenate(found)
            order = np.argsort(keys, kind="stable")
            columns = [batch.column(0), pa.array(np.concatenate(lengths)), pa.array(keys[order]), pa.array(found[order])]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], c) for c in columns], ["ids", "lengths", "keys", "found"])

    return written(map_batches(documents, convert, schema), "search-shards")


def _term_counts(shards: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(batch.num_rows):
            held = np.bincount(batch.column(1)[row].values.to_numpy() // len(batch.column(0)[row].values), minlength=1)
            some = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "documents"])

    counts = map_batches(shards.select("ids", "keys"), convert, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(terms, np.int64)
    out[counts["term"].to_numpy()] = counts["documents"].to_numpy()
    return out


def term_values(term_documents: np.ndarray, documents: int) -> np.ndarray:
    """What one occurrence of a term is worth: the rarer the term, the more."""
    return np.array([int(1000 * np.log((2 * documents + 2) / (2 * n + 1))) for n in term_documents.tolist()], np.int64)


def _best(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every query: ``query, doc_id, score``."""
    spark = documents.sparkSession
    shards = _shards(documents, queries)
    filled = F.filter("lengths", lambda n: n > 0)
    size = shards.agg(F.sum(F.size(filled)), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_documents, n_terms = size[0] or 0, max(size[1] or 0, 1)
    values = term_values(_term_counts(shards, len(queries.terms)), n_documents)
    shared = spark.sparkContext.broadcast((queries, values))
    prepare_workers(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, values = shared.value
        best = BestFirst(queries, k)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, keys, found = (batch.column(c)[row].values for c in range(4))
                keys, found, lengths = keys.to_numpy(), found.to_numpy(), lengths.to_numpy()
                long = 50 + 50 * lengths * n_documents // n_terms
                gains = values[keys // len(ids)] * (1_000_000_000 * found // (1000 * found + 20 * long[keys % len(ids)]))
                best.search(Shard(len(ids), keys, gains), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False))
        yield best.rows()

    return shards.select("ids", "lengths", "keys", "found").mapInArrow(run, "query long, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, *, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and other characters outside ASCII,
    in ASCII lower case. Rows of one item form one query with the terms of all of
    them; an item without terms, or without documents that hold any, gets no
    rows. Repeated documents rank side by side; of equal scores the smaller id
    comes first, rows without an id last. Null texts have no terms.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.groupBy(F.col(item_col).alias("id")).agg(F.array_join(F.collect_list(item_text_col), "\n").alias("text"))
    asked = written(asked, "search-items")
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS
    found = None
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        names = documents.sparkSession.createDataFrame(pa.table({"query": np.arange(len(table)), "item": table["id"]})) if len(table) else None
        if names is None:
            continue
        part = _best(texts, Queries.of(table), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        part = part.join(F.broadcast(names), "query").select(F.col("item").alias(item_col), F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias(id_col), "score")
        found = part if found is None else found.unionAll(part)
    if found is None:
        return documents.sparkSession.createDataFrame([], f"{item_col} {asked.schema['id'].dataType.simpleString()}, rank int, {id_col} long, score long")
    return found
