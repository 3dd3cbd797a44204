"""Toxicity by multiple-instance learning: labels on documents, scores on sentences.

A document is toxic if any of its sentences is. Sentence scores come from a
logistic model over its words and are combined by noisy-or,
``1 - (1 - leak) * prod(1 - score)``, so document labels train the sentence
model, which then shows the offending sentences. The leak is the chance of a
label that no sentence explains.

The vocabulary is chosen from the counts of all labelled documents; the weights
are fitted to a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvec.llm.shared import map_batches, set_filter, written
from sparkvec.llm.spans import ALPHANUMERIC, Words, split_words

#: Full stop, exclamation mark, question mark and line end close a sentence.
_CLOSES = np.isin(np.arange(256), [10, 33, 46, 63])


def sentence_of_word(words: Words) -> np.ndarray:
    """A number for each word's sentence, rising through the slice and across its rows."""
    closed = np.concatenate([[0], np.cumsum(_CLOSES[words.data])])
    return closed[words.starts] + words.row_of_word()


@dataclass
class SentenceModel:
    """Weights of known words, by ascending hash."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float = -4.0
    leak: float = 0.02

    def known(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(word, place in the vocabulary) of every known word."""
        hashes = words.hashes.view(np.int64)
        if not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        found = np.flatnonzero(self.vocabulary[at] == hashes)
        return found, at[found]

    def sentence_scores(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(sums + self.bias)))

    @classmethod
    def fit(cls, vocabulary: np.ndarray, term: np.ndarray, sentence: np.ndarray, document: np.ndarray, labels: np.ndarray, rounds: int = 400) -> SentenceModel:
        """Fit to known words as (term, sentence, document of the sentence), by Adam on the likelihood.

        A penalty on the weights' absolute values (smooth near zero) leaves
        little to words that come with an offending word but explain nothing.
        """
        model = cls(vocabulary, np.zeros(len(vocabulary)))
        values = np.concatenate([np.full(len(vocabulary), 0.5), [model.bias, np.log(model.leak / (1 - model.leak))]])
        first, second = np.zeros_like(values), np.zeros_like(values)
        for turn in range(1, rounds + 1):
            sums = np.bincount(sentence, values[term], len(document)) + values[-2]
            score = 1 / (1 + np.exp(-sums))
            leak = 1 / (1 + np.exp(-values[-1]))
            clean = np.exp(np.bincount(document, np.log1p(-np.minimum(score, 1 - 1e-9)), len(labels))) * (1 - leak)
            clean = np.clip(clean, 1e-9, 1 - 1e-9)
            # The gradient of the negative log-likelihood with respect to log(clean).
            slope = np.where(labels > 0, clean / (1 - clean), -1.0)
            per_sentence = -slope[document] * score
            gradient = np.concatenate([np.bincount(term, per_sentence[sentence], len(vocabulary)) + 0.5 * np.tanh(8 * values[:-2]), [per_sentence.sum(), -(slope * leak).sum()]])
            first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
            values -= 0.1 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
        return cls(vocabulary, values[:-2], float(values[-2]), float(1 / (1 + np.exp(-values[-1]))))


def _possibly_labelled(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``_id`` is in ``known``, and a few others.

    The filter's size is bounded, and the join that follows is exact: only
    labelled texts have to be shuffled for it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(set_filter(known.select(F.xxhash64("_id").alias("id_hash"))))

    def keep(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = batch.filter(pa.array(shared.value.may_hold(batch.column("id_hash").to_numpy())))
        yield found.select(["_id", "text"])

    return map_batches(texts.select("_id", "text", F.xxhash64("_id").alias("id_hash")), keep, texts.schema)


def fit_sentences(
    documents: DataFrame, labels: DataFrame, *, label_col: str, learn: Column, id_col: str = "doc_id", text_col: str = "text", by_chance: int = 100, most: int = 20_000,
) -> SentenceModel:
    """Learn from the rows of ``labels`` that meet ``learn``.

    Words are counted in all labelled documents. Every word is kept that label 1
    favours clearly; the more words there are, the clearer it must be, so that
    about ``by_chance`` of them pass without a cause. Weights are fitted to at
    most ``most`` documents, chosen by a hash of their ids. An id with several
    labels counts with the largest; null labels are left out. Without labelled
    documents no word offends.
    """
    known = labels.where(learn & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("label"))
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    present = texts.select("_id").join(known, "_id")

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        label = batch.column("label").to_numpy()
        parts = []
        for words in split_words(batch.column("text"), ALPHANUMERIC):
            pairs = np.unique(np.stack([words.row_of_word() + words.first_row, words.hashes.view(np.int64)]), axis=1) if len(words.hashes) else np.zeros((2, 0), np.int64)
            parts.append(pairs)
        rows, hashes = np.concatenate(parts, axis=1) if parts else np.zeros((2, 0), np.int64)
        distinct, at = np.unique(hashes, return_inverse=True)
        marked = np.bincount(at, label[rows] > 0, len(distinct)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(np.bincount(at, minlength=len(distinct))), pa.array(marked)], ["word", "n", "marked"])

    totals = present.agg(F.count("*"), F.sum(F.when(F.col("label") > 0, 1).otherwise(0))).first()
    share = (totals[1] or 0) / max(totals[0], 1)
    labelled = _possibly_labelled(texts, known).join(known, "_id").select("text", "label")
    counts = map_batches(labelled, count, "word long, n long, marked long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("marked").alias("marked"))
    surplus = F.col("marked") - F.col("n") * F.lit(share)
    clear = surplus / F.sqrt(F.col("n") * F.lit(max(share * (1 - share), 1e-9)))
    counts = written(counts, "word-counts")
    clear_from = max(3.0, NormalDist().inv_cdf(1 - by_chance / max(counts.count(), 2 * by_chance)))
    words = counts.where((F.col("marked") >= 3) & (clear > clear_from)).select("word").toArrow()
    model = SentenceModel(np.sort(words["word"].to_numpy()), np.zeros(words.num_rows))

    def bags(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in split_words(batch.column("text"), ALPHANUMERIC):
            found, term = model.known(words)
            rows = words.row_of_word()[found]
            bounds = pa.array(np.searchsorted(rows, np.arange(len(words.counts) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (term, sentence_of_word(words)[found])]
            yield pa.RecordBatch.from_arrays([*lists, batch.column("label").slice(words.first_row, len(words.counts))], ["terms", "sentences", "label"])

    picked = present.distinct().orderBy(F.xxhash64("_id"), "_id").limit(most)
    sample = texts.join(F.broadcast(picked), "_id")
    rows = map_batches(sample.select("text", "label"), bags, "terms array<int>, sentences array<int>, label int").limit(most).toArrow().combine_chunks()
    terms, sentences = (rows[c].combine_chunks() for c in ("terms", "sentences"))
    owner = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    ids, sentence = np.unique(owner << 32 | sentences.flatten().to_numpy(), return_inverse=True)
    return SentenceModel.fit(model.vocabulary, terms.flatten().to_numpy(), sentence, ids >> 32, rows["label"].to_numpy())


def with_sentence_scores(documents: DataFrame, model: SentenceModel, *, text_col: str = "text", floor: float = 0.5) -> DataFrame:
    """``documents`` with ``score`` from 0 to 1 and the ``offending`` sentences.

    ``offending`` lists start, end (in UTF-8 bytes, end exclusive, from the
    first to the last known word) and score of sentences that score ``floor``
    or more. Null and empty texts have no sentences and the lowest score.
    Columns of the added names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("score", "offending")]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    spare = "_text"
    while spare in kept:
        spare = f"_{spare}"

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for words in split_words(batch.column(len(kept)), ALPHANUMERIC):
            n = len(words.counts)
            found, term = model.known(words)
            ids, first, at = np.unique(sentence_of_word(words)[found], return_index=True, return_inverse=True)
            score = model.sentence_scores(np.bincount(at, model.weights[term], len(ids)))
            row = words.row_of_word()[found][first]
            whole = 1 - np.exp(np.bincount(row, np.log1p(-np.minimum(score, 1 - 1e-12)), n)) * (1 - model.leak)
            last = np.append(first[1:], len(found))[: len(first)] - 1
            bad = np.flatnonzero(score >= floor)
            starts, ends = words.starts[found][first][bad] - words.row_bytes[row[bad]], words.ends[found][last][bad] - words.row_bytes[row[bad]]
            spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(ends), pa.array(score[bad])], ["start", "end", "score"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[bad], np.arange(n + 1)).astype(np.int32)), spans)
            own = batch.slice(words.first_row, n)
            yield pa.RecordBatch.from_arrays([*own.columns[:-1], pa.array(whole), lists], [*kept, "score", "offending"])

    rows = documents.select(*kept, documents[text_col].alias(spare))
    schema = documents.select(*kept).schema.add("score", "double")
    added = documents.sparkSession.createDataFrame([], "offending array<struct<start:long,end:long,score:double>>").schema["offending"]
    return map_batches(rows, convert, schema.add(added))
