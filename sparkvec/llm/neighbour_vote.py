"""Quality scores by the votes of labelled neighbours in a latent-semantic space.

A text's terms are the shapes of three consecutive characters (which are
letters, capitals, digits, blanks, or which mark) and whether words repeat, so
the score follows how a text is written, not its language or subject. A
singular value decomposition of the labelled texts' term weights gives the
latent space. Every document is projected into it and compared with all
labelled vectors, in blocks of exact cosine products; the nearest ones vote,
weighted by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvec.llm.shared import map_batches
from sparkvec.llm.spans import NON_BLANK, split_words

TERMS = 2048
DIMENSIONS = 48


def _shapes() -> np.ndarray:
    """The shape of every byte: a mark is its own shape, letters share theirs."""
    shape = np.arange(256)
    for low, high, letter in ((48, 57, "0"), (65, 90, "A"), (97, 122, "a"), (128, 255, "a")):
        shape[low : high + 1] = ord(letter)
    return shape.astype(np.int64)


_SHAPES = _shapes()


def term_weights(texts: pa.Array) -> Iterator[np.ndarray]:
    """A row of ``TERMS`` weights for each text, in slices; all zero for an empty text."""
    for words in split_words(texts, NON_BLANK):
        n = len(words.counts)
        shape = _SHAPES[words.data]
        rows = np.repeat(np.arange(n), np.diff(words.row_bytes))
        inside = rows[2:] == rows[:-2]
        terms = (shape[:-2] * 16_777_619 + shape[1:-1] * 65_599 + shape[2:]) % (TERMS - 4)
        found = np.bincount((rows[2:] * TERMS + terms)[inside], minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
        found /= np.maximum(found.sum(axis=1, keepdims=True), 1)
        # The last terms: words that repeat the word before or one seen anywhere earlier, and those that don't.
        owner = words.row_of_word()
        total = np.maximum(words.counts, 1)
        again = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        order = np.lexsort((words.hashes, owner))
        seen = (words.hashes[order][1:] == words.hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        for column, marks in ((-4, owner[1:][again]), (-2, owner[order][1:][seen])):
            share = np.bincount(marks, minlength=n) / total
            found[:, column], found[:, column + 1] = share, (words.counts > 0) * (1 - share)
        yield np.sqrt(found)


@dataclass
class NeighbourVote:
    """Labelled vectors of unit length, and the projection that makes them from term weights.

    Without labels nothing votes, and every text scores a half.
    """

    means: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 40
    sharpness: int = 8

    @classmethod
    def fit(cls, weights: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        """The model of labelled texts; ``weights`` may be half-precision, as only blocks of them are widened."""
        blocks = [slice(row, row + 512) for row in range(0, len(weights), 512)]
        means = sum((weights[b].sum(axis=0, dtype=np.float64) for b in blocks), np.zeros(TERMS)) / max(len(weights), 1)
        means = means.astype(np.float32)
        products = np.zeros((TERMS, TERMS), np.float32)
        for block in blocks:
            centred = weights[block] - means
            products += centred.T @ centred
        _, basis = np.linalg.eigh(products)
        projection = np.ascontiguousarray(basis[:, : -DIMENSIONS - 1 : -1])
        model = cls(means, projection, np.zeros((0, DIMENSIONS), np.float32), labels.astype(np.float32))
        model.vectors = np.concatenate([model.vectors, *(model.project(weights[b]) for b in blocks)])
        return model

    def project(self, weights: np.ndarray) -> np.ndarray:
        latent = (weights - self.means) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, weights: np.ndarray, block: int = 256) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest labelled vectors."""
        k, out = min(self.neighbours, len(self.labels)), np.full(len(weights), 0.5)
        if not k:
            return out
        for row in range(0, len(weights), block):
            cosines = self.project(weights[row : row + block]) @ self.vectors.T
            nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64) ** self.sharpness
            out[row : row + block] = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return out


#: The arrays of a model and their shapes.
PARTS = {"means": (-1,), "projection": (-1, DIMENSIONS), "vectors": (-1, DIMENSIONS), "labels": (-1,)}


def fit_votes(documents: DataFrame, labels: DataFrame, *, label_col: str, learn: Column, id_col: str = "doc_id", text_col: str = "text", most: int = 8000) -> NeighbourVote:
    """The model of at most ``most`` labelled documents, chosen by a hash of their ids.

    ``learn`` is a condition on ``labels``: only its rows are used. An id with
    several labels counts with the largest; null labels are left out.
    """
    known = labels.where(learn & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(most)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row = 0
        for weights in term_weights(batch.column("text")):
            packed = [w.tobytes() for w in weights.astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column("label").slice(row, len(packed))], ["weights", "label"])
            row += len(packed)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            weights = np.concatenate([np.frombuffer(w.as_py(), np.float16) for b in rows for w in b.column("weights")]).reshape(-1, TERMS)
            model = NeighbourVote.fit(weights, np.concatenate([b.column("label").to_numpy() for b in rows]))
            yield pa.RecordBatch.from_arrays([pa.array([getattr(model, part).astype(np.float32).tobytes()], pa.binary()) for part in PARTS], list(PARTS))

    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(known, "_id").select("text", "label")
    # One task fits the model of these few rows, in an order that does not depend on how they were dealt.
    rows = map_batches(texts, convert, "weights binary, label double").limit(most).repartition(1).sortWithinPartitions("label", "weights")
    fitted = rows.mapInArrow(fit, ", ".join(f"{part} binary" for part in PARTS)).first()
    found = [np.frombuffer(fitted[part] if fitted else b"", np.float32) for part in PARTS]
    return NeighbourVote(*(values.reshape(shape) for values, shape in zip(found, PARTS.values())))


def with_votes(documents: DataFrame, model: NeighbourVote, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with a score from 0 to 1: higher means that label 1 is likelier.

    Null and empty texts are scored as empty ones. A column named as the score is replaced.
    """
    kept = [c for c in documents.columns if c != score_col]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    spare = "_text"
    while spare in kept:
        spare = f"_{spare}"

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row = 0
        for weights in term_weights(batch.column(len(kept))):
            own = batch.slice(row, len(weights))
            yield pa.RecordBatch.from_arrays([*own.columns[:-1], pa.array(shared.value.scores(weights))], [*kept, score_col])
            row += len(weights)

    rows = documents.select(*kept, documents[text_col].alias(spare))
    return map_batches(rows, convert, documents.select(*kept).schema.add(score_col, "double"))
