"""Whitening of embeddings: principal components scaled to unit variance.

Components are fitted on the distinct vectors of a table, so copies carry no
weight. Tasks add up sums and centred products of their rows; only these, whose
size depends on the vectors' length alone, reach the driver. There a spectral
divide and conquer finds the components, which are sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvec.llm.shared import map_batches, prepare_workers, written
from sparkvec.llm.spectral import eigenvectors

#: Rows that one step of a task holds as a matrix.
ROWS = 4096


def _matrix(vectors: pa.Array, rows: slice) -> np.ndarray:
    part = vectors[rows]
    return part.flatten().to_numpy().reshape(len(part), -1)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of ``measure`` over all blocks of the vectors ``x``: each task adds up its own, Spark the rest."""
    prepare_workers(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS):
                part = measure(_matrix(batch.column(0), slice(row, row + ROWS))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    found = rows.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    out[found["place"].to_numpy()] = found["value"].to_numpy()
    return out


@dataclass
class Whitening:
    """What the distinct vectors of a table have in common.

    ``sums`` are exact sums of ``rows`` vectors of whole numbers, ``axes`` the
    components in columns, ``spans`` their standard deviations, ``explained``
    their shares of the whole variance. ``error`` is the largest entry by which
    the covariance of the whitened vectors differs from the identity.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    spans: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.rows) @ self.axes / self.spans

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The squared length of ``rows * x - sums``, exact; null beyond 64 bits."""
        away = self.rows * x.astype(np.float64) - self.sums
        fits = (away * away).sum(axis=1) < 2.0**62
        exact = self.rows * np.where(fits[:, None], x, 0) - np.where(fits[:, None], self.sums, 0)
        return pa.array((exact * exact).sum(axis=1), mask=~fits)


def whole_vectors(embeddings: DataFrame, *, vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``embeddings`` with ``x``, the vector in steps of ``1 / scale``, without unusable rows.

    Rows go whose vector is null or empty or holds a null, NaN or infinite
    entry, as do vectors of another length than most have (the greater one of
    equally frequent lengths). A column named ``x`` is replaced.
    """
    vector = F.col(vector_col)
    usable = F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))
    rows = embeddings.where(usable & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    return rows.where(F.size(vector) == length).withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def fit_whitening(vectors: DataFrame, *, components: int) -> Whitening | None:
    """The first ``components`` components of the distinct vectors ``x``; None without rows.

    Components without variance are left out, as nothing can scale them to one.
    """
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    first = distinct.first()
    if first is None:
        return None
    length, rows = len(first["x"]), distinct.count()
    sums = _summed(distinct, lambda x: x.sum(axis=0), length, "long")

    def products(x: np.ndarray) -> np.ndarray:
        away = x - sums / rows
        return away.T @ away

    covariance = _summed(distinct, products, length * length, "double").reshape(length, length) / rows
    values, axes = eigenvectors((covariance + covariance.T) / 2)
    whole = np.trace(covariance)
    kept = int((values[:components] > 1e-12 * whole).sum()) if whole > 0 else 0
    model = Whitening(rows, sums, axes[:, :kept], np.sqrt(values[:kept]), values[:kept] / max(whole, 1e-300))
    if kept:
        identity = _summed(distinct, lambda x: model.whitened(x).T @ model.whitened(x), kept * kept, "double") / rows
        model.error = float(np.abs(identity - np.eye(kept).ravel()).max())
    return model


def with_components(vectors: DataFrame, model: Whitening | None, *, id_col: str = "vec_id") -> DataFrame:
    """A row for each vector ``x`` and component: its whitened value and the model's figures.

    Columns: the id, ``component`` from 1, ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``. Repeated rows stay repeated. Without
    a model, or without variance, there are no rows.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    schema = vectors.select(id_col).schema
    for name, kind in (("component", "integer"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")):
        schema = schema.add(name, kind)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kept = len(model.spans) if model else 0
        for row in range(0, batch.num_rows if kept else 0, ROWS):
            x = _matrix(batch.column(1), slice(row, row + ROWS))
            each = np.repeat(np.arange(len(x)), kept)
            columns = [
                batch.column(0).slice(row, len(x)).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.rows)),
                model.deviations(x).take(pa.array(each)),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(each), model.error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return map_batches(vectors.select(id_col, "x"), convert, schema)
