"""Nearly equal vectors, found by counting collisions of one-dimensional projections.

Unit vectors with a cosine of at least ``c`` are at most ``d = sqrt(2 - 2c)``
apart. Along the axes of a random rotation, their squared differences add up to
at most ``d * d``, so at most a quarter of the ``n`` axes can show a difference
above ``2d / sqrt(n)``. Two vectors collide on an axis if each lies in the other's
window of that width; only pairs that collide on three quarters of the axes are
verified. This count misses no pair, and unrelated vectors collide on few axes.

Vectors are dealt out in order of their first projection: a pair lies in one
interval of width ``d`` or in two adjacent ones. An interval with many vectors is
split, and its parts are compared two at a time. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvec.llm.shared import map_batches, prepare_workers, runs, written
from sparkvec.operators.components import connected_components

#: Vectors on one side of a comparing task.
PART = 4096
#: Steps of one unit in which projections are counted.
GRID = 120


@cache
def rotation(n: int) -> np.ndarray:
    """A fixed random rotation of ``n`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    return q * np.sign(np.diag(r))


def _matrix(lists: pa.Array) -> np.ndarray:
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def close_pairs(left: np.ndarray, right: np.ndarray, cosine: float, block: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row of left, row of right) of unit vectors with at least this cosine, for blocks of left rows."""
    n = left.shape[1]
    apart = np.sqrt(max(0.0, 2 - 2 * cosine))
    window = int(np.ceil(2 * apart / np.sqrt(n) * GRID)) + 1
    needed = n - n // 4
    marks = [np.floor(x @ rotation(n) * GRID).astype(np.int16).astype(np.uint8).T.copy() for x in (left, right)]
    for row in range(0, len(left), block):
        collisions = np.zeros((min(block, len(left) - row), len(right)), np.uint16)
        for ours, theirs in zip(marks[0][:, row : row + block], marks[1]):
            collisions += (ours[:, None] - theirs + np.uint8(window)) <= np.uint8(min(2 * window, 255))
        a, b = np.nonzero(collisions >= needed)
        exact = np.einsum("ij,ij->i", left[a + row], right[b]) >= cosine
        yield a[exact] + row, b[exact]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that links reach from each of ``n`` rows."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, ["space", "left", "right"]):
        keys, copies, side = (table[c].to_numpy() for c in ("vector_key", "copies", "side"))
        across = table["left"][0] != table["right"][0]
        vectors = _matrix(table["vector"].combine_chunks())
        ours, theirs = (np.flatnonzero(side == table[c][0].as_py()) for c in ("left", "right"))
        links, edges = np.zeros(len(keys), np.int64), []
        for a, b in close_pairs(vectors[ours], vectors[theirs], cosine):
            a, b = ours[a], theirs[b]
            a, b = (a, b) if across else (a[a != b], b[a != b])
            np.add.at(links, a, copies[b])
            if across:
                np.add.at(links, b, copies[a])
            # Links of one block are cut down to those that keep it connected.
            roots = _roots(len(keys), a, b)
            joined = np.flatnonzero(roots != np.arange(len(keys)))
            edges.append((joined, roots[joined]))
        if not edges:
            continue
        roots = _roots(len(keys), *(np.concatenate(x) for x in zip(*edges)))
        found = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(keys[found]), pa.array(keys[roots[found]]), pa.array(links[found])], ["src", "dst", "links"])


def _parts(count: str, shift: int) -> Column:
    """The parts of the interval ``shift`` places on: its number and theirs in one integer that sorts by interval."""
    first = (F.col("cell") + shift).cast("long") * (1 << 32)
    return F.when(F.col(count) > 0, F.sequence(first, first + F.col(count) - 1)).otherwise(F.array().cast("array<long>"))


def near_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """One row for each vector: ``vec_id, n_links, component_id, kept``.

    Vectors of one group and length link when their cosine is at least
    ``cosine``. Null and zero vectors, those with null or non-finite elements,
    and those without a group link with nothing. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id that links reach,
    the vector's own included, and ``kept`` marks the row with that id. Other
    columns are not read.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0) & F.col(group_col).isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), F.when(usable, F.xxhash64(group_col, F.size(vector))).alias("space"), F.when(usable, F.xxhash64(group_col, vector)).alias("vector_key"), vector.alias("vector"))
    width = max(float(np.sqrt(max(0.0, 2 - 2 * cosine))), 1 / GRID)

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = batch.column("vector")
        cells = np.zeros(len(lists), np.int32)
        lengths = lists.value_lengths().to_numpy()
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            cells[at] = np.floor(_matrix(lists.take(pa.array(at))) @ rotation(int(n))[:, 0] / width)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    distinct = rows.where("space is not null").groupBy("space", "vector_key").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    kind = rows.schema["vector"].dataType.simpleString()
    id_type = rows.schema["vec_id"].dataType.simpleString()
    placed = written(map_batches(distinct, place, f"space long, vector_key long, vector {kind}, copies long, vec_id {id_type}, cell int"), "placed-vectors")
    parts = written(placed.groupBy("space", "cell").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")), "vector-cells")
    after = parts.select("space", (F.col("cell") - 1).alias("cell"), F.col("parts").alias("parts_after"))
    before = parts.select("space", (F.col("cell") + 1).alias("cell"), F.col("parts").alias("parts_before"))
    sized = placed.join(parts.join(after, ["space", "cell"], "left").join(before, ["space", "cell"], "left"), ["space", "cell"])
    own = F.col("cell").cast("long") * (1 << 32) + F.pmod("vector_key", "parts")
    facing = F.array_union(F.array_union(_parts("parts", 0), _parts("parts_after", 1)), _parts("parts_before", -1))
    sent = sized.withColumn("side", own).withColumn("facing", F.explode(facing)).select(
        "space", F.least("side", "facing").alias("left"), F.greatest("side", "facing").alias("right"), "side", "vector_key", "copies", "vector")
    prepare_workers(vectors.sparkSession)
    found = written(
        sent.repartition("space", "left", "right").sortWithinPartitions("space", "left", "right").mapInArrow(lambda b: _compare(b, cosine), "src long, dst long, links long"), "vector-links")

    groups = connected_components(found.where("src != dst"), "src", "dst").select(F.col("vertex").alias("vector_key"), F.col("component").alias("root"))
    links = found.groupBy(F.col("src").alias("vector_key")).agg(F.sum("links").alias("links"))
    known = placed.select("vector_key", "copies", "vec_id").join(links, "vector_key", "left").join(groups, "vector_key", "left").withColumn("root", F.coalesce("root", "vector_key"))
    first = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    known = known.join(first, "root").select("vector_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("vec_id", "vector_key").join(known, "vector_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
