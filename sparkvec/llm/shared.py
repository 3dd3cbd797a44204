"""Tables written between steps, and set filters of bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkvec.session import ship_package, work_folder


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read again.

    Later steps start from the files, so a lost executor repeats no earlier step.
    Spark deletes a finished step's shuffle files when the driver has collected
    the objects that refer to them, which is asked for here: in a long job with
    a small driver they would otherwise fill the executors' disks.
    """
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores before it until no column of ``taken`` has it; case doesn't count."""
    names = {c.lower() for c in taken}
    while name.lower() in names:
        name = f"_{name}"
    return name


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``data[bounds[i]:bounds[i + 1]]`` as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Give the Python workers this package and, unless the session says otherwise, small batches.

    A batch of texts is held several times over, by the executor and its worker.
    """
    ship_package(spark)
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, "8m")


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``convert`` to every Arrow batch of every partition."""
    prepare_workers(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from convert(batch)

    return df.mapInArrow(run, schema)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """A table for each run of rows with equal integer ``keys``; rows come sorted by them."""
    held: list[pa.RecordBatch] = []
    at = None
    for batch in batches:
        if not batch.num_rows:
            continue
        places = np.stack([batch.column(k).to_numpy() for k in keys])
        starts = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(starts[:-1], starts[1:]):
            here = tuple(places[:, start])
            if held and here != at:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(start, end - start))
            at = here
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


@dataclass
class SetFilter:
    """A Bloom filter: says no only for values that are not in the set.

    Its size follows the number of values between 8 KiB and ``MOST_BITS`` / 8
    bytes, however many there are, so it may always be broadcast. Beyond that
    size it lets more through, and the exact join that follows does more work.
    """

    words: np.ndarray

    MOST_BITS = 1 << 27

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        values = values.astype(np.int64, copy=False).view(np.uint64)
        out = np.ones(len(values), bool)
        mask = np.uint64(len(self.words) * 64 - 1)
        for shift in (0, 32):
            bit = (values >> np.uint64(shift)) & mask
            out &= (self.words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        return out


def set_filter(values: DataFrame) -> SetFilter:
    """A filter over the single column of hashed 64-bit integers in ``values``."""
    column = F.col(values.columns[0])
    bits = 1 << 16
    count = values.count()
    while bits < min(16 * count, SetFilter.MOST_BITS):
        bits *= 2
    at = F.explode(F.array(column.bitwiseAND(bits - 1), F.shiftrightunsigned(column, 32).bitwiseAND(bits - 1)))
    rows = (
        values.select(at.alias("bit"))
        .groupBy(F.shiftrightunsigned("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask"))
        .toArrow()
    )
    words = np.zeros(bits // 64, np.uint64)
    words[rows["word"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    return SetFilter(words)
