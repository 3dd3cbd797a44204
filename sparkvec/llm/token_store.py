"""Token ids of a corpus as a store of directly addressable segments.

A store is a Parquet table. Each row is a segment: the ids of consecutive
documents as `direct_codes`, the documents' ids and lengths, and the segment's
place. Spark writes it, so a lost executor leaves no half-written segment.
Documents are in ascending order of id over parts, segments and their lists.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvec.llm.direct_codes import DirectCodes
from sparkvec.llm.pieces import PieceCodec, text_groups
from sparkvec.llm.shared import map_batches, prepare_workers


@cache
def library_codec(data: str) -> PieceCodec:
    """The tokenizers library's encoder of a file's content, built once for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.array([len(x) for x in ids])
        return np.fromiter((i for x in ids for i in x), np.int32, int(lengths.sum())), lengths

    return PieceCodec(encode)


def write_token_store(documents: DataFrame, tokenizer_path: str, store: str, *, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` and write the ids to a new store.

    The tokenizer must split texts as `pieces` does and have fewer than 65,536
    ids. A null text is an empty one and has only the end id. Documents
    without an id come first; rows of one id are ordered by a hash of the text.
    Other columns are not read.
    """
    prepare_workers(documents.sparkSession)
    ordered = (
        documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))

    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, segment, first = library_codec(tokenizer.value), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for row, texts in text_groups(batch.column("text")):
                ids, bounds = codec(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                lengths = np.diff(bounds) + 1
                names = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column("doc_id").slice(row, len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()), names,
                     pa.array([lengths], pa.list_(pa.int64())), pa.array([DirectCodes.encode(ids).to_bytes()])],
                    ["part", "segment", "first", "n_tokens", "doc_ids", "lengths", "codes"])
                segment, first = segment + 1, first + len(ids)

    kind = ordered.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(pack, f"part int, segment int, first long, n_tokens long, doc_ids array<{kind}>, lengths array<long>, codes binary").write.parquet(store)


def _part_starts(segments: DataFrame) -> DataFrame:
    """(part, ids in all parts before it): a row for each task that wrote the store."""
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    return totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))


def stored_documents(spark: SparkSession, store: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, read from a store."""
    segments = spark.read.parquet(store)

    def unpack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            ids = DirectCodes.from_bytes(one.column("codes")[0].as_py()).decode().astype("<u4")
            lengths = one.column("lengths").flatten().to_numpy()
            ends = np.cumsum(lengths)
            crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(one.column("part").to_numpy(), n)), one.column("doc_ids").flatten(), pa.array(int(one.column("first")[0].as_py()) + ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    documents = map_batches(segments.select("part", "first", "doc_ids", "lengths", "codes"), unpack, f"part int, doc_id {kind}, start long, n_tokens long, ids_crc32 long")
    return documents.join(F.broadcast(_part_starts(segments)), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_at(spark: SparkSession, store: str, position: int) -> int:
    """The id at one position of the whole store, found without decoding its segment."""
    segments = spark.read.parquet(store)
    begins = F.col("before") + F.col("first")
    found = segments.join(F.broadcast(_part_starts(segments)), "part").where((begins <= position) & (begins + F.col("n_tokens") > position)).select(begins.alias("begins"), "codes").first()
    if found is None:
        raise IndexError(position)
    return DirectCodes.from_bytes(found["codes"])[position - found["begins"]]
