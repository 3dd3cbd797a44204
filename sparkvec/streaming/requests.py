"""Answering search and more-like-this requests continuously as the request log grows.

The log is read with ``readStream`` and its declared schema. A stateful
step keyed by ``request_id`` (``applyInPandasWithState``) passes on the
earliest-received copy of each request and remembers its time in the
checkpointed state store. Retries and replays arriving hours later are dropped,
across restarts too. A copy that was received earlier than the one answered
passes as well: its decision takes the older one's place.

Each micro-batch writes the copies that passed, then answers them by the same
batch code as :mod:`sparkvec.plans.request_jobs` against a corpus snapshot
published once when the stream starts. Answers and rejections are published per
batch id (:mod:`sparkvec.streaming.outputs`). Readers keep those of each
request's earliest-received copy, so an answer is withdrawn when that copy
turns out to be invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvec.plans import request_jobs as R
from sparkvec.sources.store import publish, read_published
from sparkvec.sources.tables import SCHEMAS
from sparkvec.streaming.outputs import file_stream, publish_batch, read_batches

SEARCH_ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("article_id", T.LongType()), T.StructField("distance", T.DoubleType()),
    T.StructField("similarity", T.DoubleType()),
])
SIMILAR_ANSWERS = T.StructType(SEARCH_ANSWERS.fields[:4])
REJECTED = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("tenant_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])
RECEIVED = T.StructField("received_at", T.TimestampType())


def _stream(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, path, SCHEMAS[table], max_files)


def earliest_copies(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Each ``key``'s first copy by ``order``, and any copy that arrives later but comes before all earlier ones.

    Of copies with equal ``order``, the one that arrives first passes.
    """
    import pandas as pd

    from sparkvec.session import ship_package

    ship_package(stream.sparkSession)

    def earlier(keys, pdfs, state):
        first = pd.concat(list(pdfs), ignore_index=True).sort_values(order, kind="stable").head(1)
        at = int(first[order].astype("datetime64[us]").astype("int64").iloc[0])
        if not state.exists or at < state.get[0]:
            state.update((at,))
            yield first

    return stream.groupBy(key).applyInPandasWithState(
        earlier, outputStructType=stream.schema, stateStructType="passed_us long", outputMode="append", timeoutConf="NoTimeout"
    )


def _snapshot(corpus: DataFrame, root: str) -> DataFrame:
    """Publish the static corpus once so every batch reads the same, cheap snapshot."""
    publish(corpus, f"{root}/corpus")
    return read_published(corpus.sparkSession, f"{root}/corpus")


def _run(copies: DataFrame, key_time: str, root: str, check, answer, available_now: bool):
    """Check and answer each batch of ``copies`` and publish its requests, answers and rejections."""

    def each(batch: DataFrame, batch_id: int) -> None:
        # Written first, so that the stateful step runs once for all that follows.
        passed = batch.sparkSession.read.schema(batch.schema).parquet(publish_batch(batch, f"{root}/requests", batch_id))
        times = passed.select("request_id", F.col(key_time).alias("received_at"))
        checked = check(passed)
        publish_batch(answer(checked).join(times, "request_id"), f"{root}/answers", batch_id)
        refused = checked.where(F.col("reason").isNotNull()).select("request_id", "tenant_id", "reason")
        publish_batch(refused.join(times, "request_id"), f"{root}/rejected", batch_id)
        publish_batch(times, f"{root}/decided", batch_id)

    writer = copies.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/_checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def run_search_stream(spark: SparkSession, requests_path: str, tenants: DataFrame, corpus: DataFrame, root: str,
                      *, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and with ``available_now`` run to the end of the log) the search-request stream."""
    snap = _snapshot(corpus, root)
    copies = earliest_copies(_stream(spark, requests_path, "search_requests", max_files_per_trigger), "request_id", "received_at")
    return _run(copies, "received_at", root, lambda batch: R.checked_search_requests(batch, tenants),
                lambda checked: R.answer_requests(checked, snap), available_now)


def run_similar_stream(spark: SparkSession, requests_path: str, tenants: DataFrame, corpus: DataFrame, root: str,
                       *, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the more-like-this request stream."""
    snap = _snapshot(corpus, root)
    copies = earliest_copies(_stream(spark, requests_path, "similar_requests", max_files_per_trigger), "request_id", "requested_at")
    return _run(copies, "requested_at", root, lambda batch: R.checked_similar_requests(batch, tenants, snap),
                lambda checked: R.answer_similar(checked, snap), available_now)


def _standing(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of ``table`` that stem from each request's earliest-received copy."""
    rows = read_batches(spark, f"{root}/{table}", T.StructType([*schema.fields, RECEIVED]))
    decided = read_batches(spark, f"{root}/decided", T.StructType([schema["request_id"], RECEIVED]))
    newest = decided.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    return rows.join(newest, ["request_id", "received_at"]).select(*schema.names)


def search_answers(spark: SparkSession, root: str) -> DataFrame:
    return _standing(spark, root, "answers", SEARCH_ANSWERS)


def similar_answers(spark: SparkSession, root: str) -> DataFrame:
    return _standing(spark, root, "answers", SIMILAR_ANSWERS)


def rejected(spark: SparkSession, root: str) -> DataFrame:
    return _standing(spark, root, "rejected", REJECTED)
