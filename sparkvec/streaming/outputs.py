"""Per-batch outputs of streaming jobs, written so that restarts neither lose nor repeat rows.

``foreachBatch`` hands each micro-batch a batch id that stays the same when
Spark replays the batch after a stop. Each batch's rows are published under
``<root>/batch=<id>`` (see :mod:`sparkvec.sources.store`); a replay publishes
the same rows again as a newer run, and readers take exactly one run per
batch id. State carried from batch to batch is read from the batch *before*
the current one, so replaying batch ``n`` recomputes the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvec.sources.store import publish


def batch_root(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def publish_batch(df: DataFrame, root: str, batch_id: int) -> str:
    return publish(df, batch_root(root, batch_id))


def _runs(spark: SparkSession, root: str) -> DataFrame | None:
    from sparkvec.sources.store import missing_path

    try:
        # Manifests of many batches: read them as plain files (no partition inference).
        runs = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/batch=*/_runs")
    except Exception as e:
        if missing_path(e):
            return None
        raise
    return runs.select(
        F.regexp_extract("path", r"batch=(\d+)/data", 1).cast("bigint").alias("batch"), "run_id", "path"
    )


def published_batches(spark: SparkSession, root: str, before: int | None = None) -> list[tuple[int, str]]:
    """(batch id, data folder of its newest run), in batch order."""
    runs = _runs(spark, root)
    if runs is None:
        return []
    if before is not None:
        runs = runs.where(F.col("batch") < before)
    latest = runs.groupBy("batch").agg(F.max_by("path", "run_id").alias("path")).orderBy("batch").collect()
    return [(int(r["batch"]), r["path"]) for r in latest]


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of one run per batch id; empty (with ``schema``) when nothing was published."""
    paths = [p for _, p in published_batches(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_state(spark: SparkSession, root: str, before: int, schema: T.StructType) -> DataFrame:
    """The state published by the last batch before ``before``; empty when there is none."""
    done = published_batches(spark, root, before=before)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[-1][1])


def read_merged(spark: SparkSession, deltas_root: str, bases_root: str, before: int, schema: T.StructType) -> DataFrame:
    """Rows of the newest base published before ``before`` plus every delta published after it.

    A base is a compacted copy of everything up to its batch id, so the union
    holds every row any batch before ``before`` contributed, in O(changes
    since the last compaction) files.
    """
    bases = published_batches(spark, bases_root, before=before)
    since = bases[-1][0] if bases else -1
    paths = [p for b, p in published_batches(spark, deltas_root, before=before) if b > since]
    if bases:
        paths.insert(0, bases[-1][1])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """``readStream`` of a Parquet feed: a folder of files, or a single file.

    A single file is streamed as its folder filtered to that file name, since
    a streaming file source watches folders.
    """
    import os

    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
