"""Publishing derived tables without deleting anything.

A table lives under a root folder. Each write goes to a new run folder
``<root>/data/run=<id>``; only after Spark has committed it does the run add
its one-row manifest ``<root>/_runs/run=<id>``. Readers take the newest run
named in the manifests, so a run stopped half-way is never seen, a rerun
simply publishes again, and no existing file is ever removed or overwritten.
Everything goes through Spark's own readers and writers, so any storage Spark
can reach works.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, root: str, *, partition_by: list[str] | None = None, run: str | None = None) -> str:
    """Write ``df`` as a new run of the table at ``root``; returns the data folder."""
    run = run or new_run_id()
    data = f"{root}/data/run={run}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data)
    spark = df.sparkSession
    manifest = spark.createDataFrame([(run, data)], "run_id string, path string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_runs/run={run}")
    return data


def missing_path(error: Exception) -> bool:
    """True when a read failed only because the path does not exist (yet)."""
    text = str(error)
    return "PATH_NOT_FOUND" in text or "does not exist" in text


def published_path(spark: SparkSession, root: str) -> str | None:
    """Data folder of the newest published run, or None when nothing is published."""
    try:
        runs = spark.read.parquet(f"{root}/_runs")
    except Exception as e:
        if missing_path(e):
            return None
        raise
    row = runs.orderBy(F.desc("run_id")).select("path").first()
    return row[0] if row else None


def read_published(spark: SparkSession, root: str) -> DataFrame:
    path = published_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(path)
