"""The streaming jobs run over the article store's tables as feeds.

Each job streams a table (as a file source, so new files appended to it are
picked up on the next trigger), runs until everything available has been
processed, and returns the published result. Work folders (checkpoints,
state and outputs) are fresh folders under the session's shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkvec.plans.feed_jobs import CORPUS_COLUMNS, corpus_of
from sparkvec.session import work_folder
from sparkvec.sources.tables import read_table, table_path
from sparkvec.streaming import ingest as I
from sparkvec.streaming import requests as R


def stream_search_requests(spark, tables_dir, max_files_per_trigger: int | None = None) -> DataFrame:
    """Search requests answered as they arrive; the final result equals the batch answers."""
    root = work_folder(spark, "stream_search_requests")
    R.run_search_stream(spark, table_path(tables_dir, "search_requests"), read_table(spark, tables_dir, "tenants"),
                        corpus_of(spark, tables_dir), root, max_files_per_trigger=max_files_per_trigger)
    return R.search_answers(spark, root)


def stream_similar_requests(spark, tables_dir, max_files_per_trigger: int | None = None) -> DataFrame:
    """More-like-this requests answered as they arrive."""
    root = work_folder(spark, "stream_similar_requests")
    R.run_similar_stream(spark, table_path(tables_dir, "similar_requests"), read_table(spark, tables_dir, "tenants"),
                         corpus_of(spark, tables_dir), root, max_files_per_trigger=max_files_per_trigger)
    return R.similar_answers(spark, root)


def stream_article_ingest(spark, tables_dir, max_files_per_trigger: int | None = None) -> DataFrame:
    """The corpus kept current from the article and deletion feeds read as streams."""
    root = work_folder(spark, "stream_article_ingest")
    I.run_ingest_stream(spark, table_path(tables_dir, "articles"), table_path(tables_dir, "article_deletions"), root,
                        max_files_per_trigger=max_files_per_trigger)
    return I.current_state(spark, root).select(*CORPUS_COLUMNS)


def stream_near_duplicate_alerts(spark, tables_dir, threshold: float = 0.05,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Article versions that nearly duplicate a live article of the same tenant, flagged as they arrive."""
    root = work_folder(spark, "stream_near_duplicate_alerts")
    I.run_ingest_stream(spark, table_path(tables_dir, "articles"), table_path(tables_dir, "article_deletions"), root,
                        max_files_per_trigger=max_files_per_trigger, alert_threshold=threshold)
    return I.alerts(spark, root)
