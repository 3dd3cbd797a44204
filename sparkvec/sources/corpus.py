"""Views of the article change feed.

The feed is at-least-once: an article arrives as versions 1, 2, 3 ... and a
version may be delivered more than once, byte for byte. Everything here is a
lazy DataFrame; the heavy step of each view is one hash aggregate on
``article_id`` with map-side partial aggregation, so repeated deliveries
collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.functions.dense import invalid_reason, is_valid
from sparkvec.sources.tables import ARTICLE_COLUMNS

EMBEDDING_DIMENSIONS = 64
TITLE_DIMENSIONS = 16


def distinct_versions(articles: DataFrame, key: str = "article_id", version: str = "version") -> DataFrame:
    """One row per (key, version); repeated deliveries of a version are identical."""
    return articles.dropDuplicates([key, version])


def latest_versions(
    articles: DataFrame, key: str = "article_id", version: str = "version", columns: list[str] | None = None
) -> DataFrame:
    """One row per key: its row with the highest version, whatever that row holds.

    ``columns`` limits the carried columns, which keeps the shuffle narrow.
    """
    cols = [c for c in (columns or articles.columns) if c not in (key, version)]
    picked = F.max_by(F.struct(F.col(version), *[F.col(c) for c in cols]), F.col(version))
    return articles.groupBy(key).agg(picked.alias("_row")).select(key, "_row.*").select(
        key, version, *cols
    )


def with_vector_check(articles: DataFrame, column: str = "embedding", dimensions: int = EMBEDDING_DIMENSIONS) -> DataFrame:
    """Add ``_reason``: why the vector fails validation, null when it passes."""
    return articles.withColumn("_reason", invalid_reason(column, dimensions))


def valid_versions(articles: DataFrame, column: str = "embedding", dimensions: int = EMBEDDING_DIMENSIONS) -> DataFrame:
    """Distinct versions whose vector has ``dimensions`` non-null finite elements."""
    return distinct_versions(articles.where(is_valid(column, dimensions)))


def quarantined_versions(articles: DataFrame, column: str = "embedding", dimensions: int = EMBEDDING_DIMENSIONS) -> DataFrame:
    """Distinct versions whose vector fails validation, with ``reason`` and ``n_elements``."""
    checked = articles.select(
        "article_id", "version", "tenant_id",
        invalid_reason(column, dimensions).alias("reason"),
        F.array_size(column).cast("int").alias("n_elements"),
    ).where(F.col("reason").isNotNull())
    return distinct_versions(checked)


def latest_deletions(deletions: DataFrame) -> DataFrame:
    """Latest deletion time per article (repeats and multiple deletions collapse)."""
    return deletions.groupBy("article_id").agg(F.max("deleted_at").alias("_deleted_at"))


def version_spans(articles: DataFrame, deletions: DataFrame) -> DataFrame:
    """Valid versions with the time ``visible_from`` and ``visible_to`` in which a search finds them.

    A version is found once it has arrived, until a higher valid version
    arrives or the article is deleted (at or after this version was written).
    ``visible_to`` is exclusive, and null for a version that is still found.
    Versions that arrive after a higher one are never found and left out. An
    article's versions and deletions are few, so they meet in one task.
    """
    versions = valid_versions(articles)
    higher = Window.partitionBy("article_id").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    replaced = versions.withColumn("_replaced", F.min("ingested_at").over(higher)).where(F.col("_replaced").isNull() | (F.col("_replaced") > F.col("ingested_at")))
    gone = deletions.groupBy("article_id").agg(F.array_sort(F.collect_set("deleted_at")).alias("_gone"))
    deleted = F.filter("_gone", lambda t: t >= F.col("updated_at"))
    first = F.when(F.size(deleted) > 0, F.element_at(deleted, 1))
    spans = replaced.join(gone, "article_id", "left").withColumn("visible_from", F.col("ingested_at")).withColumn("visible_to", F.least("_replaced", first))
    return spans.where(F.col("visible_to").isNull() | (F.col("visible_to") > F.col("visible_from"))).drop("_replaced", "_gone")


def current_corpus(articles: DataFrame, deletions: DataFrame, columns: list[str] = ARTICLE_COLUMNS) -> DataFrame:
    """One row per live article: its valid version with the highest version number.

    ``columns`` limits the columns, which keeps the shuffle narrow.

    A newer version with an invalid vector never replaces an older valid one;
    an article with no valid version is absent; a deletion at or after the chosen
    version's ``updated_at`` removes the article. Because the result is a
    maximum over versions and a maximum over deletion times, it does not depend
    on arrival order, and applying the same changes twice changes nothing.
    """
    chosen = latest_versions(articles.where(is_valid("embedding", EMBEDDING_DIMENSIONS)), columns=list(dict.fromkeys([*columns, "updated_at"])))
    gone = latest_deletions(deletions)
    return (
        chosen.join(gone, "article_id", "left")
        .where(F.col("_deleted_at").isNull() | (F.col("_deleted_at") < F.col("updated_at")))
        .select(*columns)
    )
