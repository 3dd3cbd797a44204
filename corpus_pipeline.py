"""From raw documents to token ids: the corpus pipeline.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the side tables. All but the last return documents with the
columns they came with. `run` writes every stage's result as Parquet before the
next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvec.llm.bpe_sql import encode_and_decode
from sparkvec.llm.jobs import GOOD_FROM, fold, vocabulary_file
from sparkvec.llm.near_copies import one_of_each_group
from sparkvec.llm.neighbour_vote import fit_votes, with_votes
from sparkvec.llm.shared import unused, written
from sparkvec.llm.site_lines import without_boilerplate
from sparkvec.llm.winnowing import without_benchmark
from sparkvec.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_votes(docs, read_table(spark, sf_dir, "labels"), label_col="quality", learn=fold(5) != 0)
    score = unused("_quality", docs.columns)
    return with_votes(docs, model, score_col=score).where(F.col(score) >= GOOD_FROM).select(*docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the lines out that a source repeats on many of its documents."""
    return without_boilerplate(docs, host_col="source").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return one_of_each_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    encoded = encode_and_decode(docs, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    whole = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", whole.alias("decodes_to_text"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_site_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
