"""The corpus jobs, each over whole tables of a folder.

The folder holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages`` as ``<name>.parquet``. Vocabulary files lie in ``tokenizer_dir``, by
default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvec.llm.bpe_sql import token_digests
from sparkvec.llm.near_copies import near_copies
from sparkvec.llm.near_vectors import near_vectors
from sparkvec.llm.neighbour_vote import fit_votes, with_votes
from sparkvec.llm.offending_sentences import fit_sentences, with_sentence_scores
from sparkvec.llm.personal_data import personal_data_digests
from sparkvec.llm.ranked_search import best_documents
from sparkvec.llm.shared import written
from sparkvec.llm.site_lines import without_boilerplate
from sparkvec.llm.text_outliers import fit_populations, with_text_counts, with_verdicts
from sparkvec.llm.token_store import stored_documents, write_token_store
from sparkvec.llm.url_models import judge_urls
from sparkvec.llm.whitening import fit_whitening, whole_vectors, with_components
from sparkvec.llm.winnowing import benchmark_hits
from sparkvec.session import work_folder
from sparkvec.sources.tables import read_table

#: Scores from which a document counts as good, or as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7


def fold(parts: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from four fifths of the labels.

    ``held_out`` marks the fold whose labels were not used.
    """
    documents = read_table(spark, tables_dir, "documents")
    model = fit_votes(documents, read_table(spark, tables_dir, "labels"), label_col="quality", learn=fold(5) != 0)
    scored = with_votes(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and its offending sentences, learned from two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_sentences(documents, read_table(spark, tables_dir, "labels"), label_col="toxic", learn=fold(3) != 1)
    scored = with_sentence_scores(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with the benchmark, in passages of ten words."""
    return benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("row_key")


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with cosines of 0.98 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def store_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token ids to a new store and list the documents found in it."""
    store = work_folder(spark, "token-store")
    write_token_store(read_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json", tokenizer_dir), store)
    return stored_documents(spark, store)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data_digests(read_table(spark, tables_dir, "documents"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def encode_byte_pairs(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    return token_digests(read_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def clean_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many these were."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(documents, host_col="source", dropped_col="dropped_lines")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def whiten_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """Every embedding along the first components of all, scaled to unit variance."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return with_components(vectors, fit_whitening(vectors, components=components))


def search_documents(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The documents that come closest to each benchmark item by their words."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=k)


def judge_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document keeps the quality rules, with the counts they judge."""
    counted = with_text_counts(read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text"))
    counted = written(counted.drop("text"), "text-counts")
    judged = with_verdicts(counted, fit_populations(counted))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
