"""Empty tables, clashing column names and very long words; the rows are made up for the tests."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from sparkvec.llm.bpe_sql import LONGEST, SqlBpe, parse_ranks
from sparkvec.llm.near_copies import one_of_each_group
from sparkvec.llm.neighbour_vote import fit_votes, with_votes
from sparkvec.llm.offending_sentences import fit_sentences, with_sentence_scores
from sparkvec.llm.site_lines import without_boilerplate
from sparkvec.llm.winnowing import without_benchmark

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def tokenizer_file(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_without_labels_texts_are_neither_good_nor_toxic(spark):
    documents = spark.createDataFrame([(1, "some words. and more"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    votes = with_votes(documents, fit_votes(documents, labels, label_col="quality", learn=F.lit(True)))
    assert [r.score for r in votes.collect()] == [0.5, 0.5]
    toxic = with_sentence_scores(documents, fit_sentences(documents, labels, label_col="toxic", learn=F.lit(True)))
    assert all(0 <= r.score < 0.7 and r.offending == [] for r in toxic.collect())


def test_columns_may_have_any_name(spark):
    names = ["_row", "_drop", "_key", "_once", "_copy", "line_key"]
    rows = [(i, "\n".join(["menu", prose(i)]), "s", *names) for i in range(8)] + [(9, "menu\n" + prose(0), "s", *names)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    benchmark = spark.createDataFrame([(1, prose(1))], "item_id long, text string")
    kept = without_benchmark(one_of_each_group(without_boilerplate(documents), words=5, percent=80), benchmark).collect()
    assert sorted(map(tuple, kept)) == [(i, prose(i), "s", *names) for i in range(8) if i != 1]


def test_long_words_encode_as_the_library_does():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = parse_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    words = ["".join(rng.choice("adeinorst") for _ in range(n)) for n in (LONGEST, LONGEST + 1, 20_000)]
    ids, counts = SqlBpe(ranks).encode_pieces([*words, "語" * 400, "a" * 300_000])
    want = [library.encode_ordinary(w) for w in [*words, "語" * 400]]
    assert ids[: sum(map(len, want))].tolist() == sum(want, [])
    assert counts[:-1].tolist() == [len(w) for w in want]


def folder(tmp_path, spark, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, tmp_path):
    tokenizer_file("")
    junk = {i: prose(i).replace(" ", "### ") for i in range(100, 140)}
    good = {i: prose(i) for i in range(60)}
    documents = [(i, "site menu\n" + t, "en", "s", 0) for i, t in (good | junk).items()]
    documents += [(200, "site menu\n" + good[5] + " end", "en", "s", 0), (201, None, None, None, None)]
    tables = folder(tmp_path, spark, documents, [(i, int(i < 100), 0) for i in range(140)], [(1, " ".join(good[7].split()[20:40]))])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(got) - {201} == set(good) - {7}
    assert all(r.decodes_to_text for r in got.values())


def test_pipeline_of_empty_tables(spark, tmp_path):
    tokenizer_file("")
    assert corpus_pipeline.run(spark, folder(tmp_path, spark, [], [], [])).collect() == []
