"""Ranked search, text outliers and whitening against plain Python, on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkvec.llm.ranked_search import best_documents
from sparkvec.llm.spectral import eigenvectors, polar_factor
from sparkvec.llm.text_outliers import fit_populations, with_text_counts, with_verdicts
from sparkvec.llm.whitening import fit_whitening, whole_vectors, with_components

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n, kinds=40):
    return " ".join(f"w{min(rng.randrange(kinds), rng.randrange(kinds))}" for _ in range(n))


# -- ranked search ------------------------------------------------------------------


def ranked(documents, items, k):
    """Every document scored for every item."""
    counts = [(i, Counter(TERM.findall((t or "").lower()))) for i, t in documents]
    lengths = [sum(c.values()) for _, c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    held = Counter(term for _, c in counts for term in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(TERM.findall((text or "").lower()))
    out = set()
    for item, terms in asked.items():
        scores = []
        for (doc, c), length in zip(counts, lengths):
            m = 50 + 50 * length * n // max(total, 1)
            score = sum(int(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)}
    return out


def test_ranked_search_equals_scoring_every_document(spark):
    rng = random.Random(5)
    documents = [(i, sentence(rng, rng.randrange(1, 60))) for i in range(400)]
    documents += [(1000 + i, documents[i][1]) for i in range(40)]  # copies tie
    documents += [(2000, None), (2001, ""), (2002, "!? \n"), (2003, sentence(rng, 30_000, 400)), (None, documents[3][1])]
    items = [(i, sentence(rng, 12)) for i in range(20)] + [(20, None), (21, ""), (22, "unseen"), (3, "w39 w38"), (None, "W1 w2")]
    rows = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS query").repartition(5)
    got = best_documents(rows, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == ranked(documents, items, 7)


@pytest.mark.parametrize(("documents", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([], [])])
def test_ranked_search_of_empty_tables(spark, documents, items):
    got = best_documents(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert got.collect() == []


# -- text outliers ------------------------------------------------------------------


def text_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a a a a", "a b c a b c", "x\ny\nx\n\n \nx", "é# 日本\x0b語 $|<>&%*", "ab c\nab c d ab c d", "r " * 4000]
    texts += [sentence(rng, rng.randrange(200), 6) for _ in range(60)] + ["\n".join(sentence(rng, 3, 3) for _ in range(30))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").selectExpr("*", "'mine' AS _counts", "0 AS n_words")
    got = with_text_counts(rows).orderBy("id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [text_counts(t) for t in texts]
    assert {r["_counts"] for r in got} == {"mine"}


def test_junk_is_far_out_though_it_is_two_fifths_of_a_source(spark):
    rng = random.Random(2)

    def prose():
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(rng.randrange(60, 200)))

    rows = [(i, "en" if i % 3 else None, "a", prose()) for i in range(900)]
    junk = {i for i in range(900) if i % 5 < 2}
    rows = [(i, lang, source, text.replace(" ", "### ") if i in junk else text) for i, lang, source, text in rows]
    rows += [(1000 + i, "fr", f"small{i}", prose()) for i in range(30)] + [(2000, "en", "a", "too short"), (2001, None, None, None)]
    counted = with_text_counts(spark.createDataFrame(rows, "id int, lang string, source string, text string")).selectExpr("*", "1 AS population", "2 AS x0", "3 AS row", "4 AS model")
    got = with_verdicts(counted, fit_populations(counted)).collect()
    assert len(got) == len(rows) and {r.x0 for r in got} == {2}
    assert {r.id for r in got if not r.kept} == junk | {2000, 2001}
    assert {r.id for r in got if r.base_failed} == {2000, 2001}


def test_outliers_of_an_empty_table(spark):
    counted = with_text_counts(spark.createDataFrame([], "id int, lang string, source string, text string"))
    assert with_verdicts(counted, fit_populations(counted)).collect() == []


# -- whitening ------------------------------------------------------------------------


def test_polar_factor_is_orthogonal():
    a = np.random.default_rng(0).standard_normal((20, 20))
    u = polar_factor(a)
    assert np.allclose(u.T @ u, np.eye(20), atol=1e-13)
    assert np.allclose(u.T @ a, (u.T @ a).T, atol=1e-12)


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0], [1.0, 1.0, 1.0], [2.0, 2.0, 1.0, 0.0], list(10.0 ** -np.arange(12)), [0.0, 0.0]])
def test_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    a = turn @ np.diag(values) @ turn.T
    found, vectors = eigenvectors((a + a.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-14)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.5] + 7
    vectors = [v.tolist() for v in data.astype(np.float32).astype(float)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900 + i, vectors[0]) for i in range(50)]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 5 + [None]), (1003, [1.0] * 5 + [float("nan")]), (1004, [float("inf")] * 6), (1005, [1.0] * 4)]
    df = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS n", "'a' AS x"))
    got = with_components(df, fit_whitening(df, components=4)).toPandas()
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * len(rows) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for component, part in got.sort_values("vec_id").groupby("component"):
        mine, theirs = part.whitened.to_numpy(), want[:, component - 1]
        assert np.allclose(mine * np.sign(mine[0] * theirs[0]), theirs, atol=1e-9)
        assert part.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert np.allclose(part.explained, values[-component] / values.sum())


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_whitening_without_variance_has_no_rows(spark, vectors):
    df = whole_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"))
    assert with_components(df, fit_whitening(df, components=4)).collect() == []
