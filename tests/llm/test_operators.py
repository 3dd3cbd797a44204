"""The corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sparkvec.llm.bpe_sql import parse_ranks, token_digests
from sparkvec.llm.direct_codes import DirectCodes
from sparkvec.llm.near_copies import near_copies, one_of_each_group
from sparkvec.llm.near_vectors import near_vectors
from sparkvec.llm.neighbour_vote import fit_votes, with_votes
from sparkvec.llm.offending_sentences import fit_sentences, with_sentence_scores
from sparkvec.llm.personal_data import personal_data, personal_data_digests
from sparkvec.llm.site_lines import without_boilerplate
from sparkvec.llm.token_store import stored_documents, token_at, write_token_store
from sparkvec.llm.url_models import judge_urls
from sparkvec.llm.winnowing import benchmark_hits, without_benchmark
from sparkvec.session import work_folder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", "  ", "don't'll 'tis\n\n é\U0001F600 x", "a" * 3000, "tab\t\tend  ", "日本語 текст ½", "=" * 500]
DOCS = "doc_id long, text string, source string"


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("alpha beta gamma delta omega sigma kappa".split()) + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Originals, edited copies, repeated rows and odd texts."""
    rows = []
    for base in range(12):
        text = words(80 + 10 * base, base)
        for copy in range(4):
            edited = list(text)
            for at in range(0, copy * 2):
                edited[at * 9] = "edited"
            rows.append((len(rows), " ".join(edited), f"s{base % 2}"))
    rows += [(100 + i, t, None) for i, t in enumerate(ODD)] + [rows[0], (None, "no id here", "s0")]
    return rows, spark.createDataFrame(rows, DOCS).repartition(3)


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_near_copies_equal_brute_force(documents):
    rows, df = documents
    sets = {}
    for key, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {k: k for k in sets if k is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(df).collect()}
    assert got == {k: (len(s), group.get(k)) for k, s in sets.items()}


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (2, "a b c d", None), (3, None, None), (3, None, None), (None, "z z z z", None)]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, _x string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[3], rows[4], rows[5]]))


def test_benchmark_passages(spark, documents):
    rows, df = documents
    items = [(1, " ".join(words(80, 0)[20:45])), (2, "no id"), (3, None), (1, " ".join(words(80, 0)[20:45])), (10, "Unseen words only")]
    found = {r["doc_id"]: r for r in benchmark_hits(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (found[0]["n_hit"], found[0]["n_items"], found[0]["items_sha256"]) == (25, 1, hashlib.sha256(b"1").hexdigest())
    assert found[None]["n_hit"] == 2 and not found[20]["contaminated"] and found[100]["n_words"] == 0
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert without_benchmark(df, nothing).count() == len(rows)


def test_near_vectors_with_odd_values(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal(16)
    vectors = [base + rng.standard_normal(16) * s for s in (0, 0.05, 0.1, 0.2)] + [base * 3]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    rows += [(10, None, 1), (11, [0.0] * 16, 1), (12, [float("nan")] * 16, 1), (13, rows[0][1], None), (14, rows[0][1], 2), (15, rows[0][1], 1)]
    usable = {i: np.array(v) for i, v, g in rows if g == 1 and v and np.isfinite(v).all() and any(v)}
    close = lambda a, b: a @ b >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b)
    want = {i: sum(close(usable[i], usable[j]) for j in usable if j != i) if i in usable else 0 for i, _, _ in rows}
    got = {r["vec_id"]: r["n_links"] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == want


def test_byte_pairs_equal_the_library_and_decode(spark, documents):
    tiktoken = pytest.importorskip("tiktoken")
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=parse_ranks(file.read()), special_tokens={})
    rows, df = documents
    got = {r["doc_id"]: tuple(r)[1:] for r in token_digests(df, path).collect()}
    for key, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), (text or "").encode())]
        assert got[key] == (len(ids), *digests)


def test_token_store_round_trip(spark, documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows, df = documents
    store = work_folder(spark, "test-store")
    write_token_store(df, path, store)
    everything, want = [], []
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((key, len(everything), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        everything += ids
    assert sorted(map(tuple, stored_documents(spark, store).collect()), key=lambda r: r[1]) == want
    assert all(token_at(spark, store, at) == everything[at] for at in (0, 777, len(everything) - 1))


def test_direct_codes_give_any_integer():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1] * 300, np.uint32)
    codes = DirectCodes.from_bytes(DirectCodes.encode(values).to_bytes())
    assert (codes.decode() == values).all() and all(codes[i] == values[i] for i in range(len(values)))
    assert len(DirectCodes.from_bytes(DirectCodes.encode(values[:0]).to_bytes())) == 0


def test_personal_data_positions(spark):
    # Made-up addresses and numbers.
    text = "é\U0001F600 a@b.co%x@d.ef 1.2.3.4 999.1.1.1 x 4111 1111 1111 1111, +1 (234) 555-6677"
    rows = personal_data_digests(spark.createDataFrame([(1, text), (2, None), (3, "1" * 5000)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0]["spans"] == "email:3:9,email:9:16,ip:17:24,card:37:56,phone:58:75"
    assert tuple(rows[1])[1:5] == tuple(rows[2])[1:5] == (0, 0, 0, 0)


def test_identifiers_learned_from_context(spark):
    # Made-up numbers and addresses.
    long = "k" * 70
    rows = [f"call +1 (234) 555-{i:04} or mail a{i:04}@b.com {long}@{i:04}.org" for i in range(40)]
    asked = {"see (017) 555-7713 (018) 555-7714 now": ["(017) 555-7713", "(018) 555-7714"]}
    rows += [f"pay {'w' * 50} +44 20 79 46 {i:02} 17, +44 20 79 46 {i:02} 18" for i in range(40)]
    asked["ring 20 79 46 55 19, 20 79 46 55 20."] = ["20 79 46 55 19", "20 79 46 55 20"]
    rows += [f"id 200.0.0.{i}/{long}" for i in range(10, 50)]
    asked[f"id 300.0.0.10/{long}"] = [f"300.0.0.10/{long}"]
    texts = [*rows, *asked]
    found = {r["doc_id"]: r["learned"] for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {t: [t[x["start"] : x["end"]] for x in found[i]] for i, t in enumerate(texts) if t in asked} == asked


def test_urls(spark):
    urls = ["https://A.Example.org/es/1?q", "http://x.org/", "http://x.org", None, "no scheme", "http://b.com/fr/2#t", "http://b.com/de/", "http://c.net/a"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["example.org/es/", "org/", None, None, None, "com/fr/", "com/de/", None]
    assert (rows[0]["host"], rows[0]["path"], rows[0]["verdict"]) == ("a.example.org", "/es/1", "block")
    assert all(r["verdict"] in ("allow", "block") for r in rows)


def test_site_lines(spark):
    rows = [(i, f"own text {i}\n Menu \n", "big") for i in range(20)] + [(50, "Menu\nother", "small"), (51, None, None)]
    got = {r["doc_id"]: (r["text"], r["dropped"]) for r in without_boilerplate(spark.createDataFrame(rows, DOCS), dropped_col="dropped").collect()}
    assert got[3] == ("own text 3\n", 1) and got[50] == ("Menu\nother", 0) and got[51] == (None, 0)


def test_site_lines_of_one_section_and_of_a_small_site(spark):
    rows = [(i, f"own text {i}" + "\nSection menu" * (i % 40 == 0) + "\nquoted twice" * (i < 2), "large") for i in range(400)]
    rows += [(1000 + i, f"small text {i}\nFooter", "small") for i in range(4)]
    got = {r["doc_id"]: r["text"] for r in without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: text.replace("\nSection menu", "").replace("\nFooter", "") for i, text, _ in rows}


def test_classifiers_on_held_out_rows(spark):
    # Made-up texts: marks between words are the bad ones, "vile" the offending word.
    rows, labels = [], []
    for i in range(300):
        text = words(40, i)
        if i % 3 == 0:
            text = [w + "%%%" for w in text]
        if i % 5 == 0:
            text[i % 40] = "vile"
        rows.append((i, " ".join(text) + ".", "s"))
        labels.append((i, int(i % 3 != 0), int(i % 5 == 0)))
    df = spark.createDataFrame([*rows, (900, None, "s"), (901, "", "s")], DOCS)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = known["doc_id"] < 200
    quality = {r["doc_id"]: r["score"] for r in with_votes(df, fit_votes(df, known, label_col="quality", learn=learn)).collect()}
    toxic = {r["doc_id"]: r for r in with_sentence_scores(df, fit_sentences(df, known, label_col="toxic", learn=learn)).collect()}
    assert all((quality[i] >= 0.3) == (i % 3 != 0) for i in range(200, 300))
    assert all((toxic[i]["score"] >= 0.7) == (i % 5 == 0) for i in range(200, 300))
    span = toxic[205]["offending"][0]
    assert "vile" in rows[205][1][span["start"] : span["end"]]
    assert 0 <= quality[900] == quality[901] <= 1 and not toxic[900]["offending"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_copies(none).count() == personal_data_digests(none).count() == without_boilerplate(none).count() == 0
    assert benchmark_hits(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_words_stay_within_their_rows():
    from sparkvec.llm.spans import NON_BLANK, split_words

    counts = [n for part in split_words(pa.array(["ab", "cd", None, "", " e f "]), NON_BLANK) for n in part.counts]
    assert counts == [1, 1, 0, 0, 2]
