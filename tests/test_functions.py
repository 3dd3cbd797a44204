"""Distance functions, vector transforms and search rules on small tables built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkvec.functions import bits as B
from sparkvec.functions import dense as D
from sparkvec.functions import sparse as S
from sparkvec.functions.metrics import metric_from_text, resolve_metric
from sparkvec.operators.columns import resolve_column, tag_vector
from sparkvec.operators.search import nearest, similar_to, within_distance

EDGE_ROWS = [
    (1, [1.0, 0.0, 0.0]),
    (2, [0.0, 1.0, 0.0]),
    (3, [1.0, 1.0, 0.0]),
    (4, [-1.0, 0.0, 0.0]),
    (5, [2.0, 0.0, 0.0]),
    (6, [0.0, 0.0, 0.0]),
    (7, None),
    (8, [3.0, 4.0, 0.0]),
]
Q = [1.0, 0.0, 0.0]


@pytest.fixture(scope="module")
def edge(spark):
    df = spark.createDataFrame(EDGE_ROWS, "id int, embedding array<float>")
    return tag_vector(df, "embedding", "dense", 3)


def ids(df):
    return [r["id"] for r in df.collect()]


def test_distances_match_hand_values(edge):
    q = D.literal(Q)
    rows = {r["id"]: r for r in edge.select(
        "id", D.cosine_distance("embedding", q).alias("cos"), D.l2_distance("embedding", q).alias("l2"),
        D.negative_inner_product("embedding", q).alias("ip"), D.l1_distance("embedding", q).alias("l1"),
    ).collect()}
    assert rows[3]["cos"] == pytest.approx(0.292893, abs=1e-6)
    assert rows[8]["cos"] == pytest.approx(0.4, abs=1e-12)
    assert rows[8]["l2"] == pytest.approx(4.472136, abs=1e-6)
    assert rows[8]["ip"] == -3.0 and rows[8]["l1"] == 6.0
    assert rows[6]["cos"] is None and rows[6]["l2"] == 1.0
    assert all(rows[7][c] is None for c in ("cos", "l2", "ip", "l1"))
    # A zero product is written as 0.0, never -0.0.
    assert math.copysign(1.0, rows[2]["ip"]) == 1.0


def test_ranking_rules(edge):
    assert ids(nearest(edge, Q, key="id", k=10, select=["id"])) == [1, 5, 3, 8, 2, 4, 6, 7]
    assert ids(nearest(edge, Q, key="id", offset=2, k=3, select=["id"])) == [3, 8, 2]
    assert ids(within_distance(edge, Q, max_distance=1.0, metric="l2", key="id", select=["id"])) == [1]
    assert ids(nearest(edge, Q, key="id", min_similarity=0.0, select=["id"])) == [1, 5, 3, 8, 2]
    assert ids(nearest(edge, Q, key="id", metric="innerProduct", k=3, select=["id"])) == [8, 5, 1]
    assert ids(nearest(edge, Q, key="id", k=0, select=["id"])) == []


def test_pages_concatenate(edge):
    full = ids(nearest(edge, Q, key="id", k=8, select=["id"]))
    pages = sum((ids(nearest(edge, Q, key="id", offset=o, k=3, select=["id"])) for o in (0, 3, 6)), [])
    assert pages == full


def test_similar_to_excludes_source_and_handles_missing(edge):
    assert ids(similar_to(edge, {"id": 1}, key="id", k=2, select=["id"])) == [5, 3]
    assert ids(similar_to(edge, {"id": 99}, key="id", select=["id"])) == []
    assert ids(similar_to(edge, {"id": 7}, key="id", select=["id"])) == []


def test_misuse_is_refused(spark, edge):
    with pytest.raises(ValueError):
        nearest(edge, [1.0, float("nan"), 3.0])
    with pytest.raises(ValueError):
        nearest(edge, [1.0, 0.0])
    with pytest.raises(ValueError):
        nearest(edge, Q, metric="hamming")
    with pytest.raises(ValueError):
        nearest(edge, Q, metric="l2", include_similarity=True)
    with pytest.raises(ValueError):
        within_distance(edge, Q, max_distance=None)
    users = spark.createDataFrame([("ann",)], "name string")
    with pytest.raises(ValueError):
        resolve_column(users, None)
    with pytest.raises(ValueError):
        resolve_column(edge.withColumn("title", F.lit("x")), "title")
    with pytest.raises(ValueError):
        similar_to(edge, {})


def test_metric_names():
    assert resolve_metric(None) == "cosine"
    assert resolve_metric(" INNERPRODUCT ") == "innerProduct"
    with pytest.raises(ValueError):
        resolve_metric("cosine", "bit")
    with pytest.raises(ValueError):
        resolve_metric("inner_product")


def test_metric_from_text(spark):
    rows = spark.createDataFrame([(" Cosine",), ("L2",), ("inner_product",), (None,), ("innerProduct",)], "m string")
    got = [r[0] for r in rows.select(metric_from_text(F.col("m"))).collect()]
    assert got == ["cosine", "l2", None, None, "innerProduct"]


def test_sparse_examples(spark):
    df = spark.createDataFrame([([1, 3, 5], [1.0, 2.0, 3.0])], "indices array<int>, values array<float>")
    a, b = S.Sparse("indices", "values"), S.Sparse.literal({1: 1.0, 2: 1.0})
    r = df.select(S.sparse_dot(a, b).alias("dot"), S.sparse_l1_distance(a, b).alias("l1"),
                  S.sparse_l2_distance(a, b).alias("l2"), S.sparse_cosine_distance(a, b).alias("cos")).first()
    assert r["dot"] == 1.0 and r["l1"] == 6.0
    assert r["l2"] == pytest.approx(3.741657, abs=1e-6)
    assert r["cos"] == pytest.approx(0.811018, abs=1e-6)


def test_sparse_equals_dense(spark):
    rng = np.random.default_rng(3)
    dense = rng.standard_normal((20, 12)).astype(np.float32)
    dense[rng.random((20, 12)) < 0.6] = 0.0
    q = rng.standard_normal(12).astype(np.float32)
    q[[1, 4, 7]] = 0.0
    rows = []
    for i, v in enumerate(dense):
        nz = np.flatnonzero(v)
        rows.append((i, [float(x) for x in v], [int(j + 1) for j in nz], [float(v[j]) for j in nz]))
    df = spark.createDataFrame(rows, "id int, d array<float>, indices array<int>, values array<float>")
    qs = S.Sparse.literal({j + 1: float(q[j]) for j in np.flatnonzero(q)})
    a = S.Sparse("indices", "values")
    ql = D.literal([float(x) for x in q])
    got = df.select(
        "id",
        S.sparse_l2_distance(a, qs).alias("sl2"), D.l2_distance("d", ql).alias("dl2"),
        S.sparse_l1_distance(a, qs).alias("sl1"), D.l1_distance("d", ql).alias("dl1"),
        S.sparse_dot(a, qs).alias("sdot"), D.dot("d", ql).alias("ddot"),
    ).collect()
    for r in got:
        assert r["sl2"] == r["dl2"] and r["sl1"] == r["dl1"] and r["sdot"] == r["ddot"]


def test_bits(spark):
    df = spark.createDataFrame([("1100", "1010"), ("0000", "0000"), ("1" * 65, "0" * 65)], "a string, b string")
    got = df.select(
        B.hamming_distance(B.pack_bits("a", 65), B.pack_bits("b", 65)).alias("h"),
        B.jaccard_distance(B.pack_bits("a", 65), B.pack_bits("b", 65)).alias("j"),
    ).collect()
    assert got[0]["h"] == 2 and got[0]["j"] == pytest.approx(0.666667, abs=1e-6)
    assert got[1]["h"] == 0 and got[1]["j"] == 1.0
    assert got[2]["h"] == 65


def test_bits_round_trip_and_reasons(spark):
    rng = np.random.default_rng(5)
    strings = ["".join(rng.choice(["0", "1"], 256)) for _ in range(20)] + ["1" * 256, "0" * 256]
    df = spark.createDataFrame([(s,) for s in strings], "bits string")
    back = [r[0] for r in df.select(B.unpack_bits(B.pack_bits("bits", 256), 256)).collect()]
    assert back == strings
    assert B.python_words("1" * 64) == [-1]
    # Malformed fingerprints made up for the test: missing, too short, a stray character, padded.
    odd = spark.createDataFrame([(None,), ("01" * 64,), ("0" * 255 + "2",), ("  " + "1" * 256 + "\n",)], "bits string")
    assert [r[0] for r in odd.select(B.bits_reason("bits", 256)).collect()] == ["null", "length", "character", None]


def test_half_rounding(spark):
    df = spark.createDataFrame([([0.1, 2049.0, 65504.0, 1e-8, -0.0, 65520.0],)], "v array<float>")
    out = df.select(D.round_half("v").alias("h")).first()["h"]
    assert out[:4] == [0.0999755859375, 2048.0, 65504.0, 0.0]
    assert math.copysign(1.0, out[4]) == -1.0
    assert out[5] == 65536.0
    fits = df.select(D.fits_half(D.round_half("v"))).first()[0]
    assert fits is False


def test_half_rounding_matches_numpy(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.standard_normal(500) * 10.0 ** rng.integers(-9, 5, 500), [6.1e-5, 5.96e-8, 3e-8]])
    vals = vals.astype(np.float32)
    df = spark.createDataFrame([([float(x) for x in vals],)], "v array<float>")
    got = np.array(df.select(D.round_half("v")).first()[0], dtype=np.float32)
    want = vals.astype(np.float16).astype(np.float32)
    ok = np.isfinite(want)
    assert np.array_equal(got[ok], want[ok])


def test_vector_transforms(spark):
    df = spark.createDataFrame([([3.0, 4.0], [1.0, 2.0]), ([0.0, 0.0], [1.0, 1.0])], "a array<float>, b array<float>")
    r = df.select(D.add("a", "b").alias("s"), D.subtract("a", "b").alias("d"), D.multiply("a", "b").alias("m"),
                  D.concat("a", "b").alias("c"), D.normalize("a").alias("n"), D.norm("a").alias("l"),
                  D.dimensions(D.concat("a", "b")).alias("k"),
                  D.binary_quantize_text("a").alias("q")).collect()
    assert r[0]["s"] == [4.0, 6.0] and r[0]["d"] == [2.0, 2.0] and r[0]["m"] == [3.0, 8.0]
    assert r[0]["c"] == [3.0, 4.0, 1.0, 2.0] and r[0]["k"] == 4
    assert r[0]["n"] == pytest.approx([0.6, 0.8]) and r[0]["l"] == 5.0
    assert r[1]["n"] == [0.0, 0.0] and r[1]["q"] == "00"
    q = spark.createDataFrame([([0.5, 0.0, -0.5],)], "v array<float>").select(D.binary_quantize_text("v")).first()[0]
    assert q == "100"
    with pytest.raises(ValueError):
        D.subvector("a", 0, 2)


def test_validation_reasons(spark):
    rows = [([1.0, 2.0],), (None,), ([1.0],), ([1.0, None],), ([1.0, float("nan")],), ([float("inf"), 1.0],), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    got = [r[0] for r in df.select(D.invalid_reason("v", 2)).collect()]
    assert got == [None, "null", "dimensions", "null_element", "not_finite", "not_finite", "dimensions"]
    assert [r[0] for r in df.select(D.is_valid("v", 2)).collect()] == [True] + [False] * 6


def test_latest_version_decides_filters_and_vectors(spark):
    # A change feed made up for the test: article 1 moves from tenant 7 to tenant 8 in version 2.
    rows = [
        (1, 1, 7, [1.0, 0.0, 0.0]),
        (1, 2, 8, [0.0, 1.0, 0.0]),
        (2, 1, 7, [0.8, 0.6, 0.0]),
        (2, 1, 7, [0.8, 0.6, 0.0]),
        (3, 3, 7, None),
    ]
    df = tag_vector(spark.createDataFrame(rows, "id int, version int, tenant int, embedding array<float>"),
                    "embedding", "dense", 3)
    got = nearest(df, Q, key="id", select=["id"], where=F.col("tenant") == 7, latest=("id", "version")).collect()
    assert [r["id"] for r in got] == [2, 3]
    assert got[1]["distance"] is None
    moved = nearest(df, Q, key="id", select=["id"], latest=("id", "version")).collect()
    assert [(r["id"], round(r["distance"], 6)) for r in moved[:2]] == [(2, 0.2), (1, 1.0)]
    assert ids(similar_to(df, {"id": 2}, key="id", select=["id"], latest=("id", "version"))) == [1, 3]


def test_connected_components_on_chains(spark):
    from sparkvec.operators.components import connected_components

    chain = [(i, i + 1) for i in range(100, 140)]
    edges = chain + [(7, 3), (3, 9), (50, 60), (60, 50)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert {v: got[v] for v in (100, 120, 140)} == {100: 100, 120: 100, 140: 100}
    assert {got[3], got[7], got[9]} == {3}
    assert got[50] == got[60] == 50
    assert len(got) == 41 + 3 + 2


def test_inner_product_radius_is_a_dot_product_floor(edge):
    # Dot products with [1, 0, 0]: id 1 -> 1, 3 -> 1, 5 -> 2, 8 -> 3; a radius of -1.5 keeps dot > 1.5.
    got = ids(within_distance(edge, Q, max_distance=-1.5, metric="innerProduct", key="id", select=["id"]))
    assert got == [8, 5]
    assert ids(within_distance(edge, Q, max_distance=0.0, metric="cosine", key="id", select=["id"])) == []
