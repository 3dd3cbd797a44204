"""Precision and recall by minimum similarity."""

import shutil

from sparkvec.plans.request_jobs import SIMILARITY_FLOOR_CURVE_SQL, similarity_floor_curve
from sparkvec.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck


def test_equals_counting_at_every_floor(spark, odd_dir):
    assert_same(similarity_floor_curve(spark, odd_dir), duck(odd_dir, SIMILARITY_FLOOR_CURVE_SQL), ["floor_percent"], 1e-12)


def test_every_floor_has_a_row_without_judgments(spark, sf0001, tmp_path):
    for name in ("articles", "search_requests"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    spark.createDataFrame([], SCHEMAS["pair_judgments"]).write.parquet(str(tmp_path / "pair_judgments.parquet"))
    got = similarity_floor_curve(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(percent, 0, 0, None, None) for percent in range(0, 100, 5)]
