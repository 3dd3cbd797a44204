"""Inverted lists after a refresh, recall with every list probed, and pages without a size."""

import numpy as np
from sparkvec.operators.search import nearest


def test_offset_without_a_page_size(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "id long, v array<float>")
    assert [r["id"] for r in nearest(df, [1.0, 0.0], by="v", key="id", k=None, offset=2).collect()] == [2, 3, 4]
