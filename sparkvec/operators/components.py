"""Connected components of an undirected edge table, as iterated DataFrame joins.

Each round gives every vertex the smallest label among itself and its
neighbours, then jumps pointers, ``label(v) := label(label(v))``, which halves
path lengths. Labels only fall, so the loop ends: it runs until a round changes
none. Neighbour labels are combined map-side, so a hub vertex is aggregated
before its shuffle. Every round is written to the reliable checkpoint folder,
so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvec.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) where component is the smallest vertex id of its component."""
    # Both directions come from one row, so that the edges are computed once.
    ways = F.array(F.struct(F.col(src).alias("v"), F.col(dst).alias("u")), F.struct(F.col(dst).alias("v"), F.col(src).alias("u")))
    both = cut_lineage(edges.select(F.inline(ways)).distinct())
    labels = cut_lineage(both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("m", "v").alias("label")))
    while True:
        near = both.join(labels.select(F.col("v").alias("u"), "label"), "u").groupBy("v").agg(F.min("label").alias("m"))
        stepped = labels.join(near, "v").select("v", F.col("label").alias("old"), F.least("label", "m").alias("next"))
        roots = labels.select(F.col("v").alias("next"), F.col("label").alias("root"))
        jumped = cut_lineage(stepped.join(roots, "next").select("v", "old", F.least("next", "root").alias("label")))
        labels = jumped.select("v", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
