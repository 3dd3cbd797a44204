"""Groups of documents whose word shingles nearly coincide.

A join over the Jaccard similarity of shingle sets, exact at any size:

1. Equal sets are one set from here on, however many documents hold it.
2. Two sets that reach the similarity differ in at most ``d`` shingles. With
   the shingles hashed into more than ``d`` groups, some group is the same in
   both, so sets meet where a group's whole content is equal. Shingles that
   many texts hold are kept apart, so that shared passages bring nothing
   together; nearly equal texts do.
3. Sets that meet share the smallest set they met with (their hub). The sets of
   a hub go to one task, or to several block by block when they are many.
4. There, counts of hashed shingles are the points of an R-tree (`count_tree`),
   which bounds each overlap by summed coordinate minima. Only the sets of
   surviving pairs are then read again and verified, until the similar ones
   are connected.
5. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.llm.count_tree import AXES, CountTree, count_vectors, spanning_links
from sparkvec.llm.shared import binaries, map_batches, prepare_workers, runs, SetFilter, set_filter, unused, written
from sparkvec.llm.spans import NON_BLANK, Shingles, mix, shingle_sets
from sparkvec.operators.components import connected_components

#: Shingles that one side of a comparing task holds at most (8 bytes each), unless one set has more.
BLOCK_SHINGLES = 1 << 20

_U = np.uint64


def _bands() -> np.ndarray:
    """Size bands: documents of one band use the same number of groups."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 3 // 2 + 1)
    return np.array(edges)


BANDS = _bands()


def set_keys(sets: Shingles) -> np.ndarray:
    """One hash for each whole set; zero for the empty set."""
    total = np.zeros(len(sets.hashes) + 1, _U)
    np.cumsum(mix(sets.hashes), out=total[1:])
    return np.where(sets.counts > 0, mix(total[sets.bounds[1:]] - total[sets.bounds[:-1]] + sets.counts.astype(_U)), _U(0))


def _visits(hashes: np.ndarray, bounds: np.ndarray, rows: np.ndarray, bands: np.ndarray, percent: int, salt: int, empties: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell) of the groups of ``rows``, and the rows with more than the spare number of empty groups.

    Only with ``empties`` do these rows visit the cells of their empty groups.
    """
    differing = (100 - percent) * (2 * BANDS[bands + 1] - 2) // (100 + percent)
    rows, bands, differing = (x[differing > 0] for x in (rows, bands, differing))
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, _U), rows
    spare = 1 + differing // 8
    groups = differing + 1 + spare
    n = np.diff(bounds)[rows]
    hashes = hashes[np.repeat(bounds[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    first_group = np.cumsum(groups) - groups
    # Hashes ascend within a set, so the groups, ranges of hashes, are runs.
    group = ((hashes >> _U(32)) * np.repeat(groups.astype(_U), n) >> _U(32)).astype(np.int64) + np.repeat(first_group, n)
    counts = np.bincount(group, minlength=groups.sum())
    ends = np.cumsum(counts)
    total = np.zeros(len(hashes) + 1, _U)
    np.cumsum(mix(hashes), out=total[1:])
    row = np.repeat(np.arange(len(rows)), groups)
    place = (np.arange(len(row)) - first_group[row] + (bands[row] << 40) + (salt << 50)).astype(_U)
    cells = mix(mix(total[ends] - total[ends - counts] + counts.astype(_U)) + mix(place + _U(1)))
    sparse = np.bincount(row[counts == 0], minlength=len(rows)) > spare
    visited = (counts > 0) | (sparse[row] if empties else False)
    return rows[row[visited]], cells[visited], rows[sparse]


def group_cells(sets: Shingles, percent: int, common: SetFilter) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell): the places where a set meets every other that may be similar.

    A pair meets in the band of its larger set, so a set also visits the band
    of the largest set that it can be similar to. Of more groups than can
    differ, some are equal; two exceptions keep unrelated sets apart. Common
    shingles form one group of their own, which is never visited, so a shared
    passage brings no sets together. Empty groups aren't visited either; there
    are spare groups to make up for that. A set with more empty groups than
    these also visits the cells of a second grouping, of all its shingles.
    """
    rare = ~common.may_hold(sets.hashes)
    rare_bounds = np.concatenate([[0], np.cumsum(rare)])[sets.bounds]
    rare_hashes = sets.hashes[rare]
    sizes = sets.counts
    own, most = (np.searchsorted(BANDS, x, side="right") - 1 for x in (sizes, sizes * 100 // percent))
    found = []
    for band_of, chosen in ((own, sizes > 0), (most, (most != own) & (sizes > 0))):
        rows = np.flatnonzero(chosen)
        *visits, sparse = _visits(rare_hashes, rare_bounds, rows, band_of[rows], percent, 0, False)
        found += [visits, _visits(sets.hashes, sets.bounds, sparse, band_of[sparse], percent, 1, True)[:2]]
    rows, cells = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(rows, kind="stable")
    return rows[order], cells[order]


def common_shingles(texts: DataFrame, words: int, least: int = 20) -> SetFilter:
    """A filter over shingles that many texts hold.

    Shingles of fewer than three texts of a batch are not counted there. What
    the filter holds decides only how much work is saved, not what is found.
    """

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [sets.hashes for sets in shingle_sets(batch.column("text"), words, NON_BLANK)]
        hashes, n = np.unique(np.concatenate(found) if found else np.zeros(0, _U), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes[n > 2].view(np.int64)), pa.array(n[n > 2])], ["shingle", "n"])

    counts = map_batches(texts.select("text"), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return set_filter(written(counts.where(F.col("n") >= least).select("shingle"), "common-shingles"))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _with_partners(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rows whose counts allow a similar set in their run of equal (hub, left, right)."""
    for table in runs(batches, ["hub", "left", "right"]):
        _, first = np.unique(table["set_key"].to_numpy(), return_index=True)
        if len(first) < 2:
            continue
        table = table.take(first)
        points = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).reshape(-1, AXES)
        across = table["left"][0] != table["right"][0]
        kept = CountTree(points, percent).with_partners(table["side"].to_numpy(), across)
        yield from table.take(pa.array(kept)).drop_columns("counts").to_batches()


def _link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (hub, left, right)."""
    for table in runs(batches, ["hub", "left", "right"]):
        keys, first = np.unique(table["set_key"].to_numpy(), return_index=True)
        if len(keys) < 2:
            continue
        table = table.take(first)
        lists = table["shingles"].combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        across = table["left"][0] != table["right"][0]
        links = spanning_links(lists.flatten().to_numpy().view(_U), bounds, percent, table["side"].to_numpy(), across)
        found = np.array(list(links), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(keys[found[:, 0]]), pa.array(keys[found[:, 1]])], ["src", "dst"])


def near_copies(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90,
) -> DataFrame:
    """One row for each document: ``doc_id, row_key, n_shingles, component_id``.

    Documents are similar when their sets of ``words``-word shingles share
    ``percent`` of their union. Words are runs of non-blank characters, with
    A-Z in lower case. A text with fewer words is one shingle; one without any,
    or null, is similar to nothing. ``component_id`` is the smallest id that
    links reach, the document's own included, and null only where all of these
    are null. ``row_key`` is a hash of id and text; repeated rows share it.
    Other columns of ``documents`` are not read.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))

    common = documents.sparkSession.sparkContext.broadcast(common_shingles(texts, words))

    def describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for sets in shingle_sets(batch.column("text"), words, NON_BLANK):
            n = len(sets.counts)
            rows, cells = group_cells(sets, percent, common.value)
            own = batch.slice(sets.first_row, n)
            points = count_vectors(sets.hashes, sets.bounds).ravel()
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("row_key"), pa.array(sets.counts), pa.array(set_keys(sets).view(np.int64)),
                 _lists(cells, np.searchsorted(rows, np.arange(n + 1))), binaries(points.view(np.uint8), np.arange(n + 1) * 4 * AXES)],
                ["doc_id", "row_key", "n_shingles", "set_key", "cells", "counts"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = written(
        map_batches(texts, describe, f"doc_id {id_type}, row_key long, n_shingles long, set_key long, cells array<long>, counts binary"), "shingle-groups")
    filled = described.where("n_shingles > 0")
    sets = written(filled.groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")), "shingle-sets")

    meetings = written(
        filled.select("set_key", F.explode("cells").alias("cell")).groupBy("cell")
        .agg(F.min("set_key").alias("hub"), F.max("set_key").alias("other")).where("hub != other").select("cell", "hub"), "meetings")
    occupied = documents.sparkSession.sparkContext.broadcast(set_filter(meetings.select("cell")))

    def visits(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = batch.column("cells")
        cells = lists.flatten()
        keep = occupied.value.may_hold(cells.to_numpy())
        keys = np.repeat(batch.column("set_key").to_numpy(), lists.value_lengths().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(keys[keep]), pa.array(cells.to_numpy()[keep])], ["set_key", "cell"])

    met = map_batches(filled.select("set_key", "cells"), visits, "set_key long, cell long")
    members = written(
        met.join(meetings, "cell").select("hub", "set_key").distinct().join(sets.select("set_key", "row_key", "n"), "set_key"), "hub-members")

    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    placed = (
        members.join(blocks, "hub").withColumn("side", side).withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("row_key", "set_key", "hub", "side", F.least("side", "facing").alias("left"), F.greatest("side", "facing").alias("right")))

    by_task = ["hub", "left", "right"]
    columns = "row_key long, set_key long, hub long, side int, left int, right int"
    prepare_workers(documents.sparkSession)
    pointed = placed.join(described.where("n_shingles > 0").select("row_key", "counts"), "row_key").repartition(*by_task).sortWithinPartitions(*by_task)
    paired = written(pointed.mapInArrow(lambda batches: _with_partners(batches, percent), columns), "possible-copies")
    wanted = documents.sparkSession.sparkContext.broadcast(set_filter(paired.select("row_key").distinct()))

    def reread(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.filter(pa.array(wanted.value.may_hold(batch.column("row_key").to_numpy())))
        for found in shingle_sets(batch.column("text"), words, NON_BLANK):
            keys = batch.column("row_key").slice(found.first_row, len(found.counts))
            yield pa.RecordBatch.from_arrays([keys, _lists(found.hashes, found.bounds)], ["row_key", "shingles"])

    shingles = map_batches(texts.select("row_key", "text"), reread, "row_key long, shingles array<long>")
    links = (
        shingles.join(paired, "row_key").select(*by_task, "side", "set_key", "shingles").repartition(*by_task).sortWithinPartitions(*by_task)
        .mapInArrow(lambda batches: _link(batches, percent), "src long, dst long"))
    groups = connected_components(written(links, "copy-links")).select(F.col("vertex").alias("set_key"), F.col("component").alias("root"))

    named = sets.select("set_key", "doc_id").join(groups, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    first = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(first, "root").select("set_key", "component_id")
    return described.join(written(labels, "copy-groups"), "set_key", "left").select(
        "doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each_group(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without near copies: the row with the smallest id of each group stays.

    Repeated rows count as copies. Rows without words stay, repeated or not, as
    they are similar to nothing. Among rows of one id, the smallest ``row_key`` stays.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    found = written(near_copies(documents, **options), "near-copies")
    wordless = F.col("n_shingles") == 0
    first = found.where(~wordless).groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    key, once, place = (unused(name, documents.columns) for name in ("_key", "_once", "_copy"))
    keep = first.select(F.col("first.row_key").alias(key), F.lit(True).alias(once)).unionByName(
        found.where(wordless).select(F.col("row_key").alias(key), F.lit(False).alias(once)).distinct())
    # The join has brought the rows of a key together and sorted them, so this moves no row again.
    copy = F.row_number().over(Window.partitionBy(key).orderBy(key))
    kept = documents.withColumn(key, F.xxhash64(id_col, text_col)).join(keep, key).withColumn(place, copy)
    return kept.where((F.col(place) == 1) | ~F.col(once)).select(*documents.columns)
