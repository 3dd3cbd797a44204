"""Streaming jobs end where the batch jobs end, whatever the batches and restarts."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkvec.plans import feed_jobs as FJ
from sparkvec.plans import request_jobs as R
from sparkvec.plans import stream_jobs as SJ
from sparkvec.session import work_folder
from sparkvec.sources.tables import read_table
from sparkvec.streaming import requests as SR


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split(src: str, dst_dir: str, name: str, parts: int, replay: int = 0, order: str | None = None) -> list[str]:
    """Cut a table into ``parts`` files in arrival order; optionally append a file re-delivering rows."""
    t = pq.read_table(src)
    if order:
        t = t.sort_by(order)
    os.makedirs(dst_dir, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    if replay:
        path = os.path.join(dst_dir, f"{name}-{parts:03d}.parquet")
        pq.write_table(t.slice(0, replay), path)
        paths.append(path)
    return paths


def test_search_stream_equals_batch(spark, sf001):
    assert rows(SJ.stream_search_requests(spark, sf001)) == rows(R.answer_search_requests(spark, sf001))


def test_similar_stream_equals_batch(spark, sf001):
    assert rows(SJ.stream_similar_requests(spark, sf001)) == rows(R.answer_similar_requests(spark, sf001))


def test_ingest_stream_equals_batch(spark, sf001):
    assert rows(SJ.stream_article_ingest(spark, sf001)) == rows(FJ.merge_article_changes(spark, sf001))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sparkvec-stream-test-")


def test_search_stream_restart_and_replays(spark, odd_dir, scratch):
    req_dir = os.path.join(scratch, "requests")
    staged = os.path.join(scratch, "staged-requests")
    files = _split(os.path.join(odd_dir, "search_requests.parquet"), staged, "requests", 3, replay=10,
                   order="received_at")
    os.makedirs(req_dir)
    os.rename(files[0], os.path.join(req_dir, os.path.basename(files[0])))
    tenants = read_table(spark, odd_dir, "tenants")
    corpus = FJ.merge_article_changes(spark, odd_dir)
    root = work_folder(spark, "requests-test")
    SR.run_search_stream(spark, req_dir, tenants, corpus, root, max_files_per_trigger=1)
    for f in files[1:]:
        os.rename(f, os.path.join(req_dir, os.path.basename(f)))
    SR.run_search_stream(spark, req_dir, tenants, corpus, root, max_files_per_trigger=1)
    assert rows(SR.search_answers(spark, root)) == rows(R.answer_search_requests(spark, odd_dir))


@pytest.mark.parametrize("backwards", [False, True])
def test_earlier_copies_replace_and_withdraw_answers(spark, odd_dir, scratch, backwards):
    """Copies that differ (made up for the test), in several files and with a restart, in either order of receipt."""
    logged = pq.read_table(os.path.join(odd_dir, "search_requests.parquet")).to_pylist()
    answered = {r.request_id for r in R.answer_search_requests(spark, odd_dir).collect()}
    once = list({r["request_id"]: r for r in logged if r["request_id"] in answered}.values())
    second = dt.timedelta(seconds=1)
    shorter = [r | {"k": 1, "received_at": r["received_at"] - 100000 * second} for r in once[::2]]
    invalid = [r | {"query_vector": None, "received_at": r["received_at"] - 200000 * second} for r in once[::3]]
    files = [once, shorter, invalid][:: -1 if backwards else 1]
    schema = pq.read_schema(os.path.join(odd_dir, "search_requests.parquet"))
    whole, arriving = os.path.join(scratch, "whole"), os.path.join(scratch, "arriving")
    os.makedirs(whole)
    os.makedirs(arriving)
    pq.write_table(pa.Table.from_pylist([r for f in files for r in f], schema), os.path.join(whole, "search_requests.parquet"))
    tenants, corpus, root = read_table(spark, odd_dir, "tenants"), FJ.merge_article_changes(spark, odd_dir), work_folder(spark, "replace-test")
    for n, part in enumerate(files):
        pq.write_table(pa.Table.from_pylist(part, schema), os.path.join(arriving, f"{n}.parquet"))
        if n:
            SR.run_search_stream(spark, arriving, tenants, corpus, root, max_files_per_trigger=1)
    checked = R.checked_search_requests(read_table(spark, whole, "search_requests"), tenants)
    want = rows(R.answer_requests(checked, corpus))
    assert want and rows(SR.search_answers(spark, root)) == want
    assert {r.request_id for r in SR.rejected(spark, root).collect()} == {r["request_id"] for r in invalid}
