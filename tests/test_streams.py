"""Streaming ingest and means: equal to the batch jobs, across restarts and batch sizes."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskloom.operators import sessions as ses
from riskloom.plans import ingest, sessions, streams
from riskloom.sources.tables import Tables
from tests.conftest import assert_same, duck, spark_rows


def test_stream_ingest_matches_batch_load(spark, small_dir):
    assert_same(streams.stream_feed_ingest(spark, small_dir), duck(small_dir), ingest.LOAD_NUMERIC_FEED_SQL)


def test_stream_means_match_batch(spark, small_dir):
    assert_same(streams.stream_session_means(spark, small_dir), duck(small_dir), sessions.SESSION_NUMERIC_MEANS_SQL)


def _split_by_export_day(src_table: str, out_dir: str) -> list[str]:
    table = pq.read_table(src_table)
    days = sorted(set(table.column("export_date").to_pylist()))
    paths = []
    for i, d in enumerate(reversed(days)):
        part = table.filter(pc.equal(table.column("export_date"), d))
        path = os.path.join(out_dir, f"export-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _stored_as_folder(data_dir: str) -> str:
    """A data folder whose numeric feed is a folder with one file for each export day."""
    base = tempfile.mkdtemp(prefix="stream-folder-")
    os.mkdir(os.path.join(base, "session_numeric.parquet"))
    _split_by_export_day(os.path.join(data_dir, "session_numeric.parquet"), os.path.join(base, "session_numeric.parquet"))
    return base


def test_ingest_reads_a_table_of_many_files(spark, small_dir):
    assert_same(streams.stream_feed_ingest(spark, _stored_as_folder(small_dir)), duck(small_dir), ingest.LOAD_NUMERIC_FEED_SQL)


def test_means_read_a_table_of_many_files(spark, small_dir):
    assert_same(streams.stream_session_means(spark, _stored_as_folder(small_dir)), duck(small_dir), sessions.SESSION_NUMERIC_MEANS_SQL)


def test_restart_neither_loses_nor_doubles(spark, odd_dir):
    staging = tempfile.mkdtemp(prefix="stream-stage-")
    files = _split_by_export_day(os.path.join(odd_dir, "session_numeric.parquet"), staging)
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    streams.run_means(spark, src, out, max_files_per_trigger=3)
    for f in files[half:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    got = streams.run_means(spark, src, out, max_files_per_trigger=7)
    want = ses.numeric_means(Tables(spark, odd_dir).session_numeric)
    assert spark_rows(got) == spark_rows(want)
    again = streams.run_means(spark, src, out)
    assert spark_rows(again) == spark_rows(want)
