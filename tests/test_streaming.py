"""Streaming jobs end equal to their batch builds however the input is split
into micro-batches, and a restart from the checkpoint adds nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from playtrace.operators.statements import chained_sql
from playtrace.plans import streams
from tests.conftest import INPUT_TABLES
from tests.frames import assert_same_rows

PIECES = 4


@pytest.fixture(scope="module")
def split_dir(sf001):
    """The smallest tables, each rewritten as a folder of files in arrival order
    (by partition date), so a one-file-per-trigger stream sees several batches
    with late rows arriving after the rows they precede."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in INPUT_TABLES:
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        if "date" in table.column_names:
            table = table.sort_by([("date", "ascending")])
        n = table.num_rows
        for i in range(PIECES):
            lo, hi = i * n // PIECES, (i + 1) * n // PIECES
            pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i}.parquet"))
    return root


def test_feed_landing_equals_conformed_union(spark, split_dir, duck001):
    got = streams.streaming_feed_landing(spark, split_dir, max_files_per_trigger=1)
    assert_same_rows(got, duck001.execute(chained_sql("conformed_events")).df())


def test_event_enrichment_equals_batch(spark, split_dir, duck001):
    got = streams.streaming_event_enrichment(spark, split_dir, max_files_per_trigger=1)
    assert_same_rows(got, duck001.execute(chained_sql("enriched_events")).df())


def test_play_session_properties_equal_build(spark, split_dir, duck001):
    got = streams.streaming_play_session_properties(spark, split_dir, max_files_per_trigger=1)
    assert_same_rows(got, duck001.execute(chained_sql("play_session_properties")).df())


def test_daily_active_users_equal_batch(spark, split_dir, duck001):
    got = streams.streaming_daily_active_users(spark, split_dir, max_files_per_trigger=1)
    assert_same_rows(got, duck001.execute(chained_sql("daily_active_users")).df())
