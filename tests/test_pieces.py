"""Stream tables: folding changes no row, repeated micro-batches neither, and late pieces stay in force."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import rows_of_spark
from evlog.plans.reconcile import track_expected
from evlog.sources import read_table
from evlog.streaming import jobs

SCHEMA = "k string, version int, note string"


def test_expected_versions_are_right_after_each_micro_batch_and_a_restart(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    source, out = tempfile.mkdtemp(prefix="evlog-src-"), tempfile.mkdtemp(prefix="evlog-state-")
    feed = pq.read_table(os.path.join(sf001, "thin_events.parquet"))
    pq.write_table(pq.read_table(os.path.join(sf001, "entity_state.parquet")), f"{source}/entity_state.parquet")
    part = feed.num_rows // 4 + 1
    table = jobs.expected_versions_table(f"{out}/table")
    for n in range(4):
        pq.write_table(feed.slice(n * part, part), f"{source}/thin_events.parquet.{n}")
        jobs.drain(jobs.start_expected_versions(spark, source, f"{out}/table", f"{out}/_checkpoint", trigger=None))
        want = rows_of_spark(track_expected(read_table(spark, sf001, "entity_state"), spark.read.parquet(f"{source}/thin_events.parquet.*")))
        assert rows_of_spark(table.current(spark).drop("batch_id", "pieces")) == want
    jobs.merge_expected(table, spark.createDataFrame(feed.slice(3 * part, part).to_pandas(), read_table(spark, sf001, "thin_events").schema), 3)
    assert rows_of_spark(table.current(spark).drop("batch_id", "pieces")) == want
