"""Streams drained to the end equal their batch forms; a restarted stream neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark

from evlog.operators import records as R
from evlog.operators.log import LOG_COLUMNS, with_occurred_date
from evlog.plans import analytics, failures, feed, feedback, reconcile
from evlog.sources import read_table
from evlog.streaming import jobs


def _out() -> str:
    return tempfile.mkdtemp(prefix="evlog-stream-test-")


@pytest.mark.parametrize("stream, batch", [
    (jobs.stream_drop_duplicate_messages, feed.drop_duplicate_messages),
    (jobs.stream_track_max_versions, reconcile.track_max_versions),
    (jobs.stream_latest_failure_per_entity, failures.latest_failure_per_entity),
    (jobs.stream_track_expected_versions, reconcile.track_expected_versions),
    (jobs.stream_minute_rollup, analytics.minute_rollup),
    (jobs.stream_correlate_command_feedback, feedback.correlate_command_feedback),
])
def test_stream_equals_batch(spark, sf001, stream, batch):
    got = stream(spark, sf001, out=_out())
    want = batch(spark, sf001)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_ingest_keeps_every_row(spark, sf001):
    got = jobs.ingest_change_log(spark, sf001, out=_out())
    want = with_occurred_date(read_table(spark, sf001, "change_log")).select(*LOG_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_feed_to_log_and_document_upserts(spark, sf001):
    live = jobs.live_payloads(spark, sf001)
    log_feed = R.for_target(read_table(spark, sf001, "thin_events"), "LogStore")
    want_log = log_feed.join(live, R.KEY).select(
        "event_id", "event_type", "occurred_at", "entity_id", "entity_type",
        F.col("version").alias("entity_version"), "payload")
    got_log = jobs.project_feed_to_log(spark, sf001, out=_out())
    assert rows_of_spark(got_log.select(*want_log.columns)) == rows_of_spark(want_log)

    doc_feed = R.for_target(read_table(spark, sf001, "thin_events"), "DocStore").join(live, R.KEY)
    want_docs = (doc_feed.groupBy("entity_type", "entity_id")
                 .agg(F.max_by(F.struct("version", F.col("occurred_at").alias("last_modified"),
                                        F.col("payload").alias("document")), "version").alias("d"))
                 .select("entity_type", "entity_id", "d.*"))
    got_docs = jobs.upsert_order_documents(spark, sf001, out=_out())
    assert rows_of_spark(got_docs.select(*want_docs.columns)) == rows_of_spark(want_docs)


def _split_source(sf: str, table: str, order_col: str):
    """A source folder holding the first half of a table; the second half is written later."""
    src = tempfile.mkdtemp(prefix="evlog-src-")
    rows = pq.read_table(os.path.join(sf, f"{table}.parquet"))
    rows = rows.sort_by(order_col)
    half = rows.num_rows // 2
    first = os.path.join(src, f"{table}.parquet")
    pq.write_table(rows.slice(0, half), first)
    second = rows.slice(half)
    later = os.path.join(src, f"{table}.parquet.2")
    return src, later, second


def test_restart_counts_each_identity_once(spark, sf001):
    src, later, second = _split_source(sf001, "change_log", "ingest_seq")
    out = _out()
    table, checkpoint = f"{out}/table", f"{out}/_checkpoint"
    jobs.drain(jobs.start_minute_rollup(spark, src, table, checkpoint, trigger=None))
    jobs.drain(jobs.start_ingest(spark, src, f"{out}/log", f"{out}/_log_checkpoint", trigger=None))
    pq.write_table(second, later)
    # Restart both streams on the same checkpoints: only the new file is read.
    jobs.drain(jobs.start_minute_rollup(spark, src, table, checkpoint, trigger=None))
    jobs.drain(jobs.start_ingest(spark, src, f"{out}/log", f"{out}/_log_checkpoint", trigger=None))
    got = jobs.read_minute_rollup(spark, table)
    want = analytics.minute_rollup(spark, sf001)
    assert rows_of_spark(got) == rows_of_spark(want)
    assert spark.read.parquet(f"{out}/log").count() == read_table(spark, sf001, "change_log").count()
    assert pc.sum(pq.read_table(os.path.join(sf001, "change_log.parquet")).column("ingest_seq")).as_py() == \
        spark.read.parquet(f"{out}/log").agg(F.sum("ingest_seq")).first()[0]


def test_second_deliveries_and_new_records_after_a_restart(spark, sf001):
    src, out = tempfile.mkdtemp(prefix="evlog-src-"), _out()
    feed = pq.read_table(os.path.join(sf001, "thin_events.parquet"))
    records = pq.read_table(os.path.join(sf001, "entity_records.parquet"))
    half = records.num_rows // 2
    pq.write_table(feed, f"{src}/thin_events.parquet")
    pq.write_table(records.slice(0, half), f"{src}/entity_records.parquet")

    def run():
        jobs.drain(jobs.start_first_deliveries(spark, src, f"{out}/firsts", f"{out}/_firsts", trigger=None))
        jobs.drain(jobs.start_feed_to_log(spark, src, f"{out}/log", f"{out}/misses", f"{out}/_log", trigger=None))

    run()
    pq.write_table(feed, f"{src}/thin_events.parquet.2")  # every message is delivered again
    pq.write_table(records, f"{src}/entity_records.parquet")
    run()
    firsts = spark.read.parquet(f"{out}/firsts")
    assert firsts.count() == len(pc.unique(feed.column("event_id")))
    second = spark.read.parquet(f"{out}/log").where("batch_id = 1")
    want = R.for_target(read_table(spark, sf001, "thin_events"), "LogStore").join(jobs.live_payloads(spark, sf001), R.KEY)
    assert second.count() == want.count()
