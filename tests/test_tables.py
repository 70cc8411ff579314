"""Table-writing jobs: what they write, and that replaced tables switch only after the write."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from evlog import sinks
from evlog.plans import archive, log, reconcile, tables
from evlog.sources import read_table


def _dir() -> str:
    return tempfile.mkdtemp(prefix="evlog-table-test-")


def test_compacted_log_round_trip(spark, sf001):
    root = _dir()
    version = tables.compact_change_log(spark, sf001, root)
    assert sinks.current_version(spark, root) == version
    got = sinks.read_current(spark, root)
    want = log.dedupe_change_log(spark, sf001)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    second = tables.rekey_change_log(spark, sf001, root)
    assert second != version and sinks.current_version(spark, root) == second


def test_reconcile_cycle_marks_picked_rows(spark, sf001):
    root, requests = _dir(), _dir() + "/requests"
    tables.run_reconcile_cycle(spark, sf001, root, requests, n=5)
    state = sinks.read_current(spark, root)
    picked = reconcile.reconcile_cycle(spark, sf001, 5)
    marked = state.join(picked, ["entity_id", "entity_type"]).where(F.col("reconciled_at").isNotNull()).count()
    assert marked == picked.count() == 5
    assert state.count() == read_table(spark, sf001, "entity_state").count()
    (request,) = spark.read.parquet(requests).collect()
    assert [e.position for e in request.entities] == [1, 2, 3, 4, 5]


def test_dispatch_and_drain(spark, sf001):
    root, requests = _dir(), _dir() + "/requests"
    tables.run_dispatch_cycle(spark, sf001, root, requests, n=3)
    after = sinks.read_current(spark, root)
    assert after.where(F.col("dispatched_at").isNotNull()).count() == \
        read_table(spark, sf001, "reconcile_failures").where(F.col("dispatched_at").isNotNull()).count() + 3
    froot, drained = _dir(), _dir() + "/drained"
    tables.drain_failure_table(spark, sf001, froot, drained, kind="order")
    left = sinks.read_current(spark, froot)
    assert left.where(F.col("entity_type").isin("Core.Order", "Order")).count() == 0
    assert spark.read.parquet(drained).count() > 0


def test_flat_tables_stay_when_a_rebuild_fails(spark, sf001):
    orders, catalog = _dir(), _dir()
    tables.rebuild_flat_tables(spark, sf001, orders, catalog)
    for root, want in ((orders, log.rebuild_order_analytics(spark, sf001)), (catalog, log.rebuild_catalog_analytics(spark, sf001))):
        assert rows_of_spark(sinks.read_current(spark, root).select(*want.columns)) == rows_of_spark(want)
    before = sinks.current_version(spark, orders)
    with pytest.raises(Exception, match="made to fail"):
        sinks.write_version(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("int").alias("x")), orders)
    assert sinks.current_version(spark, orders) == before


def test_raised_tracker_changes_nothing_a_second_time(spark, sf001):
    root = _dir()
    tables.raise_tracker(spark, sf001, root)
    once = sinks.read_current(spark, root)
    tracker = once.select("entity_type", "entity_id", F.col("version").alias("stored_version"))
    again = reconcile.raised_tracker(tracker, read_table(spark, sf001, "reconcile_failures").where("dispatched_at is null"),
                                     read_table(spark, sf001, "domain_events"))
    assert again.where("NOT (version <=> previous_version)").count() == 0 and again.count() == once.count()


def test_resent_messages_leave_nothing_lost(spark, sf001):
    source = _dir()
    for name in ("thin_events", "domain_events"):
        read_table(spark, sf001, name).write.parquet(f"{source}/{name}.parquet")
    lost = reconcile.resend_lost_events(spark, source).count()
    before = read_table(spark, source, "thin_events").agg(F.count("*"), F.max("arrival_seq")).first()
    tables.append_lost_messages(spark, source, f"{source}/thin_events.parquet")
    after = read_table(spark, source, "thin_events").agg(F.count("*"), F.max("arrival_seq")).first()
    assert lost > 0 and [b - a for a, b in zip(before, after)] == [lost, lost]
    assert reconcile.resend_lost_events(spark, source).count() == 0


def test_refilled_archive_has_the_logged_records(spark, sf001):
    source, rejects = _dir(), _dir() + "/rejects"
    for name in ("entity_records", "change_log"):
        read_table(spark, sf001, name).write.parquet(f"{source}/{name}.parquet")
    before = read_table(spark, source, "entity_records").count()
    found = {(r.entity_type, r.entity_id, r.version): json.loads(r.payload) for r in archive.refill_archive_from_log(spark, source).collect()}
    missing = archive.missing_records(spark, source).count()
    tables.refill_archive(spark, source, f"{source}/entity_records.parquet", rejects)
    rows = read_table(spark, source, "entity_records")
    assert found and rows.count() == before + len(found) and spark.read.parquet(rejects).count() == missing - len(found)
    assert archive.refill_archive_from_log(spark, source).count() == 0
    for r in rows.collect():
        payload = found.get((r.entity_type, r.entity_id, r.version))
        if payload is not None and r.order_record is not None:
            assert (r.order_record.orderId, r.order_record.customer.email) == (payload["orderId"], payload["customer"]["email"])
            assert [i.sku for i in r.order_record.lineItems or []] == [i["sku"] for i in payload.get("lineItems") or []]
        elif payload is not None:
            assert (r.catalog_record.name, len(r.catalog_record.attachments or [])) == (payload["name"], len(payload.get("attachments") or []))
            assert r.catalog_record.occuredAt is not None
