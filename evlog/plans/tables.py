"""Table maintenance: the jobs that write the derived and bookkeeping tables.

Each function computes a job's rows with the functions of the other plan
modules and writes them with `evlog.sinks`.  Tables that replace an earlier
state (compacted log, re-keyed log, tracking and failure tables after a cycle)
are written as a complete new version and only then made current, so readers
never see a half-written table and a failed run leaves the previous version in
place.  Output folders are arguments; nothing here deletes files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog import sinks
from evlog.functions.labels import KIND_TYPES
from evlog.functions.time import ts_lit
from evlog.operators import domain as D
from evlog.operators.log import LOG_COLUMNS, dedupe_log, latest_by, with_occurred_date
from evlog.operators.scan import first_positions
from evlog.operators.records import KEY
from evlog.plans import archive, domain, feed, log, reconcile
from evlog.sources import read_table

DEFAULT_NOW = "2026-07-01T00:00:00Z"
DRAIN_BATCH = 1000


def compact_change_log(spark: SparkSession, data_dir: str, table_root: str) -> str:
    """Write the compacted log (one row per identity, last insert wins) partitioned by date; returns the version."""
    return sinks.write_version(log.dedupe_change_log(spark, data_dir), table_root, partition_by="occurred_date")


def rekey_change_log(spark: SparkSession, data_dir: str, table_root: str) -> str:
    """Copy the log under its (type, id, version) identity as a new table version.

    The new version becomes current only after its write has finished.
    """
    rekeyed = with_occurred_date(dedupe_log(read_table(spark, data_dir, "change_log"))).select(*LOG_COLUMNS)
    return sinks.write_version(rekeyed, table_root, partition_by="occurred_date")


def rebuild_flat_tables(spark: SparkSession, data_dir: str, order_table: str, catalog_table: str) -> None:
    """Refill the flat order and catalog tables from the compacted log; each becomes current once it is whole."""
    sinks.write_version(log.rebuild_order_analytics(spark, data_dir), order_table, partition_by="occurred_date")
    sinks.write_version(log.rebuild_catalog_analytics(spark, data_dir), catalog_table, partition_by="occurred_date")


def raise_tracker(spark: SparkSession, data_dir: str, tracker_table: str) -> str:
    """Write the version tracker as it is after the open rebuild requests; returns the version."""
    return sinks.write_version(reconcile.raise_tracker_on_rebuild(spark, data_dir), tracker_table)


def quarantine_payloads(spark: SparkSession, data_dir: str, quarantine_table: str) -> DataFrame:
    """Append log rows whose payload is not a JSON object, raw text included; returns all decoded rows."""
    decoded = log.decode_payloads(read_table(spark, data_dir, "change_log"))
    sinks.append(decoded.where(~F.col("parsed")).select("ingest_seq", "event_id", "entity_type", "entity_id",
                                                         "entity_version", "payload"), quarantine_table)
    return decoded.select("ingest_seq", "event_id", "parsed", "record_id", "record_version")


def write_event_rejects(spark: SparkSession, data_dir: str, reject_table: str) -> None:
    """Append stored events that cannot be decoded or break an invariant, with reason and raw text."""
    events = read_table(spark, data_dir, "domain_events")
    undecodable = D.decode(events).where(F.col("reject_reason").isNotNull()).select(
        "event_id", "entity_id", "version", F.col("reject_reason").alias("reason"), "event_data")
    invalid = (domain.validate_domain_events(spark, data_dir).where(~F.col("ok") & (F.col("reason") != "undecodable"))
               .join(events.select("event_id", "event_data"), "event_id")
               .select("event_id", "entity_id", "version", "reason", "event_data"))
    sinks.append(undecodable.unionByName(invalid), reject_table)


def append_due_snapshots(spark: SparkSession, data_dir: str, snapshot_table: str, n: int = 100) -> None:
    """Append a snapshot of each order after every save that makes one due."""
    sinks.append(domain.build_due_snapshots(spark, data_dir, n), snapshot_table)


def append_lost_messages(spark: SparkSession, data_dir: str, feed_table: str) -> None:
    """Append a message for every stored event that the change feed lacks, numbered after the feed's last one."""
    last = read_table(spark, data_dir, "thin_events").agg(F.coalesce(F.max("arrival_seq"), F.lit(0))).first()[0]
    lost = first_positions(reconcile.resend_lost_events(spark, data_dir), ["occurred_at", "event_id", "entity_type"], None)
    sinks.append(lost.select("event_id", "entity_id", "entity_type", "event_type", "occurred_at", F.lit(None).cast("array<string>").alias("targets"),
                             "version", (F.col("position") + F.lit(last)).cast("long").alias("arrival_seq")), feed_table)


def refill_archive(spark: SparkSession, data_dir: str, archive_table: str, reject_table: str) -> None:
    """Append records that the archive lacks and the change log has; keys without a readable record go to the reject table."""
    last = read_table(spark, data_dir, "entity_records").agg(F.coalesce(F.max("written_seq"), F.lit(0))).first()[0]
    found = archive.refill_archive_from_log(spark, data_dir)
    sinks.append(archive.missing_records(spark, data_dir).join(found, KEY, "left_anti"), reject_table)
    sinks.append(archive.archive_rows(found, last), archive_table)


def quarantine_snapshots(spark: SparkSession, data_dir: str, quarantine_table: str) -> None:
    """Append wrong and unreadable snapshots, text included, so that no entity is restored from them."""
    wrong = domain.verify_snapshots(spark, data_dir).where("differing_fields is null or size(differing_fields) > 0")
    saved = read_table(spark, data_dir, "snapshots")
    sinks.append(saved.join(wrong.select("snapshot_id", "differing_fields"), "snapshot_id"), quarantine_table)


def append_lookup_misses(spark: SparkSession, data_dir: str, failure_table: str, target: str = "DocStore") -> None:
    """Append dead-letter rows for the target's messages whose record cannot be found."""
    sinks.append(feed.record_lookup_misses(spark, data_dir, target), failure_table)


def run_reconcile_cycle(spark: SparkSession, data_dir: str, state_root: str, request_table: str, n: int = 100,
                        now=DEFAULT_NOW) -> str:
    """One reconcile cycle: one request holding the n oldest open entities, then the tracking
    table with those rows marked reconciled (a new version); returns that version."""
    state = read_table(spark, data_dir, "entity_state")
    picked = reconcile.reconcile_cycle(spark, data_dir, n, now)
    request = picked.agg(F.sort_array(F.collect_list(F.struct("position", "entity_id", "entity_type",
                                                              "expected_version"))).alias("entities"))
    sinks.append(request.withColumn("requested_at", ts_lit(now)), request_table)
    return sinks.write_version(reconcile.mark_reconciled(state, picked, now), state_root)


def run_dispatch_cycle(spark: SparkSession, data_dir: str, failures_root: str, request_table: str, n: int = 100,
                       now=DEFAULT_NOW) -> str:
    """One dispatch cycle: grouped rebuild requests from the n oldest undispatched failures, then the
    failure table with every taken row marked dispatched (a new version); returns that version."""
    failures = read_table(spark, data_dir, "reconcile_failures")
    requests = reconcile.dispatch_rebuilds(spark, data_dir, n, now)
    sinks.append(requests.withColumn("dispatched_at", ts_lit(now)), request_table)
    taken = requests.select(F.explode("ids").alias("id"))
    return sinks.write_version(reconcile.mark_dispatched(failures, taken, now), failures_root)


def drain_failure_table(spark: SparkSession, data_dir: str, failures_root: str, request_table: str,
                        kind: str = "order", count: int | None = None) -> str:
    """Turn stored failures of one kind into latest-version rebuild requests and remove them.

    With a count, the oldest `count` are drained; without one, all of them, written
    in batches of 1000 requests (one folder per batch).  The failure table without
    the drained rows becomes a new version; returns it.
    """
    if kind not in KIND_TYPES:
        raise ValueError(f"unknown entity kind {kind!r}")
    table = latest_by(read_table(spark, data_dir, "event_failures"), ["entity_type", "entity_id"], "arrival_seq")
    of_kind = table.where(F.col("entity_type").isin(*KIND_TYPES[kind]))
    order = ["failed_at", "arrival_seq"]
    ranked = first_positions(of_kind, order, count)
    requests = ranked.select("position", "entity_type", "entity_id", F.lit(False).alias("full_history"),
                             F.array().cast("array<string>").alias("targets"),
                             ((F.col("position") - 1) / F.lit(DRAIN_BATCH)).cast("int").alias("batch"))
    sinks.append(requests, request_table, partition_by="batch")
    drained = requests.select("entity_type", "entity_id")
    remaining = table.join(drained, ["entity_type", "entity_id"], "left_anti")
    return sinks.write_version(remaining, failures_root)
