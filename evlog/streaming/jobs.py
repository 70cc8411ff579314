"""Streaming jobs over the change log, the change feed and the dead-letter arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evlog.functions.time import bucket_start
from evlog.operators import records as R
from evlog.operators.flatten import CATALOG_COLUMNS, ORDER_COLUMNS, flatten_catalog, flatten_orders
from evlog.operators.log import IDENTITY, LOG_COLUMNS, earliest_by, latest_by, with_occurred_date
from evlog.plans.failures import failure_table
from evlog.plans.feed import FEED_COLUMNS, lookup_misses
from evlog.plans.reconcile import track_expected
from evlog.sources import read_table, stream_table
from evlog.streaming.pieces import PieceTable
from evlog.streaming.runner import (DEFAULT_TRIGGER, batch_writer, drain, job_folders, latest_changes,
                                    read_batches, with_trigger)

DEFAULT_NOW = "2026-07-01T00:00:00Z"
#: Micro-batches after which the pieces of a keyed table are folded.
FOLD_EVERY = 50


# ---- change log -> log table and flat analytic tables (append) -------------------------------

def start_ingest(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                 trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append every inserted change-log row, unchanged, with its UTC event date."""
    rows = with_occurred_date(stream_table(spark, data_dir, "change_log")).select(*LOG_COLUMNS)
    writer = (rows.writeStream.format("parquet").partitionBy("occurred_date")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start(table)


def ingest_change_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The log table after draining the change-log stream."""
    table, checkpoint = job_folders(spark, "ingest_change_log", out)
    drain(start_ingest(spark, data_dir, table, checkpoint, trigger=None))
    return spark.read.parquet(table).select(*LOG_COLUMNS)


def start_flat(spark: SparkSession, data_dir: str, kind: str, table: str, checkpoint: str,
               trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Flatten each inserted order or catalog row of the change log and append it (no de-duplication)."""
    log = stream_table(spark, data_dir, "change_log")
    flat = flatten_orders(log).select(*ORDER_COLUMNS) if kind == "order" else \
        flatten_catalog(log).select(*CATALOG_COLUMNS)
    writer = (flat.writeStream.format("parquet").partitionBy("occurred_date")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start(table)


def stream_order_analytics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, checkpoint = job_folders(spark, "stream_order_analytics", out)
    drain(start_flat(spark, data_dir, "order", table, checkpoint, trigger=None))
    return spark.read.parquet(table).select(*ORDER_COLUMNS)


def stream_catalog_analytics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, checkpoint = job_folders(spark, "stream_catalog_analytics", out)
    drain(start_flat(spark, data_dir, "catalog", table, checkpoint, trigger=None))
    return spark.read.parquet(table).select(*CATALOG_COLUMNS)


# ---- minute rollup over de-duplicated identities ------------------------------------------------

def identities_table(root: str) -> PieceTable:
    """Event identities with their newest copy's event type and minute."""
    return PieceTable(root, IDENTITY, ("ingest_seq",))


def start_minute_rollup(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                        trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the newest copy of every event identity; a copy that arrives later moves the count to its own minute and type."""
    identities = identities_table(table)
    log = stream_table(spark, data_dir, "change_log").select(
        *IDENTITY, "event_type", "ingest_seq", bucket_start(F.col("occurred_at"), "Minute").alias("minute"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        identities.add(latest_by(batch, IDENTITY, "ingest_seq"), batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            identities.compact(batch.sparkSession)

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, trigger).start()


def read_minute_rollup(spark: SparkSession, table: str) -> DataFrame:
    """Current event counts per entity type, event type and minute."""
    return (identities_table(table).current(spark).groupBy("entity_type", "event_type", "minute")
            .agg(F.count("*").alias("events")))


def stream_minute_rollup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, checkpoint = job_folders(spark, "stream_minute_rollup", out)
    drain(start_minute_rollup(spark, data_dir, table, checkpoint, trigger=None))
    return read_minute_rollup(spark, table)


# ---- keyed tables kept by streaming aggregation (update mode + change batches) ---------------

def _start_changes(aggregated: DataFrame, table: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table)))
    return with_trigger(writer, trigger).start()


def start_max_versions(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                       trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Highest version per (entity_type, entity_id); a lower version never replaces a higher one."""
    feed = stream_table(spark, data_dir, "thin_events")
    agg = feed.groupBy("entity_type", "entity_id").agg(F.max("version").alias("version"))
    return _start_changes(agg, table, checkpoint, trigger)


def stream_track_max_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, checkpoint = job_folders(spark, "track_max_versions", out)
    drain(start_max_versions(spark, data_dir, table, checkpoint, trigger=None))
    return latest_changes(read_batches(spark, table), ["entity_type", "entity_id"])


def start_first_deliveries(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                           trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """First delivery per event id; ids that an earlier micro-batch wrote are never written again."""
    write = batch_writer(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = earliest_by(batch, ["event_id"], "arrival_seq").select(*FEED_COLUMNS)
        if batch_id > 0:
            known = read_batches(batch.sparkSession, table, "event_id string, batch_id long").where(F.col("batch_id") < batch_id)
            firsts = firsts.join(known, "event_id", "left_anti")
        write(firsts, batch_id)

    writer = stream_table(spark, data_dir, "thin_events").writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, trigger).start()


def stream_drop_duplicate_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, checkpoint = job_folders(spark, "drop_duplicate_messages", out)
    drain(start_first_deliveries(spark, data_dir, table, checkpoint, trigger=None))
    return read_batches(spark, table).select(*FEED_COLUMNS)


def start_failures(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                   trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Failure table upsert: newest arrival per (entity_type, entity_id) and the number of arrivals."""
    return _start_changes(failure_table(stream_table(spark, data_dir, "event_failures")), table, checkpoint, trigger)


def stream_latest_failure_per_entity(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, checkpoint = job_folders(spark, "latest_failure_per_entity", out)
    drain(start_failures(spark, data_dir, table, checkpoint, trigger=None))
    return latest_changes(read_batches(spark, table), ["entity_type", "entity_id"])


def expected_versions_table(root: str) -> PieceTable:
    return PieceTable(root, ("entity_id", "entity_type"), ("batch_id",))


def merge_expected(table: PieceTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of the feed into the expected-version table.

    Only rows of the entities it touches are read and written. They are taken as they were before
    this micro-batch, so a repeated one writes the same rows again.
    """
    touched = batch.select("entity_id", "entity_type").distinct()
    known = table.current(batch.sparkSession, before=batch_id).drop("batch_id", "pieces").join(touched, ["entity_id", "entity_type"], "left_semi")
    table.add(track_expected(known, batch), batch_id)
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
        table.compact(batch.sparkSession)


def start_expected_versions(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                            trigger: str | None = DEFAULT_TRIGGER, max_files: int | None = None) -> StreamingQuery:
    """Merge the feed into the expected-version table micro-batch by micro-batch; it starts from the given table."""
    expected = expected_versions_table(table)
    expected.start(read_table(spark, data_dir, "entity_state"))
    writer = (stream_table(spark, data_dir, "thin_events", max_files).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: merge_expected(expected, batch, batch_id)))
    return with_trigger(writer, trigger).start()


def stream_track_expected_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The expected-version table after the feed has been merged into it."""
    table, checkpoint = job_folders(spark, "track_expected_versions", out)
    drain(start_expected_versions(spark, data_dir, table, checkpoint, trigger=None))
    return expected_versions_table(table).current(spark).drop("batch_id", "pieces")


# ---- change feed -> stores ----------------------------------------------------------------------

def live_payloads(spark: SparkSession, data_dir: str, messages: DataFrame | None = None) -> DataFrame:
    """Live archive keys with their record as JSON, those of the messages alone if given.

    The feed jobs call this in every micro-batch, which lists the archive's files anew:
    records written since the stream started are found.
    """
    records = read_table(spark, data_dir, "entity_records")
    if messages is not None:
        records = records.join(messages.select(*R.KEY).distinct(), R.KEY, "left_semi")
    live = R.live_records(records)
    return live.select(*R.KEY, R.record_json(live).alias("payload"))


def start_feed_to_log(spark: SparkSession, data_dir: str, table: str, failures: str, checkpoint: str,
                      target: str = "LogStore", now=DEFAULT_NOW, threshold_seconds: float = 60,
                      trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Route feed messages to the log store, look up their records by key, append log rows, and
    append lookup misses to the failure table, both per micro-batch."""
    feed = R.for_target(stream_table(spark, data_dir, "thin_events"), target)
    write_rows, write_misses = batch_writer(table), batch_writer(failures)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lookup = live_payloads(batch.sparkSession, data_dir, batch)
        rows = batch.join(lookup, R.KEY, "inner").select(
            "event_id", "event_type", "occurred_at", "entity_id", "entity_type",
            F.col("version").alias("entity_version"), "payload")
        write_rows(rows, batch_id)
        write_misses(lookup_misses(batch, lookup, target, now, threshold_seconds), batch_id)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, trigger).start()


def project_feed_to_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, checkpoint = job_folders(spark, "project_feed_to_log", out)
    failures = table.rsplit("/", 1)[0] + "/failures"
    drain(start_feed_to_log(spark, data_dir, table, failures, checkpoint, trigger=None))
    return read_batches(spark, table).drop("batch_id")


def documents_table(root: str) -> PieceTable:
    """The document store: per entity the document of its highest version, whatever the arrival order."""
    return PieceTable(root, ("entity_type", "entity_id"), ("version", "batch_id"))


def start_document_upserts(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                           target: str = "DocStore", trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """One current document per entity; the store's pieces are folded from time to time."""
    feed, documents = R.for_target(stream_table(spark, data_dir, "thin_events"), target), documents_table(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = batch.join(live_payloads(batch.sparkSession, data_dir, batch), R.KEY, "inner")
        documents.add(newest_documents(found.select(*R.KEY, F.col("occurred_at").alias("last_modified"), F.col("payload").alias("document"))), batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            documents.compact(batch.sparkSession)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, trigger).start()


def newest_documents(documents: DataFrame) -> DataFrame:
    """The document of each entity's highest version."""
    return (documents.groupBy("entity_type", "entity_id")
            .agg(F.max_by(F.struct("version", "last_modified", "document"), F.col("version")).alias("_d"))
            .select("entity_type", "entity_id", "_d.version", "_d.last_modified", "_d.document"))


def upsert_order_documents(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, checkpoint = job_folders(spark, "upsert_order_documents", out)
    drain(start_document_upserts(spark, data_dir, table, checkpoint, trigger=None))
    return documents_table(table).current(spark).drop("batch_id", "pieces")


# ---- commands matched to notifications (stream-stream join) -----------------------------------

def start_correlation(spark: SparkSession, data_dir: str, table: str, checkpoint: str, within_seconds: int = 30,
                      lateness: str = "10 minutes", trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Relevant notifications joined to commands of the same correlation id within the window.

    Both sides carry a watermark and the join condition bounds the notification
    time by the command time, so Spark drops join state once the watermark has
    passed a command's window: state never holds more than the window plus the
    allowed lateness.
    """
    cmds = (stream_table(spark, data_dir, "commands").select("command_id", "correlation_id", "issued_at")
            .withWatermark("issued_at", lateness))
    fb = stream_table(spark, data_dir, "feedback")
    fb = (fb.where((F.length(F.trim("correlation_id")) > 0)
                   & (F.col("event_type").isin("read.view.created", "read.view.updated")
                      | (F.col("success") == F.lit(False))))
          .select(F.col("correlation_id").alias("_corr"), F.col("at"),
                  (F.col("success") == F.lit(False)).alias("failure"))
          .withWatermark("at", lateness))
    cond = F.expr(f"correlation_id = _corr AND at >= issued_at AND at <= issued_at + INTERVAL {int(within_seconds)} SECONDS")
    matches = cmds.join(fb, cond, "inner").select("command_id", "at", "failure")
    writer = matches.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_writer(table))
    return with_trigger(writer, trigger).start()


def stream_correlate_command_feedback(spark: SparkSession, data_dir: str, out: str | None = None,
                                      within_seconds: int = 30) -> DataFrame:
    """Outcome per command from the streamed matches: earliest match wins (failure on ties), else timeout."""
    table, checkpoint = job_folders(spark, "correlate_command_feedback", out)
    drain(start_correlation(spark, data_dir, table, checkpoint, within_seconds, trigger=None))
    matches = read_batches(spark, table, "command_id string, at timestamp, failure boolean, batch_id int")
    first = (matches.groupBy("command_id")
             .agg(F.min_by(F.struct("at", "failure"), F.struct("at", (~F.col("failure")).alias("_nf"))).alias("m")))
    cmds = read_table(spark, data_dir, "commands").select("command_id")
    return (cmds.join(first, "command_id", "left")
            .select("command_id",
                    F.when(F.col("m").isNull(), F.lit("timeout"))
                    .when(F.col("m.failure"), F.lit("failed")).otherwise(F.lit("visible")).alias("outcome"),
                    F.col("m.at").alias("matched_at")))
