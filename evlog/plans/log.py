"""Change-log jobs: compaction, re-keying, payload decoding, history, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.functions import json as J
from evlog.functions.labels import KIND_TYPES
from evlog.operators.flatten import CATALOG_COLUMNS, ORDER_COLUMNS, flatten_catalog, flatten_orders
from evlog.operators.log import IDENTITY, LOG_COLUMNS, dedupe_log, latest_by, with_occurred_date
from evlog.operators.scan import last_before
from evlog.sources import read_table


def dedupe_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted log: one row per (entity_type, entity_id, entity_version), last insert wins."""
    log = read_table(spark, data_dir, "change_log")
    return with_occurred_date(dedupe_log(log)).select(*LOG_COLUMNS)


def rekey_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new identity key: how many rows the old event-id keyed table held, and which row is kept."""
    log = read_table(spark, data_dir, "change_log").select("event_id", *IDENTITY, "ingest_seq")
    old = latest_by(log, ["event_id"], "ingest_seq")
    old_rows = old.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("old_rows"))
    new = dedupe_log(log).select(*IDENTITY, F.col("event_id").alias("kept_event_id"),
                                 F.col("ingest_seq").alias("kept_ingest_seq"))
    return (new.join(old_rows, list(IDENTITY), "left")
            .select(*IDENTITY, F.coalesce("old_rows", F.lit(0)).cast("bigint").alias("old_rows"),
                    "kept_event_id", "kept_ingest_seq"))


def decode_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record id and version of every payload; rows whose payload is not a JSON object are rejects."""
    log = read_table(spark, data_dir, "change_log")
    return decode_payloads(log).select("ingest_seq", "event_id", "parsed", "record_id", "record_version")


def decode_payloads(log: DataFrame) -> DataFrame:
    v = J.parse(F.col("payload"))
    rows = log.withColumn("_v", v)
    parsed = J.is_object(F.col("_v"))
    record_id = F.coalesce(J.v_str(F.col("_v"), "$.orderId", None), J.v_str(F.col("_v"), "$.catalogId", None))
    return rows.select(
        "*",
        parsed.alias("parsed"),
        F.when(parsed, record_id).alias("record_id"),
        F.when(parsed, J.v_int(F.col("_v"), "$.version", None)).alias("record_version"),
    ).drop("_v")


def entity_history(spark: SparkSession, data_dir: str, kind: str = "catalog", entity_id: str | None = None) -> DataFrame:
    """All de-duplicated events of one entity, oldest version first, payloads included.

    Without an entity id the entity with the most log rows of the kind is shown.
    """
    if kind not in KIND_TYPES:
        raise ValueError(f"unknown entity kind {kind!r}")
    log = read_table(spark, data_dir, "change_log").where(F.col("entity_type").isin(*KIND_TYPES[kind]))
    if entity_id is not None:
        rows = log.where(F.col("entity_id") == F.lit(entity_id))
    else:
        busiest = (log.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.col("n").desc(), F.col("entity_id")).limit(1).select("entity_id"))
        rows = log.join(busiest, "entity_id", "left_semi")
    # Both spellings of the kind are one entity: de-duplicate per version only.
    kept = latest_by(rows, ["entity_version"], "ingest_seq",
                     ["event_id", "event_type", "occurred_at", "payload", "ingest_seq"])
    return kept.select("entity_version", "event_id", "event_type", "occurred_at", "payload").orderBy("entity_version")


def quarantine_faulted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key in insert order: the first unreadable row faults the key, later rows are skipped until a
    readable creation event resets it."""
    log = read_table(spark, data_dir, "change_log").select("ingest_seq", "entity_type", "entity_id", "event_type",
                                                           "payload")
    return quarantine(log)


def quarantine(rows: DataFrame) -> DataFrame:
    """`quarantine_faulted_keys` for given rows. Only whether a payload can be read is shuffled, not the payload."""
    error = ~J.is_object(J.parse(F.col("payload")))
    reset = F.col("event_type").endswith("Created")
    staged = rows.select("ingest_seq", "entity_type", "entity_id", error.alias("is_error"), reset.alias("is_reset")).dropDuplicates(["ingest_seq"])
    # An unreadable row leaves the key faulted; a readable reset leaves it healthy; others change nothing.
    marker = (F.when(F.col("is_error"), F.struct(F.lit(True).alias("faulted")))
              .when(F.col("is_reset"), F.struct(F.lit(False).alias("faulted"))))
    scanned = last_before(staged.withColumn("mark", marker), ["entity_type", "entity_id"], "ingest_seq", ["mark"])
    faulted_before = F.coalesce(F.col("mark_last.faulted"), F.lit(False))
    state = (F.when(~faulted_before, F.when(F.col("is_error"), "faulted").otherwise("ok"))
             .when(F.col("is_reset"), F.when(F.col("is_error"), "faulted").otherwise("ok"))
             .otherwise("skipped"))
    return scanned.select("ingest_seq", "entity_type", "entity_id", state.alias("state"))


def rebuild_order_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat order table: one typed row per de-duplicated order event of the log."""
    log = read_table(spark, data_dir, "change_log")
    return flatten_orders(dedupe_log(log)).select(*ORDER_COLUMNS)


def rebuild_catalog_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat catalog table: one typed row per de-duplicated catalog event of the log."""
    log = read_table(spark, data_dir, "change_log")
    return flatten_catalog(dedupe_log(log)).select(*CATALOG_COLUMNS)
