"""Self-healing jobs: version tracking, store checks, rebuild requests and their expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.functions.json import ZERO_UUID, is_uuid
from evlog.functions.labels import CANONICAL_TYPES
from evlog.functions.time import ts_lit
from evlog.operators import domain as D
from evlog.operators import reconcile as RC
from evlog.operators.scan import first_positions
from evlog.sources import read_table

DEFAULT_NOW = "2026-07-01T00:00:00Z"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def reconcile_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked entities whose log is missing, behind or gapped, flagged for a full-history rebuild."""
    return RC.reconcile_log(_t(spark, data_dir, "entity_state"), _t(spark, data_dir, "change_log"))


def reconcile_doc_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked entity and document store: missing, stale, ok or skipped."""
    state = _t(spark, data_dir, "entity_state")
    stores = _t(spark, data_dir, "store_versions").where(F.col("target").isin(*RC.DOC_TARGETS))
    pairs = state.select("entity_id", "entity_type", "expected_version", RC.per_target(RC.DOC_TARGETS))
    joined = pairs.join(stores.select("entity_id", "entity_type", "target", "stored_version",
                                      F.lit(True).alias("_found")),
                        ["entity_id", "entity_type", "target"], "left")
    verdict = (F.when(~F.col("entity_type").isin(*CANONICAL_TYPES), F.lit("skipped"))
               .when(F.col("_found").isNull(), F.lit("missing"))
               .when(F.col("stored_version").isNull() | (F.col("stored_version") >= F.col("expected_version")),
                     F.lit("ok"))
               .otherwise(F.lit("stale")))
    return joined.select("entity_id", "entity_type", "target", "expected_version", "stored_version",
                         verdict.alias("verdict"), verdict.isin("missing", "stale").alias("needs_rebuild"))


def missing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version 1..expected that the log store lacks, per tracked entity."""
    return RC.missing_versions(_t(spark, data_dir, "entity_state"), _t(spark, data_dir, "change_log"))


def _healed_all(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _t(spark, data_dir, "entity_state")
    log = RC.log_healed(state, _t(spark, data_dir, "change_log")).withColumn("target", F.lit(RC.LOG_TARGET))
    stores = RC.store_healed(state, _t(spark, data_dir, "store_versions"), RC.ALL_TARGETS[1:])
    return log.select("entity_id", "entity_type", "target", "healed").unionByName(
        stores.select("entity_id", "entity_type", "target", "healed"))


def convergence_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store target: tracked entities, how many reached their expected version, how many are stale."""
    counts = _healed_all(spark, data_dir).groupBy("target").agg(
        F.count(F.lit(1)).alias("entities"), F.count(F.when(F.col("healed"), 1)).alias("healed"))
    # A target has its row even when nothing is tracked.
    return (spark.range(1).select(RC.per_target(RC.ALL_TARGETS)).join(counts, "target", "left").na.fill(0)
            .withColumn("stale", F.col("entities") - F.col("healed")))


def unhealed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported (entity, target) pairs that are still not healed."""
    stale = (_t(spark, data_dir, "reconcile_failures")
             .select("entity_id", "entity_type", F.col("failed_target").alias("target")).distinct())
    healed = _healed_all(spark, data_dir).where(F.col("healed")).select("entity_id", "entity_type", "target")
    return stale.join(healed, ["entity_id", "entity_type", "target"], "left_anti")


def view_lag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents behind the version tracker: readers see them as being rebuilt."""
    stores = _t(spark, data_dir, "store_versions")
    docs = stores.where(F.col("target") == "DocStore")
    tracker = stores.where(F.col("target") == "VersionTracker").select(
        "entity_type", "entity_id", F.col("stored_version").alias("_tracked"))
    joined = docs.join(tracker, ["entity_type", "entity_id"], "left")
    tracked = F.coalesce("_tracked", F.lit(0))
    return joined.select("entity_id", "entity_type", F.col("stored_version").alias("view_version"),
                         tracked.cast("int").alias("tracked_version"),
                         (tracked > F.coalesce("stored_version", F.lit(0))).alias("is_rebuilding"))


def raised_tracker(tracker: DataFrame, requests: DataFrame, events: DataFrame) -> DataFrame:
    """Tracked versions after a rebuild: each requested entity at its newest event's version, none lowered."""
    keys = ["entity_type", "entity_id"]
    current = (events.join(requests.select(*keys).distinct(), keys, "left_semi")
               .groupBy(*keys).agg(F.max("version").alias("_current")))
    before = tracker.groupBy(*keys).agg(F.max("stored_version").alias("previous_version"))
    return before.join(current, keys, "full").select(
        *keys, "previous_version", F.greatest("previous_version", "_current").alias("version"))


def raise_tracker_on_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version tracker after the open rebuild requests, so that readers see stale views as being rebuilt."""
    return raised_tracker(_t(spark, data_dir, "store_versions").where(F.col("target") == "VersionTracker"),
                          _t(spark, data_dir, "reconcile_failures").where(F.col("dispatched_at").isNull()),
                          _t(spark, data_dir, "domain_events"))


def reader_heal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions readers were told about but the tracker lacks, as latest rebuilds for the tracker."""
    fb = _t(spark, data_dir, "feedback").where(
        F.col("event_type").isin("read.view.created", "read.view.updated")
        & is_uuid(F.col("entity_id")) & F.col("entity_type").isin(*CANONICAL_TYPES))
    expected = fb.groupBy("entity_type", "entity_id").agg(F.max("version").alias("expected_version"))
    tracker = (_t(spark, data_dir, "store_versions").where(F.col("target") == "VersionTracker")
               .select("entity_type", "entity_id", F.col("stored_version").alias("_tracked")))
    joined = expected.join(tracker, ["entity_type", "entity_id"], "left")
    tracked = F.coalesce("_tracked", F.lit(0)).cast("int")
    return (joined.where(F.col("expected_version") > tracked)
            .select("entity_type", "entity_id", "expected_version", tracked.alias("tracked_version"),
                    F.lit("VersionTracker").alias("target"), F.lit(False).alias("full_history")))


def check_commands(commands: DataFrame, state: DataFrame) -> DataFrame:
    """ACCEPTED, NOT_FOUND or VERSION_CONFLICT per command, with the tracked version."""
    st = state.select("entity_id", "entity_type", F.col("expected_version").alias("current_version"),
                      F.lit(True).alias("_known"))
    joined = commands.join(st, ["entity_id", "entity_type"], "left")
    outcome = (F.when(F.col("command_type").startswith("Create"), F.lit("ACCEPTED"))
               .when(F.col("_known").isNull(), F.lit("NOT_FOUND"))
               .when(F.col("expected_version").isNotNull()
                     & (F.col("expected_version") != F.col("current_version")), F.lit("VERSION_CONFLICT"))
               .otherwise(F.lit("ACCEPTED")))
    return joined.withColumn("outcome", outcome)


def check_command_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each command's expected version checked against the tracked version."""
    checked = check_commands(_t(spark, data_dir, "commands"), _t(spark, data_dir, "entity_state"))
    return checked.select("command_id", "outcome", "expected_version", "current_version")


def _open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "reconcile_failures").where(F.col("dispatched_at").isNull())


def group_requests(failures: DataFrame) -> DataFrame:
    return (failures.groupBy("entity_id", "entity_type", "full_history")
            .agg(F.array_sort(F.collect_set("failed_target")).alias("failed_targets"),
                 F.count(F.lit(1)).alias("failures"), F.min("failed_at").alias("first_failed_at")))


def group_rebuild_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undispatched failures grouped into one rebuild request per entity and history mode."""
    return group_requests(_open_failures(spark, data_dir))


def reconcile_cycle(spark: SparkSession, data_dir: str, n: int = 100, now=DEFAULT_NOW) -> DataFrame:
    """The n oldest open tracked entities, in order: one reconcile request."""
    state = _t(spark, data_dir, "entity_state").where(F.col("reconciled_at").isNull())
    picked = first_positions(state, ["last_event_at", "entity_id", "entity_type"], n)
    return picked.select("position", "entity_id", "entity_type", "expected_version")


def mark_reconciled(state: DataFrame, picked: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """The tracking table after a cycle: picked rows get reconciled_at = now."""
    hit = picked.select("entity_id", "entity_type", F.lit(True).alias("_picked"))
    return (state.join(hit, ["entity_id", "entity_type"], "left")
            .withColumn("reconciled_at", F.when(F.col("_picked"), ts_lit(now)).otherwise(F.col("reconciled_at")))
            .drop("_picked"))


def _taken_failures(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    return first_positions(_open_failures(spark, data_dir), ["failed_at", "id"], n).drop("position")


def dispatch_rebuilds(spark: SparkSession, data_dir: str, n: int = 100, now=DEFAULT_NOW) -> DataFrame:
    """One dispatch cycle: the n oldest undispatched failures grouped into rebuild requests."""
    taken = _taken_failures(spark, data_dir, n)
    return (taken.groupBy("entity_id", "entity_type", "full_history")
            .agg(F.array_sort(F.collect_set("failed_target")).alias("failed_targets"),
                 F.array_sort(F.collect_list("id")).alias("ids")))


def mark_dispatched(failures: DataFrame, taken_ids: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """The failure table after a cycle: every taken row gets dispatched_at = now."""
    hit = taken_ids.select("id", F.lit(True).alias("_taken"))
    return (failures.join(hit, "id", "left")
            .withColumn("dispatched_at", F.when(F.col("_taken"), ts_lit(now)).otherwise(F.col("dispatched_at")))
            .drop("_taken"))


def expand(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Requests (entity_type, entity_id, full_history, targets) -> events to resend, or NOT_FOUND."""
    asked = events.select("event_id", "entity_type", "entity_id", "version", "occurred_at").join(
        requests.select("entity_type", "entity_id").distinct(), ["entity_type", "entity_id"], "left_semi")
    first = D.first_writers(asked) \
        .where(F.col("is_first")).select("entity_type", "entity_id", "version", "event_id")
    latest = first.groupBy("entity_type", "entity_id").agg(F.max("version").alias("_max"))
    only_tracker = F.col("targets") == F.array(F.lit("VersionTracker"))
    req = requests.join(latest, ["entity_type", "entity_id"], "left")
    found = (req.where(F.col("_max").isNotNull() & ~(only_tracker & ~F.col("full_history")))
             .join(first, ["entity_type", "entity_id"], "inner")
             .where(F.col("full_history") | (F.col("version") == F.col("_max")))
             .select("entity_type", "entity_id", "full_history",
                     F.when(only_tracker, F.array().cast("array<string>")).otherwise(F.col("targets")).alias("targets"),
                     "version", "event_id", F.lit("resend").alias("outcome")))
    missing = req.where(F.col("_max").isNull()).select(
        "entity_type", "entity_id", "full_history", "targets", F.lit(None).cast("int").alias("version"),
        F.lit(None).cast("string").alias("event_id"), F.lit("NOT_FOUND").alias("outcome"))
    return found.unionByName(missing)


def expand_rebuilds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rebuild requests expanded into the stored events to send again."""
    requests = (_open_failures(spark, data_dir).groupBy("entity_type", "entity_id", "full_history")
                .agg(F.array_sort(F.collect_set("failed_target")).alias("targets")))
    return expand(requests, _t(spark, data_dir, "domain_events"))


def track_expected(state: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge of the change feed into the expected-version table (insert new, raise only, re-open)."""
    usable = feed.where(~F.col("entity_id").isin("", ZERO_UUID))
    top = (usable.groupBy("entity_id", "entity_type")
           .agg(F.max_by("occurred_at", F.struct("version", "occurred_at")).alias("_m_at"),
                F.max("version").alias("_m")))
    merged = state.join(top, ["entity_id", "entity_type"], "full_outer")
    raised = F.col("_m").isNotNull() & (F.col("expected_version").isNull() | (F.col("_m") > F.col("expected_version")))
    return merged.select(
        "entity_id", "entity_type",
        F.greatest("expected_version", "_m").alias("expected_version"),
        F.when(raised, F.col("_m_at")).otherwise(F.col("last_event_at")).alias("last_event_at"),
        F.when(F.col("_m").isNotNull(), F.lit(None).cast("timestamp")).otherwise(F.col("reconciled_at"))
        .alias("reconciled_at"))


def track_expected_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected-version table after merging the whole change feed (batch form of the stream)."""
    return track_expected(_t(spark, data_dir, "entity_state"), _t(spark, data_dir, "thin_events"))


def track_max_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest version seen per entity in the change feed (batch form of the stream)."""
    return (_t(spark, data_dir, "thin_events").groupBy("entity_type", "entity_id")
            .agg(F.max("version").alias("version")))


def resend_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events of which no message ever reached the change feed, as the messages to send again.

    `trailing` marks those that no later message of the entity reveals as missing.
    """
    key = ["entity_type", "entity_id", "version"]
    first = _t(spark, data_dir, "domain_events").groupBy(*key).agg(
        F.min_by(F.struct("event_id", "event_type", "occurred_at"), F.struct("occurred_at", "event_id")).alias("e"))
    feed = _t(spark, data_dir, "thin_events").select(*key)
    newest = feed.groupBy("entity_type", "entity_id").agg(F.max("version").alias("newest"))
    sent_at = F.timestamp_millis(F.floor(F.unix_micros("e.occurred_at") / 1000).cast("long"))
    return first.join(feed.distinct(), key, "left_anti").join(newest, ["entity_type", "entity_id"], "left").select(
        "e.event_id", "entity_type", "entity_id", "version", "e.event_type", sent_at.alias("occurred_at"),
        (F.coalesce("newest", F.lit(0)) <= F.col("version")).alias("trailing"))
