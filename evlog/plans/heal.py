"""Repair rounds: reconcile every store, request rebuilds, resend events, re-project them.

The stores are tables: the log store as its (entity, kind, version) set, the
document stores and the version tracker as `store_versions`, and the open
reconcile failures.  A round reads them, plans the resends and returns the
stores as they are after re-projection; each round's tables are checkpointed
into the session's checkpoint folder so a long loop keeps a short lineage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.functions.labels import CANONICAL_TYPES, entity_kind
from evlog.operators import records as R
from evlog.operators.log import log_versions
from evlog.operators.reconcile import per_target
from evlog.plans.reconcile import expand, raised_tracker
from evlog.session import cut_lineage
from evlog.sources import read_table

ALL_TARGETS = ["LogStore", "DocStore", "SearchIndex", "VersionTracker"]


@dataclass
class Stores:
    state: DataFrame          # entity_id, entity_type, expected_version
    log: DataFrame            # entity_id, kind, entity_version
    docs: DataFrame           # target, entity_type, entity_id, stored_version
    failures: DataFrame       # entity_id, entity_type, failed_target, full_history (open ones)


def load_stores(spark: SparkSession, data_dir: str) -> Stores:
    return Stores(
        state=read_table(spark, data_dir, "entity_state").select("entity_id", "entity_type", "expected_version"),
        log=log_versions(read_table(spark, data_dir, "change_log")),
        docs=read_table(spark, data_dir, "store_versions").select("target", "entity_type", "entity_id",
                                                                   "stored_version"),
        failures=read_table(spark, data_dir, "reconcile_failures").where(F.col("dispatched_at").isNull())
        .select("entity_id", "entity_type", "failed_target", "full_history"),
    )


def _log_check(stores: Stores) -> DataFrame:
    summary = stores.log.groupBy("entity_id", "kind").agg(F.max("entity_version").alias("_max"),
                                                          F.count(F.lit(1)).alias("_n"))
    st = stores.state.withColumn("kind", entity_kind(F.col("entity_type")))
    return (st.join(summary, ["entity_id", "kind"], "left")
            .where(F.col("_max").isNull() | (F.col("_max") < F.col("expected_version")) | (F.col("_n") < F.col("_max")))
            .select("entity_id", "entity_type", F.lit("LogStore").alias("failed_target"),
                    F.lit(True).alias("full_history")))


def _doc_check(stores: Stores) -> DataFrame:
    pairs = stores.state.where(F.col("entity_type").isin(*CANONICAL_TYPES)).select(
        "*", per_target(["DocStore", "SearchIndex"]))
    found = stores.docs.select("target", "entity_type", "entity_id", "stored_version", F.lit(True).alias("_found"))
    return (pairs.join(found, ["target", "entity_type", "entity_id"], "left")
            .where(F.col("_found").isNull() | (F.col("stored_version") < F.col("expected_version")))
            .select("entity_id", "entity_type", F.col("target").alias("failed_target"),
                    F.lit(False).alias("full_history")))


def stale_pairs(stores: Stores, targets: list[str] = ALL_TARGETS) -> DataFrame:
    """(entity_id, entity_type, target) pairs of tracked entities not at their expected version."""
    st = stores.state.withColumn("kind", entity_kind(F.col("entity_type")))
    covered = (st.join(stores.log, ["entity_id", "kind"], "inner")
               .where((F.col("entity_version") >= 1) & (F.col("entity_version") <= F.col("expected_version")))
               .groupBy("entity_id", "entity_type").agg(F.count(F.lit(1)).alias("_covered")))
    log_stale = (st.join(covered, ["entity_id", "entity_type"], "left")
                 .where(F.coalesce("_covered", F.lit(0)) < F.col("expected_version"))
                 .select("entity_id", "entity_type", F.lit("LogStore").alias("target")))
    store_targets = [t for t in targets if t != "LogStore"]
    healed = stores.docs.where(F.col("stored_version").isNotNull()).select(
        "target", "entity_type", "entity_id", "stored_version")
    doc_stale = (stores.state.select("*", per_target(store_targets))
                 .join(healed, ["target", "entity_type", "entity_id"], "left")
                 .where(~F.coalesce(F.col("stored_version") >= F.col("expected_version"), F.lit(False)))
                 .select("entity_id", "entity_type", "target"))
    out = doc_stale if "LogStore" not in targets else log_stale.unionByName(doc_stale)
    return out.distinct()


def heal_round(stores: Stores, events: DataFrame, live_keys: DataFrame) -> tuple[Stores, DataFrame]:
    """One repair round; returns the stores after it and the resends it made.

    Besides the resends, a rebuild raises the version tracker to the entity's newest event.
    """
    reported = _log_check(stores).unionByName(_doc_check(stores)).unionByName(stores.failures)
    requests = (reported.groupBy("entity_type", "entity_id", "full_history")
                .agg(F.array_sort(F.collect_set("failed_target")).alias("targets")))
    resends = expand(requests, events).where(F.col("outcome") == "resend")
    # An empty target list means every store.
    all_targets = F.array(*[F.lit(t) for t in ALL_TARGETS])
    routed = resends.select("entity_type", "entity_id", "version", F.explode(
        F.when(F.size("targets") == 0, all_targets).otherwise(F.col("targets"))).alias("target"))
    projected = routed.join(live_keys, ["entity_type", "entity_id", "version"], "left_semi")
    new_log = projected.where(F.col("target") == "LogStore").select(
        "entity_id", entity_kind(F.col("entity_type")).alias("kind"), F.col("version").alias("entity_version"))
    log = cut_lineage(stores.log.unionByName(new_log).distinct())
    new_docs = projected.where(F.col("target") != "LogStore").select(
        "target", "entity_type", "entity_id", F.col("version").alias("stored_version"))
    tracked = raised_tracker(stores.docs.where(F.col("target") == "VersionTracker"), requests, events).select(
        F.lit("VersionTracker").alias("target"), "entity_type", "entity_id", F.col("version").alias("stored_version"))
    docs = cut_lineage(stores.docs.unionByName(new_docs).unionByName(tracked).groupBy("target", "entity_type", "entity_id")
                       .agg(F.max("stored_version").alias("stored_version")))
    no_failures = stores.failures.limit(0)
    return Stores(stores.state, log, docs, no_failures), resends


def _inputs(spark: SparkSession, data_dir: str):
    events = read_table(spark, data_dir, "domain_events")
    live_keys = R.live_keys(read_table(spark, data_dir, "entity_records")).select(*R.KEY)
    return load_stores(spark, data_dir), events, live_keys


def self_heal_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs still stale after one repair round, with whether they were stale before it."""
    stores, events, live_keys = _inputs(spark, data_dir)
    before = stale_pairs(stores).withColumn("stale_before", F.lit(True))
    after, _ = heal_round(stores, events, live_keys)
    left = stale_pairs(after)
    return (left.join(before, ["entity_id", "entity_type", "target"], "left")
            .select("entity_id", "entity_type", "target",
                    F.coalesce("stale_before", F.lit(False)).alias("stale_before")))


def self_heal_until_converged(spark: SparkSession, data_dir: str, max_rounds: int = 5) -> DataFrame:
    """Repeat repair rounds until no pair is stale, a round repairs nothing, or the round limit;
    one row per round with the events resent and the pairs left after it."""
    stores, events, live_keys = _inputs(spark, data_dir)
    rows = []
    stale = stale_pairs(stores).count()
    rounds = 0
    while stale > 0 and rounds < max_rounds:
        stores, resends = heal_round(stores, events, live_keys)
        rounds += 1
        sent = resends.count()
        before, stale = stale, stale_pairs(stores).count()
        rows.append((rounds, sent, stale))
        if sent == 0 or stale >= before:
            # Nothing left that a resend can repair (records or events are missing).
            break
    return spark.createDataFrame(rows or [(0, 0, stale)], "round int, resent_events long, pairs_left long")


PAIR = ["entity_type", "entity_id", "target"]


def _with_staleness(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """Adds `stale` to (entity, target) pairs: the log store needs every version up to the expected one, others that one or a later."""
    of_log = F.col("target") == "LogStore"
    reached = (held.join(pairs, PAIR).where(~of_log | F.col("version").between(1, F.col("expected_version")))
               .groupBy(*PAIR).agg(F.count("*").alias("_n"), F.max("version").alias("_top")))
    done = F.when(of_log, F.coalesce("_n", F.lit(0)) >= F.col("expected_version")).otherwise(F.col("_top") >= F.col("expected_version"))
    return pairs.join(reached, PAIR, "left").select(*PAIR, "expected_version", (~F.coalesce(done, F.lit(False))).alias("stale"))


def stale_pairs_per_round(spark: SparkSession, data_dir: str, max_rounds: int = 10) -> DataFrame:
    """Per repair round each (entity, target) pair that was stale at its start, the versions that reached it and whether they healed it.

    A round sends the log store all of the entity's stored events and every other store the newest
    one. A version arrives if its record is live; the version tracker needs no record. Only pairs
    that are still stale enter the next round. The rounds end when none is left, after one that
    heals none, or after `max_rounds`.
    """
    state = read_table(spark, data_dir, "entity_state").select("entity_type", "entity_id", "expected_version")
    kinds = state.select("entity_type", "entity_id", entity_kind(F.col("entity_type")).alias("kind"))
    logged = log_versions(read_table(spark, data_dir, "change_log")).join(kinds, ["entity_id", "kind"]).select(
        "entity_type", "entity_id", F.lit("LogStore").alias("target"), F.col("entity_version").alias("version"))
    stored = read_table(spark, data_dir, "store_versions").where("stored_version is not null").select(*PAIR, F.col("stored_version").alias("version"))
    held = logged.unionByName(stored.where(F.col("target") != "LogStore"))
    pairs = state.select("*", per_target(ALL_TARGETS))
    stale = cut_lineage(_with_staleness(pairs, held).where("stale").drop("stale"))
    held = held.join(stale, PAIR, "left_semi")

    events = read_table(spark, data_dir, "domain_events").select(*R.KEY).distinct()
    newest = events.groupBy("entity_type", "entity_id").agg(F.max("version").alias("newest"))
    live = R.live_keys(read_table(spark, data_dir, "entity_records")).select(*R.KEY, F.lit(True).alias("live"))
    sendable = cut_lineage(events.join(stale, ["entity_type", "entity_id"], "left_semi").join(live, R.KEY, "left").join(newest, ["entity_type", "entity_id"]))

    rounds, left = [], stale.count()
    while left and len(rounds) < max_rounds:
        arrives = ((F.col("target") == "LogStore") | (F.col("version") == F.col("newest"))) & (F.col("live").isNotNull() | (F.col("target") == "VersionTracker"))
        arrived = cut_lineage(stale.join(sendable, ["entity_type", "entity_id"]).where(arrives).select(*PAIR, "version"))
        held = cut_lineage(held.unionByName(arrived).distinct())
        sent = arrived.groupBy(*PAIR).agg(F.array_sort(F.collect_set("version")).alias("resent_versions"))
        after = cut_lineage(_with_staleness(stale, held).join(sent, PAIR, "left"))
        rounds.append(after.select(F.lit(len(rounds) + 1).alias("round"), "entity_type", "entity_id", "target", (~F.col("stale")).alias("healed"),
                                   F.coalesce("resent_versions", F.array().cast("array<int>")).alias("resent_versions")))
        stale = after.where("stale").select(*PAIR, "expected_version")
        before, left = left, stale.count()
        if left == before:
            break
    if not rounds:
        return spark.createDataFrame([], "round int, entity_type string, entity_id string, target string, healed boolean, resent_versions array<int>")
    return reduce(DataFrame.unionByName, rounds)
