"""Store reconciliation: expected versions against what each store holds.

All checks are joins of the tracking table with per-entity summaries of a
store.  Summaries are grouped aggregations (partial on the map side), so an
entity with many versions costs one row after the map stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlog.functions.labels import entity_kind
from evlog.operators.log import log_versions
from evlog.operators.scan import last_before

LOG_TARGET = "LogStore"
DOC_TARGETS = ["DocStore", "SearchIndex"]
ALL_TARGETS = ["LogStore", "DocStore", "SearchIndex", "VersionTracker"]


def per_target(targets: list[str]):
    """One row per target for every input row: an exploded literal list (no join)."""
    return F.explode(F.array(*[F.lit(t) for t in targets])).alias("target")


def with_kind(state: DataFrame) -> DataFrame:
    return state.withColumn("kind", entity_kind(F.col("entity_type")))


def log_summary(log: DataFrame) -> DataFrame:
    """Per (entity_id, kind): highest log version and number of distinct log versions."""
    return (log_versions(log).groupBy("entity_id", "kind")
            .agg(F.max("entity_version").alias("log_max_version"), F.count(F.lit(1)).alias("log_versions")))


def reconcile_log(state: DataFrame, log: DataFrame) -> DataFrame:
    """Verdict per tracked entity: missing, behind, gap or consistent (full rebuild unless consistent)."""
    joined = with_kind(state).join(log_summary(log), ["entity_id", "kind"], "left")
    verdict = (F.when(F.col("log_max_version").isNull(), F.lit("missing"))
               .when(F.col("log_max_version") < F.col("expected_version"), F.lit("behind"))
               .when(F.col("log_versions") < F.col("log_max_version"), F.lit("gap"))
               .otherwise(F.lit("consistent")))
    return joined.select("entity_id", "entity_type", "expected_version", "log_max_version",
                         F.coalesce("log_versions", F.lit(0)).cast("bigint").alias("log_versions"),
                         verdict.alias("verdict"), (verdict != "consistent").alias("full_history"))


def log_healed(state: DataFrame, log: DataFrame) -> DataFrame:
    """Tracked rows whose versions 1..expected are all in the log: (entity_id, entity_type, healed)."""
    versions = log_versions(log)
    st = with_kind(state).select("entity_id", "entity_type", "kind", "expected_version")
    covered = (st.join(versions, ["entity_id", "kind"], "inner")
               .where((F.col("entity_version") >= 1) & (F.col("entity_version") <= F.col("expected_version")))
               .groupBy("entity_id", "entity_type").agg(F.count(F.lit(1)).alias("_covered")))
    return (st.join(covered, ["entity_id", "entity_type"], "left")
            .select("entity_id", "entity_type", "expected_version",
                    (F.coalesce("_covered", F.lit(0)) >= F.col("expected_version")).alias("healed")))


def store_healed(state: DataFrame, stores: DataFrame, targets: list[str]) -> DataFrame:
    """Per tracked row and store target: healed when the store holds a version >= expected."""
    tgt = stores.where(F.col("target").isin(*targets)).select(
        "entity_id", "entity_type", "target", "stored_version")
    pairs = state.select("entity_id", "entity_type", "expected_version", per_target(targets))
    return (pairs.join(tgt, ["entity_id", "entity_type", "target"], "left")
            .select("entity_id", "entity_type", "target", "expected_version",
                    F.coalesce(F.col("stored_version") >= F.col("expected_version"), F.lit(False)).alias("healed")))


def missing_versions(state: DataFrame, log: DataFrame) -> DataFrame:
    """Every version 1..expected of a tracked entity that the log lacks.

    Only the missing ranges are generated: each present version finds the
    present version before it with the blocked as-of scan (so a hot entity is
    split), the gap between them is expanded, and the range after the last
    present version up to the expected one is added.  Work is proportional to
    the log plus the answer, not to the expected versions.
    """
    st = with_kind(state).select("entity_id", "entity_type", "kind", "expected_version")
    present = (log_versions(log).join(st, ["entity_id", "kind"], "inner")
               .where((F.col("entity_version") >= 1) & (F.col("entity_version") <= F.col("expected_version"))))
    marked = present.withColumn("_here", F.struct(F.col("entity_version").alias("v")))
    scanned = last_before(marked, ["entity_id", "entity_type", "kind"], "entity_version", ["_here"],
                          null_keys=False)
    before = F.coalesce(F.col("_here_last.v"), F.lit(0))
    gaps = (scanned.where(F.col("entity_version") - before > 1)
            .select("entity_id", "entity_type", F.explode(F.sequence(before + 1, F.col("entity_version") - 1))
                    .alias("missing_version")))
    last = present.groupBy("entity_id", "entity_type").agg(F.max("entity_version").alias("_last"))
    tails = (st.join(last, ["entity_id", "entity_type"], "left")
             .withColumn("_from", F.coalesce("_last", F.lit(0)) + 1)
             .where(F.col("_from") <= F.col("expected_version"))
             .select("entity_id", "entity_type", F.explode(F.sequence("_from", "expected_version"))
                     .alias("missing_version")))
    return gaps.unionByName(tails).select("entity_id", "entity_type", F.col("missing_version").cast("int"))
