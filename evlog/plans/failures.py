"""Dead-letter jobs: newest failure per entity, draining, overview and the legacy-table merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.functions.labels import KIND_TYPES
from evlog.operators.log import latest_by
from evlog.operators.scan import first_positions
from evlog.sources import read_table

FAILURE_COLUMNS = ["arrival_seq", "entity_type", "entity_id", "failed_event_type", "failed_at", "error_message",
                   "stack_trace"]


def _failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_failures")


def failure_table(failures: DataFrame) -> DataFrame:
    """Newest arrival per (entity_type, entity_id) as written, with the number of arrivals."""
    keys = ["entity_type", "entity_id"]
    rest = [c for c in FAILURE_COLUMNS if c not in keys]
    return (failures.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.col("arrival_seq")).alias("r"), F.count(F.lit(1)).alias("failures"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest], "failures"))


def latest_failure_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure table: one row per entity, the newest arrival overwriting the details."""
    return failure_table(_failures(spark, data_dir))


def drain_failures(spark: SparkSession, data_dir: str, kind: str = "order", count: int | None = None) -> DataFrame:
    """Failures of one kind, oldest first, as latest-version rebuild requests with their positions."""
    if kind not in KIND_TYPES:
        raise ValueError(f"unknown entity kind {kind!r}")
    table = latest_by(_failures(spark, data_dir), ["entity_type", "entity_id"], "arrival_seq")
    taken = table.where(F.col("entity_type").isin(*KIND_TYPES[kind]))
    order = ["failed_at", "arrival_seq"]
    ranked = first_positions(taken, order, count)
    return ranked.select("position", "entity_type", "entity_id", F.lit(False).alias("full_history"),
                         F.array().cast("array<string>").alias("targets"))


def failure_overview(spark: SparkSession, data_dir: str, n: int = 10, entity_type: str | None = None) -> DataFrame:
    """How many of the oldest failures were taken (at most n) and which, in order."""
    table = latest_by(_failures(spark, data_dir), ["entity_type", "entity_id"], "arrival_seq")
    if entity_type is not None:
        table = table.where(F.col("entity_type") == F.lit(entity_type))
    taken = table.orderBy("failed_at", "arrival_seq").limit(n)
    item = F.struct("entity_type", "entity_id", "failed_at")
    return taken.agg(
        F.count(F.lit(1)).alias("taken"),
        F.transform(F.array_sort(F.collect_list(F.struct(F.struct("failed_at", "arrival_seq").alias("k"),
                                                         item.alias("v")))), lambda x: x["v"]).alias("items"))


def union_legacy_failures(spark: SparkSession, data_dir: str, legacy_type: str = "Core.Order") -> DataFrame:
    """The unified failure table plus the legacy single-type table, legacy rows getting a constant type.

    The legacy table is read as the 'Order' rows of the failure table without their type column.
    """
    failures = _failures(spark, data_dir)
    legacy = failures.where(F.col("entity_type") == "Order").drop("entity_type")
    unified = failures.where(~F.coalesce(F.col("entity_type") == "Order", F.lit(False)))
    return unified.unionByName(legacy.withColumn("entity_type", F.lit(legacy_type))).select(*FAILURE_COLUMNS)
