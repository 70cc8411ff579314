"""Change-log operators: latest copy per identity, dated rows, log versions.

De-duplication is a grouped `max_by` on the identity, not a window: the map
side keeps only the newest copy per identity before the shuffle, and an entity
with many versions spreads over many groups, so a hot entity does not land in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlog.functions.labels import entity_kind
from evlog.functions.time import utc_date

IDENTITY = ("entity_type", "entity_id", "entity_version")
LOG_COLUMNS = ["event_id", "event_type", "occurred_at", "occurred_date", "entity_id", "entity_type",
               "entity_version", "payload", "ingest_seq"]


def latest_by(df: DataFrame, keys: Sequence[str], order: Column | str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest `order` (a column or struct of columns)."""
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in (columns or df.columns) if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), order_col).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def earliest_by(df: DataFrame, keys: Sequence[str], order: Column | str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest `order`."""
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in (columns or df.columns) if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*rest), order_col).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def with_occurred_date(df: DataFrame) -> DataFrame:
    return df.withColumn("occurred_date", utc_date(F.col("occurred_at")))


def dedupe_log(log: DataFrame, keys: Sequence[str] = IDENTITY, order: str = "ingest_seq") -> DataFrame:
    """Last-inserted copy per identity; rows equal in ingest_seq are identical copies."""
    return latest_by(log, keys, order)


def log_versions(log: DataFrame) -> DataFrame:
    """Distinct (entity_id, kind, entity_version) of the log, both type spellings folded to a kind."""
    return (log.select("entity_id", entity_kind(F.col("entity_type")).alias("kind"), "entity_version")
            .where(F.col("kind").isNotNull())
            .distinct())
