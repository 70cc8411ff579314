"""Record archive and change-feed operators.

The archive holds every written record under (entity_type, entity_id,
version); the newest write of a key wins and a write with both records null
deletes the key.  Change-feed messages pick records by the same key, so all
lookups are equi-joins on the full key, which spreads a hot entity over its
versions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlog.functions.json import ZERO_UUID
from evlog.functions.time import micros_of
from evlog.operators.log import latest_by

KEY = ["entity_type", "entity_id", "version"]


def live_records(records: DataFrame) -> DataFrame:
    """One row per archive key: its newest write, dropped when that write is a delete."""
    latest = latest_by(records, KEY, "written_seq")
    return latest.where(F.col("order_record").isNotNull() | F.col("catalog_record").isNotNull())


def live_keys(records: DataFrame) -> DataFrame:
    """Live archive keys with the written_seq of their newest write, without the records.

    Only a deletion flag and the sequence travel through the shuffle (fixed-width
    values, so the aggregation can hash), which keeps key-only lookups cheap.
    """
    deleted = F.col("order_record").isNull() & F.col("catalog_record").isNull()
    latest = records.groupBy(*KEY).agg(F.max_by(deleted, F.col("written_seq")).alias("_deleted"),
                                       F.max("written_seq").alias("written_seq"))
    return latest.where(~F.col("_deleted")).select(*KEY, "written_seq")


def current_documents(live: DataFrame, record: str) -> DataFrame:
    """Per entity, the record of its highest live version (entities whose record of that kind is filled)."""
    filled = live.where(F.col(record).isNotNull())
    return (filled.groupBy("entity_id")
            .agg(F.max_by(F.struct("entity_type", "version", record), F.col("version")).alias("d"))
            .select("entity_id", "d.entity_type", "d.version", F.col(f"d.{record}").alias("doc")))


def current_values(records: DataFrame, record: str, values: Mapping[str, Column]) -> DataFrame:
    """entity_id, entity_type, version and `values` of every entity's current document, as in `current_documents`.

    `values` are computed from `record` where the archive is read, so the shuffles carry these few
    values and no documents.
    """
    found = F.struct(*(c.alias(name) for name, c in values.items()))
    state = F.struct(F.col(record).isNotNull().alias("filled"), found.alias("values"))
    latest = records.groupBy(*KEY).agg(F.max_by(state, F.col("written_seq")).alias("s")).where("s.filled")
    top = latest.groupBy("entity_id").agg(F.max_by(F.struct("entity_type", "version", "s.values"), F.col("version")).alias("d"))
    return top.select("entity_id", "d.entity_type", "d.version", "d.values.*")


def for_target(feed: DataFrame, target: str) -> DataFrame:
    """Messages meant for a store: no target list, an empty one, or one naming it in any case.

    Messages without a usable entity id (blank or the zero UUID) are dropped.
    """
    name = target.lower()
    targets = F.col("targets")
    meant = (targets.isNull() | (F.size(targets) == 0)
             | F.coalesce(F.exists(targets, lambda t: F.lower(t) == F.lit(name)), F.lit(False)))
    return feed.where(meant & ~F.col("entity_id").isin("", ZERO_UUID))


def age_seconds(ts: Column, now) -> Column:
    return ((F.lit(micros_of(now)) - F.unix_micros(ts)) / F.lit(1_000_000.0)).cast("double")


def is_stale(ts: Column, now, threshold_seconds: float) -> Column:
    """Stale when the threshold is not positive or the message is older than it."""
    if threshold_seconds <= 0:
        return F.lit(True)
    return (F.lit(micros_of(now)) - F.unix_micros(ts)) > F.lit(int(threshold_seconds * 1_000_000))


def recent_keys(live: DataFrame) -> DataFrame:
    """Live keys whose version is one of the two highest live versions of their entity.

    Spark cuts each task's rows to two per entity before it shuffles them, so a hot entity is no burden.
    """
    newest = Window.partitionBy("entity_type", "entity_id").orderBy(F.desc("version"))
    return live.select(*KEY, F.row_number().over(newest).alias("_n")).where(F.col("_n") <= 2).select(*KEY)


def record_json(live: DataFrame) -> Column:
    """JSON of the filled record struct, field names as in the struct, nulls written out."""
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return F.coalesce(F.to_json(F.col("order_record"), opts), F.to_json(F.col("catalog_record"), opts))
