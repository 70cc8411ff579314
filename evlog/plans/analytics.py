"""Trend, breakdown, KPI and snapshot reports over the change log.

Every report checks its parameters before planning (a bad period, metric or
dimension fails before any data is read) and is one Spark plan: de-duplicate
or snapshot, filter, group, and for rankings a distributed top-N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.functions.labels import blank_to_unknown, type_label
from evlog.functions.time import auto_bucket, bucket_start, check_range
from evlog.operators import analytics as A
from evlog.operators.log import dedupe_log
from evlog.sources import read_table

DEFAULT_FROM = "2026-02-01T00:00:00Z"
DEFAULT_TO = "2026-07-01T00:00:00Z"

# The fifteen event kinds, in the order of the trend pivot's columns.
EVENT_KINDS = [
    "OrderCreated", "OrderCustomerEmailChanged", "OrderShippingAddressChanged", "OrderLineItemAdded",
    "OrderLineItemRemoved", "OrderStatusChanged", "OrderTagAdded", "OrderTagRemoved",
    "CatalogCreated", "CatalogNameChanged", "CatalogDescriptionChanged", "CatalogAddressChanged",
    "CatalogAttachmentAdded", "CatalogAttachmentRemoved", "CatalogAttachmentUpdated",
]


def event_trend(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO, bucket: str = "Auto",
                metric: str = "EventCount", group_by: str | None = None) -> DataFrame:
    """Events or distinct entities per time bucket, optionally per entity type or event type."""
    start, end = check_range(start, end)
    unit = auto_bucket(start, end, bucket)
    A.event_metric(metric), A.event_dimension(group_by)
    rows = A.period_log(read_table(spark, data_dir, "change_log"), start, end)
    return A.event_trend(rows, unit, metric, group_by)


def trend_pivot(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO, bucket: str = "Auto",
                keys: list[str] | None = None) -> DataFrame:
    """Event counts per event type as wide rows: one row per bucket, one column per listed type."""
    keys = list(keys or EVENT_KINDS)
    trend = event_trend(spark, data_dir, start, end, bucket, "EventCount", "EventType")
    # The pivot values are given, so Spark needs no extra pass to find them.
    wide = trend.groupBy("time").pivot("series_key", keys).agg(F.first("value"))
    return wide.select("time", *[F.col(f"`{k}`").cast("bigint").alias(k) for k in keys])


def trend_series(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO, bucket: str = "Auto",
                 metric: str = "EventCount", group_by: str | None = None) -> DataFrame:
    """Trend rows assembled into one labelled series per key, points sorted by time."""
    trend = event_trend(spark, data_dir, start, end, bucket, metric, group_by)
    key = F.coalesce(F.col("series_key"), F.lit("total"))
    return (trend.groupBy(key.alias("series_key"))
            .agg(F.first("label").alias("label"),
                 F.sort_array(F.collect_list(F.struct("time", F.coalesce("value", F.lit(0)).cast("bigint")
                                                      .alias("value")))).alias("points"))
            .orderBy("series_key"))


def event_breakdown(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO,
                    metric: str = "EventCount", dimension: str = "EventType", n: int | None = None) -> DataFrame:
    """Top-N entity types or event types by event count or distinct entities."""
    start, end = check_range(start, end)
    value, key = A.event_metric(metric), A.event_dimension(dimension)
    rows = A.period_log(read_table(spark, data_dir, "change_log"), start, end)
    out = rows.groupBy(key.alias("bucket_key")).agg(value.cast("bigint").alias("value"))
    return A.top_n(out, n).select("bucket_key", type_label(F.col("bucket_key")).alias("label"), "value")


def catalog_snapshot_as_of(spark: SparkSession, data_dir: str, end=DEFAULT_TO) -> DataFrame:
    """Each catalog entry's newest flattened state as of a time."""
    return A.catalog_snapshots(read_table(spark, data_dir, "change_log"), end)


def order_snapshot_as_of(spark: SparkSession, data_dir: str, end=DEFAULT_TO) -> DataFrame:
    """Each order's newest flattened state as of a time."""
    return A.order_snapshots(read_table(spark, data_dir, "change_log"), end)


def catalog_trend(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO, bucket: str = "Auto",
                  metric: str = "CatalogCount", aggregation: str = "Sum", group_by: str | None = None) -> DataFrame:
    """Catalog entries updated in the period (or their attachments) per bucket of last update."""
    start, end = check_range(start, end)
    unit = auto_bucket(start, end, bucket)
    if metric not in ("CatalogCount", "AttachmentsCount"):
        raise ValueError(f"unknown catalog trend metric {metric!r}")
    value = A.catalog_metric(metric, aggregation)
    if group_by not in (None, "Country"):
        raise ValueError(f"unknown catalog dimension {group_by!r}")
    key = F.lit("total") if group_by is None else blank_to_unknown(F.col("address_country"))
    snaps = A.updated_since(A.catalog_snapshots(read_table(spark, data_dir, "change_log"), end), start)
    return (snaps.groupBy(bucket_start(F.col("updated_at"), unit).alias("time"), key.alias("series_key"))
            .agg(value.alias("value")))


def order_trend(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO, bucket: str = "Auto",
                metric: str = "OrderCount", aggregation: str = "Sum", group_by: str | None = None) -> DataFrame:
    """Orders updated in the period, their gross value or units, per bucket of last update."""
    start, end = check_range(start, end)
    unit = auto_bucket(start, end, bucket)
    value = A.order_metric(metric, aggregation)
    key = A.order_dimension(group_by)
    snaps = A.updated_since(A.order_snapshots(read_table(spark, data_dir, "change_log"), end), start)
    out = (snaps.groupBy(bucket_start(F.col("updated_at"), unit).alias("time"), key.alias("series_key"))
           .agg(value.alias("value")))
    return out.select("time", "series_key", A.order_label(F.col("series_key"), group_by == "Status").alias("label"),
                      "value")


def catalog_breakdown(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO,
                      metric: str = "CatalogCount", aggregation: str = "Sum", n: int | None = None) -> DataFrame:
    """Top-N countries by catalog entries updated, attachment totals or attachment coverage."""
    start, end = check_range(start, end)
    value = A.catalog_metric(metric, aggregation)
    snaps = A.updated_since(A.catalog_snapshots(read_table(spark, data_dir, "change_log"), end), start)
    out = snaps.groupBy(blank_to_unknown(F.col("address_country")).alias("bucket_key")).agg(value.alias("value"))
    return A.top_n(out, n)


def order_breakdown(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO,
                    metric: str = "OrderCount", aggregation: str = "Sum", dimension: str = "ShippingCountry",
                    n: int | None = None) -> DataFrame:
    """Top-N statuses, segments or countries by order count, value, average value or units."""
    start, end = check_range(start, end)
    value = A.order_metric(metric, aggregation, allow_avg_value=True)
    key = A.order_dimension(dimension)
    snaps = A.updated_since(A.order_snapshots(read_table(spark, data_dir, "change_log"), end), start)
    out = snaps.groupBy(key.alias("bucket_key")).agg(value.alias("value"))
    top = A.top_n(out, n)
    return top.select("bucket_key", A.order_label(F.col("bucket_key"), dimension == "Status").alias("label"), "value")


def overview_kpis(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO) -> DataFrame:
    """The seven headline figures of a period as rows; empty input gives 0."""
    start, end = check_range(start, end)
    log = read_table(spark, data_dir, "change_log")
    events = A.period_log(log, start, end).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.struct("entity_type", "entity_id")).alias("entities"))
    catalogs = A.updated_since(A.catalog_snapshots(log, end), start).agg(
        F.count(F.lit(1)).alias("catalogs"),
        F.avg(F.when(F.col("attachments_count") > 0, 100.0).otherwise(0.0)).alias("attachmentsCoverage"))
    orders = A.updated_since(A.order_snapshots(log, end), start).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total_amount").alias("grossValue"),
        F.avg("order_total_amount").alias("avgOrderValue"))
    # Each one-row aggregate is one scalar subquery returning a struct of its figures.
    parts = [(events, ["events", "entities"]), (catalogs, ["catalogs", "attachmentsCoverage"]),
             (orders, ["orders", "grossValue", "avgOrderValue"])]
    scalars = [(frame.select(F.struct(*names)).scalar(), names) for frame, names in parts]
    totals = spark.range(1).select(*[value[n].alias(n) for value, names in scalars for n in names])
    return A.kpi_rows(totals)


def approx_unique_entities_trend(spark: SparkSession, data_dir: str, start=DEFAULT_FROM, end=DEFAULT_TO,
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct entities per UTC day and entity type (HyperLogLog++, 1% standard error)."""
    start, end = check_range(start, end)
    rows = A.period_log(read_table(spark, data_dir, "change_log"), start, end)
    return (rows.groupBy(bucket_start(F.col("occurred_at"), "Day").alias("day"), "entity_type")
            .agg(F.approx_count_distinct("entity_id", rsd).cast("bigint").alias("entities")))


def minute_rollup(spark: SparkSession, data_dir: str, deduplicated: bool = True) -> DataFrame:
    """Events per (entity type, event type, UTC minute), de-duplicated by identity or raw."""
    log = read_table(spark, data_dir, "change_log").select(
        "entity_type", "entity_id", "entity_version", "event_type", "occurred_at", "ingest_seq")
    rows = dedupe_log(log) if deduplicated else log
    return (rows.groupBy("entity_type", "event_type", bucket_start(F.col("occurred_at"), "Minute").alias("minute"))
            .agg(F.count(F.lit(1)).alias("events")))
