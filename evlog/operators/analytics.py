"""Analytics over the log and the as-of entity snapshots.

Snapshots pick, per record id, the newest flattened row up to a time with one
grouped `max_by` over a (version, ingest_seq) struct: a single aggregation
pass with map-side partial aggregation, so a hot entity is reduced before the
shuffle, and all columns come from the same row on ties.
The period's lower bound is applied after the snapshot (an entry updated
before the period is not counted, even when older rows fall inside it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlog.functions.labels import STATUS_NAMES, blank_to_unknown, status_name, type_label
from evlog.functions.time import bucket_start, ts_lit
from evlog.operators.flatten import flatten_catalog, flatten_orders
from evlog.operators.log import dedupe_log

AGGREGATIONS = ("Sum", "Avg", "Min", "Max")


def aggregate(name: str, c: Column) -> Column:
    """Sum / Avg / Min / Max chosen by request."""
    fn = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}.get(name.lower())
    if fn is None:
        raise ValueError(f"unknown aggregation {name!r}")
    return fn(c).cast("double")


def period_log(log: DataFrame, start, end) -> DataFrame:
    """De-duplicated log rows with start <= occurred_at <= end (filter after de-duplication)."""
    slim = log.select("entity_type", "entity_id", "entity_version", "event_type", "occurred_at", "ingest_seq")
    return dedupe_log(slim).where(F.col("occurred_at").between(ts_lit(start), ts_lit(end)))


def catalog_snapshots(log: DataFrame, end) -> DataFrame:
    """Newest flattened catalog row per catalog_id with occurred_at <= end (ties: largest ingest_seq)."""
    rows = log.where(F.col("occurred_at") <= ts_lit(end))
    flat = flatten_catalog(rows, keep=("ingest_seq",))
    return (flat.groupBy("catalog_id")
            .agg(F.max_by(F.struct("version", F.col("occurred_at").alias("updated_at"),
                                   "address_country", "attachments_count"),
                          F.struct("version", "ingest_seq")).alias("s"))
            .select("catalog_id", "s.*"))


def order_snapshots(log: DataFrame, end) -> DataFrame:
    """Newest flattened order row per order_id with occurred_at <= end (ties: largest ingest_seq)."""
    rows = log.where(F.col("occurred_at") <= ts_lit(end))
    flat = flatten_orders(rows, keep=("ingest_seq",))
    return (flat.groupBy("order_id")
            .agg(F.max_by(F.struct("version", F.col("occurred_at").alias("updated_at"), "status",
                                   "customer_segment", "shipping_country", "order_total_amount",
                                   "items_quantity_total"),
                          F.struct("version", "ingest_seq")).alias("s"))
            .select("order_id", "s.*"))


def updated_since(snapshots: DataFrame, start) -> DataFrame:
    return snapshots.where(F.col("updated_at") >= ts_lit(start))


def event_metric(metric: str) -> Column:
    if metric == "EventCount":
        return F.count(F.lit(1))
    if metric == "UniqueEntities":
        # A struct keeps tuples with a null part, unlike count(DISTINCT a, b).
        return F.count_distinct(F.struct("entity_type", "entity_id"))
    raise ValueError(f"unknown event metric {metric!r}")


def event_dimension(group_by: str | None) -> Column:
    if group_by is None:
        return F.lit("total")
    if group_by == "EntityType":
        return F.col("entity_type")
    if group_by == "EventType":
        return F.col("event_type")
    raise ValueError(f"unknown event dimension {group_by!r}")


def event_trend(rows: DataFrame, bucket: str, metric: str, group_by: str | None) -> DataFrame:
    key = event_dimension(group_by)
    value = event_metric(metric)
    out = (rows.groupBy(bucket_start(F.col("occurred_at"), bucket).alias("time"), key.alias("series_key"))
           .agg(value.cast("bigint").alias("value")))
    label = F.lit("Total") if group_by is None else type_label(F.col("series_key"))
    return out.select("time", "series_key", label.alias("label"), "value")


def top_n(df: DataFrame, n: int | None, default: int = 8) -> DataFrame:
    """Value descending, key ascending, n clamped to 1..25."""
    n = default if n is None else max(1, min(int(n), 25))
    return df.orderBy(F.col("value").desc(), F.col("bucket_key").asc()).limit(n)


def catalog_metric(metric: str, aggregation: str = "Sum") -> Column:
    if metric == "CatalogCount":
        return F.count(F.lit(1)).cast("double")
    if metric == "AttachmentsCount":
        return aggregate(aggregation, F.col("attachments_count"))
    if metric == "AttachmentCoverage":
        return F.avg(F.when(F.col("attachments_count") > 0, F.lit(100.0)).otherwise(F.lit(0.0))).cast("double")
    raise ValueError(f"unknown catalog metric {metric!r}")


ORDER_DIMENSIONS = {
    "Status": lambda: F.col("status").cast("string"),
    "CustomerSegment": lambda: blank_to_unknown(F.col("customer_segment")),
    "ShippingCountry": lambda: blank_to_unknown(F.col("shipping_country")),
}


def order_metric(metric: str, aggregation: str = "Sum", allow_avg_value: bool = False) -> Column:
    if metric == "OrderCount":
        return F.count(F.lit(1)).cast("double")
    if metric == "OrderGrossValue":
        return aggregate(aggregation, F.col("order_total_amount"))
    if metric == "Units":
        return aggregate(aggregation, F.col("items_quantity_total"))
    if metric == "AvgOrderValue" and allow_avg_value:
        return F.avg("order_total_amount").cast("double")
    raise ValueError(f"unknown order metric {metric!r}")


def order_dimension(group_by: str | None) -> Column:
    if group_by is None:
        return F.lit("total")
    if group_by not in ORDER_DIMENSIONS:
        raise ValueError(f"unknown order dimension {group_by!r}")
    return ORDER_DIMENSIONS[group_by]()


def order_label(key: Column, status_keys: bool) -> Column:
    if not status_keys:
        return F.when(key == "total", F.lit("Total")).otherwise(key)
    code = F.when(key.isin(*[str(i) for i in range(len(STATUS_NAMES))]), key.cast("int"))
    return F.coalesce(status_name(code), F.when(key == "total", F.lit("Total")), key)


def kpi_rows(totals: DataFrame) -> DataFrame:
    """One wide row of seven totals -> seven (key, label, value, unit, hint) rows."""
    spec = [
        ("events", "Events in period", "count", "De-duplicated log events in the period"),
        ("entities", "Entities touched", "count", "Distinct entities with an event in the period"),
        ("catalogs", "Catalog entries updated", "count", "Catalog entries whose latest state falls in the period"),
        ("attachmentsCoverage", "Attachment coverage", "percent", "Share of updated catalog entries with attachments"),
        ("orders", "Orders updated", "count", "Orders whose latest state falls in the period"),
        ("grossValue", "Gross order value", "amount", "Sum of order totals of updated orders"),
        ("avgOrderValue", "Average order value", "amount", "Mean order total of updated orders"),
    ]
    labels = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(lbl).alias("label"),
                                F.coalesce(F.col(k).cast("double"), F.lit(0.0)).alias("value"),
                                F.lit(unit).alias("unit"), F.lit(hint).alias("hint"))
                       for k, lbl, unit, hint in spec])
    return totals.select(F.inline(labels))
