"""Change-log rows -> typed analytic rows (orders and catalog entries).

The payload is parsed once per row into a VARIANT and every field is read with
a type check; missing, wrong-typed or unreadable values give '' or 0, so a
truncated payload still yields a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlog.functions import json as J
from evlog.functions.labels import CATALOG_TYPES, ORDER_TYPES, status_code_of_name
from evlog.functions.time import utc_date

ORDER_COLUMNS = ["occurred_at", "occurred_date", "event_id", "event_type", "entity_id", "entity_version",
                 "order_id", "version", "status", "customer_id", "customer_email", "customer_segment",
                 "shipping_city", "shipping_country", "currency", "line_items_count", "items_quantity_total",
                 "order_total_amount", "tags_count"]
CATALOG_COLUMNS = ["occurred_at", "occurred_date", "event_id", "event_type", "entity_id", "entity_version",
                   "catalog_id", "name", "version", "address_city", "address_country", "attachments_count"]


def _quantity(item):
    return J.v_int(item, "$.quantity", 0, "bigint")


def flatten_orders(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per order row of the log (either type spelling); no de-duplication."""
    rows = log.where(F.col("entity_type").isin(*ORDER_TYPES)).withColumn("_v", J.parse(F.col("payload")))
    v = F.col("_v")
    status_type = J.vtype(v, "$.status")
    status = F.coalesce(
        F.when(status_type == "BIGINT", F.try_variant_get(v, "$.status", "int"))
        .when(status_type == "STRING", status_code_of_name(F.try_variant_get(v, "$.status", "string"))),
        F.lit(0))
    items = J.v_array(v, "$.lineItems")
    first = F.get(items, 0)
    currency = F.coalesce(F.when(J.vtype(first, "$.unitPrice.currency") == "STRING",
                                 F.try_variant_get(first, "$.unitPrice.currency", "string")), F.lit(""))
    quantity_total = F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, x: acc + _quantity(x))
    amount_total = F.aggregate(items, F.lit(0.0).cast("double"),
                               lambda acc, x: acc + J.v_num(x, "$.unitPrice.amount") * _quantity(x))
    tags = J.v_array(v, "$.tags")
    return rows.select(
        "occurred_at",
        utc_date(F.col("occurred_at")).alias("occurred_date"),
        "event_id", "event_type", "entity_id", "entity_version",
        J.uuid_or_zero(J.v_str(v, "$.orderId")).alias("order_id"),
        J.v_int(v, "$.version").alias("version"),
        status.alias("status"),
        J.uuid_or_zero(J.v_str(v, "$.customer.customerId")).alias("customer_id"),
        J.v_str(v, "$.customer.email").alias("customer_email"),
        J.v_str(v, "$.customer.segment").alias("customer_segment"),
        J.v_str(v, "$.shippingAddress.city").alias("shipping_city"),
        J.v_str(v, "$.shippingAddress.country").alias("shipping_country"),
        currency.alias("currency"),
        F.size(items).cast("bigint").alias("line_items_count"),
        quantity_total.alias("items_quantity_total"),
        amount_total.alias("order_total_amount"),
        F.size(tags).cast("bigint").alias("tags_count"),
        *keep,
    )


def flatten_catalog(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per catalog row of the log (either type spelling); no de-duplication."""
    rows = log.where(F.col("entity_type").isin(*CATALOG_TYPES)).withColumn("_v", J.parse(F.col("payload")))
    v = F.col("_v")
    return rows.select(
        "occurred_at",
        utc_date(F.col("occurred_at")).alias("occurred_date"),
        "event_id", "event_type", "entity_id", "entity_version",
        J.uuid_or_zero(J.v_str(v, "$.catalogId")).alias("catalog_id"),
        J.v_str(v, "$.name").alias("name"),
        J.v_int(v, "$.version").alias("version"),
        J.v_str(v, "$.address.city").alias("address_city"),
        J.v_str(v, "$.address.country").alias("address_country"),
        F.size(J.v_array(v, "$.attachments")).cast("bigint").alias("attachments_count"),
        *keep,
    )
