"""The versioned record archive: sales per article, field changes, moves between statuses, and records refilled from the change log.

The values that a report needs are computed where the archive is read; no whole record is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.functions import json as J
from evlog.functions.labels import CATALOG_TYPES, ORDER_TYPES, entity_kind, status_name
from evlog.operators import domain as D
from evlog.operators.records import KEY, current_values
from evlog.operators.scan import last_before
from evlog.sources import read_table

ENTITY = ["entity_type", "entity_id"]
#: Compared fields and the record they stand in, by name.
FIELDS = {"address": "catalog_record", "attachments": "catalog_record", "customer": "order_record", "description": "catalog_record",
          "lineItems": "order_record", "name": "catalog_record", "shippingAddress": "order_record", "status": "order_record", "tags": "order_record"}


def sales_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and gross value per article and currency over the line items of all current orders."""
    sold = F.transform("order_record.lineItems", lambda i: F.when(i.isNotNull(), F.struct(
        i["sku"].alias("sku"), i["unitPrice"]["currency"].alias("currency"), i["quantity"].alias("quantity"), i["unitPrice"]["amount"].alias("amount"))))
    items = current_values(read_table(spark, data_dir, "entity_records"), "order_record", {"items": sold}).select(
        "entity_id", F.explode("items").alias("i")).where("i is not null")
    gross = F.col("i.quantity").cast("decimal(10,0)") * F.col("i.amount")
    per_order = items.groupBy("i.sku", "i.currency", "entity_id").agg(F.sum("i.quantity").alias("units"), F.sum(gross).alias("gross"))
    return per_order.groupBy("sku", "currency").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(38,4)").alias("gross"))


def _live_states(records: DataFrame, deleted: Column, state: Column) -> DataFrame:
    """`state` of every key's newest write, deleted keys left out."""
    newest = records.groupBy(*KEY).agg(F.max_by(F.struct(deleted.alias("deleted"), state.alias("state")), F.col("written_seq")).alias("s"))
    return newest.where("not s.deleted").select(*KEY, "s.state")


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every archived version with an earlier one: which fields differ from that one, by whole value.

    Values are compared by a digest of their JSON text, in which null and empty differ.
    """
    digests = F.struct("version", F.array(*(F.md5(F.to_json(F.struct(F.col(f"{record}.{name}")), {"ignoreNullFields": "false"}))
                                            for name, record in FIELDS.items())).alias("digests"))
    live = _live_states(read_table(spark, data_dir, "entity_records"), F.col("order_record").isNull() & F.col("catalog_record").isNull(), digests)
    compared = last_before(live, ENTITY, "version", ["state"], null_keys=False).where("state_last is not null")
    differs = [F.when(F.col("state.digests")[i] != F.col("state_last.digests")[i], name) for i, name in enumerate(FIELDS)]
    return compared.select(*KEY, F.col("state_last.version").alias("previous_version"), F.array_compact(F.array(*differs)).alias("changed_fields"))


def order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stays in a status ended in each next one, or are still open, and how long they lasted on average."""
    order = F.col("order_record")
    live = _live_states(read_table(spark, data_dir, "entity_records"), order.isNull(),
                        F.struct(order["status"].alias("status"), order["occuredAt"].alias("at")))
    counted = live.where("state.status is not null and state.at is not null")
    starts = last_before(counted, ENTITY, "version", ["state"], null_keys=False).where("state_last is null or state_last.status != state.status")
    moves = last_before(starts.drop("state_last"), ENTITY, "version", ["state"], null_keys=False).where("state_last is not null")
    seconds = (F.unix_micros("state.at") - F.unix_micros("state_last.at")) / 1e6
    last = counted.groupBy(*ENTITY).agg(F.max_by("state.status", "version").alias("status"))
    stays = moves.select(F.col("state_last.status").alias("was"), F.col("state.status").alias("next"), seconds.alias("seconds")).unionByName(
        last.select(F.col("status").alias("was")), allowMissingColumns=True)
    name = lambda code: F.coalesce(status_name(F.col(code)), F.col(code).cast("string"))
    return stays.groupBy("was", "next").agg(F.count("*").alias("stays"), F.avg("seconds").alias("avg_seconds")).select(
        name("was").alias("from_status"), F.coalesce(name("next"), F.lit("Open")).alias("to_status"), "stays", "avg_seconds")


def _long_type(entity_type: str = "entity_type") -> Column:
    """Either spelling of the two kinds as the long one; null for others."""
    kind = entity_kind(F.col(entity_type))
    return F.when(kind == "order", ORDER_TYPES[0]).when(kind == "catalog", CATALOG_TYPES[0])


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that the change log has and the archive has never held, deletions included."""
    logged = read_table(spark, data_dir, "change_log").select(_long_type().alias("entity_type"), "entity_id", F.col("entity_version").alias("version"))
    archived = read_table(spark, data_dir, "entity_records").select(F.coalesce(_long_type(), "entity_type").alias("entity_type"), "entity_id", "version")
    return logged.where("entity_type is not null").distinct().join(archived, KEY, "left_anti")


def refill_archive_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every missing archive key the newest readable full record that the change log has of it."""
    log = read_table(spark, data_dir, "change_log").select(
        _long_type().alias("entity_type"), "entity_id", F.col("entity_version").alias("version"), "ingest_seq", "payload")
    # Only payloads of missing keys are parsed.
    readable = log.join(missing_records(spark, data_dir), KEY).where(J.is_object(J.parse(F.col("payload"))))
    return readable.groupBy(*KEY).agg(F.max("ingest_seq").alias("ingest_seq"), F.max_by("payload", "ingest_seq").alias("payload"))


def archive_rows(refilled: DataFrame, after: int) -> DataFrame:
    """Refilled records in the archive's typed form, written after write number `after`; wrong-typed values are null."""
    v = F.col("_v")
    text = lambda path: J.v_str(v, path, None)
    address = lambda path: F.when(J.is_object(F.try_variant_get(v, path, "variant")), F.struct(*(text(f"{path}.{f}").alias(f) for f in ("id", "street", "city", "country"))))
    present = lambda path, values: F.when(J.vtype(v, path).startswith("ARRAY"), values)
    common = [J.v_int(v, "$.version", None).alias("version"), text("$.occuredAt").try_cast("timestamp").alias("occuredAt")]
    item = lambda x: F.struct(J.v_str(x, "$.itemId", None).alias("itemId"), J.v_str(x, "$.sku", None).alias("sku"),
                              J.v_num(x, "$.quantity", None).try_cast("int").alias("quantity"),
                              F.struct(J.v_num(x, "$.unitPrice.amount", None).try_cast("decimal(18,4)").alias("amount"),
                                       J.v_str(x, "$.unitPrice.currency", None).alias("currency")).alias("unitPrice"))
    order = F.struct(
        text("$.orderId").alias("orderId"), F.struct(*(text(f"$.customer.{f}").alias(f) for f in ("customerId", "email", "segment"))).alias("customer"),
        address("$.shippingAddress").alias("shippingAddress"), present("$.lineItems", F.transform(J.v_array(v, "$.lineItems"), item)).alias("lineItems"),
        present("$.tags", F.transform(J.v_array(v, "$.tags"), lambda t: F.struct(D.tag_text(t).alias("value")))).alias("tags"),
        D.status_value(v, "$.status").alias("status"), *common)
    catalog = F.struct(
        text("$.catalogId").alias("catalogId"), text("$.name").alias("name"), text("$.description").alias("description"), address("$.address").alias("address"),
        present("$.attachments", F.transform(J.v_array(v, "$.attachments"), D.attachment_struct)).alias("attachments"), *common)
    is_order = F.col("entity_type") == ORDER_TYPES[0]
    return refilled.withColumn("_v", J.parse(F.col("payload"))).select(
        "entity_id", "entity_type", "version", F.when(is_order, order).alias("order_record"), F.when(~is_order, catalog).alias("catalog_record"),
        (F.col("ingest_seq") + F.lit(after)).alias("written_seq"))
