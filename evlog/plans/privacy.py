"""Removal of personal data from the history of old orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.functions import json as J
from evlog.functions.labels import ORDER_TYPES
from evlog.functions.time import ts_lit
from evlog.session import run_dir
from evlog.sources import read_table

#: Personal values by the object they stand in; `newEmail` stands at the top of an event.
PERSONAL = {"customer": ["customerId", "email"], "shippingAddress": ["id", "street", "city"], "newAddress": ["id", "street", "city"]}
TOP = "newEmail"
#: Tables that keep order history, with the column that holds JSON text; records are typed.
TEXTS = {"domain_events": "event_data", "change_log": "payload", "snapshots": "snapshot_data", "entity_records": None}


def old_orders(spark: SparkSession, data_dir: str, before) -> DataFrame:
    """entity_id of orders whose stored and logged events all happened earlier than `before`."""
    seen = [read_table(spark, data_dir, name).where(F.col("entity_type").isin(*ORDER_TYPES)).select("entity_id", "occurred_at")
            for name in ("domain_events", "change_log")]
    return seen[0].unionByName(seen[1]).groupBy("entity_id").agg(F.max("occurred_at").alias("last")).where(F.col("last") < ts_lit(before)).select("entity_id")


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _nulled(text: Column, field: str) -> Column:
    """Text in which the field's string or number is null; everything else is left as it was written."""
    return F.regexp_replace(text, rf'("{field}"\s*:\s*)(?:{_STRING}|[^\s,{{}}\[\]"]+)', "$1null")


def _edited(text: Column) -> Column:
    """Personal values nulled in the text itself, where their objects are flat."""
    edited = _nulled(text, TOP)
    for parent, fields in PERSONAL.items():
        found = F.regexp_extract(text, rf'"{parent}"\s*:\s*\{{(?:[^"{{}}]|{_STRING})*+\}}', 0)
        edited = F.when(found != "", F.replace(edited, found, reduce(_nulled, fields, found))).otherwise(edited)
    return edited


def _rebuilt(v: Column) -> Column:
    """The parsed text written anew without personal values, which may write numbers in another way."""
    def fields(part: Column) -> Column:
        return F.try_variant_get(part, "$", "map<string,variant>")

    def inner(name: Column, part: Column) -> Column:
        hidden = lambda field: reduce(Column.__or__, ((name == parent) & field.isin(*names) for parent, names in PERSONAL.items()))
        return F.to_variant_object(F.transform_values(fields(part), lambda field, value: F.when(hidden(field), nothing).otherwise(value)))

    nothing = F.parse_json(F.lit("null"))
    return F.to_json(F.transform_values(fields(v), lambda name, value: F.when(name == TOP, nothing)
                                        .when(name.isin(*PERSONAL) & J.is_object(value), inner(name, value)).otherwise(value)))


def _holds_personal_values(v: Column) -> Column:
    paths = [f"$.{TOP}", *(f"$.{parent}.{field}" for parent, fields in PERSONAL.items() for field in fields)]
    return reduce(Column.__or__, (F.coalesce(J.vtype(v, path) != "VOID", F.lit(False)) for path in paths))


def _without_personal_values(text: Column) -> tuple[Column, Column]:
    """The text with personal values set to null, `{}` if it isn't a JSON object, and whether that changes anything."""
    v, edited = J.parse(text), _edited(text)
    held, readable = _holds_personal_values(v), J.is_object(v)
    done = J.is_object(J.parse(edited)) & ~_holds_personal_values(J.parse(edited))
    return (F.when(held, F.when(done, edited).otherwise(_rebuilt(v))).when(readable, text).otherwise("{}"),
            held | (~readable & (F.trim(text) != "{}")))


def _record_without_personal_values(record: Column) -> tuple[Column, Column]:
    present = [(parent, fields) for parent, fields in PERSONAL.items() if parent != "newAddress"]
    cleaned = reduce(lambda r, p: r.withField(p[0], F.when(record[p[0]].isNotNull(), reduce(
        lambda part, field: part.withField(field, F.lit(None).cast("string")), p[1], record[p[0]]))), present, record)
    held = reduce(Column.__or__, (record[parent][field].isNotNull() for parent, fields in present for field in fields))
    return F.when(record.isNotNull(), cleaned), F.coalesce(held, F.lit(False))


def anonymised(spark: SparkSession, data_dir: str, name: str, old: DataFrame) -> DataFrame:
    """A history table without the personal values of old orders; `changed` tells the rows that had any."""
    rows = read_table(spark, data_dir, name).join(old.withColumn("_old", F.lit(True)), "entity_id", "left")
    column = TEXTS[name] or "order_record"
    cleaned, held = (_without_personal_values if TEXTS[name] else _record_without_personal_values)(F.col(column))
    affected = F.col("_old").isNotNull() & F.col("entity_type").isin(*ORDER_TYPES)
    return rows.withColumn("changed", affected & held).withColumn(column, F.when(F.col("changed"), cleaned).otherwise(F.col(column))).drop("_old")


def anonymise_old_orders(spark: SparkSession, data_dir: str, before="2026-06-01T00:00:00Z", out: str | None = None) -> DataFrame:
    """Write all history tables anew, below `out`, without the personal values of orders that have had no event since `before`.

    Returns how many rows of each table and order were changed. The given tables stay as they are:
    point readers at the new ones and remove the old ones once that is done.
    """
    out = out or run_dir(spark, "anonymised")
    old = old_orders(spark, data_dir, before)
    changed = []
    for name in TEXTS:
        rows = anonymised(spark, data_dir, name, old)
        columns = read_table(spark, data_dir, name).columns
        rows.select(*columns).write.parquet(f"{out}/{name}.parquet")
        changed.append(rows.where("changed").groupBy("entity_id").agg(F.count("*").alias("rows_changed")).select(F.lit(name).alias("table_name"), "entity_id", "rows_changed"))
    return reduce(DataFrame.unionByName, changed)
