"""Mappings, payloads, masks and strict document paths on hand-made records (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from evlog.operators import projection as P
from evlog.sources.tables import ORDER_RECORD

T = dt.datetime(2026, 4, 1, 12, 30, 15, 123456, tzinfo=dt.timezone.utc)
ITEMS = [("i1", "SKU-1", 2, (Decimal("10.5000"), "USD")), (None, "SKU-2", 1, None)]
RECORDS = [
    ("o1", ("o1", ("c1", "A@x", "Retail"), ("a1", "s", "City", "DE"), ITEMS, [("gift",), (None,)], 2, 3, T)),
    ("o2", ("o2", None, None, None, None, 9, 1, T)),
]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(RECORDS, f"id string, r {ORDER_RECORD}")


def _schema(df):
    return df.schema["r"].dataType


def test_mask_keeps_listed_paths_any_case(records):
    out = records.select("id", P.apply_mask(F.col("r"), _schema(records),
                                            ["ORDERID", "customer.Email", "lineItems.sku", "nope.x"]).alias("m"))
    rows = {r.id: r.m for r in out.collect()}
    assert out.schema["m"].dataType.fieldNames() == ["orderId", "customer", "lineItems"]
    assert rows["o1"].customer.asDict() == {"email": "A@x"}
    assert [x.sku for x in rows["o1"].lineItems] == ["SKU-1", "SKU-2"]
    assert rows["o2"].customer is None and rows["o2"].lineItems is None


def test_mask_bare_parent_beats_sub_paths(records):
    out = records.select(P.apply_mask(F.col("r"), _schema(records), ["customer.email", "customer"]).alias("m"))
    assert out.schema["m"].dataType["customer"].dataType.fieldNames() == ["customerId", "email", "segment"]
    assert P.apply_mask(F.col("r"), _schema(records), []) is not None


def test_mapping_sorted_and_checked(records, spark):
    feed_schema = spark.createDataFrame([], "event_id string, version int").schema
    cols = P.compile_mapping({"b": ("record.customer.email", "string"), "a": ("const.7", "int"),
                              "c": ("event.version", "int")}, feed_schema, _schema(records), event="e", record="r")
    out = records.select(F.struct(F.lit("e1").alias("event_id"), F.lit(3).alias("version")).alias("e"), "r") \
        .select(*cols)
    assert out.columns == ["a", "b", "c"]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == [(7, "A@x", 3), (7, None, 3)]
    for bad in ({"x": ("record.nope", "string")}, {"x": ("const.1", "timestamp")}, {"x": ("other.y", "int")},
                {"x": ("event.version", "float")}):
        with pytest.raises(ValueError):
            P.compile_mapping(bad, feed_schema, _schema(records))


def test_order_payload_sorted_keys_and_names(records):
    rows = {r.id: r.p for r in records.select("id", P.order_payload(F.col("r")).alias("p")).collect()}
    body = json.loads(rows["o1"])
    assert list(body) == sorted(body)
    assert body["status"] == "Paid" and body["customerEmail"] == "A@x"
    assert body["lineItems"][0] == {"amount": 10.5, "itemId": "i1", "orderId": "o1", "quantity": 2, "sku": "SKU-1"}
    assert body["lineItems"][1]["amount"] is None and body["tags"] == ["gift", None]
    assert body["updatedAt"] == "2026-04-01T12:30:15.123456Z"
    other = json.loads(rows["o2"])
    assert other["lineItems"] == [] and other["tags"] == [] and other["status"] is None


def test_strict_paths(records):
    schema = _schema(records)
    doc = records.withColumnRenamed("r", "doc")
    got = doc.select(P.strict_path(schema, "lineItems.sku").alias("s")).collect()
    assert sorted(str(r.s) for r in got) == ["None", "['SKU-1', 'SKU-2']"]
    with pytest.raises(ValueError):
        P.strict_path(schema, "customer.phone")


def test_masked_order_records_job(spark, sf001):
    from evlog.plans import feed
    out = feed.masked_order_records(spark, sf001)
    record = out.schema["record"].dataType
    assert record.fieldNames() == ["orderId", "customer", "shippingAddress", "lineItems", "tags", "status", "version"]
    assert record["customer"].dataType.fieldNames() == ["email"]
    assert record["lineItems"].dataType.elementType.fieldNames() == ["sku", "unitPrice"]
    assert out.count() == feed.order_json_payload(spark, sf001).count()


def test_unknown_names_inside_an_array_are_ignored(records):
    masked = records.select(P.apply_mask(F.col("r"), _schema(records), ["orderId", "lineItems.nope"]).alias("m"))
    assert masked.schema["m"].dataType.fieldNames() == ["orderId"] and masked.count() == 2


def test_mapped_columns_refuse_paths_with_many_values(records):
    with pytest.raises(ValueError, match="many values"):
        P.compile_mapping({"sku": ("record.lineItems.sku", "string")}, records.schema, _schema(records))


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (' {"a":[1,{"b":"]"}]} \n', True), ('{"a":1} x', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}] x', False), ('{"a":1},0] x', False), ('{"a":', False), ("", False), (None, False), ("[1]", False)])
def test_payload_is_one_whole_object(spark, text, whole):  # broken texts are made up
    from evlog.functions import json as J
    assert spark.createDataFrame([(text,)], "t string").select(J.is_object(J.parse(F.col("t")))).first()[0] is whole
