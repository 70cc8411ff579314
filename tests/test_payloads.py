"""JSON payloads from a declared field map, checked against plain Python over invented records."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType

from evlog.operators.projection import json_payload, strict_path
from evlog.plans import feed
from evlog.sources import read_table

EVENT = "name string, version int"
RECORD = ("id int, inner struct<name: string>, price decimal(10,2), files array<struct<name: string, tags: array<string>, "
          "parts: array<struct<name: string, bits: array<struct<name: string>>>>>>")
FIELDS = {
    "number": "record.id", "moved": {"name": "event.name"}, "inner_name": "record.inner.name", "price": "record.price", "fixed": "const.7",
    "files": {"type": "array", "context": "record.files", "items": {
        "file": "item.name", "name": "event.name", "tags": "item.tags", "again": {"file": "item.name"},
        "parts": {"type": "array", "context": "item.parts", "items": {
            "part": "item.name", "order": "record.id",
            "bits": {"type": "array", "context": "item.bits", "items": {"bit": "item.name", "event": "event.version"}}}},
        "labels": {"type": "array", "context": "item.tags", "items": "item"}}},
}


def payloads(spark, fields, *rows):
    df = spark.createDataFrame(list(rows), f"event struct<{EVENT}>, record struct<{RECORD}>")
    return [json.loads(r[0]) for r in df.select(json_payload(fields, StructType.fromDDL(EVENT), StructType.fromDDL(RECORD))).collect()]


def sorted_keys(value):
    if isinstance(value, dict):
        return list(value) == sorted(value) and all(map(sorted_keys, value.values()))
    return not isinstance(value, list) or all(map(sorted_keys, value))


def test_arrays_within_arrays_see_every_scope(spark):
    record = (42, ("in",), None, [("f1", ["x", None], [("p1", [("b1",), ("b2",)]), ("p2", None)]), ("f2", None, [])])
    (got,) = payloads(spark, FIELDS, (("e", 3), record))
    part = {"bits": [{"bit": "b1", "event": 3}, {"bit": "b2", "event": 3}], "order": 42, "part": "p1"}
    assert got == {
        "number": 42, "moved": {"name": "e"}, "inner_name": "in", "price": None, "fixed": "7",
        "files": [{"file": "f1", "name": "e", "tags": ["x", None], "again": {"file": "f1"}, "parts": [part, {"bits": [], "order": 42, "part": "p2"}], "labels": ["x", None]},
                  {"file": "f2", "name": "e", "tags": [], "again": {"file": "f2"}, "parts": [], "labels": []}]}
    assert sorted_keys(got)


def test_null_parents_give_nulls_and_null_arrays_empty_ones(spark):
    got = payloads(spark, {"a": "record.inner.name", "whole": "record.inner", "f": FIELDS["files"]}, (("e", 1), (1, None, None, None)))
    assert got == [{"a": None, "whole": None, "f": []}]


@pytest.mark.parametrize("fields", [
    {"x": "record.nothing"}, {"x": "record.inner.name.more"}, {"x": "event.id"}, {"x": "item.name"}, {"x": "other.name"}, {"x": "record"}, {}, {"x": {}},
    {"x": {"type": "array", "context": "record.id", "items": "item"}}, {"x": {"type": "array", "context": "record.files"}},
    {"x": {"type": "array", "context": "record.files", "items": {"y": "item.size"}}},
])
def test_unknown_fields_fail_before_rows_are_read(spark, fields):
    with pytest.raises(ValueError):
        json_payload(fields, StructType.fromDDL(EVENT), StructType.fromDDL(RECORD))


def test_messages_get_the_payload_of_their_record(spark, sf001):
    live = {}
    for r in sorted(read_table(spark, sf001, "entity_records").collect(), key=lambda r: r.written_seq):
        live[r.entity_type, r.entity_id, r.version] = r.order_record
    want = {}
    for m in read_table(spark, sf001, "thin_events").collect():
        order = live.get((m.entity_type, m.entity_id, m.version))
        if order is not None:
            lines = [{"order": order.orderId, "price": {"amount": i.unitPrice and i.unitPrice.amount and float(i.unitPrice.amount)}, "sku": i.sku, "version": m.version}
                     for i in order.lineItems or []]
            want[m.arrival_seq] = {"channel": "web", "id": order.orderId, "kind": m.event_type, "lines": lines,
                                   "shipTo": {"city": order.shippingAddress and order.shippingAddress.city}}
    got = {r.arrival_seq: json.loads(r.payload) for r in feed.map_json_payloads(spark, sf001).collect()}
    assert want and got == want


def test_document_paths_through_nested_arrays(spark):
    schema = StructType.fromDDL(RECORD)
    df = spark.createDataFrame([((1, None, None, [("f", ["t"], [("p", [("b",)])]), ("g", None, None)]),)], f"doc struct<{RECORD}>")
    row = df.select(strict_path(schema, "files.parts.bits.name"), strict_path(schema, "files.name"), strict_path(schema, "inner.name")).first()
    assert tuple(row) == ([[["b"]], None], ["f", "g"], None)
    with pytest.raises(ValueError):
        strict_path(schema, "files.size")
