"""Personal data of old orders is gone from every history table, and nothing else is."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import sf_dir
from evlog.plans.privacy import PERSONAL, TEXTS, _without_personal_values, anonymise_old_orders
from evlog.sources import read_table

ORDER = ("Core.Order", "Order")
BEFORE = dt.datetime(2026, 6, 1)


def parsed(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def scrubbed(value):
    """Plain removal: the value without personal data, and whether it held any."""
    held, value = False, dict(value)
    if value.get("newEmail") is not None:
        held, value["newEmail"] = True, None
    for parent, fields in PERSONAL.items():
        if isinstance(value.get(parent), dict):
            part = dict(value[parent])
            held |= any(part.get(f) is not None for f in fields)
            value[parent] = {k: None if k in fields else v for k, v in part.items()}
    return value, held


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_only_personal_values_of_old_orders_are_removed(spark, data):
    folder, out = os.path.join(os.path.dirname(sf_dir()), data), tempfile.mkdtemp(prefix="evlog-private-")
    got = {(r.table_name, r.entity_id): r.rows_changed for r in anonymise_old_orders(spark, folder, out=out).collect()}
    last = {}
    for name in ("domain_events", "change_log"):
        for r in read_table(spark, folder, name).where("entity_type in ('Order', 'Core.Order')").collect():
            last[r.entity_id] = max(last.get(r.entity_id, r.occurred_at), r.occurred_at)
    old = {entity for entity, at in last.items() if at < BEFORE}
    want = Counter()
    for name, column in TEXTS.items():
        before, after = ([r.asDict(recursive=True) for r in read_table(spark, source, name).collect()] for source in (folder, out))
        expected = []
        for row in before:
            if row["entity_id"] in old and row["entity_type"] in ORDER:
                value = parsed(row[column]) if column else row["order_record"]
                new, held = scrubbed(value) if value is not None else ({} if column else None, bool(column) and row[column].strip() != "{}")
                want[name, row["entity_id"]] += held
                row = {**row, column or "order_record": json.dumps(new) if column and held else row[column or "order_record"] if column else new}
            expected.append(row)
        key = lambda row: json.dumps({k: parsed(v) if k == column and parsed(v) is not None else v for k, v in row.items()}, sort_keys=True, default=str)
        assert sorted(map(key, after)) == sorted(map(key, expected))
    assert old and got == {k: n for k, n in want.items() if n}
    assert anonymise_old_orders(spark, out).count() == 0


def test_texts_written_in_other_ways(spark):
    """Invented texts: odd spacing, escapes, nested and repeated objects."""
    texts = ['{ "customer" : {"email":"a\\"b}", "segment": "x"}, "n": 2.0}', '{"customer":{"email":{"work":"a@b"},"segment":"x"}}',
             '{"newEmail":7,"customer":null}', '{"customer":{"email":"a"},"customer":{"email":"b"}}', '{"newAddress":{"city":"y","country":"z"}}', "nothing", '{"a":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cleaned, held = _without_personal_values(F.col("t"))
    rows = df.select(cleaned.alias("c"), held.alias("h")).collect()
    assert rows[0].c == '{ "customer" : {"email":null, "segment": "x"}, "n": 2.0}'
    assert [json.loads(r.c) for r in rows[1:]] == [{"customer": {"email": None, "segment": "x"}}, {"newEmail": None, "customer": None}, {"customer": {"email": None}},
                                                   {"newAddress": {"city": None, "country": "z"}}, {}, {"a": 1}]
    assert [r.h for r in rows] == [True] * 6 + [False]
