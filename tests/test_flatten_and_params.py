"""Flattening of dirty payloads and request checks (payloads below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from evlog.functions.labels import normalize_status_value
from evlog.functions.text import query_tokens, query_words
from evlog.functions.time import auto_bucket, bucket_start, check_range
from evlog.operators.flatten import flatten_catalog, flatten_orders
from evlog.plans import analytics

T = dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)
UUID = "ABCDEF01-2345-6789-abcd-ef0123456789"
ORDER_PAYLOADS = {
    "full": '{"orderId":"%s","customer":{"customerId":"{bad}","email":"e@x","segment":""},'
            '"shippingAddress":{"city":" Köln ","country":"de"},"lineItems":[{"quantity":2,"unitPrice":'
            '{"amount":10.5,"currency":"EUR"}},{"quantity":2.0,"unitPrice":{"amount":3,"currency":"USD"}},'
            '{"quantity":"3","unitPrice":{"amount":"4"}}],"tags":[{"value":"a"}],"status":"shipped","version":7}'
            % UUID,
    "truncated": '{"orderId":"%s","customer":{"email":"e' % UUID,
    "wrong_types": '{"orderId":5,"customer":"x","lineItems":{"a":1},"tags":null,"status":9,"version":"7"}',
    "array": '[1,2]',
}


@pytest.fixture(scope="module")
def log(spark):
    rows = [(f"e-{k}", "OrderCreated", T, "id", "Order", 1, p, n) for n, (k, p) in enumerate(ORDER_PAYLOADS.items())]
    rows.append(("e-cat", "CatalogCreated", T, "c", "Core.Catalog", 1,
                 '{"catalogId":"{x}","name":7,"address":{"city":"C","country":""},"attachments":[{},{}]}', 9))
    return spark.createDataFrame(rows, "event_id string, event_type string, occurred_at timestamp, entity_id string, "
                                       "entity_type string, entity_version int, payload string, ingest_seq bigint")


def test_order_flatten_defaults(log):
    rows = {r.event_id: r for r in flatten_orders(log).collect()}
    full = rows["e-full"]
    assert full.order_id == UUID.lower() and full.customer_id == "00000000-0000-0000-0000-000000000000"
    assert (full.status, full.version, full.customer_segment, full.shipping_city) == (3, 7, "", " Köln ")
    assert (full.currency, full.line_items_count, full.items_quantity_total, full.tags_count) == ("EUR", 3, 2, 1)
    assert full.order_total_amount == pytest.approx(21.0)
    trunc = rows["e-truncated"]
    assert (trunc.order_id, trunc.customer_email, trunc.line_items_count, trunc.status) == (
        "00000000-0000-0000-0000-000000000000", "", 0, 0)
    wrong = rows["e-wrong_types"]
    assert (wrong.status, wrong.version, wrong.line_items_count, wrong.tags_count, wrong.customer_email) == (
        9, 0, 0, 0, "")
    assert rows["e-array"].order_total_amount == 0.0
    assert rows["e-full"].occurred_date == dt.date(2026, 3, 4)


def test_catalog_flatten_defaults(log):
    (row,) = flatten_catalog(log).collect()
    assert (row.catalog_id, row.name, row.address_city, row.address_country, row.attachments_count) == (
        "00000000-0000-0000-0000-000000000000", "", "C", "", 2)


def test_buckets_start_on_sunday_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc),)], "t timestamp")
    got = df.select(*[bucket_start(F.col("t"), u).alias(u) for u in ("Minute", "Hour", "Day", "Week")]).first()
    assert got.Week == dt.datetime(2026, 3, 1) and got.Day == dt.datetime(2026, 3, 4)
    assert got.Hour == dt.datetime(2026, 3, 4, 5) and got.Minute == dt.datetime(2026, 3, 4, 5, 6)


def test_request_checks(spark, sf001):
    assert auto_bucket("2026-01-01", "2026-05-01") == "Week"
    assert auto_bucket("2026-01-01", "2026-01-20") == "Day"
    assert auto_bucket("2026-01-01", "2026-01-10") == "Hour"
    with pytest.raises(ValueError):
        check_range("2026-02-01", "2026-02-01")
    for bad in (dict(metric="Revenue"), dict(group_by="Country"), dict(start="2026-07-01", end="2026-02-01")):
        with pytest.raises(ValueError):
            analytics.event_trend(spark, sf001, **bad)
    with pytest.raises(ValueError):
        analytics.order_trend(spark, sf001, metric="AvgOrderValue")
    with pytest.raises(ValueError):
        analytics.catalog_trend(spark, sf001, group_by="Status")


def test_top_n_is_clamped(spark, sf001):
    assert analytics.event_breakdown(spark, sf001, n=0).count() == 1
    assert analytics.event_breakdown(spark, sf001, n=100).count() <= 25


def test_request_text():
    assert query_tokens("SKU-01 sku-01  a@b.c/x:y!z") == ["sku-01", "a@b.c/x:y", "z"]
    assert query_words("B2 b2,x") == ["b2", "x"]
    assert [normalize_status_value(v) for v in (" paid", "3", "unknown", "  ")] == ["Paid", "Shipped", "unknown", None]


def test_kpis_zero_on_empty_period(spark, sf001):
    rows = {r.key: r.value for r in analytics.overview_kpis(spark, sf001, "2020-01-01", "2020-01-02").collect()}
    assert len(rows) == 7 and set(rows.values()) == {0.0}
