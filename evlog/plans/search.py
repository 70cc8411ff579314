"""Search jobs over the current order and catalog documents.

A current document is the record of an entity's highest live archive version.
Requests are checked and normalised in Python, then become one filter. It is
evaluated where the archive is read, so only its outcome and the few values of
the answer are shuffled to find the current documents, never the documents. Pages use a distributed top-N (or range-partitioned positions when
every row is asked for) and totals are a one-row count beside the page.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.operators import records as R
from evlog.operators import search as S
from evlog.operators.scan import first_positions
from evlog.sources import read_table

ORDER_SORT = {"status": "status", "customer.email": "customer.email", "shippingAddress.country": "shippingAddress.country"}
CATALOG_SORT = {name: name for name in ("catalogId", "name", "description", "address.street", "address.city", "address.country")}


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """entity_id, entity_type, version, doc (order record struct) per order entity."""
    live = R.live_records(read_table(spark, data_dir, "entity_records"))
    return R.current_documents(live, "order_record")


def catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    live = R.live_records(read_table(spark, data_dir, "entity_records"))
    return R.current_documents(live, "catalog_record")


def _matches(spark: SparkSession, data_dir: str, record: str, wanted: Column, **values: str) -> DataFrame:
    """entity_id, entity_type, version and the named paths of all current documents that `wanted` holds for."""
    records = read_table(spark, data_dir, "entity_records").withColumn("doc", F.col(record))
    read = {name: F.col(f"doc.{path}") for name, path in values.items()}
    return R.current_values(records, record, {"_wanted": wanted, **read}).where("_wanted").drop("_wanted")


def _orders(spark: SparkSession, data_dir: str, wanted: Column, **values: str) -> DataFrame:
    return _matches(spark, data_dir, "order_record", wanted, **values)


def order_text_search(spark: SparkSession, data_dir: str, q: str = "sku-01") -> DataFrame:
    """Order documents holding every token of q in its fields, or all within one line item."""
    pred = S.text_contains(F.col("doc"), q)
    return _orders(spark, data_dir, pred).select("entity_id", "version")


def order_short_word_search(spark: SparkSession, data_dir: str, q: str = "b2") -> DataFrame:
    """Order documents matching a 1-2 character query by whole words or exact identifiers."""
    if not 1 <= len(q) <= 2:
        raise ValueError("a short word search takes 1 or 2 characters")
    return _orders(spark, data_dir, S.short_words(F.col("doc"), q)).select("entity_id", "version")


def catalog_url_search(spark: SparkSession, data_dir: str, q: str = "files.example") -> DataFrame:
    """Catalog documents with an attachment url containing q, ignoring case."""
    return _matches(spark, data_dir, "catalog_record", S.url_contains(F.col("doc"), q)).select("entity_id", "version")


def order_tag_filter(spark: SparkSession, data_dir: str, any_tags: Sequence[str] = ("gift",),
                     no_tags: Sequence[str] = ("fragile",)) -> DataFrame:
    """Order documents with any wanted tag and none of the excluded ones."""
    pred = S.any_tag(F.col("doc"), list(any_tags)) & S.no_tag(F.col("doc"), list(no_tags))
    return _orders(spark, data_dir, pred).select("entity_id", "version")


def order_price_filter(spark: SparkSession, data_dir: str, gt: float | None = 100, has_gt: bool = True,
                       lt: float | None = 5, has_lt: bool = False) -> DataFrame:
    """Order documents by whether some line item's unit price lies above / below the bounds."""
    pred = S.item_price(F.col("doc"), gt, has_gt, lt, has_lt)
    return _orders(spark, data_dir, pred).select("entity_id", "version")


def order_status_filter(spark: SparkSession, data_dir: str,
                        values: Sequence[str] | None = (" paid", "3", "unknown")) -> DataFrame:
    """Order documents whose status is in a list of names (any case) or codes."""
    pred = S.status_in(F.col("doc"), list(values) if values is not None else None)
    return _orders(spark, data_dir, pred, status="status").select("entity_id", "version", "status")


def order_document_by_id(spark: SparkSession, data_dir: str, entity_id: str | None = None) -> DataFrame:
    """The current document of one order, or nothing.

    Without an id, the order with the most archived versions is fetched.
    """
    items = F.coalesce(F.size("order_record.lineItems"), F.lit(0)).cast("int")
    records = read_table(spark, data_dir, "entity_records")
    if entity_id is not None:
        records = records.where(F.col("entity_id") == F.lit(entity_id))
    docs = R.current_values(records, "order_record", {
        "status": F.col("order_record.status"), "customer_email": F.col("order_record.customer.email"), "line_items": items})
    return docs.orderBy(F.col("version").desc(), "entity_id").limit(1).select("entity_id", "version", "status", "customer_email", "line_items")


def _sorting(order: str | None, fields: Mapping[str, str]) -> tuple[str, bool] | None:
    """Path and direction of a request's order: '-field' descends, any other first character ascends and is dropped."""
    if order and order[1:] in fields:
        return fields[order[1:]], order[0] == "-"
    return None


def page(matches: DataFrame, sort: Sequence[Column], top: int = 10, skip: int = 0) -> DataFrame:
    """One sorted page with positions from 1 after skip, and the total of all matches on each row."""
    skip = max(0, int(skip or 0))
    ranked = first_positions(matches, [*sort, F.col("entity_id").asc()], skip + top if top and top > 0 else None, name="_rank")
    rows = ranked.where(F.col("_rank") > skip).withColumn("position", (F.col("_rank") - skip).cast("int"))
    # The total is a scalar subquery: one count, evaluated once and attached to every page row.
    total = matches.agg(F.count(F.lit(1))).scalar()
    return rows.withColumn("total", total).drop("_rank")


def _order_page(spark: SparkSession, data_dir: str, wanted: Column, order: str | None, top: int, skip: int, **values: str) -> DataFrame:
    """A page of the matching orders; nulls come first in an ascending order and last in a descending one."""
    path, down = _sorting(order, {"version": "version", **ORDER_SORT}) or (None, False)
    found = _orders(spark, data_dir, wanted, **values, **({"_sort": path} if path not in (None, "version") else {}))
    key = F.col("version" if path == "version" else "_sort")
    sort = [] if path is None else [key.desc_nulls_last() if down else key.asc_nulls_first()]
    return page(found, sort, top, skip)


def order_page_with_total(spark: SparkSession, data_dir: str, countries: Sequence[str] = (), top: int = 10,
                          skip: int = 0, order: str | None = "-version") -> DataFrame:
    """A sorted page of order documents plus the count of all matching documents."""
    wanted = S.terms(F.col("doc.shippingAddress.country"), list(countries))
    return _order_page(spark, data_dir, wanted, order, top, skip).select("position", "entity_id", "version", "total")


def order_address_filter(spark: SparkSession, data_dir: str, countries: Sequence[str] = ("Germany", "Finland"), cities: Sequence[str] = (),
                         streets: Sequence[str] = (), has_customer: bool | None = True, has_shipping_address: bool | None = None) -> DataFrame:
    """Order documents by exact country, city and street of the shipping address, and by whether customer and address are known."""
    doc = F.col("doc")
    wanted = S.all_of([*(S.terms(doc["shippingAddress"][field], list(values)) for field, values in (
                           ("country", countries), ("city", cities), ("street", streets))),
                       S.has_field(doc, "customer.customerId", has_customer), S.has_field(doc, "shippingAddress.country", has_shipping_address)])
    return _orders(spark, data_dir, wanted).select("entity_id", "version")


def search_catalog_documents(spark: SparkSession, data_dir: str, q: str | None = "nor", has_address: bool | None = None,
                             has_attachments: bool | None = None, countries: Sequence[str] = (), cities: Sequence[str] = (),
                             streets: Sequence[str] = (), order: str | None = "-name", top: int = 10, skip: int = 0) -> DataFrame:
    """A full catalog search: text, exact address values and flags ANDed, whitelisted sort, page and total.

    A text of 3 or more characters looks for its tokens, all within the entry's own fields or all
    within one file name, and for itself in a url; a shorter one looks for whole words. Nulls sort last.
    """
    doc = F.col("doc")
    text = (q or "").strip()
    wanted = S.all_of([*(S.terms(doc["address"][field], list(values)) for field, values in (("country", countries), ("city", cities), ("street", streets))),
                       S.has_field(doc, "address.country", has_address), S.has_attachments(doc, has_attachments),
                       S.catalog_text(doc, text) if text else F.lit(True)])
    path, down = _sorting(order, CATALOG_SORT) or ("catalogId", None)
    found = _matches(spark, data_dir, "catalog_record", wanted, name="name", _sort=path)
    sort = [] if down is None else [F.col("_sort").desc_nulls_last() if down else F.col("_sort").asc_nulls_last()]
    return page(found, sort, top, skip).select("position", "entity_id", "version", "name", "total")


def search_order_documents(spark: SparkSession, data_dir: str, q: str | None = "sku", countries: Sequence[str] = (),
                           statuses: Sequence[str] | None = None, any_tags: Sequence[str] = (),
                           no_tags: Sequence[str] = (), gt: float | None = None, has_gt: bool = True,
                           lt: float | None = None, has_lt: bool = True, has_email: bool | None = None,
                           with_items: bool | None = None, cities: Sequence[str] = (), streets: Sequence[str] = (),
                           has_customer: bool | None = None, has_shipping_address: bool | None = None, order: str | None = "-version", top: int = 10,
                           skip: int = 0) -> DataFrame:
    """A full order search: structured filters ANDed, text alternatives, whitelisted sort, page and total.

    A text of 3 or more characters is a contains search, a shorter one a word
    search; no text and no filters match every document.
    """
    doc = F.col("doc")
    preds = [
        S.terms(F.col("doc.shippingAddress.country"), list(countries)),
        S.status_in(doc, list(statuses) if statuses is not None else None),
        S.any_tag(doc, list(any_tags)),
        S.no_tag(doc, list(no_tags)),
        S.item_price(doc, gt, has_gt, lt, has_lt),
        S.terms(F.col("doc.shippingAddress.city"), list(cities)),
        S.terms(F.col("doc.shippingAddress.street"), list(streets)),
        S.has_field(doc, "customer.email", has_email),
        S.has_field(doc, "customer.customerId", has_customer),
        S.has_field(doc, "shippingAddress.country", has_shipping_address),
        S.has_items(doc, with_items),
    ]
    text = (q or "").strip()
    if text:
        preds.append(S.text_contains(doc, text) if len(text) >= 3 else S.short_words(doc, text))
    return _order_page(spark, data_dir, S.all_of(preds), order, top, skip, status="status", customer_email="customer.email",
                       shipping_country="shippingAddress.country").select(
        "position", "entity_id", "version", "status", "customer_email", "shipping_country", "total")
