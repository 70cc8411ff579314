"""Search predicates over nested documents, folded into one filter.

Every predicate is a Column over the document struct `doc`; array fields use
`exists`, so a document is tested in place without exploding its items.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from evlog.functions.labels import normalize_status_value, status_name
from evlog.functions.text import contains_ci, query_tokens, query_words, words

ORDER_TOP_FIELDS = ["orderId", "customer.email", "customer.segment", "shippingAddress.city",
                    "shippingAddress.country"]
ORDER_ITEM_FIELDS = ["itemId", "sku"]
ORDER_WORD_FIELDS = ["customer.email", "customer.segment", "shippingAddress.city", "shippingAddress.country"]


def _at(doc: Column, path: str) -> Column:
    col = doc
    for part in path.split("."):
        col = col[part]
    return col


def all_of(preds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def any_of(preds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds, F.lit(False))


def _exists(arr: Column, fn) -> Column:
    return F.coalesce(F.exists(F.coalesce(arr, F.array()), fn), F.lit(False))


def _value_contains(token: str):
    return lambda x: contains_ci(x["value"], token)


def text_contains(doc: Column, q: str) -> Column:
    """Every token of q in some top field, or every token inside one single line item."""
    if len((q or "").strip()) < 3:
        raise ValueError("a contains search needs at least 3 characters")
    tokens = query_tokens(q)
    if not tokens:
        return F.lit(False)
    top = all_of([any_of([contains_ci(_at(doc, f), t) for f in ORDER_TOP_FIELDS]
                         + [_exists(doc["tags"], _value_contains(t))])
                  for t in tokens])
    item = _exists(doc["lineItems"], lambda x: all_of([any_of([contains_ci(x[f], t) for f in ORDER_ITEM_FIELDS])
                                                      for t in tokens]))
    return top | item


def short_words(doc: Column, q: str) -> Column:
    """A word of q equals a word of a text field, or q is the order id or status name exactly."""
    wanted = query_words(q)
    arr = F.array(*[F.lit(w) for w in wanted]) if wanted else F.array().cast("array<string>")
    def hit(c: Column) -> Column:
        return F.coalesce(F.arrays_overlap(words(c), arr), F.lit(False))

    preds = [hit(_at(doc, f)) for f in ORDER_WORD_FIELDS]
    preds.append(_exists(doc["tags"], lambda x: hit(x["value"])))
    preds.append(_exists(doc["lineItems"], lambda x: hit(x["sku"])))
    preds.append(F.coalesce(doc["orderId"] == F.lit(q), F.lit(False)))
    preds.append(F.coalesce(status_name(doc["status"]) == F.lit(q), F.lit(False)))
    return any_of(preds)


def url_contains(doc: Column, q: str) -> Column:
    """Some attachment url holds the trimmed q, ignoring case; under 3 characters matches all."""
    text = (q or "").strip()
    if len(text) < 3:
        return F.lit(True)
    return _exists(doc["attachments"], lambda a: contains_ci(a["url"], text))


CATALOG_FIELDS = ["catalogId", "name", "description", "address.street", "address.city", "address.country"]


def catalog_text(doc: Column, q: str) -> Column:
    """Every token of q in some field or in one single file name, or q within a url; under 3 characters, a whole word of q."""
    if len(q) < 3:
        wanted = F.array(*[F.lit(w) for w in query_words(q)]).cast("array<string>")
        hit = lambda c: F.coalesce(F.arrays_overlap(words(c), wanted), F.lit(False))
        return any_of([*(hit(_at(doc, f)) for f in CATALOG_FIELDS), _exists(doc["attachments"], lambda a: hit(a["fileName"]))])
    tokens = query_tokens(q)
    fields = all_of([any_of([contains_ci(_at(doc, f), t) for f in CATALOG_FIELDS]) for t in tokens])
    file = _exists(doc["attachments"], lambda a: all_of([contains_ci(a["fileName"], t) for t in tokens]))
    return (F.lit(bool(tokens)) & (fields | file)) | url_contains(doc, q)


def has_attachments(doc: Column, flag: bool | None) -> Column:
    """Tri-state: True = some attachment has an id, False = none has, None = no filter."""
    if flag is None:
        return F.lit(True)
    some = _exists(doc["attachments"], lambda a: a["id"].isNotNull())
    return some if flag else ~some


def terms(value: Column, values: Sequence[str]) -> Column:
    """Exact, case-sensitive membership; an empty list is no filter."""
    return F.coalesce(value.isin(*values), F.lit(False)) if values else F.lit(True)


def any_tag(doc: Column, values: Sequence[str]) -> Column:
    if not values:
        return F.lit(True)
    return _exists(doc["tags"], lambda t: F.coalesce(t["value"].isin(*values), F.lit(False)))


def no_tag(doc: Column, values: Sequence[str]) -> Column:
    if not values:
        return F.lit(True)
    return ~_exists(doc["tags"], lambda t: F.coalesce(t["value"].isin(*values), F.lit(False)))


def item_price(doc: Column, gt: float | None, has_gt: bool, lt: float | None, has_lt: bool) -> Column:
    """Bounds tested apart: (some item priced above gt) == has_gt, (some item below lt) == has_lt."""
    preds = []
    if gt is not None:
        above = _exists(doc["lineItems"], lambda x: F.coalesce(x["unitPrice"]["amount"] > F.lit(gt), F.lit(False)))
        preds.append(above if has_gt else ~above)
    if lt is not None:
        below = _exists(doc["lineItems"], lambda x: F.coalesce(x["unitPrice"]["amount"] < F.lit(lt), F.lit(False)))
        preds.append(below if has_lt else ~below)
    return all_of(preds)


def status_in(doc: Column, values: Sequence[str] | None) -> Column:
    """Names in any case or codes, normalised to names; unknown text matches nothing."""
    if not values:
        return F.lit(True)
    names = sorted({n for n in (normalize_status_value(v) for v in values) if n is not None})
    if not names:
        return F.lit(False)
    return F.coalesce(status_name(doc["status"]).isin(*names), F.lit(False))


def has_field(doc: Column, path: str, flag: bool | None) -> Column:
    """Tri-state: True = value present, False = value null, None = no filter."""
    if flag is None:
        return F.lit(True)
    value = _at(doc, path)
    return value.isNotNull() if flag else value.isNull()


def has_items(doc: Column, flag: bool | None) -> Column:
    """Tri-state: True = some item has an id, False = none has, None = no filter."""
    if flag is None:
        return F.lit(True)
    some = _exists(doc["lineItems"], lambda x: x["itemId"].isNotNull())
    return some if flag else ~some
