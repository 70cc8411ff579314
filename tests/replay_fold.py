"""A plain-Python fold of stored events, event by event: the slow but obvious replay.

Used only by the tests, to check the set-based Spark replay on small tables.
"""

from __future__ import annotations

import json

from evlog.functions.labels import STATUS_NAMES


def _obj(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _s(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d if isinstance(d, str) else None


def _i(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d if isinstance(d, int) and not isinstance(d, bool) else None


def _status(d, key):
    value = d.get(key) if isinstance(d, dict) else None
    if isinstance(value, int) and not isinstance(value, bool):
        return value if -2**31 <= value < 2**31 else None
    if isinstance(value, str):
        for code, name in enumerate(STATUS_NAMES):
            if value.lower() == name.lower():
                return code
    return None


def blank(s):
    return s is None or s.strip() == ""


def _tags_add(tags, tag):
    if not blank(tag) and all(t.lower() != tag.lower() for t in tags):
        tags.append(tag)


def order_start():
    return {"email": None, "city": None, "country": None, "status": None, "items": [], "tags": []}


def order_apply(st, d):
    k = d["$type"]
    if k == "OrderCreated":
        st["email"] = _s(d, "customer", "email")
        st["city"] = _s(d, "shippingAddress", "city")
        st["country"] = _s(d, "shippingAddress", "country")
        st["status"] = _status(d, "status")
        items = d.get("lineItems") if isinstance(d.get("lineItems"), list) else []
        st["items"] = [(_s(x, "itemId"), _i(x, "quantity")) for x in items]
        st["tags"] = []
        raw = d.get("tags") if isinstance(d.get("tags"), list) else []
        for t in raw:
            _tags_add(st["tags"], t if isinstance(t, str) else _s(t, "value"))
    elif k == "OrderCustomerEmailChanged":
        st["email"] = _s(d, "newEmail")
    elif k == "OrderShippingAddressChanged":
        st["city"] = _s(d, "newAddress", "city")
        st["country"] = _s(d, "newAddress", "country")
    elif k == "OrderLineItemAdded":
        x = d.get("item")
        st["items"].append((_s(x, "itemId"), _i(x, "quantity")))
    elif k == "OrderLineItemRemoved":
        item_id = _s(d, "itemId")
        for n, (iid, _) in enumerate(st["items"]):
            if item_id is not None and iid == item_id:
                del st["items"][n]
                break
    elif k == "OrderStatusChanged":
        st["status"] = _status(d, "newStatus")
    elif k == "OrderTagAdded":
        _tags_add(st["tags"], _s(d, "tag"))
    elif k == "OrderTagRemoved":
        tag = _s(d, "tag")
        if not blank(tag):
            st["tags"] = [t for t in st["tags"] if t.lower() != tag.lower()]


def order_row(entity_id, version, st):
    return (entity_id, version, st["email"], st["city"], st["country"], st["status"],
            tuple(i for i, _ in st["items"]), sum(q or 0 for _, q in st["items"]), tuple(sorted(st["tags"])))


def _num(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return float(d) if isinstance(d, (int, float)) and not isinstance(d, bool) else None


def _bad_item(x):
    return ((_i(x, "quantity") or 0) <= 0) or ((_num(x, "unitPrice", "amount") or 0) <= 0) or blank(_s(x, "sku"))


def _bad_address(d, key):
    return any(blank(_s(d, key, f)) for f in ("street", "city", "country"))


def _invalid(k, d):
    if k == "OrderCreated":
        items = d.get("lineItems") if isinstance(d.get("lineItems"), list) else []
        return (blank(_s(d, "customer", "email")) or blank(_s(d, "customer", "segment"))
                or _bad_address(d, "shippingAddress") or any(_bad_item(x) for x in items))
    if k == "OrderCustomerEmailChanged":
        return blank(_s(d, "newEmail"))
    if k == "OrderShippingAddressChanged":
        return _bad_address(d, "newAddress")
    if k == "OrderLineItemAdded":
        return _bad_item(d.get("item"))
    if k in ("OrderTagAdded", "OrderTagRemoved"):
        return blank(_s(d, "tag"))
    if k == "CatalogCreated":
        return blank(_s(d, "name")) or _bad_address(d, "address")
    if k == "CatalogNameChanged":
        return blank(_s(d, "newName"))
    if k == "CatalogAddressChanged":
        return _bad_address(d, "newAddress")
    if k == "CatalogAttachmentAdded":
        return blank(_s(d, "attachment", "fileName"))
    if k == "CatalogAttachmentUpdated":
        return blank(_s(d, "newFileName"))
    return False
