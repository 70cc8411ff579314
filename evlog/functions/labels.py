"""Dimension keys and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes and names, in code order 0..4.
STATUS_NAMES = ["Draft", "Submitted", "Paid", "Shipped", "Cancelled"]

ORDER_TYPES = ["Core.Order", "Order"]
CATALOG_TYPES = ["Core.Catalog", "Catalog"]
KIND_TYPES = {"order": ORDER_TYPES, "catalog": CATALOG_TYPES}
CANONICAL_TYPES = ["Core.Order", "Core.Catalog"]


def status_name(code: Column) -> Column:
    """Status code 0-4 -> name; anything else -> null."""
    names = F.array(*[F.lit(n) for n in STATUS_NAMES])
    return F.when((code >= 0) & (code < len(STATUS_NAMES)), F.element_at(names, (code + 1).cast("int")))


def status_code_of_name(text: Column) -> Column:
    """Status name in any case -> code; anything else -> null."""
    lowered = F.lower(text)
    expr = None
    for code, name in enumerate(STATUS_NAMES):
        expr = (F.when(lowered == name.lower(), F.lit(code)) if expr is None
                else expr.when(lowered == name.lower(), F.lit(code)))
    return expr


def normalize_status_value(value: str) -> str | None:
    """Request-side status text: trimmed; a name in any case or a code -> the name; blank -> None."""
    text = value.strip()
    if not text:
        return None
    for code, name in enumerate(STATUS_NAMES):
        if text.lower() == name.lower() or text == str(code):
            return name
    return text


def entity_kind(entity_type: Column) -> Column:
    """Long or short type spelling -> 'order' / 'catalog'; other text -> null."""
    return (F.when(entity_type.isin(*ORDER_TYPES), F.lit("order"))
            .when(entity_type.isin(*CATALOG_TYPES), F.lit("catalog")))


def blank_to_unknown(c: Column) -> Column:
    """Empty key -> 'Unknown'; others stay as they are, white space included."""
    return F.when(F.length(c) == 0, F.lit("Unknown")).otherwise(c)


def type_label(key: Column) -> Column:
    """Entity-type or event-type key -> label: blank 'Unknown', type spellings -> 'Orders'/'Catalogs'."""
    return (F.when(key.rlike(r"(?U)^\s*$"), F.lit("Unknown"))
            .when(key.isin(*ORDER_TYPES), F.lit("Orders"))
            .when(key.isin(*CATALOG_TYPES), F.lit("Catalogs"))
            .otherwise(key))


def is_blank(c: Column) -> Column:
    """Null, empty or white space only."""
    return F.coalesce(c.rlike(r"(?U)^\s*$"), F.lit(True))
