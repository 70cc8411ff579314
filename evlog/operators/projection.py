"""Declarative projections of records: column mappings, JSON payloads, strict document paths.

Mappings are plain data (dicts), checked against the input schema before any
row is read, and turned into one `select`, so Catalyst prunes every record
field the mapping does not name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from evlog.functions.labels import status_name

MAPPING_TYPES = {"string": "string", "int": "int", "uuid": "string", "timestamp": "timestamp"}
CONST_TYPES = ("string", "int")


def _field(schema: DataType, path: Sequence[str]) -> DataType | None:
    """Type at a dotted path through structs (case-sensitive); None when absent."""
    current = schema
    for part in path:
        if isinstance(current, ArrayType):
            current = current.elementType
        if not isinstance(current, StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def compile_mapping(mapping: Mapping[str, tuple[str, str]], event_schema: StructType,
                    record_schema: StructType, event: str = "event", record: str = "record") -> list[Column]:
    """Mapping output column -> (source, type) into select columns, sorted by output name.

    Sources: 'event.X' (a message column), 'record.a.b' (a record path),
    'const.V' (string or int only).  Unknown sources or types raise ValueError.
    """
    columns = []
    for name in sorted(mapping):
        source, typ = mapping[name]
        if typ not in MAPPING_TYPES:
            raise ValueError(f"column {name}: unknown type {typ!r}")
        scope, _, rest = source.partition(".")
        if scope == "const":
            if typ not in CONST_TYPES:
                raise ValueError(f"column {name}: constants are string or int, not {typ!r}")
            value = rest[1:-1] if len(rest) >= 2 and rest[0] == rest[-1] == "'" else rest
            col = F.lit(int(value) if typ == "int" else value)
        elif scope == "event":
            if _field(event_schema, [rest]) is None:
                raise ValueError(f"column {name}: unknown event field {rest!r}")
            col = F.col(f"{event}.{rest}")
        elif scope == "record":
            if not rest or _field(record_schema, rest.split(".")) is None:
                raise ValueError(f"column {name}: unknown record path {rest!r}")
            parts = rest.split(".")
            if any(isinstance(_field(record_schema, parts[:n + 1]), ArrayType) for n in range(len(parts))):
                raise ValueError(f"column {name}: {rest!r} has many values, a column holds one")
            col = F.col(f"{record}.{rest}")
        else:
            raise ValueError(f"column {name}: unknown source {source!r}")
        col = col.cast(MAPPING_TYPES[typ])
        if typ == "uuid":
            col = F.lower(col)
        columns.append(col.alias(name))
    return columns


def strict_path(schema: StructType, path: str) -> Column:
    """Value at a dotted document path; each array on the way gives an array of what follows.

    Unknown names raise ValueError (strict mode); a null parent gives null.
    """
    def at(value: Column, kind: DataType, parts: Sequence[str]) -> Column:
        if not parts:
            return value
        if isinstance(kind, ArrayType):
            return F.transform(value, lambda item: at(item, kind.elementType, parts))
        if not isinstance(kind, StructType) or parts[0] not in kind.fieldNames():
            raise ValueError(f"unknown document path {path!r}")
        return at(value[parts[0]], kind[parts[0]].dataType, parts[1:])

    return at(F.col("doc"), schema, path.split("."))


def order_payload(doc: Column) -> Column:
    """Nested JSON payload of an order record: keys sorted, status by name, items see the order id."""
    items = F.transform(F.coalesce(doc["lineItems"], F.array()), lambda x: F.struct(
        x["unitPrice"]["amount"].alias("amount"),
        x["itemId"].alias("itemId"),
        doc["orderId"].alias("orderId"),
        x["quantity"].alias("quantity"),
        x["sku"].alias("sku"),
    ))
    tags = F.transform(F.coalesce(doc["tags"], F.array()), lambda t: t["value"])
    updated = F.date_format(F.to_utc_timestamp(doc["occuredAt"], F.current_timezone()),
                            "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    body = F.struct(
        doc["customer"]["email"].alias("customerEmail"),
        items.alias("lineItems"),
        doc["orderId"].alias("orderId"),
        status_name(doc["status"]).alias("status"),
        tags.alias("tags"),
        updated.alias("updatedAt"),
        doc["version"].alias("version"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def json_payload(fields: Mapping, event_schema: StructType, record_schema: StructType,
                 event: str = "event", record: str = "record") -> Column:
    """JSON text built from a declared map of fields; names are sorted at every level.

    A field is a source ('event.X', 'record.a.b', 'const.text' or, within an array, 'item.a.b'), an
    object of further fields, or {type: array, context: <source of an array>, items: <fields of each
    item>}, to any depth; `item` is always the innermost one. Nulls, also under null parents, are
    JSON nulls, and a null array is an empty one. A whole record or array as a source keeps all its
    fields. Unknown sources and fields raise ValueError before any row is read.
    """
    scopes = {"event": (F.col(event), event_schema), "record": (F.col(record), record_schema)}
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return F.to_json(_payload_object(fields, scopes, "payload"), options)


def _payload_object(fields: Mapping, scopes: Mapping[str, tuple[Column, DataType]], where: str) -> Column:
    if not isinstance(fields, Mapping) or not fields:
        raise ValueError(f"{where}: an object needs fields")
    return F.struct(*(_payload_value(fields[name], scopes, f"{where}.{name}").alias(name) for name in sorted(fields)))


def _payload_value(spec: str | Mapping, scopes: Mapping[str, tuple[Column, DataType]], where: str) -> Column:
    if isinstance(spec, str):
        if spec.startswith("const."):
            return F.lit(spec.removeprefix("const."))
        return _sorted_fields(*_source(spec, scopes, where))
    if not isinstance(spec, Mapping) or spec.get("type") != "array":
        return _payload_object(spec, scopes, where)
    if set(spec) != {"type", "context", "items"} or not isinstance(spec["context"], str):
        raise ValueError(f"{where}: an array has a context and items")
    values, kind = _source(spec["context"], scopes, where)
    if not isinstance(kind, ArrayType):
        raise ValueError(f"{where}: {spec['context']!r} is not an array")
    items = F.transform(values, lambda item: _payload_value(spec["items"], {**scopes, "item": (item, kind.elementType)}, f"{where}[]"))
    return F.coalesce(items, F.array())


def _source(source: str, scopes: Mapping[str, tuple[Column, DataType]], where: str) -> tuple[Column, DataType]:
    """Column and type at 'scope.a.b'."""
    scope, *path = source.split(".")
    if scope not in scopes or (not path and scope != "item"):
        raise ValueError(f"{where}: unknown source {source!r}")
    value, kind = scopes[scope]
    for part in path:
        if not isinstance(kind, StructType) or part not in kind.fieldNames():
            raise ValueError(f"{where}: unknown field {source!r}")
        value, kind = value[part], kind[part].dataType
    return value, kind


def _sorted_fields(value: Column, kind: DataType) -> Column:
    """A record or list of records with its fields in the order of their names."""
    if isinstance(kind, ArrayType):
        return F.coalesce(F.transform(value, lambda item: _sorted_fields(item, kind.elementType)), F.array())
    if isinstance(kind, StructType):
        fields = F.struct(*(_sorted_fields(value[name], kind[name].dataType).alias(name) for name in sorted(kind.fieldNames())))
        return F.when(value.isNotNull(), fields)
    return value


def _mask_tree(paths: Sequence[str]) -> dict:
    """Dotted paths (any case) -> nested dict; an empty dict marks a kept whole subtree."""
    tree: dict = {}
    for path in paths:
        node = tree
        parts = [p.lower() for p in path.split(".") if p]
        for n, part in enumerate(parts):
            if node.get(part) == {} and part in node:
                break  # a bare parent already keeps the whole subtree
            if n == len(parts) - 1:
                node[part] = {}
            else:
                node = node.setdefault(part, {"__partial__": True})
    return tree


def apply_mask(col: Column, dtype: StructType, paths: Sequence[str]) -> Column:
    """Keep only the listed dotted paths of a struct column.

    Names match in any case; a bare parent path keeps its whole subtree (and wins
    over its sub-paths); paths descend into arrays item by item; a null subtree
    stays null; an empty mask keeps everything; unknown names are ignored.
    """
    if not paths:
        return col
    masked = _masked_root(col, dtype, _mask_tree(paths))
    return masked if masked is not None else F.lit(None)


def _masked_root(col: Column, dtype: StructType, tree: dict) -> Column | None:
    def clean(node: dict) -> dict:
        return {k: clean(v) for k, v in node.items() if k != "__partial__"} if node else {}

    def walk(c: Column, t: DataType, node: dict, whole: bool) -> Column | None:
        if whole:
            return c
        if isinstance(t, ArrayType):
            if not isinstance(t.elementType, StructType):
                return c
            if walk(c[0], t.elementType, node, False) is None:
                return None
            return F.transform(c, lambda x: walk(x, t.elementType, node, False))
        if not isinstance(t, StructType):
            return c
        kept = []
        for field in t.fields:
            key = field.name.lower()
            if key not in node:
                continue
            sub = node[key]
            child = walk(c[field.name], field.dataType, sub, sub == {})
            if child is not None:
                kept.append(child.alias(field.name))
        if not kept:
            return None
        return F.when(c.isNotNull(), F.struct(*kept))

    return walk(col, dtype, clean(tree), False)
