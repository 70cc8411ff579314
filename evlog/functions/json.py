"""Typed access to JSON text.

The text is parsed once into a VARIANT (`try_parse_json`, null when the text is
not JSON), and each field is read with a type check, so a number never passes
as text and `2.0` never passes as an integer. Missing, wrong-typed or unreadable
values fall back to the caller's default.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ZERO_UUID = "00000000-0000-0000-0000-000000000000"
UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\\z"


def is_single(text: Column) -> Column:
    """True when nothing but white space follows the JSON value, which the parser itself does not check.

    Put into an array the text is one element, and two with another one behind it. Text that closes
    the array early gives the same number both times.
    """
    return ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
            & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2))


def parse(text: Column) -> Column:
    """JSON text -> VARIANT; null when the text is not one valid JSON value.

    Of a key that an object names twice the last value counts. Spark refuses such objects unless the session allows them.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.when(is_single(text), text))


def vtype(v: Column, path: str = "$") -> Column:
    """Type name of the value at path ('STRING', 'BIGINT', 'DECIMAL(4,1)', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant")) if path != "$" else F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def v_str(v: Column, path: str, default: str | None = "") -> Column:
    """String at path; `default` when missing or not a JSON string."""
    value = F.when(vtype(v, path) == "STRING", F.try_variant_get(v, path, "string"))
    return F.coalesce(value, F.lit(default)) if default is not None else value


def v_int(v: Column, path: str, default: int | None = 0, dtype: str = "int") -> Column:
    """Integer at path; `default` when missing, not a JSON integer, or out of range."""
    value = F.when(vtype(v, path) == "BIGINT", F.try_variant_get(v, path, dtype))
    return F.coalesce(value, F.lit(default)) if default is not None else value


def v_num(v: Column, path: str, default: float | None = 0.0) -> Column:
    """Any JSON number at path as double; `default` otherwise."""
    t = vtype(v, path)
    value = F.when((t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL"),
                   F.try_variant_get(v, path, "double"))
    return F.coalesce(value, F.lit(default)) if default is not None else value


def v_array(v: Column, path: str) -> Column:
    """Array at path as array<variant>; empty when missing or not an array."""
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))


def v_has(v: Column, key: str) -> Column:
    """True when the object has the key (even with a JSON null value)."""
    return F.try_variant_get(v, f"$['{key}']", "variant").isNotNull()


def uuid_or_zero(c: Column) -> Column:
    """Canonical 8-4-4-4-12 hex UUID lower-cased; anything else -> zero UUID."""
    return F.when(c.rlike(UUID_PATTERN), F.lower(c)).otherwise(F.lit(ZERO_UUID))


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))
