"""Decoding of JSON text cells, including JSON text wrapped once more in a JSON string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(cell: Column) -> Column:
    """The cell as a VARIANT; a JSON string holding JSON text is parsed once more.

    Invalid JSON gives null.  JSON ``null`` stays a VOID variant.
    """
    return unwrapped(F.try_parse_json(cell))


def unwrapped(value: Column) -> Column:
    """A VARIANT, or what its text holds as JSON if it is a string."""
    inner = F.try_parse_json(F.try_variant_get(value, "$", "string"))
    return F.when(F.schema_of_variant(value) == "STRING", inner).otherwise(value)


def kind(v: Column) -> Column:
    """OBJECT, ARRAY, VOID (JSON null), a scalar type name, or null for SQL null."""
    s = F.schema_of_variant(v)
    return F.when(s.startswith("OBJECT"), "OBJECT").when(s.startswith("ARRAY"), "ARRAY").otherwise(s)


def object_ok(cell: Column, v: Column) -> Column:
    """A cell is acceptable as an object: missing (SQL or JSON null) or a JSON object."""
    k = kind(v)
    return cell.isNull() | (k == "VOID") | (k == "OBJECT")


def get_long(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "bigint")


def get_double(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def get_string(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def get_string_array(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<string>")


def as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")
