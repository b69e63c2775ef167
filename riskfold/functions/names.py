"""Identifier rules: query ids and object names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A canonical query id: 8-4-4-4-12 lower-case hexadecimal digits.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# An optional leading "Query -" label of exported ids, any letter case.
QUERY_PREFIX = r"(?i)^query\s*-\s*"


def strip_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_query_id(raw: Column) -> Column:
    """Trimmed, prefix-free, lower-cased query id (not yet checked for UUID shape)."""
    return F.lower(F.regexp_replace(strip_spaces(raw), QUERY_PREFIX, ""))


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def canonical_name(raw: Column) -> Column:
    """Quotes removed, upper-cased; a leading ``SY…`` account part of a four-part name dropped."""
    s = F.upper(F.regexp_replace(raw, '"', ""))
    parts = F.split(s, r"\.", -1)
    drop = (F.size(parts) == 4) & parts.getItem(0).startswith("SY")
    return F.when(drop, F.array_join(F.slice(parts, 2, 3), ".")).otherwise(s)


def quote_free_upper(raw: Column) -> Column:
    return F.upper(F.regexp_replace(raw, '"', ""))
