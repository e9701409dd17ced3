"""Tagged result values: one struct per column holding a null flag and typed slots.

An element is null when missing, null, or flagged ``isNull`` (even beside a value);
otherwise the first non-null of ``doubleValue``, ``longValue``, ``stringValue``,
``booleanValue`` wins, so ``0``, ``''`` and ``false`` survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a decimal number when a numeric column receives a string value.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

KINDS = ("double", "long", "string", "boolean")


def _usable(e: Column) -> Column:
    return e.isNotNull() & ~F.coalesce(e["isNull"], F.lit(False))


def tagged_kind(e: Column) -> Column:
    """'double', 'long', 'string' or 'boolean' for the winning slot; null when none."""
    return (
        F.when(~_usable(e), F.lit(None).cast("string"))
        .when(e["doubleValue"].isNotNull(), "double")
        .when(e["longValue"].isNotNull(), "long")
        .when(e["stringValue"].isNotNull(), "string")
        .when(e["booleanValue"].isNotNull(), "boolean")
    )


def tagged_double(e: Column) -> Column:
    """The winner as double when it is a double or a long."""
    k = tagged_kind(e)
    return F.when(k == "double", e["doubleValue"]).when(k == "long", e["longValue"].cast("double"))


def tagged_string(e: Column) -> Column:
    return F.when(tagged_kind(e) == "string", e["stringValue"])


def tagged_boolean(e: Column) -> Column:
    return F.when(tagged_kind(e) == "boolean", e["booleanValue"])


def tagged_as_double(e: Column) -> Column:
    """Numeric column rule: doubles, longs as doubles, decimal-number text as numbers."""
    s = tagged_string(e)
    from_text = F.when(s.rlike(DECIMAL_TEXT), F.trim(s).try_cast("double"))
    return F.coalesce(tagged_double(e), from_text)


def tagged_as_text(e: Column) -> Column:
    """Text column rule: only a string winner gives text."""
    return tagged_string(e)


def decode_record(record: Column, names_types: list[tuple[str, str]]) -> list[Column]:
    """Decode elements 1..n of a tagged record by position into named typed columns."""
    out = []
    for i, (name, typ) in enumerate(names_types):
        e = F.get(record, i)
        value = tagged_as_text(e) if typ == "string" else tagged_as_double(e)
        out.append(value.alias(name))
    return out
