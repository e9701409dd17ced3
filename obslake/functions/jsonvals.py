"""JSON decoding and encoding as native column expressions.

Lines are parsed once with ``from_json`` into variant leaves, which keep each JSON
value's exact kind. Typed accessors then apply the lake's rules: text only from JSON
strings, numbers only from JSON numbers (integers widened to double), and null for
anything missing, null or of another kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Envelope of one raw record: every field kept as a variant, plus the corrupt-record
# column that from_json fills exactly when the text is not a JSON object.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("ingested_at", T.VariantType()),
        T.StructField("source", T.VariantType()),
        T.StructField("payload", T.VariantType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# Text that only lenient parsers take for JSON is not JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The fields of ``schema`` of a JSON object, as variants; the corrupt column marks other text.

    The text is parsed as the first of two array elements. So anything behind the object shows,
    as it makes the array longer or unreadable.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(",7]")), "array<variant>", _STRICT)

    def fields(parts: Column) -> Column:
        value = F.when(F.size(parts) == 2, parts[0])
        found = [F.try_variant_get(value, f"$.{f.name}", "variant").alias(f.name) for f in schema.fields if f.name != CORRUPT]
        return F.struct(*found, F.when(~is_json_object(value), text).alias(CORRUPT))

    # A one-element transform evaluates the parse once for all fields.
    return F.transform(F.array(parts), fields)[0]


def object_variant(text: Column) -> Column:
    """The whole JSON object as one variant; null for any other text."""
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(",7]")), "array<variant>", _STRICT)
    return F.transform(F.array(parts), lambda p: F.when((F.size(p) == 2) & is_json_object(p[0]), p[0]))[0]


def object_schema(*fields: str) -> T.StructType:
    """A parse schema of variant fields plus the corrupt-record marker."""
    return T.StructType(
        [T.StructField(f, T.VariantType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())]
    )


def is_object(parsed: Column, text: Column) -> Column:
    """True when ``text`` is a JSON object, given ``parsed = parse_object(text, ...)``."""
    return text.isNotNull() & parsed.isNotNull() & parsed[CORRUPT].isNull()


def leaf(v: Column, path: str) -> Column:
    """The variant at a dotted ``path`` below ``v`` (null when absent or not reachable)."""
    return F.try_variant_get(v, "$." + path, "variant") if path else v


def kind(v: Column) -> Column:
    """Kind of a variant value: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'OBJECT<...>', 'VOID', ..."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    k = kind(v)
    return k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL")


def as_number(v: Column) -> Column:
    """A JSON number as double; null for missing, null, text, booleans and containers."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_text(v: Column) -> Column:
    """A JSON string as text; null for every other kind."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_json_object(v: Column) -> Column:
    """True when the variant holds a JSON object (cheap: one lookup, no full walk)."""
    return v.isNotNull() & F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def present_not_number(v: Column) -> Column:
    """A value that is present, not JSON null, and not a number."""
    return v.isNotNull() & (kind(v) != "VOID") & ~is_number(v)


def number_at(v: Column, path: str) -> Column:
    return as_number(leaf(v, path))


def text_at(v: Column, path: str) -> Column:
    return as_text(leaf(v, path))


def encode_json(*cols: Column | str) -> Column:
    """Encode columns as one JSON object, writing nulls as ``null`` instead of omitting them."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
