"""JSON typing over Spark's VARIANT type.

A payload is parsed once with ``try_parse_json``; malformed text and duplicate keys
give NULL. Fields are then read as variants, which keep the JSON type of each value:
an absent key is SQL NULL, a JSON ``null`` is a variant null, ``30`` is an integer,
``30.0`` a decimal, ``"30"`` a string. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forja.functions.text import WS, strip_white_space

ABSENT, NULL, STRING, BOOLEAN, INTEGER, NUMBER, ARRAY, OBJECT, OTHER = (
    "absent", "null", "string", "boolean", "integer", "number", "array", "object", "other")

# JSON types by the first word of a variant's schema.
_KINDS = {"VOID": NULL, "STRING": STRING, "BOOLEAN": BOOLEAN, "TINYINT": INTEGER, "SMALLINT": INTEGER, "INT": INTEGER,
          "BIGINT": INTEGER, "DECIMAL": NUMBER, "DOUBLE": NUMBER, "FLOAT": NUMBER, "ARRAY": ARRAY, "OBJECT": OBJECT}


def is_object_text(payload: Column) -> Column:
    """The first character after any leading white space is '{' (an anchored match
    that stops at the first non-white-space character)."""
    return payload.rlike(f"\\A{WS}*\\{{")


def parse_object(payload: Column) -> Column:
    """The payload as a variant when, without surrounding white space, it parses as one
    JSON object; NULL otherwise.

    The JSON parser already skips JSON white space around the value, so the payload
    is stripped of other white space (such as no-break spaces) only when a direct
    parse fails.
    """
    parsed = F.coalesce(F.try_parse_json(payload), F.try_parse_json(strip_white_space(payload)))
    return F.when(is_object_text(payload), parsed)


def payload_keys(payload: Column, value: Column) -> Column:
    """Top-level keys of a parsed object, read from the payload text when possible."""
    return F.when(value.isNotNull(), F.coalesce(F.json_object_keys(payload), object_keys(value)))


def field(value: Column, name: str) -> Column:
    """Field ``name`` of an object variant: SQL NULL when absent."""
    return F.variant_get(value, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON type of a variant: absent, null, string, boolean, integer (a number written
    without fraction or exponent that fits 64 bits), number, array, object."""
    # The type's first word, looked up once: conditions on it would find the schema again each time.
    word = F.substring_index(F.substring_index(F.schema_of_variant(value), "(", 1), "<", 1)
    known = F.create_map(*[F.lit(text) for pair in _KINDS.items() for text in pair])
    return F.when(value.isNull(), F.lit(ABSENT)).otherwise(F.coalesce(F.try_element_at(known, word), F.lit(OTHER)))


def as_string(value: Column) -> Column:
    """The string value of a string variant, else NULL."""
    return F.when(kind(value) == STRING, F.variant_get(value, "$", "string"))


def as_double(value: Column) -> Column:
    """A JSON number as a double, else NULL."""
    return F.when(kind(value).isin(INTEGER, NUMBER), F.try_variant_get(value, "$", "double"))


def is_integral_number(value: Column) -> Column:
    """An integer, or a number whose value has no fractional part (30.0, 1e2)."""
    k = kind(value)
    d = F.try_variant_get(value, "$", "double")
    return (k == INTEGER) | ((k == NUMBER) & d.isNotNull() & ~F.isnan(d) & ((d % 1) == 0))


DIGITS = "\\A[0-9]+\\z"


def lax_integer(value: Column) -> Column:
    """Accepted by a coercing integer field: an integer, an integral number, or a
    string of decimal digits."""
    text = as_string(value)
    return is_integral_number(value) | F.coalesce(text.rlike(DIGITS), F.lit(False))


def lax_integer_double(value: Column) -> Column:
    """The numeric value of a ``lax_integer`` as a double (for bound checks)."""
    return F.when(kind(value) == STRING, as_string(value).try_cast("double")) \
        .otherwise(F.try_variant_get(value, "$", "double"))


def lax_integer_long(value: Column) -> Column:
    """The value of a ``lax_integer`` as a 64-bit integer; NULL when out of range."""
    return (F.when(kind(value) == STRING, as_string(value).try_cast("bigint"))
            .when(kind(value) == INTEGER, F.variant_get(value, "$", "bigint"))
            .otherwise(F.try_variant_get(value, "$", "decimal(38,0)").try_cast("bigint")))


def elements(value: Column) -> Column:
    """The elements of an array variant as ``array<variant>``, else NULL."""
    return F.when(kind(value) == ARRAY, F.try_variant_get(value, "$", "array<variant>"))


def object_keys(value: Column) -> Column:
    """Keys of an object variant, in document order."""
    return F.json_object_keys(F.to_json(value))
