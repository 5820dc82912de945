"""JSON expressions: strict (RFC 8259) and lenient parsing, typed member access.

Two dialects exist side by side.  The sales job reads payloads leniently with
``from_json`` (single quotes, NaN and trailing text accepted).  Everything that
decides whether a payload *is* JSON uses the strict reading below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def wrapped_for_strict_check(text: Column) -> Column:
    """``[text, h]`` where ``h`` is a 64-bit hash of ``text``, parsed leniently.

    ``try_parse_json`` is strict about the grammar but stops at the end of
    the first value, so ``1 2`` would read as ``1``.  Parsing the text as
    the first element of a two-element array closes that gap: trailing text
    either breaks the array or changes its length or its second element
    (see ``strict_from_wrapped``).  White space around the value is allowed,
    as in the JSON grammar.
    """
    h = F.xxhash64(text)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(",\n"), h.cast("string"), F.lit("]")))


def strict_from_wrapped(text: Column, wrapped: Column) -> Column:
    """The strict JSON value of ``text`` from its parsed wrapper, or null.

    Accepted only when the wrapper is an array of exactly two elements whose
    second one is the text's hash.  Repeated member names keep the last
    value (needs ``spark.sql.variant.allowDuplicateKeys``).
    """
    h = F.xxhash64(text)
    second = F.try_variant_get(wrapped, "$[1]", "bigint")
    third = F.try_variant_get(wrapped, "$[2]", "variant")
    ok = second.isNotNull() & (second == h) & third.isNull()
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def strict_json(text: Column) -> Column:
    """Parse ``text`` as exactly one strict JSON value (RFC 8259), or null.

    A single-expression form; ``with_payload`` in the operators evaluates
    the same check with the parse materialized once per row.
    """
    return strict_from_wrapped(text, wrapped_for_strict_check(text))


def json_kind(text: Column, parsed: Column) -> Column:
    """Kind of a strictly parsed value: object, array, string, number, boolean, null.

    Once the text is known to be valid, its first non-blank character decides.
    Returns null when ``parsed`` is null (not strict JSON).
    """
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def member(data: Column, name: str) -> Column:
    """The member ``name`` of a variant object (SQL null when absent)."""
    return F.variant_get(data, f"$.{name}", "variant")


def member_type(data: Column, name: str) -> Column:
    """JSON type of a member: missing, null, string, integer, number, boolean, object, array."""
    m = member(data, name)
    s = F.schema_of_variant(m)
    return (
        F.when(m.isNull(), "missing")
        .when(F.is_variant_null(m), "null")
        .when(s == "STRING", "string")
        .when(s == "BIGINT", "integer")
        .when(s.startswith("DECIMAL(") & s.endswith(",0)"), "integer")
        .when((s == "DOUBLE") | s.startswith("DECIMAL("), "number")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def is_number_type(kind: Column) -> Column:
    return kind.isin("integer", "number")


def member_string(data: Column, name: str) -> Column:
    """Text of a string member; null when missing, JSON null or not a string."""
    m = member(data, name)
    return F.when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string"))


def member_double(data: Column, name: str) -> Column:
    """Value of a number member as a double; null for any other type."""
    m = member(data, name)
    s = F.schema_of_variant(m)
    is_num = (s == "BIGINT") | (s == "DOUBLE") | s.startswith("DECIMAL(")
    return F.when(is_num, F.try_variant_get(m, "$", "double"))


def lenient_struct(text: Column, schema: T.StructType) -> Column:
    """``from_json`` in its default, lenient mode (the sales job's reading)."""
    return F.from_json(text, schema)
