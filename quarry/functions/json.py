"""Strict JSON decoding and typed field access on Spark's VARIANT type.

Events arrive as bytes or text that may be invalid UTF-8, truncated, single
quoted, carry repeated keys, or hold a JSON value that is not an object.  The
helpers here keep every check JVM-side: ``try_parse_json`` rejects repeated
keys, single quotes and other non-standard syntax, and the document is parsed
once into a VARIANT from which fields are read by path without re-parsing.

``absent`` and ``null`` are told apart: a field lookup returns SQL NULL when the
key is missing and a VARIANT null when the key holds JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Documents are kept wrapped in a one-element array (see ``strict_object``); every
# path starts at that element, which saves copying the object out of the array.
ROOT = "$[0]"


def _path(name: str) -> str:
    return ROOT + "['" + name.replace("'", "\\'") + "']"


def strict_object(text: Column) -> Column:
    """A document VARIANT when ``text`` is exactly one JSON object, else NULL.

    A value that starts with ``{`` is an object.  The document stays wrapped;
    ``field`` and friends read from element 0.
    """
    return F.when(text.rlike(r"^\s*\{"), strict_value(text))


def strict_value(text: Column) -> Column:
    """``[value, mark]`` as a VARIANT when ``text`` is exactly one strict JSON value, else NULL.

    ``try_parse_json`` ignores text after the first value.  Here a hash of the
    text follows it in an array: it is the second element only if the text is
    one whole value, whatever brackets or further values the text ends with.
    """
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(wrapped, "$[1]", "bigint") == mark, wrapped)


def decode_bytes(value: Column) -> tuple[Column, Column]:
    """``(raw_text, doc)`` for a binary message value.

    ``raw_text`` replaces invalid UTF-8 with U+FFFD; ``doc`` is the object
    VARIANT when the bytes are valid UTF-8 holding one strict JSON object.
    """
    text = value.cast("string")
    raw_text = F.make_valid_utf8(text)
    doc = F.when(F.is_valid_utf8(text), strict_object(text))
    return raw_text, doc


def field(doc: Column, name: str) -> Column:
    """The VARIANT under key ``name``; SQL NULL when absent, VARIANT null when JSON null."""
    return F.try_variant_get(doc, _path(name), "variant")


def has_key(doc: Column, name: str) -> Column:
    return field(doc, name).isNotNull()


def as_text(v: Column) -> Column:
    """A JSON value as text: strings unquoted, other values as their JSON text, null as NULL."""
    return F.try_variant_get(v, "$", "string")


# VARIANT type name (as ``schema_of_variant`` starts it) -> JSON kind.
_KINDS = {
    "VOID": "null", "BOOLEAN": "boolean",
    "BIGINT": "integer", "INT": "integer", "SMALLINT": "integer", "TINYINT": "integer",
    "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
    "STRING": "string", "OBJECT": "object", "ARRAY": "array",
}


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT: null, boolean, integer, number, string, object or array.

    NULL when the VARIANT is SQL NULL (an absent key).  The type name is looked
    up in a map so that the schema is computed once per value; branch on a
    kind that an earlier projection stored as a column.
    """
    head = F.substring_index(F.substring_index(F.schema_of_variant(v), "<", 1), "(", 1)
    lookup = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    return F.element_at(lookup, head)


def object_keys(doc: Column) -> Column:
    """Top-level keys of a document in ascending code-point order."""
    return F.array_sort(F.map_keys(F.try_variant_get(doc, ROOT, "map<string,variant>")))


def json_text(v: Column) -> Column:
    """Compact JSON text of a VARIANT (NULL stays NULL)."""
    return F.to_json(v)


def extract(df: DataFrame, names, doc: str = "doc", json_names=()) -> DataFrame:
    """Append ``<name>_kind`` and ``<name>_text`` for each field, in one projection.

    ``<name>_kind`` is NULL when the key is absent; ``<name>_text`` is the value
    as text (strings unquoted, other values as JSON text, null as NULL).  For
    ``json_names`` a ``<name>_json`` column holds the value's JSON text.
    """
    cols = {}
    d = F.col(doc)
    for name in names:
        v = field(d, name)
        cols[f"{name}_kind"] = kind(v)
        cols[f"{name}_text"] = as_text(v)
    for name in json_names:
        cols[f"{name}_json"] = json_text(field(d, name))
    return df.withColumns(cols)


def present(name: str) -> Column:
    """The key was present in the document (``extract`` columns)."""
    return F.col(f"{name}_kind").isNotNull()


def string_value(name: str) -> Column:
    """The value when it is a JSON string, else NULL (``extract`` columns)."""
    return F.when(F.col(f"{name}_kind") == "string", F.col(f"{name}_text"))


def integer_value(name: str) -> Column:
    """The value when it is a JSON integer that fits a long, else NULL."""
    return F.when(F.col(f"{name}_kind") == "integer", F.col(f"{name}_text").try_cast("bigint"))


def integer_or_numeric_text(name: str) -> Column:
    """A JSON integer, or a JSON string holding an integer, as a long; else NULL."""
    return F.when(F.col(f"{name}_kind").isin("integer", "string"),
                  F.trim(F.col(f"{name}_text")).try_cast("bigint"))


def truthy(name: str) -> Column:
    """Python-style truthiness of a field (``extract`` columns); absent and null are falsy.

    Falsy: null, false, 0, '', empty object, empty array.
    """
    k = F.col(f"{name}_kind")
    t = F.col(f"{name}_text")
    return (
        F.when(k.isNull() | (k == "null"), F.lit(False))
        .when(k == "boolean", t == "true")
        .when(k.isin("integer", "number"), t.try_cast("double") != 0)
        .when(k == "string", F.length(t) > 0)
        .when(k == "object", t != "{}")
        .when(k == "array", t != "[]")
        .otherwise(F.lit(True))
    )
