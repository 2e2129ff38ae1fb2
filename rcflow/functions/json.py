"""Strict JSON parsing and typed field access on VARIANT values.

Change events are schemaless JSON objects. They are parsed once into a
``VARIANT`` and fields are read by path. A field counts as a string only when
it is a JSON string: Spark's casts would otherwise turn ``123456`` into the
text ``"123456"``, which the readers must reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_KINDS = _INTEGER_KINDS + ["FLOAT", "DOUBLE"]


def object_in_array(text: Column) -> Column:
    """Parse ``[text,tag]`` once; ``first_object`` then keeps the object when ``text`` is a strict JSON object.

    ``try_parse_json`` rejects broken text, single quotes, bare keys and keys
    repeated at any depth, but it stops after the first complete value, so
    trailing text alone is not an error. The text is therefore wrapped in an
    array that ends with ``tag``, a 64-bit hash of the text: the tag is only
    read when the parser consumed the whole text as exactly one element
    (``{..}] x`` closes the array early and never reaches it, ``{..},{..}``
    puts another element before it, and the text cannot contain its own
    hash). The text must also start with ``{`` (JSON white space aside),
    ruling out arrays and scalars. Returns ``struct(parsed, tag)``;
    materialise it (see ``operators.validate.with_doc``) before calling
    ``first_object`` so the text is parsed once.
    """
    tag = F.xxhash64(text)
    framed = text.rlike(r"^[ \t\n\r]*\{")
    wrapped = F.concat(F.lit("["), text, F.lit(","), tag.cast("string"), F.lit("]"))
    return F.struct(F.when(framed, F.try_parse_json(wrapped)).alias("parsed"), tag.alias("tag"))


def first_object(wrapped: Column) -> Column:
    """The object from ``object_in_array``, or NULL when the text held anything else or more."""
    parsed = wrapped["parsed"]
    whole = (F.try_variant_get(parsed, "$[1]", "bigint") == wrapped["tag"]) & F.try_variant_get(
        parsed, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))


def strict_object(text: Column) -> Column:
    """Parse ``text`` as a strict JSON object, else NULL (as one expression; see ``object_in_array``)."""
    return first_object(object_in_array(text))


def value_kind(doc: Column, path: str) -> Column:
    """Variant type name of the value at ``path`` (``STRING``, ``BIGINT`` ...), NULL when missing."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def string_field(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(value_kind(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def integer_field(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer, else NULL."""
    return F.when(value_kind(doc, path).isin(_INTEGER_KINDS), F.try_variant_get(doc, path, "bigint"))


def number_field(doc: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is any JSON number, else NULL."""
    kind = value_kind(doc, path)
    is_number = kind.isin(_NUMBER_KINDS) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(doc, path, "double"))


def boolean_field(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON boolean, else NULL."""
    return F.when(value_kind(doc, path) == "BOOLEAN", F.try_variant_get(doc, path, "boolean"))


def boolean_true(doc: Column, path: str) -> Column:
    """True only when the value at ``path`` is the JSON boolean ``true``."""
    return F.coalesce(
        (value_kind(doc, path) == "BOOLEAN") & F.try_variant_get(doc, path, "boolean"),
        F.lit(False),
    )


# Epoch seconds of 0001-01-01 and 9999-12-31: the span a TIMESTAMP can hold.
MIN_EPOCH_S = -62_135_596_800
MAX_EPOCH_S = 253_402_300_799


def epoch_seconds_field(doc: Column, path: str) -> Column:
    """A JSON number at ``path`` read as epoch seconds, NULL when it is not a number or not a representable time."""
    x = number_field(doc, path)
    return F.when((x >= MIN_EPOCH_S) & (x <= MAX_EPOCH_S), x)
