"""Column expressions used across the operators (all JVM-side built-ins)."""

from rcflow.functions.family import direct_language, modality_of, summary_language
from rcflow.functions.json import (
    boolean_true,
    integer_field,
    number_field,
    string_field,
    strict_object,
    value_kind,
)
from rcflow.functions.time import floor_time, interval_ms

__all__ = [
    "boolean_true",
    "direct_language",
    "floor_time",
    "integer_field",
    "interval_ms",
    "modality_of",
    "number_field",
    "string_field",
    "strict_object",
    "summary_language",
    "value_kind",
]
