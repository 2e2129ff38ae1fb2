"""Record validation for the two readers and for ingest.

Each record's value is parsed once into a VARIANT. The readers need string
fields ``type`` and ``modality``, plus a host name of at least two
characters for the families whose language key is the host prefix (summary:
encyclopedias and dictionaries; direct: encyclopedias only). A failing
record gets the first failing reason in ``error`` and is quarantined rather
than failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rcflow.functions.family import DIRECT_WEIGHTED_FAMILY, SUMMARY_PREFIX_FAMILIES
from rcflow.functions.json import first_object, object_in_array, string_field

PROFILES = ("summary", "direct")

# Reasons, in the order they are checked.
NULL_VALUE = "null_value"
NOT_OBJECT = "not_object"
BAD_TYPE = "bad_type"
BAD_MODALITY = "bad_modality"
BAD_SERVER_NAME = "bad_server_name"
BAD_WIKI = "bad_wiki"
EMPTY_WIKI = "empty_wiki"
BAD_ID = "bad_id"


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")


def host_families(profile: str) -> list[str]:
    """Families whose events need a usable ``server_name`` under ``profile``."""
    _check_profile(profile)
    return list(SUMMARY_PREFIX_FAMILIES) if profile == "summary" else [DIRECT_WEIGHTED_FAMILY]


def reader_error(doc: Column, type_: Column, modality: Column, server_name: Column, profile: str,
                 value: Column | None = None) -> Column:
    """First failing reason for a reader, or NULL when the record is accepted."""
    needs_host = modality.isin(host_families(profile))
    bad_host = server_name.isNull() | (F.length(server_name) < 2)
    expr = F.when(value.isNull(), NULL_VALUE) if value is not None else None

    def chain(cond, reason):
        nonlocal expr
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)

    chain(doc.isNull(), NOT_OBJECT)
    chain(type_.isNull(), BAD_TYPE)
    chain(modality.isNull(), BAD_MODALITY)
    chain(needs_host & bad_host, BAD_SERVER_NAME)
    return expr


def with_doc(df: DataFrame, text_col: str, name: str = "doc") -> DataFrame:
    """Add ``name``: ``text_col`` parsed as a strict JSON object (NULL otherwise), parsing it once."""
    wrapped = computed_once(df, **{f"_{name}_array": object_in_array(F.col(text_col))})
    return wrapped.withColumn(name, first_object(F.col(f"_{name}_array"))).drop(f"_{name}_array")


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator.

    Filters on the new columns cannot be pushed below a generator, so an
    expensive expression (the JSON parse) is evaluated once per row instead
    of being inlined into every pushed-down predicate.
    """
    fields = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(fields)))


def reader_fields(df: DataFrame, profile: str = "summary", value_col: str = "value",
                  keep_doc: bool = False, null_reason: bool = False) -> DataFrame:
    """Add ``type, modality, server_name, error`` for a reader profile.

    Fields are the JSON strings at those keys (other JSON kinds give NULL).
    With ``null_reason`` a NULL value is reported as ``null_value`` rather
    than ``not_object``.
    """
    _check_profile(profile)
    parsed = with_doc(df, value_col)
    doc = F.col("doc")
    out = computed_once(
        parsed,
        type=string_field(doc, "$.type"),
        modality=string_field(doc, "$.modality"),
        server_name=string_field(doc, "$.server_name"),
    )
    err = reader_error(doc, F.col("type"), F.col("modality"), F.col("server_name"), profile,
                       F.col(value_col) if null_reason else None)
    out = out.withColumn("error", err)
    return out if keep_doc else out.drop("doc")


def reader_fields_by_profile(df: DataFrame, profiles=PROFILES, value_col: str = "value") -> DataFrame:
    """Add ``type, modality, server_name`` and ``error_<profile>`` for several profiles, parsing once."""
    parsed = with_doc(df, value_col)
    doc = F.col("doc")
    out = computed_once(
        parsed,
        type=string_field(doc, "$.type"),
        modality=string_field(doc, "$.modality"),
        server_name=string_field(doc, "$.server_name"),
    )
    for profile in profiles:
        out = out.withColumn(f"error_{profile}", reader_error(doc, F.col("type"), F.col("modality"),
                                                              F.col("server_name"), profile))
    return out.drop("doc")


def ingest_fields(df: DataFrame, data_col: str = "data", keep_doc: bool = False) -> DataFrame:
    """Add ``wiki`` and ``error`` for ingest: a strict JSON object with a non-empty string ``wiki``."""
    parsed = with_doc(df, data_col)
    out = computed_once(parsed, wiki=string_field(F.col("doc"), "$.wiki"))
    err = (
        F.when(F.col("doc").isNull(), NOT_OBJECT)
        .when(F.col("wiki").isNull(), BAD_WIKI)
        .when(F.col("wiki") == "", EMPTY_WIKI)
    )
    out = out.withColumn("error", err)
    return out if keep_doc else out.drop("doc")
