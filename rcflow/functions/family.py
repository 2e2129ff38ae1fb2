"""Project-family labels and the two readers' language keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Family rules, tested in this order on the raw wiki name (case-sensitive):
# substring -> label; then a name of exactly six characters is an
# encyclopedia ("wikipedia"); anything else is "wikiother".
FAMILY_RULES = [
    ("mediawiki", "wikimedia"),
    ("wikidata", "wikidata"),
    ("wiktionary", "wiktionary"),
    ("commonswiki", "wikicommons"),
]
SIX_CHAR_FAMILY = "wikipedia"
OTHER_FAMILY = "wikiother"

# Families whose summary language key is the host-name prefix.
SUMMARY_PREFIX_FAMILIES = ["wikipedia", "wiktionary"]
# The only family whose direct-reader language key carries weight.
DIRECT_WEIGHTED_FAMILY = "wikipedia"


def modality_of(wiki: Column) -> Column:
    """Label a wiki name with its project family; NULL names fall through to ``wikiother``."""
    expr = None
    for needle, label in FAMILY_RULES:
        cond = F.coalesce(wiki.contains(needle), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(F.coalesce(F.length(wiki) == 6, F.lit(False)), SIX_CHAR_FAMILY).otherwise(OTHER_FAMILY)


def host_prefix(server_name: Column) -> Column:
    """First two characters (code points) of the host name."""
    return F.substring(server_name, 1, 2)


def summary_language(modality: Column, server_name: Column) -> Column:
    """Summary reader's language key: host prefix for encyclopedia and dictionary wikis, else the family."""
    return F.when(modality.isin(SUMMARY_PREFIX_FAMILIES), host_prefix(server_name)).otherwise(modality)


def direct_language(modality: Column, server_name: Column) -> tuple[Column, Column]:
    """Direct reader's language ``(key, weight)``: host prefix weighing 1 for encyclopedias, else family weighing 0."""
    weighted = modality == DIRECT_WEIGHTED_FAMILY
    key = F.when(weighted, host_prefix(server_name)).otherwise(modality)
    weight = F.when(weighted, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return key, weight
