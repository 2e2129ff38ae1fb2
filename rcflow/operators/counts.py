"""Per-batch counters: events, change types, project families and languages.

Both readers count three dimensions per batch. Rows are unpivoted to
``(batch_start, dimension, key, weight)`` and summed in one aggregation, so
one scan and one shuffle (with map-side partial sums) serve all three.

Profiles:
  * ``summary`` drops empty keys and counts every event once per dimension;
    its language key is the host prefix for encyclopedias and dictionaries.
  * ``direct`` keeps empty keys; its language key is the host prefix with
    weight 1 for encyclopedias and the family name with weight 0 otherwise,
    so other families show up with value 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rcflow.functions.family import direct_language, summary_language

DIMENSIONS = ("type", "modality", "language")


def _items(profile: str) -> Column:
    """An event's ``(dimension, key, weight)`` under a profile, as an array of structs."""
    one = F.lit(1).cast("bigint")
    if profile == "summary":
        lang_key, lang_weight = summary_language(F.col("modality"), F.col("server_name")), one
    elif profile == "direct":
        lang_key, lang_weight = direct_language(F.col("modality"), F.col("server_name"))
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return F.array(
        F.struct(F.lit("type").alias("dimension"), F.col("type").alias("key"), one.alias("weight")),
        F.struct(F.lit("modality").alias("dimension"), F.col("modality").alias("key"), one.alias("weight")),
        F.struct(F.lit("language").alias("dimension"), lang_key.alias("key"), lang_weight.alias("weight")),
    )


def dimension_rows(events: DataFrame, profile: str = "summary", group: str = "batch_start") -> DataFrame:
    """Unpivot accepted events to ``(group, dimension, key, weight)``."""
    rows = events.select(group, F.inline(_items(profile)))
    if profile == "summary":
        rows = rows.where(F.col("key") != "")
    return rows


def dimension_counts(events: DataFrame, profile: str = "summary", group: str = "batch_start") -> DataFrame:
    """``(group, dimension, key, value)``: per-key sums of weights."""
    return (
        dimension_rows(events, profile, group)
        .groupBy(group, "dimension", "key")
        .agg(F.sum("weight").cast("bigint").alias("value"))
    )


def count_events(events: DataFrame, group: str = "batch_start") -> DataFrame:
    """Number of accepted events per batch."""
    return events.groupBy(group).agg(F.count(F.lit(1)).alias("events"))


def dimension_of(counts: DataFrame, dimension: str, group: str = "batch_start") -> DataFrame:
    """One dimension of ``dimension_counts`` as ``(group, key, value)``."""
    return counts.where(F.col("dimension") == dimension).select(group, "key", "value")


def distinct_keys(counts: DataFrame, group: str = "batch_start") -> DataFrame:
    """Number of distinct keys per batch and dimension, zero-valued keys included."""
    return counts.groupBy(group, "dimension").agg(F.count(F.lit(1)).alias("keys"))


def empty_key_drops(events: DataFrame, group: str = "batch_start") -> DataFrame:
    """Per batch and dimension, events the summary reader leaves out because their key is ``""``."""
    lang = summary_language(F.col("modality"), F.col("server_name"))
    items = F.array(
        F.struct(F.lit("type").alias("dimension"), F.col("type").alias("key")),
        F.struct(F.lit("modality").alias("dimension"), F.col("modality").alias("key")),
        F.struct(F.lit("language").alias("dimension"), lang.alias("key")),
    )
    return (
        events.select(group, F.inline(items))
        .where(F.col("key") == "")
        .groupBy(group, "dimension")
        .agg(F.count(F.lit(1)).alias("dropped"))
    )


def counts_by_profile(events: DataFrame, profiles=("summary", "direct"), group: str = "batch_start") -> DataFrame:
    """``(group, profile, dimension, key, value)`` for all profiles in one aggregation of ``events_by_profile``."""
    own = lambda p: F.transform(_items(p), lambda x: F.struct(F.lit(p).alias("profile"), x["dimension"], x["key"], x["weight"]))
    items = F.flatten(F.filter(F.array(*[F.when(F.col(f"accepted_{p}"), own(p)) for p in profiles]), lambda a: a.isNotNull()))
    rows = events.select(group, F.inline(items).alias("profile", "dimension", "key", "weight"))
    return (
        rows.where((F.col("profile") != "summary") | (F.col("key") != ""))
        .groupBy(group, "profile", "dimension", "key")
        .agg(F.sum("weight").cast("bigint").alias("value"))
    )
