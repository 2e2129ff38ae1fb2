"""Which fields the events of a log carry, of which JSON kind, how often and since when.

Events of one program version look alike, so a log has far fewer shapes (names
and kinds of all fields) than events. Events are counted by shape first; only
the distinct shapes are taken apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.functions.json import string_field
from rcflow.operators.validate import with_doc
from rcflow.session import new_work_path
from rcflow.sources.log import LOG_KEY

#: JSON kinds by the names that Spark has for them in a VARIANT; all others are kinds of numbers.
_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
#: A field's name, quoted where it isn't a plain word, and the start of its type; or the bracket that ends a type.
_TOKEN = re.compile(r"(?:`((?:[^`]|``)*)`|(\w+)): (\w+)|([<>])")


def fields_of(shape: str) -> set[tuple[str, str]]:
    """``(path, kind)`` of every field in a shape as ``schema_of_variant`` writes it, such as ``OBJECT<a: BIGINT>``.

    Fields of objects inside arrays are left out.
    """
    found, inside, last = set(), [], ("", "OBJECT")
    for quoted, plain, kind, bracket in _TOKEN.findall(shape):
        if bracket == "<":
            inside.append(last)
            last = ("", "ARRAY")  # the elements of an array have no name before their bracket
        elif bracket == ">":
            inside.pop()
        else:
            last = (plain or quoted.replace("``", "`"), kind)
            if all(k == "OBJECT" for _, k in inside):
                found.add((".".join([n for n, _ in inside[1:]] + [last[0]]), _KINDS.get(kind, "number")))
    return found


def _taken_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for digest, shape in zip(batch["digest"], batch["shape"]):
            rows = [(digest, *field) for field in fields_of(shape)]
            if rows:
                yield pd.DataFrame(rows, columns=["digest", "path", "kind"])


def profile_event_fields(spark: SparkSession, log: DataFrame) -> DataFrame:
    """One row per event type, field and JSON kind: ``type, path, kind, events, share, first_at, last_at``.

    ``path`` joins the keys from the top by dots. ``share`` is the part of the
    type's events that have the field in this kind. Values that are no strict
    JSON object are left out, exact copies of a record count once, and events
    whose type is missing or no string have a null ``type``.
    """
    parsed = with_doc(log.select(*LOG_KEY, "timestamp", "value"), "value").where("doc is not null")
    staged = new_work_path(spark, "event-shapes")
    parsed.select(*LOG_KEY, "timestamp", string_field(F.col("doc"), "$.type").alias("type"),
                  F.schema_of_variant("doc").alias("shape")).withColumn("digest", F.unhex(F.md5("shape"))).write.parquet(staged)
    events = spark.read.parquet(staged)
    fields = events.select("digest", "shape").distinct().mapInPandas(_taken_apart, "digest binary, path string, kind string")
    counted = (events.select(*LOG_KEY, "timestamp", "type", "digest").distinct().groupBy("type", "digest")
               .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    totals = counted.groupBy(F.col("type").alias("of_type")).agg(F.sum("n").alias("total"))
    found = counted.join(fields, "digest").groupBy("type", "path", "kind").agg(
        F.sum("n").alias("events"), F.min("first").alias("first_at"), F.max("last").alias("last_at"))
    return found.join(totals, F.col("type").eqNullSafe(F.col("of_type"))).select(
        "type", "path", "kind", "events", (F.col("events") / F.col("total")).alias("share"), "first_at", "last_at")
