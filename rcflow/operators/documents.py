"""JSON documents: per-dimension summaries and chunked event lists.

A summary document is ``{"count": <number of keys>, "list": [{"key", "value"}]}``
with keys in code-point order. An event document is ``{"count": n, "list":
[event, ...]}`` holding up to ``max_events`` events of one batch in arrival
order; large batches are split into chunks so no document (and no group)
grows with the data. Where a batch has to be one document, however large,
``document_parts`` cuts its text instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcflow.operators.ordering import ordered_position

ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]


def summary_documents(counts: DataFrame, group: str = "batch_start") -> DataFrame:
    """``(group, dimension, count, body)`` from ``(group, dimension, key, value)`` rows."""
    docs = counts.groupBy(group, "dimension").agg(
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list(F.struct("key", "value"))).alias("list"),
    )
    return docs.select(group, "dimension", "count", F.to_json(F.struct("count", "list")).alias("body"))


def empty_summary_body():
    """Body of a summary document with no keys."""
    return F.lit('{"count":0,"list":[]}')


def _by_second(events: DataFrame) -> DataFrame:
    return events.withColumn("_second", F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / 1_000_000))


def event_positions(events: DataFrame, group: str = "batch_start") -> DataFrame:
    """Add ``position``: 1, 2, ... per batch in ``(timestamp, topic, partition, offset)`` order."""
    return ordered_position(_by_second(events), order=ARRIVAL_ORDER, buckets=["_second"], partition_by=[group]).drop("_second")


def event_documents(events: DataFrame, max_events: int = 1000, group: str = "batch_start") -> DataFrame:
    """``(group, chunk, count, body)``: each batch's events in order, ``max_events`` per document.

    ``events`` must carry ``event_json`` (see ``reader_events(with_json=True)``).
    """
    if max_events < 1:
        raise ValueError("max_events must be at least 1")
    placed = event_positions(events, group).withColumn(
        "chunk", F.floor((F.col("position") - 1) / F.lit(max_events)).cast("bigint")
    )
    docs = placed.groupBy(group, "chunk").agg(
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list(F.struct("position", "event_json"))).alias("_items"),
    )
    body = F.concat(
        F.lit('{"count":'),
        F.col("count").cast("string"),
        F.lit(',"list":['),
        F.array_join(F.transform("_items", lambda x: x["event_json"]), ","),
        F.lit("]}"),
    )
    return docs.select(group, "chunk", "count", body.alias("body"))


def document_parts(events: DataFrame, part_bytes: int = 4 << 20, group: str = "batch_start") -> DataFrame:
    """``(group, part, text)``: each batch's events as one document, cut into texts of about ``part_bytes``.

    In ascending order of ``part`` (which may skip numbers), the texts of a batch
    join to ``{"count": n, "list": [events in arrival order]}``. A document can thus be
    larger than a row (2 GB), and many tasks build it. Events are not cut, so a text
    exceeds ``part_bytes`` by at most one event.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be at least 1")
    # An event takes its own bytes and a comma.
    sized = events.withColumn("_size", (F.octet_length("event_json") + 1).cast("bigint"))
    placed = ordered_position(_by_second(sized), order=ARRIVAL_ORDER, buckets=["_second"], partition_by=[group],
                              name="_first", start=0, weight="_size")
    part_of = lambda byte: F.floor(byte / F.lit(part_bytes)).cast("bigint") + 1
    lists = placed.groupBy(group, part_of(F.col("_first")).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("_first", "event_json"))).alias("_items"))
    comma = F.when(F.col("_items")[0]["_first"] > 0, ",").otherwise("")
    texts = lists.select(group, "part", F.concat(comma, F.array_join(F.transform("_items", lambda x: x["event_json"]), ",")).alias("text"))
    totals = sized.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_bytes"))
    head = F.concat(F.lit('{"count":'), F.col("_n").cast("string"), F.lit(',"list":['))
    ends = totals.select(group, F.inline(F.array(
        F.struct(F.lit(0).cast("bigint").alias("part"), head.alias("text")),
        F.struct((part_of(F.col("_bytes")) + 1).alias("part"), F.lit("]}").alias("text")))))
    return texts.unionByName(ends)
