"""The two readers as replayable batch jobs over the topic log.

Each batch (a tumbling interval of record time) yields four documents:
``data`` (the accepted events in arrival order) and one summary document for
each of ``type``, ``modality`` and ``language``. Batches between the first
and the last non-empty one are all reported; idle ones carry count 0.

* summary: partition 0 only, optional per-batch capacity applied before
  parsing, empty keys dropped, language = host prefix for encyclopedias and
  dictionaries.
* direct: all partitions, no capacity, empty keys kept, weighted language.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.functions.time import floor_time
from rcflow.operators.batching import cap_per_batch, interval_grid
from rcflow.operators.counts import dimension_counts
from rcflow.operators.documents import document_parts, summary_documents
from rcflow.operators.events import reader_events
from rcflow.sources.log import LOG_KEY, select_topics, topic_tail

EMPTY_BODY = '{"count":0,"list":[]}'
CHANNELS = ("data", "type", "modality", "language")


def data_documents(events: DataFrame, group: str = "batch_start", order: Sequence[Column] = ()) -> DataFrame:
    """One ``data`` document per batch: ``{"count": n, "list": [events in arrival order]}``, or first in another ``order``.

    A document is one row, so a batch's events must fit into one (2 GB);
    ``reader_document_parts`` builds larger ones, ``event_documents`` splits them.
    """
    items = F.sort_array(F.collect_list(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], "timestamp", "topic", "partition", "offset", "event_json")))
    docs = events.groupBy(group).agg(F.count(F.lit(1)).alias("count"), items.alias("_items"))
    body = F.concat(
        F.lit('{"count":'), F.col("count").cast("string"), F.lit(',"list":['),
        F.array_join(F.transform("_items", lambda x: x["event_json"]), ","), F.lit("]}"),
    )
    return docs.select(group, F.lit("data").alias("channel"), "count", body.alias("body"))


def batch_span(records: DataFrame, interval: int | str) -> tuple[int, int] | None:
    """First and last non-empty batch start in epoch ms (one tiny aggregate)."""
    row = records.select(
        F.min(F.unix_millis(floor_time(F.col("timestamp"), interval))).alias("lo"),
        F.max(F.unix_millis(floor_time(F.col("timestamp"), interval))).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def first_of_each_batch(records: DataFrame, interval: int | str, capacity: int) -> tuple[DataFrame, DataFrame]:
    """The records within the capacity of their batch, and ``batch_start, records, kept, dropped`` per batch."""
    narrow = records.select(*LOG_KEY, "timestamp").dropDuplicates(LOG_KEY)
    kept, report = cap_per_batch(narrow.withColumn("batch_start", floor_time(F.col("timestamp"), interval)), capacity)
    return records.join(kept.select(*LOG_KEY), on=LOG_KEY, how="left_semi"), report


def reader_documents(
    spark: SparkSession,
    log: DataFrame,
    profile: str,
    topics: str | Iterable[str] | None = None,
    interval: int | str = "1 hour",
    capacity: int | None = None,
    partition: int | None = 0,
    span: tuple[int, int] | None = None,
    by_key: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """``(documents, cap_report)`` for one reader over the log.

    ``documents`` has ``batch_start, channel, count, body``; ``cap_report``
    (with a capacity) has ``batch_start, records, kept, dropped``. ``by_key``
    lists a batch's events by their records' numeric keys.
    """
    records = topic_tail(log, topics, None, partition) if partition is not None else select_topics(log, topics)
    if span is None:
        span = batch_span(records, interval)
    if span is None:
        empty = spark.createDataFrame([], "batch_start TIMESTAMP, channel STRING, count BIGINT, body STRING")
        return empty, None

    report = None
    if capacity is not None:
        records, report = first_of_each_batch(records, interval, capacity)

    # Events are dealt out by batch once. Copies are dropped, documents built and idle batches added where they
    # are; both branches below share the scan, the parse and this exchange.
    events = reader_events(records, profile, interval, dedup=False, with_json=True, keep=["key"] if by_key else [])
    events = events.repartition("batch_start").distinct()
    key_docs = summary_documents(dimension_counts(events, profile)).withColumnRenamed("dimension", "channel")
    order = [F.col("key").try_cast("bigint")] if by_key else []
    data = data_documents(events, order=order).drop("channel")

    grid = interval_grid(spark, span[0], span[1] + 1, interval).select("batch_start")
    cells = grid.select("batch_start", F.explode(F.array(*[F.lit(c) for c in CHANNELS if c != "data"])).alias("channel"))
    # Merged where they are: documents may be too large to be sent to every task.
    docs = grid.join(data.hint("merge"), on="batch_start", how="left").withColumn("channel", F.lit("data")).unionByName(
        cells.join(key_docs, on=["batch_start", "channel"], how="left"))
    out = docs.select(
        "batch_start",
        "channel",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("body"), F.lit(EMPTY_BODY)).alias("body"),
    )
    return out, report


def reader_document_parts(records: DataFrame, profile: str, interval: int | str = "1 hour", part_bytes: int = 4 << 20) -> DataFrame:
    """The documents of all batches with events as ``batch_start, channel, part, text`` (see ``document_parts``).

    ``records`` are those that the reader reads. Its counters are small documents of one part.
    """
    events = reader_events(records, profile, interval, with_json=True)
    data = document_parts(events, part_bytes).withColumn("channel", F.lit("data"))
    keys = summary_documents(dimension_counts(events, profile)).select(
        "batch_start", F.col("dimension").alias("channel"), F.lit(0).cast("bigint").alias("part"), F.col("body").alias("text"))
    return keys.unionByName(data)


def summary_replay(spark: SparkSession, log: DataFrame, topics=None, interval: int | str = "1 hour",
                   capacity: int | None = None) -> DataFrame:
    """Summary reader documents per batch (partition 0, optional capacity)."""
    docs, _ = reader_documents(spark, log, "summary", topics, interval, capacity, partition=0)
    return docs


def direct_replay(spark: SparkSession, log: DataFrame, topics=None, interval: int | str = "1 hour") -> DataFrame:
    """Direct reader documents per batch (all partitions, no capacity)."""
    docs, _ = reader_documents(spark, log, "direct", topics, interval, None, partition=None)
    return docs


def channel_url(base: str, channel) -> "F.Column":
    """``base`` plus the channel name, adding a slash when ``base`` lacks one."""
    prefix = base if base.endswith("/") else base + "/"
    return F.concat(F.lit(prefix), channel)


def publish_channels(docs: DataFrame, base: str) -> DataFrame:
    """``(batch_start, url, body)``: each batch's four documents addressed under ``base``."""
    return docs.select("batch_start", channel_url(base, F.col("channel")).alias("url"), "body")
