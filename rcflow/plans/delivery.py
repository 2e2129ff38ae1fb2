"""Jobs that store or deliver results: the file log, quarantine, heartbeats, upserted counts.

Each job writes under paths it is given (or fresh paths under the shared
checkpoint folder) and returns what was stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.operators.counts import dimension_counts
from rcflow.operators.events import reader_events
from rcflow.operators.throttle import heartbeat_documents, offset_heartbeats
from rcflow.plans.ingest import EVENT_TIME, ingest_captures
from rcflow.session import new_work_path
from rcflow.sinks.documents import write_documents
from rcflow.sinks.http import post_documents, read_recorded_requests
from rcflow.sinks.log import append_new_records, assign_log_positions, has_table, log_ends, read_file_log, write_records
from rcflow.sinks.outbox import Delivery, Outbox
from rcflow.sinks.parts import post_parts
from rcflow.sources.log import LOG_KEY, read_log

COUNT_COLUMNS = ["batch_start", "dimension", "key", "value"]


def document_key(name: str) -> Column:
    """What tells delivered documents apart: their batch, and their channel or address in ``name``."""
    return F.concat_ws("|", F.date_format("batch_start", "yyyy-MM-dd'T'HH:mm:ss.SSS"), name)


def write_topics(spark: SparkSession, records: DataFrame, path: str, partitions: int = 1) -> DataFrame:
    """Append routed records ``(topic, key, value, producer_time)`` to the file log at ``path``; read it back.

    Offsets go on from what the log holds, per topic partition in key order;
    the record time is the ingest time stamped on the record.
    """
    starts_path = new_work_path(spark, "next-offsets")
    log_ends(spark, path).write.parquet(starts_path)
    placed = assign_log_positions(records, partitions, F.timestamp_millis(F.col("producer_time")),
                                  starts=spark.read.parquet(starts_path))
    write_records(placed, path)
    return read_log(spark, path)


def ingest_to_log(spark: SparkSession, lines: DataFrame, log_path: str, quarantine_path: str,
                  clock_ms: int | str | None = None, partitions: int = 1) -> DataFrame:
    """Ingest capture lines into the file log and quarantine; return the stored log records."""
    records, rejected = ingest_captures(lines, clock_ms, work_path=new_work_path(spark, "messages"))
    rejected.write.mode("append").parquet(quarantine_path)
    return write_topics(spark, records, log_path, partitions)


def post_heartbeats(spark: SparkSession, log: DataFrame, url: str, start_ms: int, gap_ms: int = 60_000,
                    transport=None) -> DataFrame:
    """Compute heartbeats, store them, and POST each as ``{time, offset, topic}`` to ``url``; returns those stored."""
    beats_path = new_work_path(spark, "heartbeats")
    offset_heartbeats(log, start_ms, gap_ms).write.mode("overwrite").parquet(beats_path)
    beats = spark.read.parquet(beats_path)
    docs = heartbeat_documents(beats).select(F.lit(url).alias("url"), "body")
    post_documents(docs, transport)
    return beats


def recorded_requests(spark: SparkSession, requests_path: str) -> DataFrame:
    """Requests recorded by the recording transport, one per document."""
    return read_recorded_requests(spark, requests_path).select(
        "url", "method", "content_type", "content_language", "content_length", "body")


def merge_exports(spark: SparkSession, exports: DataFrame, path: str) -> int:
    """Merge log exports into the file log at ``path`` (insert records not stored yet)."""
    return append_new_records(spark, exports, path)


def upsert_interval_counts(spark: SparkSession, records: DataFrame, ledger_path: str, counts_path: str,
                           interval: int | str = "1 hour") -> int:
    """Fold newly arrived log records into a per-interval counts table.

    Accepted events are added to a narrow ledger unless already there (so a
    reloaded round changes nothing); all intervals of the round are recounted
    from the ledger and their rows replaced in the counts table (dynamic
    partition overwrite, one partition per interval). A round that failed
    between the two writes is thus made good by running it again. Returns the
    number of new events.
    """
    staged = new_work_path(spark, "round")
    reader_events(records, "summary", interval).withColumn("batch_ms", F.unix_millis("batch_start")).write.parquet(staged)
    incoming = new = spark.read.parquet(staged)
    ledger = read_ledger(spark, ledger_path)
    if ledger is not None:
        fresh = new_work_path(spark, "new-events")
        new.join(ledger.select(*LOG_KEY), on=LOG_KEY, how="left_anti").write.parquet(fresh)
        new = spark.read.schema(incoming.schema).parquet(fresh)
    n = new.count()
    if n:
        new.write.mode("append").partitionBy("batch_ms").parquet(ledger_path)
    elif ledger is None:
        return 0
    touched = incoming.select("batch_ms").distinct()
    stored = read_ledger(spark, ledger_path).join(touched, on="batch_ms", how="left_semi")
    counts = dimension_counts(stored, "summary").withColumn("batch_ms", F.unix_millis("batch_start"))
    (counts.select(*COUNT_COLUMNS, "batch_ms").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_ms").parquet(counts_path))
    return n


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    """The stored event ledger, or None before the first load."""
    if not has_table(spark, ledger_path):
        return None
    return spark.read.parquet(ledger_path)


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.parquet(counts_path).select(*COUNT_COLUMNS)


def file_log(spark: SparkSession, path: str) -> DataFrame:
    return read_file_log(spark, path)


def run_reader(spark: SparkSession, log: DataFrame, profile: str, out_path: str, endpoint: str | None = None,
               transport=None, topics=None, interval: int | str = "1 hour", capacity: int | None = None,
               by_key: bool = False) -> DataFrame:
    """Replay one reader end to end: documents, quarantine, capacity report, delivery.

    Writes ``documents/``, ``quarantine/`` and (with a capacity)
    ``dropped/`` under ``out_path``; posts every document to ``endpoint``
    plus its channel name when an endpoint is given. Returns the stored
    documents.
    """
    from rcflow.plans.readers import channel_url, reader_documents

    records, span = _reader_input(log, profile, out_path, topics, interval, capacity)
    docs, _ = reader_documents(spark, records, profile, None, interval, None, partition=None, span=span, by_key=by_key)
    write_documents(docs, f"{out_path}/documents")
    stored = spark.read.parquet(f"{out_path}/documents")
    if endpoint:
        keyed = stored.select(channel_url(endpoint, F.col("channel")).alias("url"), "body", document_key("channel").alias("doc_key"))
        post_documents(keyed, transport, key_col="doc_key")
    return stored


def _reader_input(log: DataFrame, profile: str, out_path: str, topics, interval: int | str,
                  capacity: int | None) -> tuple[DataFrame, tuple[int, int] | None]:
    """The records that a reader reads and their span of batches; rejected and dropped ones are stored."""
    from rcflow.plans.readers import batch_span, first_of_each_batch
    from rcflow.plans.reports import quarantine
    from rcflow.sources.log import select_topics

    records = select_topics(log, topics)
    if profile == "summary":
        records = records.where(F.col("partition") == 0)
    span = batch_span(records, interval)
    if capacity is not None:
        # What is over capacity is dropped before parsing, so it is not quarantined either.
        records, report = first_of_each_batch(records, interval, capacity)
        report.where(F.col("dropped") > 0).write.mode("overwrite").parquet(f"{out_path}/dropped")
    quarantine(records, profile).write.mode("overwrite").parquet(f"{out_path}/quarantine")
    return records, span


def run_reader_in_parts(spark: SparkSession, log: DataFrame, profile: str, out_path: str, endpoint: str | None = None,
                        transport=None, topics=None, interval: int | str = "1 hour", capacity: int | None = None,
                        part_bytes: int = 4 << 20) -> DataFrame:
    """``run_reader`` for intervals of any length: no document has to fit into a row or a task's memory.

    Documents are stored in parts (``batch_start, channel, part, bytes, text``) under
    ``out_path/parts`` and each is posted as one request. If some are refused,
    ``resume_posting`` sends the rest. Returns the stored parts.
    """
    from rcflow.operators.batching import interval_grid
    from rcflow.plans.readers import CHANNELS, EMPTY_BODY, reader_document_parts

    path = f"{out_path}/parts"
    records, span = _reader_input(log, profile, out_path, topics, interval, capacity)
    sized = lambda parts: parts.select("batch_start", "channel", "part", F.octet_length("text").cast("bigint").alias("bytes"), "text")
    sized(reader_document_parts(records, profile, interval, part_bytes)).write.mode("overwrite").parquet(path, compression="zstd")
    stored = spark.read.parquet(path)
    if span is not None:
        cells = interval_grid(spark, span[0], span[1] + 1, interval).withColumn("channel", F.explode(F.array(*map(F.lit, CHANNELS))))
        idle = cells.join(stored.select("batch_start", "channel"), ["batch_start", "channel"], "left_anti")
        sized(idle.withColumns({"part": F.lit(0).cast("bigint"), "text": F.lit(EMPTY_BODY)})).write.mode("append").parquet(path)
    if endpoint:
        resume_posting(spark, out_path, endpoint, transport)
    return spark.read.parquet(path)


def resume_posting(spark: SparkSession, out_path: str, endpoint: str, transport=None) -> int:
    """Posts the documents in parts at ``out_path`` that were not accepted yet; returns how many there were."""
    from rcflow.plans.readers import channel_url

    parts = spark.read.parquet(f"{out_path}/parts").withColumns(
        {"url": channel_url(endpoint, F.col("channel")), "idempotency_key": document_key("channel")})
    return post_parts(parts, f"{out_path}/delivered", transport)


def resume_summary(spark: SparkSession, log: DataFrame, offsets: DataFrame, commits_path: str,
                   group: str = "summary-consumer", interval: int | str = "1 hour") -> DataFrame:
    """Count what a summary reader has not read yet, then commit its new positions.

    Resume points are the group's latest commits (a later reset wins); a
    partition-0 record is unread when its offset is at or after the resume
    point, or when its partition has no commit. After counting, one commit
    row per topic partition read (next offset to read) is appended to
    ``commits_path`` in the offsets table's shape, where the next run finds
    them. Returns the stored counts.
    """
    from rcflow.plans.reports import latest_commits

    if has_table(spark, commits_path):
        offsets = offsets.unionByName(spark.read.parquet(commits_path), allowMissingColumns=True)
    commits = latest_commits(offsets, group).select("topic", "partition", "committed")
    tail = log.where(F.col("partition") == 0).join(commits, on=["topic", "partition"], how="left")
    tail = tail.where(F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))).drop("committed")
    counts_path = new_work_path(spark, "resumed-counts")
    dimension_counts(reader_events(tail, "summary", interval), "summary").write.mode("overwrite").parquet(counts_path)
    new_commits = tail.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"))
    new_commits.write.mode("append").parquet(commits_path)
    return spark.read.parquet(counts_path)


def first_records_log(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Write the first record of every event id as a de-duplicated file log (partitioned by topic).

    The log keeps the record columns plus ``event_uuid`` and ``copies``;
    returns ``(event_uuid, topic, partition, offset, copies)`` read back from it.
    """
    from rcflow.operators.sessions import first_seen_events

    firsts = first_seen_events(log, with_record=True)
    write_records(firsts, path, mode="overwrite", extra=("event_uuid", "copies"))
    stored = spark.read.schema(firsts.schema).parquet(path)
    return stored.select("event_uuid", "topic", "partition", "offset", "copies")


def publish(spark: SparkSession, docs: DataFrame, base: str, out_path: str, transport=None) -> DataFrame:
    """Address each batch's documents under ``base``, store them, and post each to its url.

    Returns the stored ``(batch_start, url, body)`` rows. Requests are keyed
    by batch and url, so a retried post is recognisable.
    """
    from rcflow.plans.readers import publish_channels

    publish_channels(docs, base).write.mode("overwrite").parquet(f"{out_path}/published")
    stored = spark.read.parquet(f"{out_path}/published")
    keyed = stored.withColumn("doc_key", document_key("url"))
    post_documents(keyed, transport, key_col="doc_key")
    return stored


def feed_to_documents(spark: SparkSession, lines: DataFrame, out_path: str, endpoint: str, transport=None,
                      interval: int | str = "1 hour") -> DataFrame:
    """Captures replayed as if live: ingested by the time each message names, then read from the log and posted.

    The log, both quarantines and the documents are stored under ``out_path``;
    returns the direct reader's documents, whose events follow the order of ingest.
    """
    ingest_to_log(spark, lines, f"{out_path}/log", f"{out_path}/rejected-messages", EVENT_TIME)
    return run_reader(spark, read_log(spark, f"{out_path}/log"), "direct", out_path, endpoint, transport, interval=interval, by_key=True)


def send_channels(docs: DataFrame, base: str, outbox: Outbox) -> Delivery:
    """Sends each batch's documents to their channels under ``base``, with all that earlier runs could not deliver."""
    from rcflow.plans.readers import publish_channels

    return outbox.deliver(publish_channels(docs, base).withColumn("idempotency_key", document_key("url")))
