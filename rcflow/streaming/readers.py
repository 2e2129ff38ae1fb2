"""The summary and direct readers as restartable Structured Streaming jobs.

The log arrives as a stream (Kafka, or files landing in a folder). Each
micro-batch stages its records by interval. An interval is complete once the
clock has passed its end by ``lateness``; complete intervals get their four
documents, which are stored per micro-batch and posted, and their rejected
records go to quarantine. The clock is the greatest record time seen or, where
a stream of ticks runs beside the log, the newest tick: idle intervals are then
reported without waiting for a record.

A snapshot written after each micro-batch says which intervals are posted and
which wait, so a restart neither repeats nor changes a posted interval, and a
micro-batch reads the intervals it posts and no older ones. Documents go
through an outbox: what the receiver refuses is sent again with the next
micro-batch. Records that arrive after their interval was posted are kept in a
table of their own (``late_records``). ``finish`` closes the remaining intervals when a
finite replay ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.functions.time import floor_time, interval_ms
from rcflow.plans.readers import channel_url, first_of_each_batch, reader_documents
from rcflow.plans.reports import quarantine
from rcflow.sinks.documents import write_documents
from rcflow.sinks.log import has_table
from rcflow.sinks.outbox import Outbox
from rcflow.sources.log import LOG_COLUMNS, LOG_KEY, LOG_SCHEMA, select_topics
from rcflow.streaming.state import Snapshots

DOC_SCHEMA = "batch_start TIMESTAMP, channel STRING, count BIGINT, body STRING"
#: Greatest record time, next interval to post (start in ms), and later or equal intervals that have records.
PROGRESS_SCHEMA = "seen_ms BIGINT, next_interval BIGINT, waiting ARRAY<BIGINT>"
#: The offset after which each topic partition is read; the row without a topic has the time at which the reader joined.
START_SCHEMA = "topic STRING, partition INT, after BIGINT"
#: Runs of the outbox in which a micro-batch's documents can have been sent before it failed and is run again.
_SENT_BEFORE = 5


@dataclass
class ReaderStream:
    """Settings and storage of one reader stream.

    With ``started_ms`` the reader joins the log at its end at that time (see
    ``join_at_end``) and reports all intervals from there on; records stamped
    at or after ``stopped_ms`` are left out.
    """

    profile: str
    work_path: str
    interval: int | str = "1 hour"
    capacity: int | None = None
    topics: str | None = None
    partition: int | None = 0
    lateness_ms: int = 5 * 60_000
    endpoint: str | None = None
    transport: object | None = None
    started_ms: int | None = None
    stopped_ms: int | None = None

    @property
    def staged(self) -> str:
        return f"{self.work_path}/staged"

    @property
    def documents(self) -> str:
        return f"{self.work_path}/documents"

    @property
    def quarantine(self) -> str:
        return f"{self.work_path}/quarantine"

    @property
    def late(self) -> str:
        return f"{self.work_path}/late"

    @property
    def starts(self) -> str:
        return f"{self.work_path}/starts"

    @property
    def checkpoint(self) -> str:
        return f"{self.work_path}/checkpoint"

    @property
    def progress(self) -> Snapshots:
        return Snapshots(f"{self.work_path}/progress", PROGRESS_SCHEMA)

    @property
    def outbox(self) -> Outbox:
        return Outbox(f"{self.work_path}/outbox", self.transport)


@dataclass
class _Progress:
    seen_ms: int | None = None
    next_interval: int | None = None
    waiting: list[int] | None = None


def _progress(spark: SparkSession, rs: ReaderStream, batch_id: int | None = None) -> _Progress:
    stored = rs.progress.before(spark, batch_id)
    found = _Progress(*stored.first()) if stored is not None else _Progress()
    if found.next_interval is None and rs.started_ms is not None:
        found.next_interval = rs.started_ms // interval_ms(rs.interval) * interval_ms(rs.interval)
    found.waiting = found.waiting or []
    return found


def join_at_end(spark: SparkSession, rs: ReaderStream, log: DataFrame | None = None) -> None:
    """Fixes where the reader joins the log: in each topic after its greatest offset stamped before ``rs.started_ms``.

    The time and the positions are stored with the stream, and one that is
    started again takes them from there. A topic without such an offset is read from its first record.
    ``log`` is not needed where the stream itself starts at the end, as Kafka's does.
    """
    if has_table(spark, rs.starts):
        rs.started_ms = spark.read.schema(START_SCHEMA).parquet(rs.starts).where("topic is null").first()["after"]
        return
    starts = spark.createDataFrame([(None, None, rs.started_ms)], START_SCHEMA)
    if log is not None:
        backlog = log if rs.partition is None else log.where(F.col("partition") == rs.partition)
        backlog = backlog.where(F.col("timestamp") < F.timestamp_millis(F.lit(rs.started_ms)))
        starts = starts.unionByName(backlog.groupBy("topic", "partition").agg(F.max("offset").alias("after")))
    starts.coalesce(1).write.mode("overwrite").parquet(rs.starts)


def _selected(batch: DataFrame, rs: ReaderStream) -> DataFrame:
    """The records of a micro-batch that the reader takes, with the start of their ``interval`` in ms."""
    recs = select_topics(batch.where("offset is not null"), rs.topics).select(*LOG_COLUMNS)
    if rs.partition is not None:
        recs = recs.where(F.col("partition") == rs.partition)
    if rs.stopped_ms is not None:
        recs = recs.where(F.col("timestamp") < F.timestamp_millis(F.lit(rs.stopped_ms)))
    if rs.started_ms is not None:
        # Records after the end of the backlog are stamped after it, which lets the scan skip the backlog.
        recs = recs.where(F.col("timestamp") >= F.timestamp_millis(F.lit(rs.started_ms)))
        if has_table(batch.sparkSession, rs.starts):
            starts = batch.sparkSession.read.schema(START_SCHEMA).parquet(rs.starts).where("topic is not null")
            recs = recs.join(starts, ["topic", "partition"], "left").where("after is null or offset > after").select(*LOG_COLUMNS)
    return recs.withColumn("interval", F.unix_millis(floor_time(F.col("timestamp"), rs.interval)))


def _staged(spark: SparkSession, rs: ReaderStream, intervals: list[int]) -> DataFrame:
    """The staged records of some intervals, all of which have some."""
    schema = LOG_SCHEMA + ", interval BIGINT, batch BIGINT"
    if not intervals:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", rs.staged).parquet(*[f"{rs.staged}/interval={i}" for i in intervals])


def _post(spark: SparkSession, stored: DataFrame, rs: ReaderStream) -> None:
    """Post stored documents, and those refused before; each is keyed by its batch and channel."""
    keyed = stored.select(
        channel_url(rs.endpoint, F.col("channel")).alias("url"), "body",
        F.concat_ws("|", F.date_format("batch_start", "yyyy-MM-dd'T'HH:mm:ss.SSS"), "channel").alias("idempotency_key"))
    rs.outbox.deliver(keyed, look_back=_SENT_BEFORE, stored=True)


def _emit(spark: SparkSession, rs: ReaderStream, name: str, now: _Progress, clock_ms: int) -> _Progress:
    """Build, store and post the documents of every interval from the next one on that ends by ``clock_ms``."""
    step = interval_ms(rs.interval)
    first = now.next_interval if now.next_interval is not None else min(now.waiting, default=None)
    last = clock_ms // step * step - step
    if first is None or last < first:
        if rs.endpoint and not rs.outbox.empty(spark):
            rs.outbox.deliver(spark.createDataFrame([], "url STRING, body STRING, idempotency_key STRING"), look_back=1)
        return now
    window = _staged(spark, rs, [i for i in now.waiting if first <= i <= last]).select(*LOG_COLUMNS)
    if rs.capacity is not None:
        window, _ = first_of_each_batch(window, rs.interval, rs.capacity)
    quarantine(window, rs.profile).write.mode("overwrite").parquet(f"{rs.quarantine}/batch={name}")
    docs, _ = reader_documents(spark, window, rs.profile, None, rs.interval, None, partition=None, span=(first, last))
    write_documents(docs, f"{rs.documents}/batch={name}")
    if rs.endpoint:
        _post(spark, spark.read.schema(DOC_SCHEMA).parquet(f"{rs.documents}/batch={name}"), rs)
    return _Progress(now.seen_ms, last + step, [i for i in now.waiting if i > last])


def _keep_late(spark: SparkSession, rs: ReaderStream, batch_id: int, intervals: list[int]) -> None:
    """Store the micro-batch's records of intervals posted already, unless they are copies of counted ones."""
    closed = _staged(spark, rs, intervals)
    late = closed.where(F.col("batch") == batch_id).distinct().join(
        closed.where(F.col("batch") < batch_id).select(*LOG_KEY), on=LOG_KEY, how="left_anti")
    late.select(*LOG_COLUMNS, F.timestamp_millis("interval").alias("batch_start")).write.mode("overwrite").parquet(
        f"{rs.late}/batch={batch_id}")


def _save(spark: SparkSession, rs: ReaderStream, now: _Progress, batch_id: int) -> None:
    row = (now.seen_ms, now.next_interval, now.waiting)
    rs.progress.write(spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1), batch_id)


def _micro_batch(rs: ReaderStream):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = _progress(spark, rs, batch_id)
        recs = _selected(batch, rs)
        intervals, seen = recs.agg(F.collect_set("interval"), F.max(F.unix_millis("timestamp"))).first()
        if intervals:
            # As they came, copies included; these are dropped when an interval's documents are built.
            (recs.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("interval", "batch").parquet(rs.staged, compression="zstd"))
        late = [i for i in intervals if now.next_interval is not None and i < now.next_interval]
        if late:
            _keep_late(spark, rs, batch_id, late)
        now.waiting = sorted({*now.waiting, *intervals} - {*late})
        now.seen_ms = max((t for t in (now.seen_ms, seen) if t is not None), default=None)
        clock = batch.agg(F.max(F.unix_millis("tick"))).first()[0] if "tick" in batch.columns else now.seen_ms
        if clock is not None:
            now = _emit(spark, rs, str(batch_id), now, clock - rs.lateness_ms)
        _save(spark, rs, now, batch_id)

    return run


def with_ticks(stream: DataFrame, ticks: DataFrame) -> DataFrame:
    """The log's stream together with one of clock times (column ``timestamp``), by which intervals are closed."""
    return stream.select(*LOG_COLUMNS).unionByName(ticks.select(F.col("timestamp").alias("tick")), allowMissingColumns=True)


def start(stream: DataFrame, rs: ReaderStream, trigger: dict | None = None, ticks: DataFrame | None = None):
    """Start the reader on a streaming DataFrame with the log's columns, and ``ticks`` if it has to report idle intervals in time."""
    stream = stream if ticks is None else with_ticks(stream, ticks)
    writer = stream.writeStream.foreachBatch(_micro_batch(rs)).option("checkpointLocation", rs.checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def finish(spark: SparkSession, rs: ReaderStream) -> None:
    """Close every interval up to the last staged record (end of a finite replay)."""
    seen = _progress(spark, rs).seen_ms
    if seen is not None:
        close_until(spark, rs, seen + interval_ms(rs.interval))


def close_until(spark: SparkSession, rs: ReaderStream, now_ms: int) -> None:
    """Post every interval that ended by ``now_ms``, idle ones with count 0, while the stream is stopped."""
    last = rs.progress.last(spark)
    if last is not None:
        # Stored beside the last micro-batch, which is complete and never run again.
        _save(spark, rs, _emit(spark, rs, f"{last}-{now_ms}", _progress(spark, rs), now_ms), last)


def late_records(spark: SparkSession, rs: ReaderStream) -> DataFrame:
    """Records that came after their interval (``batch_start``) was posted; they are in none of its documents."""
    schema = LOG_SCHEMA + ", batch_start TIMESTAMP"
    return spark.read.schema(schema).parquet(f"{rs.late}/batch=*") if has_table(spark, rs.late) else spark.createDataFrame([], schema)


def quarantined(spark: SparkSession, rs: ReaderStream) -> DataFrame:
    """Rejected records of the posted intervals, with the first failing ``reason``."""
    schema = LOG_SCHEMA + ", reason STRING"
    found = has_table(spark, rs.quarantine)
    return spark.read.schema(schema).parquet(f"{rs.quarantine}/batch=*") if found else spark.createDataFrame([], schema)


def documents(spark: SparkSession, rs: ReaderStream) -> DataFrame:
    """Every document the stream has produced."""
    found = has_table(spark, rs.documents)
    return spark.read.schema(DOC_SCHEMA).parquet(f"{rs.documents}/batch=*") if found else spark.createDataFrame([], DOC_SCHEMA)


def _processing_time_batch(rs: ReaderStream):
    from rcflow.operators.batching import cap_per_batch
    from rcflow.operators.counts import dimension_counts
    from rcflow.operators.documents import summary_documents
    from rcflow.operators.events import reader_events
    from rcflow.plans.readers import EMPTY_BODY, data_documents

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recs = select_topics(batch, rs.topics)
        if rs.partition is not None:
            recs = recs.where(F.col("partition") == rs.partition)
        recs = recs.select(*LOG_COLUMNS).distinct().withColumn("batch_start", F.current_timestamp())
        if rs.capacity is not None:
            kept, _ = cap_per_batch(recs.select(*LOG_KEY, "timestamp", "batch_start"), rs.capacity)
            recs = recs.join(kept.select(*LOG_KEY), on=LOG_KEY, how="left_semi")
        events = reader_events(recs.drop("batch_start"), rs.profile, None, with_json=True).withColumn(
            "batch_start", F.current_timestamp())
        docs = data_documents(events).unionByName(
            summary_documents(dimension_counts(events, rs.profile)).withColumnRenamed("dimension", "channel"))
        channels = spark.createDataFrame([(c,) for c in ("data", "type", "modality", "language")], "channel STRING")
        out = channels.join(docs.drop("batch_start"), on="channel", how="left").select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.current_timestamp().alias("batch_start"),
            "channel",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("body"), F.lit(EMPTY_BODY)).alias("body"),
        )
        write_documents(out, f"{rs.documents}/batch={batch_id}")
        if rs.endpoint:
            _post(spark, spark.read.parquet(f"{rs.documents}/batch={batch_id}"), rs)

    return run


def start_processing_time(stream: DataFrame, rs: ReaderStream, trigger: dict | None = None):
    """Reader batched by micro-batch arrival, as a live deployment runs it.

    Every micro-batch is one batch: its records (after the capacity cap) give
    the four documents, stamped with the micro-batch's processing time.
    No micro-batch runs, and nothing is posted, while no record comes.
    """
    writer = stream.writeStream.foreachBatch(_processing_time_batch(rs)).option("checkpointLocation", rs.checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def processing_time_documents(spark: SparkSession, rs: ReaderStream) -> DataFrame:
    """Documents of a processing-time reader: ``batch_id, batch_start, channel, count, body``."""
    if not has_table(spark, rs.documents):
        return spark.createDataFrame([], "batch_id BIGINT, " + DOC_SCHEMA)
    return spark.read.schema("batch_id BIGINT, " + DOC_SCHEMA).parquet(rs.documents)
