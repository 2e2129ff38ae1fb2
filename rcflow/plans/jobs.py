"""Jobs over a folder of tables: each takes ``(spark, tables, **params)``.

``tables`` is a folder holding ``change_log.parquet``, ``capture_lines.parquet``,
``sites.parquet``, ``consumer_offsets.parquet`` and ``web_archives.parquet`` (or
folders of those names).
Each job returns a lazy DataFrame; jobs that deliver or store results also
write them to the given paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.functions.family import modality_of
from rcflow.operators import counts as C
from rcflow.operators import sessions as S
from rcflow.operators import sketches as K
from rcflow.operators.batching import cap_per_batch, tumble
from rcflow.operators.documents import event_documents as _event_documents
from rcflow.operators.documents import summary_documents as _summary_documents
from rcflow.operators.events import events_by_profile, reader_events
from rcflow.operators.field_profile import profile_event_fields as profile_fields
from rcflow.operators.throttle import offset_heartbeats as _heartbeats
from rcflow.operators.throttle import offset_heartbeats_per_topic as _heartbeats_per_topic
from rcflow.operators.validate import ingest_fields, reader_fields
from rcflow.operators.web_archives import audit_archives
from rcflow.plans import ingest as I
from rcflow.plans import readers as R
from rcflow.plans import reports as P
from rcflow.session import new_work_path
from rcflow.sinks.http import HttpTransport, RecordingTransport
from rcflow.sources.capture import capture_messages
from rcflow.sources.log import LOG_KEY, read_log, read_topic_tail, read_topics


#: Where reports and heartbeat gates begin and end unless told otherwise: the week from 2026-03-02 00:00 UTC.
FEED_START_MS = 1_772_409_600_000
FEED_END_MS = FEED_START_MS + 7 * P.DAY_MS


def _transport(choice, requests_path: str):
    """``"http"`` posts, ``"record"`` stores the requests at ``requests_path``; a transport object is used as it is."""
    if choice == "record":
        return RecordingTransport(requests_path)
    return HttpTransport() if choice == "http" else choice


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_log(spark, f"{tables}/change_log.parquet")


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/capture_lines.parquet")


def _sites(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/sites.parquet")


def _archives(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/web_archives.parquet")


def _offsets(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/consumer_offsets.parquet")


def _stored_log(spark: SparkSession, tables: str, path: str | None) -> str:
    """``path``, or that of a new file log with the records of the log's exports."""
    from rcflow.plans.delivery import merge_exports

    if path is None:
        path = new_work_path(spark, "file-log")
        merge_exports(spark, _log(spark, tables), path)
    return path


# ---- sources -------------------------------------------------------------

def read_sse_capture(spark: SparkSession, tables: str) -> DataFrame:
    """One row per complete capture message with its data text."""
    return capture_messages(_lines(spark, tables))


def read_topics_job(spark: SparkSession, tables: str, topics: str | None = None) -> DataFrame:
    """All partitions of the listed topics (default: all), one row per record."""
    return read_topics(_log(spark, tables), topics)


def read_topic_tail_job(spark: SparkSession, tables: str, topics: str | None = None,
                        after_offsets: dict | None = None) -> DataFrame:
    """Partition 0 of the listed topics after per-topic offsets."""
    return read_topic_tail(_log(spark, tables), topics, after_offsets)


# ---- validation and enrichment ------------------------------------------

def parse_events(spark: SparkSession, tables: str) -> DataFrame:
    """Per record: whether the value is a strict JSON object, and its JSON text when it is."""
    from rcflow.operators.validate import with_doc

    parsed = with_doc(_log(spark, tables).select(*LOG_KEY, "value"), "value")
    is_object = F.col("doc").isNotNull()
    return parsed.select(
        *LOG_KEY, is_object.alias("is_object"), F.when(is_object, F.col("value")).alias("doc")
    ).distinct()


def extract_fields(spark: SparkSession, tables: str, profile: str = "summary") -> DataFrame:
    """Per record: the reader's string fields and the first failing reason."""
    log = _log(spark, tables).select(*LOG_KEY, "value")
    return reader_fields(log, profile).select(*LOG_KEY, "type", "modality", "server_name", "error").distinct()


def extract_fields_summary(spark: SparkSession, tables: str) -> DataFrame:
    return extract_fields(spark, tables, "summary")


def extract_fields_direct(spark: SparkSession, tables: str) -> DataFrame:
    return extract_fields(spark, tables, "direct")


def extract_fields_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Per capture message: its string ``wiki`` and the first failing reason."""
    msgs = ingest_fields(capture_messages(_lines(spark, tables)))
    return msgs.select("capture_file", "message_line", "wiki", "error")


def classify_modality(spark: SparkSession, tables: str) -> DataFrame:
    """Family label of every distinct topic and site name."""
    names = _log(spark, tables).select(F.col("topic").alias("wiki")).union(
        _sites(spark, tables).select(F.col("dbname").alias("wiki"))).distinct()
    return names.select("wiki", modality_of(F.col("wiki")).alias("modality"))


def _events(spark: SparkSession, tables: str, profile: str = "summary", interval="1 hour", **kw) -> DataFrame:
    return reader_events(_log(spark, tables), profile, interval, **kw)


def derive_language(spark: SparkSession, tables: str) -> DataFrame:
    """Per accepted record: the summary reader's language key."""
    from rcflow.functions.family import summary_language

    ev = _events(spark, tables, "summary", None)
    return ev.select(*LOG_KEY, summary_language(F.col("modality"), F.col("server_name")).alias("language"))


def weight_language(spark: SparkSession, tables: str) -> DataFrame:
    """Per accepted record: the direct reader's language key and weight."""
    from rcflow.functions.family import direct_language

    ev = _events(spark, tables, "direct", None)
    key, weight = direct_language(F.col("modality"), F.col("server_name"))
    return ev.select(*LOG_KEY, key.alias("key"), weight.alias("weight"))


def tumble_batches(spark: SparkSession, tables: str, interval="1 hour") -> DataFrame:
    """Every record with its tumbling interval."""
    recs = _log(spark, tables).select(*LOG_KEY, "timestamp").distinct()
    return tumble(recs, interval).select(*LOG_KEY, "batch_start")


# ---- counters and documents ---------------------------------------------

def count_events(spark: SparkSession, tables: str, interval="1 hour") -> DataFrame:
    return C.count_events(_events(spark, tables, "summary", interval))


def _dimension(spark, tables, profile, dimension):
    counts = C.dimension_counts(_events(spark, tables, profile), profile)
    return C.dimension_of(counts, dimension)


def count_by_type_summary(spark: SparkSession, tables: str) -> DataFrame:
    return _dimension(spark, tables, "summary", "type")


def count_by_type_direct(spark: SparkSession, tables: str) -> DataFrame:
    return _dimension(spark, tables, "direct", "type")


def count_by_modality(spark: SparkSession, tables: str) -> DataFrame:
    return _dimension(spark, tables, "summary", "modality")


def count_by_language(spark: SparkSession, tables: str) -> DataFrame:
    return _dimension(spark, tables, "summary", "language")


def count_by_weighted_language(spark: SparkSession, tables: str) -> DataFrame:
    return _dimension(spark, tables, "direct", "language")


def summarize_dimensions(spark: SparkSession, tables: str, interval="1 hour") -> DataFrame:
    return C.dimension_counts(_events(spark, tables, "summary", interval), "summary")


def count_distinct_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct keys per batch, profile and dimension (a summary document's count)."""
    counts = C.counts_by_profile(events_by_profile(_log(spark, tables)))
    return counts.groupBy("batch_start", "profile", "dimension").agg(F.count(F.lit(1)).alias("keys"))


def summary_documents(spark: SparkSession, tables: str) -> DataFrame:
    counts = C.dimension_counts(_events(spark, tables, "summary"), "summary")
    return _summary_documents(counts)


def event_documents(spark: SparkSession, tables: str, max_events: int = 1000) -> DataFrame:
    return _event_documents(_events(spark, tables, "summary", with_json=True), max_events)


def drop_empty_keys(spark: SparkSession, tables: str) -> DataFrame:
    return C.empty_key_drops(_events(spark, tables, "summary"))


def fill_empty_batches(spark: SparkSession, tables: str, interval="10 minutes", start=FEED_START_MS,
                       end=FEED_END_MS) -> DataFrame:
    return P.fill_empty_batches(spark, _log(spark, tables), interval, start, end)


def cap_per_batch_job(spark: SparkSession, tables: str, capacity: int = 10, interval="1 hour",
                      report_path: str | None = None) -> DataFrame:
    """Kept records per batch; the per-batch drop report is written to ``report_path`` (default: a work folder)."""

    recs = tumble(_log(spark, tables).select(*LOG_KEY, "timestamp").distinct(), interval)
    kept, report = cap_per_batch(recs, capacity)
    report.write.mode("overwrite").parquet(report_path or new_work_path(spark, "dropped"))
    return kept.select(*LOG_KEY, "batch_start")


# ---- ordering and ingest -------------------------------------------------

def capture_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed capture file: lines, messages, accepted, rejected, repeats, cut-off end, CRLF."""
    return I.capture_file_report(_lines(spark, tables))


def assign_sequence(spark: SparkSession, tables: str, start: int = 1) -> DataFrame:
    msgs = I.validated_messages(_lines(spark, tables)).where(F.col("error").isNull())
    return I.assign_sequence(msgs, start).select("capture_file", "message_line", "seq")


def stamp_ingest_time(spark: SparkSession, tables: str, clock_ms: int | None = None) -> DataFrame:
    msgs = I.validated_messages(_lines(spark, tables)).where(F.col("error").isNull())
    return I.stamp_ingest_time(msgs, clock_ms).select("capture_file", "message_line", "producer_time", "had_producer_time")


def encode_events(spark: SparkSession, tables: str, clock_ms: int | None = None) -> DataFrame:
    msgs = I.validated_messages(_lines(spark, tables)).where(F.col("error").isNull())
    return I.encode_events(I.stamp_ingest_time(msgs, clock_ms)).select("capture_file", "message_line", "value")


def route_records(spark: SparkSession, tables: str, clock_ms: int | None = None) -> DataFrame:
    records, _ = I.ingest_captures(_lines(spark, tables), clock_ms)
    return records.select("capture_file", "message_line", "topic", "key", "value")


def offset_heartbeats(spark: SparkSession, tables: str, start_ms: int = FEED_START_MS, gap_ms: int = 60_000) -> DataFrame:
    return _heartbeats(_log(spark, tables), start_ms, gap_ms)


def offset_heartbeats_per_topic(spark: SparkSession, tables: str, start_ms: int = FEED_START_MS,
                                gap_ms: int = 60_000) -> DataFrame:
    return _heartbeats_per_topic(_log(spark, tables), start_ms, gap_ms)


# ---- readers -------------------------------------------------------------

def summary_replay(spark: SparkSession, tables: str, topics=None, interval="1 hour", capacity=None,
                   endpoint: str | None = "http://receiver.example/api", out_path: str | None = None,
                   transport="record") -> DataFrame:
    """Summary reader over the log: documents stored, rejects quarantined, drops reported, documents delivered."""
    from rcflow.plans.delivery import run_reader

    out_path = out_path or new_work_path(spark, "summary-replay")
    return run_reader(spark, _log(spark, tables), "summary", out_path, endpoint,
                      _transport(transport, f"{out_path}/requests"), topics, interval, capacity)


def direct_replay(spark: SparkSession, tables: str, topics=None, interval="1 hour",
                  endpoint: str | None = "http://receiver.example/api", out_path: str | None = None,
                  transport="record") -> DataFrame:
    """Direct reader over the log: documents stored, rejects quarantined, documents delivered."""
    from rcflow.plans.delivery import run_reader

    out_path = out_path or new_work_path(spark, "direct-replay")
    return run_reader(spark, _log(spark, tables), "direct", out_path, endpoint,
                      _transport(transport, f"{out_path}/requests"), topics, interval)


def direct_documents_in_parts(spark: SparkSession, tables: str, topics=None, interval="1 day", part_bytes: int = 4 << 20,
                              endpoint: str | None = "http://receiver.example/api", out_path: str | None = None,
                              transport="record") -> DataFrame:
    """Direct reader over long intervals, whose documents are stored and delivered in parts."""
    from rcflow.plans.delivery import run_reader_in_parts

    out_path = out_path or new_work_path(spark, "direct-parts")
    return run_reader_in_parts(spark, _log(spark, tables), "direct", out_path, endpoint,
                               _transport(transport, f"{out_path}/requests"), topics, interval, part_bytes=part_bytes)


def publish_channels(spark: SparkSession, tables: str, base: str = "http://receiver.example/api",
                     out_path: str | None = None, transport="record") -> DataFrame:
    """Summary documents per batch addressed under ``base``, stored and delivered."""
    from rcflow.plans.delivery import publish

    out_path = out_path or new_work_path(spark, "published")
    docs = R.summary_replay(spark, _log(spark, tables))
    return publish(spark, docs, base, out_path, _transport(transport, f"{out_path}/requests"))


def summary_resume_from_offsets(spark: SparkSession, tables: str, group: str = "summary-consumer",
                                interval="1 hour", commits_path: str | None = None) -> DataFrame:
    """Summary counters over what a reader has not yet read, from its committed positions.

    The new positions are appended to the table at ``commits_path``, which the
    next run reads together with the offsets.
    """
    from rcflow.plans.delivery import resume_summary

    return resume_summary(spark, _log(spark, tables), _offsets(spark, tables),
                          commits_path or new_work_path(spark, "commits"), group, interval)


# ---- reports -------------------------------------------------------------

def log_validation_report(spark, tables, quarantine_path: str | None = None):
    """Rejected records per first failing reason; the rejects are stored in a quarantine table."""

    log = _log(spark, tables)
    P.quarantine(log).write.mode("overwrite").parquet(quarantine_path or new_work_path(spark, "quarantine"))
    return P.log_validation_report(log)


def hourly_family_counts(spark, tables):
    return P.hourly_family_counts(_log(spark, tables))


def per_wiki_hourly_counts(spark, tables):
    return P.per_wiki_hourly_counts(_log(spark, tables))


def top_wikis_per_hour(spark, tables, k: int = 10):
    return P.top_wikis_per_hour(_log(spark, tables), k)


def bot_share_by_family(spark, tables):
    return P.bot_share_by_family(_log(spark, tables))


def distinct_editors_daily(spark, tables):
    return P.distinct_editors_daily(_log(spark, tables))


def editor_retention(spark, tables):
    """Per day on which editors were first seen and each later day, how many of them were active."""
    return P.editor_retention(_log(spark, tables))


def log_action_counts(spark, tables):
    return P.log_action_counts(_log(spark, tables))


def edit_size_by_wiki_day(spark, tables):
    return P.edit_size_by_wiki_day(_log(spark, tables))


def event_lag_report(spark, tables):
    return P.event_lag_report(_log(spark, tables))


def consumer_lag(spark, tables):
    return P.consumer_lag(_log(spark, tables), _offsets(spark, tables))


def partition_skew(spark, tables):
    return P.partition_skew(_log(spark, tables))


def partition_zero_coverage(spark, tables):
    return P.partition_zero_coverage(_log(spark, tables))


def cap_drop_report(spark, tables, capacity: int = 50, interval="1 hour"):
    return P.cap_drop_report(_log(spark, tables), capacity, interval)


def records_per_minute(spark, tables, start=FEED_START_MS, end=FEED_END_MS):
    return P.records_per_minute(spark, _log(spark, tables), start, end)


def site_coverage(spark, tables):
    return P.site_coverage(_log(spark, tables), _sites(spark, tables))


def server_name_mismatch(spark, tables):
    return P.server_name_mismatch(_log(spark, tables), _sites(spark, tables))


def profile_language_diff(spark, tables):
    return P.profile_language_diff(_log(spark, tables))


def sliding_window_counts(spark, tables, length: str = "1 hour", slide: str = "10 minutes"):
    ev = _events(spark, tables, "summary", None)
    w = F.window(F.col("timestamp"), length, slide)
    return ev.groupBy(w.start.alias("window_start"), "modality").agg(F.count(F.lit(1)).alias("events"))


def editor_sessions(spark, tables, gap_s: int = 1800):
    return S.editor_sessions(_log(spark, tables), gap_s)


def stream_dedup_events(spark, tables, dedup_log_path: str | None = None):
    """First record and copies per event id; the first records are written as a de-duplicated file log."""
    from rcflow.plans.delivery import first_records_log

    return first_records_log(spark, _log(spark, tables), dedup_log_path or new_work_path(spark, "dedup-log"))


def event_time_counts_watermark(spark, tables, delay_s: int = 3600):
    return S.on_time_event_counts(_log(spark, tables), delay_s)


def approx_distinct_editors_hourly(spark, tables):
    return K.approx_distinct_editors_hourly(_log(spark, tables))


def approx_edit_size_quantiles(spark, tables):
    return K.approx_edit_size_quantiles(_log(spark, tables))


def approx_heavy_hitter_titles(spark, tables, support: float = 0.002):
    return K.heavy_hitter_titles(_log(spark, tables), support)


def profile_event_fields(spark, tables):
    """Which fields the events carry, by event type and JSON kind, how often and since when."""
    return profile_fields(spark, _log(spark, tables))


def web_archive_audit(spark, tables):
    """Every record and every damaged stretch of the stored web archives, with its state."""
    return audit_archives(_archives(spark, tables))


# ---- storage and delivery ------------------------------------------------

def write_topics(spark, tables, clock_ms: int | None = None, log_path: str | None = None):
    """Route capture messages, append them to a file log partitioned by topic, read it back."""
    from rcflow.plans import delivery as D

    records, _ = I.ingest_captures(_lines(spark, tables), clock_ms)
    path = log_path or new_work_path(spark, "file-log")
    return D.write_topics(spark, records, path).select("topic", "key", "value")


def ingest_capture_to_log(spark, tables, clock_ms: int | None = None, log_path: str | None = None,
                          quarantine_path: str | None = None):
    """Full capture ingest into a file log and a quarantine; returns the stored records."""
    from rcflow.plans import delivery as D

    log_path = log_path or new_work_path(spark, "file-log")
    quarantine_path = quarantine_path or new_work_path(spark, "quarantine")
    return D.ingest_to_log(spark, _lines(spark, tables), log_path, quarantine_path, clock_ms).select("topic", "key", "value")


def ingest_heartbeats(spark, tables, start_ms: int = FEED_START_MS, url: str = "http://receiver.example/heartbeat",
                      requests_path: str | None = None, transport="record"):
    """Heartbeats from the log, each delivered as JSON; returns the heartbeats."""
    from rcflow.plans import delivery as D

    transport = _transport(transport, requests_path or new_work_path(spark, "requests"))
    return D.post_heartbeats(spark, _log(spark, tables), url, start_ms, transport=transport).select("time", "offset", "topic")


def post_json(spark, tables, url: str = "http://receiver.example/heartbeat", requests_path: str | None = None):
    """Record the POST requests that deliver the log's heartbeats, and return them."""
    from rcflow.plans import delivery as D

    requests_path = requests_path or new_work_path(spark, "requests")
    D.post_heartbeats(spark, _log(spark, tables), url, FEED_START_MS, transport=RecordingTransport(requests_path))
    return D.recorded_requests(spark, requests_path)


def file_log_merge(spark, tables, log_path: str | None = None):
    """Merge the log's exports into a file log, then rerun the merge; returns the stored log."""
    from rcflow.plans import delivery as D

    path = log_path or new_work_path(spark, "file-log")
    exports = _log(spark, tables)
    D.merge_exports(spark, exports, path)
    D.merge_exports(spark, exports, path)
    return D.file_log(spark, path)


def backfill_log_from_captures(spark, tables, clock_ms: int | None = None, log_path: str | None = None, quarantine_path: str | None = None):
    """Append the captured events that the log lacks to a file log; one that isn't given is made from the log's exports."""
    from rcflow.plans.backfill import backfill_log

    return backfill_log(spark, _lines(spark, tables), _stored_log(spark, tables, log_path), quarantine_path or new_work_path(spark, "quarantine"),
                        clock_ms)


def expire_log_records(spark, tables, now_ms: int = FEED_END_MS, keep_days: float = 3, log_path: str | None = None):
    """Delete records that are old and read by all from a file log; one that isn't given is made from the log's exports."""
    from rcflow.plans.retention import expire_records

    return expire_records(spark, _stored_log(spark, tables, log_path), _offsets(spark, tables),
                          dt.datetime.fromtimestamp(now_ms / 1000, dt.timezone.utc), dt.timedelta(days=keep_days))


def build_page_table(spark, tables, table_path: str | None = None):
    """Load the log into a table of pages with their latest revision; returns the table."""
    from rcflow.plans.page_table import load_pages, read_pages

    path = table_path or new_work_path(spark, "pages")
    load_pages(spark, _log(spark, tables), path)
    return read_pages(spark, path)


def hourly_volume_anomalies(spark, tables, baseline_days: int = 3, threshold: float = 3.0):
    """Hours whose per-family counts depart from the same hour on the preceding days."""
    return P.hourly_volume_anomalies(spark, _log(spark, tables), baseline_days, threshold)


def sequence_restarts(spark, tables):
    """Numbering segments of the ingest writer's sequence keys: restarts, lost and repeated numbers."""
    return P.sequence_restarts(_log(spark, tables))


def build_event_table(spark, tables, table_path: str | None = None, quarantine_path: str | None = None):
    """Load the log into a typed table of events, partitioned by day; returns the table."""
    from rcflow.plans.event_table import load_events, read_table

    path = table_path or new_work_path(spark, "events")
    load_events(spark, _log(spark, tables), path, quarantine_path or new_work_path(spark, "quarantine"))
    return read_table(spark, path)


def repair_rejected_records(spark, tables, out_path: str | None = None):
    """Mend rejected records where the topic tells what they lack; repaired ones are stored as a log that readers can take."""
    from rcflow.plans.repair import repair_log

    return repair_log(spark, _log(spark, tables), _sites(spark, tables), out_path or new_work_path(spark, "repair"))


def feed_to_documents(spark, tables, interval="1 hour", endpoint: str = "http://receiver.example/api", out_path: str | None = None,
                      transport="record"):
    """From capture lines to the direct reader's posted documents, by way of the log."""
    from rcflow.plans import delivery as D

    out_path = out_path or new_work_path(spark, "feed")
    return D.feed_to_documents(spark, _lines(spark, tables), out_path, endpoint, _transport(transport, f"{out_path}/requests"), interval)
