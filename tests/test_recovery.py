"""What is stored and delivered after failures, second writes and late records. All records are made up for the tests."""

import json
import urllib.request

import pytest
from pyspark.sql import functions as F

from rcflow.plans import delivery as D
from rcflow.sinks import http
from rcflow.sinks.http import RecordingTransport, post_documents, read_recorded_requests
from rcflow.sinks.log import has_table, read_file_log
from rcflow.sources.log import LOG_SCHEMA
from rcflow.streaming import readers as SR
from rows import log_rows

EVENT = '{"wiki":"commonswiki","type":"edit","modality":"wikicommons","server_name":"commons.example"}'
MINUTE = 60_000


class FailsOnce(RecordingTransport):
    """Records requests, but the first delivery fails."""

    failed = False

    def deliver(self, requests):
        if not FailsOnce.failed:
            FailsOnce.failed = True
            raise ConnectionError("no answer")
        super().deliver(requests)


def _land(spark, folder, rows):
    log_rows(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, rs):
    SR.start(spark.readStream.schema(LOG_SCHEMA).parquet(folder), rs).awaitTermination()


def test_reader_stream_loses_nothing(spark, tmp_path):
    folder = str(tmp_path / "log")
    rs = SR.ReaderStream(profile="summary", work_path=str(tmp_path / "work"), interval="1 minute", lateness_ms=0,
                         endpoint="http://receiver.example/api", transport=FailsOnce(str(tmp_path / "sent")))
    _land(spark, folder, [("commonswiki", 0, 0, 0, EVENT), ("commonswiki", 0, 1, 10, "not json"), ("commonswiki", 0, 2, 2 * MINUTE, EVENT)])
    with pytest.raises(Exception, match="no answer"):
        _run(spark, folder, rs)
    assert not has_table(spark, str(tmp_path / "sent"))
    _run(spark, folder, rs)
    sent = read_recorded_requests(spark, str(tmp_path / "sent")).collect()
    assert len(sent) == 2 * 4 and {r.idempotency_key for r in sent} >= {"1970-01-01T00:00:00.000|type", "1970-01-01T00:01:00.000|data"}
    _land(spark, folder, [("commonswiki", 0, 3, 20, EVENT), ("commonswiki", 0, 0, 0, EVENT), ("commonswiki", 0, 4, 4 * MINUTE, EVENT)])
    _run(spark, folder, rs)
    late = SR.late_records(spark, rs).groupBy(F.unix_millis("batch_start").alias("t")).count().collect()
    assert [tuple(r) for r in late] == [(0, 1)]  # the copy of a counted record is none
    SR.finish(spark, rs)
    _land(spark, folder, [("commonswiki", 0, 5, 6 * MINUTE, EVENT), ("commonswiki", 0, 6, 7 * MINUTE, "{")])
    _run(spark, folder, rs)
    SR.close_until(spark, rs, 9 * MINUTE)
    docs = SR.documents(spark, rs).where("channel = 'data'").orderBy("batch_start").collect()
    assert [r["count"] for r in docs] == [1, 0, 1, 0, 1, 0, 1, 0, 0]
    assert sorted(r.offset for r in SR.quarantined(spark, rs).collect()) == [1, 6]


def _captured(spark, wikis):
    lines = [x for w in wikis for x in ("event: message", 'data: {"wiki":"%s"}' % w, "")]
    return spark.createDataFrame([("a.sse", i, x) for i, x in enumerate(lines, 1)], "capture_file string, line_no bigint, line string")


def test_counts_are_made_good_after_a_failed_write(spark, tmp_path, monkeypatch):
    log = log_rows(spark, [("commonswiki", 0, i, i * 1000, EVENT) for i in range(5)])
    ledger, counts = str(tmp_path / "ledger"), str(tmp_path / "counts")

    def fails(*_):
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(D, "dimension_counts", fails)
        with pytest.raises(OSError):
            D.upsert_interval_counts(spark, log, ledger, counts)
    assert D.upsert_interval_counts(spark, log, ledger, counts) == 0
    assert {(r.dimension, r.value) for r in D.read_counts(spark, counts).collect()} == {("type", 5), ("modality", 5), ("language", 5)}


def test_http_retries_then_fails(monkeypatch):
    calls = []

    def answer(request, timeout):
        calls.append((request.full_url, request.data, dict(request.header_items()), timeout))
        raise TimeoutError("slow receiver")

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    monkeypatch.setattr(http.time, "sleep", lambda s: calls.append(s))
    tried = http.HttpTransport(timeout_s=2, retries=2, backoff_s=1).attempt("http://r.example/x", '{"é":1}', "k")
    assert tried == (False, 3, "TimeoutError: slow receiver")
    assert [c for c in calls if not isinstance(c, tuple)] == [1, 2] and len(calls) == 5
    url, body, headers, timeout = calls[0]
    assert (url, json.loads(body), timeout) == ("http://r.example/x", {"é": 1}, 2)
    assert headers == {"Content-type": "application/json", "Content-length": "8", "Content-language": "en-US", "Idempotency-key": "k"}


def test_without_transport_documents_are_posted(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(http.HttpTransport, "deliver", lambda self, requests: sent.extend(requests.collect()))
    post_documents(spark.createDataFrame([("http://r.example/x", "{}")], "url string, body string"))
    assert [(r.url, r.body) for r in sent] == [("http://r.example/x", "{}")]


def test_capacity_comes_before_quarantine_and_commits_are_read_again(spark, tmp_path):
    log = log_rows(spark, [("commonswiki", 0, 0, 0, EVENT), ("commonswiki", 0, 1, 1, "["), ("commonswiki", 0, 2, 2, "[")])
    D.run_reader(spark, log, "summary", str(tmp_path / "out"), capacity=2)
    assert [r.offset for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == [1]
    offsets = spark.createDataFrame([], "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string")
    run = lambda: D.resume_summary(spark, log, offsets, str(tmp_path / "commits")).count()
    assert (run(), run()) == (3, 0)
    assert read_file_log(spark, str(tmp_path / "none")).count() == 0
