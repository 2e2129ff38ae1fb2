import json

from pyspark.sql import functions as F

from rows import log_rows
from rcflow.plans import jobs
from rcflow.plans.delivery import file_log
from rcflow.sinks.http import RecordingTransport, post_documents, read_recorded_requests
from rcflow.sinks.log import append_new_records, read_file_log
from rcflow.sources.log import LOG_COLUMNS


def test_recording_transport(spark, tmp_path):
    docs = spark.createDataFrame([("http://r.example/x", '{"time":1,"offset":2,"topic":"é"}'), ("http://r.example/x", "{}")],
                                 "url string, body string")
    post_documents(docs, RecordingTransport(str(tmp_path / "req")))
    post_documents(docs.limit(1), RecordingTransport(str(tmp_path / "req")))  # a repeated send
    assert not list((tmp_path / "req").glob("*.json")) and list((tmp_path / "req").glob("*.json.gz"))
    got = {r["body"]: r for r in read_recorded_requests(spark, str(tmp_path / "req")).collect()}
    assert len(got) == 2
    r = got['{"time":1,"offset":2,"topic":"é"}']
    assert (r["method"], r["content_type"], r["content_language"]) == ("POST", "application/json", "en-US")
    assert r["content_length"] == len('{"time":1,"offset":2,"topic":"é"}'.encode())


def test_log_merge_is_idempotent(spark, tmp_path):
    rows = [("a", 0, 0, 1000, '{"x":1}'), ("a", 0, 0, 1000, '{"x":1}'), ("a", 0, 1, 2000, None), ("b", 1, 0, 3000, "[1]")]
    path = str(tmp_path / "log")
    assert append_new_records(spark, log_rows(spark, rows), path) == 3
    assert append_new_records(spark, log_rows(spark, rows), path) == 0
    more = rows + [("b", 1, 1, 4000, '{"x":2}')]
    assert append_new_records(spark, log_rows(spark, more), path) == 1
    stored = read_file_log(spark, path)
    assert stored.count() == 4
    assert stored.where(F.col("value").isNull()).count() == 1
    assert json.loads(stored.where((F.col("topic") == "b") & (F.col("offset") == 1)).first()["value"]) == {"x": 2}


def test_merged_log_of_an_empty_folder_is_empty(spark, tmp_path):
    stored = file_log(spark, str(tmp_path / "none"))
    assert stored.columns == LOG_COLUMNS and stored.isEmpty()


def test_exports_merged_twice_are_stored_once(spark, tmp_path):
    rows = [("a", 0, 0, 1000, '{"x":1}'), ("a", 0, 0, 1000, '{"x":1}'), ("a", 0, 1, 2000, None), ("b", 1, 0, 3000, "[1]")]
    log_rows(spark, rows).write.parquet(str(tmp_path / "change_log.parquet"))
    stored = jobs.file_log_merge(spark, str(tmp_path))
    assert sorted(stored.select("topic", "partition", "offset", "value").collect()) == [
        ("a", 0, 0, '{"x":1}'), ("a", 0, 1, None), ("b", 1, 0, "[1]")]


def test_kafka_tail_options():
    from rcflow.sources.log import kafka_tail_options

    opts = kafka_tail_options("enwiki,,dewiki", {"enwiki": 41})
    assert json.loads(opts["assign"]) == {"enwiki": [0], "dewiki": [0]}
    assert json.loads(opts["startingOffsets"]) == {"enwiki": {"0": 42}, "dewiki": {"0": -2}}
