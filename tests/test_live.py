"""The live programs, for a few turns over made-up files."""

import time
from datetime import timedelta

import pytest

from rcflow.__main__ import main
from rcflow.sources.log import kafka_options, kafka_tail_options
from rcflow.streaming.live import log_stream
from rows import log_rows

EVENT = '{"wiki":"commonswiki","type":"edit","modality":"wikicommons","server_name":"commons.example"}'


def test_reader_from_the_command_line(spark, tmp_path):
    now = int(time.time() * 1000)
    log_rows(spark, [("commonswiki", 0, 0, now - 9000, EVENT)]).write.parquet(str(tmp_path / "log"))
    args = [str(tmp_path / "log"), str(tmp_path / "work"), "interval=2 seconds", "lateness_ms=0", "seconds=15", "every=1 second"]
    assert main(["live-summary", *args]) == 0
    docs = spark.read.parquet(str(tmp_path / "work/documents")).where("channel = 'data'").orderBy("batch_start").collect()
    assert len(docs) >= 2 and {r["count"] for r in docs} == {0}  # the backlog is skipped, idle intervals are reported
    assert [b.batch_start - a.batch_start for a, b in zip(docs, docs[1:])] == [timedelta(seconds=2)] * (len(docs) - 1)
    assert main(["live-nothing", *args]) == 2


def test_ingest_from_the_command_line(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / f"in/{name}.sse").write_text('event: message\ndata: {"wiki":"enwiki"}\n\n')
        assert main(["live-ingest", str(tmp_path / "in"), str(tmp_path / "work"), "seconds=15", "every=1 second"]) == 0
    log = spark.read.parquet(str(tmp_path / "work/log"))
    assert sorted((r.key, r.offset) for r in log.collect()) == [("1", 0), ("2", 1)]


def test_kafka_options(spark):
    assert kafka_options("h:1", "a,,b") == {"kafka.bootstrap.servers": "h:1", "subscribe": "a,b"}
    tail = kafka_options("h:1", "a", None, kafka_tail_options("a", others="latest"))
    assert "subscribe" not in tail and tail["startingOffsets"] == '{"a": {"0": -1}}'
    with pytest.raises(ValueError, match="topics"):
        log_stream(spark, "kafka://h:1")
