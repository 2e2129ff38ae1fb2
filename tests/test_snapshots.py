"""The cost of a stream's state after many micro-batches."""

from rcflow.streaming import readers as SR
from rcflow.sources.log import LOG_SCHEMA
from rows import log_rows

EVENT = '{"wiki":"commonswiki","type":"edit","modality":"wikicommons","server_name":"commons.example"}'


def test_a_reader_reads_only_the_intervals_it_posts(spark, tmp_path, monkeypatch):
    read = []
    staged = SR._staged
    monkeypatch.setattr(SR, "_staged", lambda s, r, intervals: read.append(intervals) or staged(s, r, intervals))
    rs = SR.ReaderStream(profile="summary", work_path=str(tmp_path / "work"), interval="1 minute", lateness_ms=0)
    folder = str(tmp_path / "log")
    for i in range(5):
        log_rows(spark, [("commonswiki", 0, i, i * 60_000, EVENT)]).coalesce(1).write.mode("append").parquet(folder)
        SR.start(spark.readStream.schema(LOG_SCHEMA).parquet(folder), rs).awaitTermination()
    assert read == [[0], [60_000], [120_000], [180_000]]
    assert SR.documents(spark, rs).where("channel = 'data' and count = 1").count() == 4
