import json
from rcflow.plans.delivery import ingest_to_log, write_topics
from rows import counted


def _lines(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "capture_file string, line_no bigint, line string")


def frames(*datas):
    out = []
    for d in datas:
        out += ["event: message", f"data: {d}", ""]
    return out


def test_a_whole_ingest_reads_its_lines_once(spark, tmp_path):
    # Made-up capture messages, some deliberately invalid, for the test.
    files = {"a.sse": frames('{"wiki":"enwiki"}', "[1]", '{"wiki":null}', '{"wiki":"enwiki"}'), "b.sse": frames('{"wiki":"enwiki"}', '{"wiki":"dewiki"}')}
    lines, reads = counted(_lines(spark, files), "line")
    log = ingest_to_log(spark, lines, str(tmp_path / "log"), str(tmp_path / "rejected"), clock_ms=5)
    assert sorted((r.topic, r.key, r.offset) for r in log.collect()) == [("dewiki", "4", 0), ("enwiki", "1", 0), ("enwiki", "2", 1), ("enwiki", "3", 2)]
    assert {json.loads(r.value)["producer_time"] for r in log.collect()} == {5}
    rejected = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert sorted(tuple(r) for r in rejected) == [("a.sse", 4, "[1]", "not_object"), ("a.sse", 7, '{"wiki":null}', "bad_wiki")]
    assert reads.value == sum(len(lines) for lines in files.values())
