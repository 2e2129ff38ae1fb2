import json

from pyspark.sql import functions as F

from rows import log_rows
from rcflow.operators.counts import count_events, dimension_counts, empty_key_drops
from rcflow.operators.events import reader_events
from rcflow.plans.readers import direct_replay, publish_channels, summary_replay

T0 = 1704067200000  # 2024-01-01 00:00 UTC

# Golden batches with a 10-second interval: (id, ms, wiki, host, type, family).
GOLDEN = [
    (1, 0, "enwiki", "en.wikipedia.org", "edit", "wikipedia"),
    (2, 1000, "enwiki", "en.wikipedia.org", "new", "wikipedia"),
    (3, 2000, "enwiktionary", "en.wiktionary.org", "edit", "wiktionary"),
    (4, 3000, "wikidatawiki", "www.wikidata.org", "edit", "wikidata"),
    (5, 9999, "cebwiki", "ceb.wikipedia.org", "", "wikiother"),
    (6, 10000, "dewiki", "de.wikipedia.org", "edit", "wikipedia"),
    (7, 12000, "commonswiki", "commons.wikimedia.org", "log", "wikicommons"),
    (8, 31000, "mediawikiwiki", "www.mediawiki.org", "edit", "wikimedia"),
    (9, 32000, "simplewiktionary", "simple.wiktionary.org", "categorize", "wiktionary"),
]


def golden_log(spark, extra=()):
    """A made-up log of the golden events (plus an exact copy and any extra rows)."""
    rows = []
    for i, ms, wiki, host, typ, fam in GOLDEN:
        doc = {"wiki": wiki, "server_name": host, "type": typ, "modality": fam, "n": i}
        rows.append((wiki, 0, i, T0 + ms, json.dumps(doc)))
    # An exact copy (counted once) and broken records (counted nowhere).
    rows.append(rows[0])
    rows += list(extra)
    return log_rows(spark, rows)


def _by_batch(df, dim=None):
    out = {}
    for r in df.collect():
        if dim and r["dimension"] != dim:
            continue
        sec = int((r["batch_start"].timestamp() * 1000 - T0) // 1000)
        out.setdefault(sec, {})[r["key"]] = r["value"]
    return out


def test_golden_counts(spark):
    # Made-up broken records: a truncated value and a null one.
    broken = [("enwiki", 0, 100, T0 + 500, '{"type":"edit"'), ("enwiki", 0, 101, T0 + 600, None)]
    log = golden_log(spark, broken)
    ev = reader_events(log, "summary", "10 seconds")
    events = {int((r[0].timestamp() * 1000 - T0) // 1000): r[1] for r in count_events(ev).collect()}
    assert events == {0: 5, 10: 2, 30: 2}
    s = dimension_counts(ev, "summary")
    assert _by_batch(s, "type") == {0: {"edit": 3, "new": 1}, 10: {"edit": 1, "log": 1}, 30: {"categorize": 1, "edit": 1}}
    assert _by_batch(s, "modality") == {
        0: {"wikidata": 1, "wikiother": 1, "wikipedia": 2, "wiktionary": 1},
        10: {"wikicommons": 1, "wikipedia": 1}, 30: {"wikimedia": 1, "wiktionary": 1}}
    assert _by_batch(s, "language") == {
        0: {"en": 3, "wikidata": 1, "wikiother": 1}, 10: {"de": 1, "wikicommons": 1}, 30: {"si": 1, "wikimedia": 1}}
    d = dimension_counts(reader_events(log, "direct", "10 seconds"), "direct")
    assert _by_batch(d, "language") == {
        0: {"en": 2, "wikidata": 0, "wikiother": 0, "wiktionary": 0}, 10: {"de": 1, "wikicommons": 0},
        30: {"wikimedia": 0, "wiktionary": 0}}
    assert _by_batch(d, "type")[0] == {"edit": 3, "new": 1, "": 1}
    drops = {(r[1], r[2]) for r in empty_key_drops(ev).collect()}
    assert drops == {("type", 1)}


def test_replay_documents(spark):
    log = golden_log(spark)
    docs = {(int((r[0].timestamp() * 1000 - T0) // 1000), r[1]): (r[2], json.loads(r[3]))
            for r in summary_replay(spark, log, interval="10 seconds").collect()}
    assert set(docs) == {(b, c) for b in (0, 10, 20, 30) for c in ("data", "type", "modality", "language")}
    assert docs[(0, "type")] == (2, {"count": 2, "list": [{"key": "edit", "value": 3}, {"key": "new", "value": 1}]})
    assert docs[(20, "data")] == (0, {"count": 0, "list": []})
    assert docs[(20, "language")] == (0, {"count": 0, "list": []})
    data0 = docs[(0, "data")][1]
    assert data0["count"] == 5 and [e["n"] for e in data0["list"]] == [1, 2, 3, 4, 5]
    direct = {(int((r[0].timestamp() * 1000 - T0) // 1000), r[1]): json.loads(r[3])
              for r in direct_replay(spark, log, interval="10 seconds").collect()}
    assert direct[(0, "type")]["count"] == 3
    assert {"key": "", "value": 1} in direct[(0, "type")]["list"]
    capped = {(int((r[0].timestamp() * 1000 - T0) // 1000), r[1]): json.loads(r[3])
              for r in summary_replay(spark, log, interval="10 seconds", capacity=3).collect()}
    assert [e["n"] for e in capped[(0, "data")]["list"]] == [1, 2, 3]


def test_publish_urls(spark):
    log = golden_log(spark)
    docs = summary_replay(spark, log, interval="10 seconds")
    for base in ("http://receiver.example/api", "http://receiver.example/api/"):
        urls = {r[0] for r in publish_channels(docs, base).select("url").distinct().collect()}
        assert urls == {f"http://receiver.example/api/{c}" for c in ("data", "type", "modality", "language")}


def test_partition_zero_only(spark):
    log = golden_log(spark, [("enwiki", 1, 0, T0 + 100, json.dumps({"type": "edit", "modality": "wikidata"}))])
    summary0 = summary_replay(spark, log, interval="10 seconds").where(F.col("channel") == "data").collect()
    assert sorted(r["count"] for r in summary0) == [0, 2, 2, 5]
    direct0 = [r for r in direct_replay(spark, log, interval="10 seconds").collect() if r[1] == "data"]
    assert sorted(r[2] for r in direct0) == [0, 2, 2, 6]


def test_run_reader_end_to_end(spark, tmp_path):
    from rcflow.plans.delivery import run_reader
    from rcflow.sinks.http import RecordingTransport, read_recorded_requests

    broken = [("enwiki", 0, 100, T0 + 500, '{"type":"edit"'), ("enwiki", 0, 101, T0 + 600, None)]
    log = golden_log(spark, broken)
    out = str(tmp_path / "run")
    docs = run_reader(spark, log, "summary", out, endpoint="http://receiver.example/api", interval="10 seconds", capacity=3,
                      transport=RecordingTransport(f"{out}/requests"))
    assert docs.count() == 16
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["not_object", "null_value"]
    dropped = {int((r["batch_start"].timestamp() * 1000 - T0) // 1000): r["dropped"] for r in spark.read.parquet(f"{out}/dropped").collect()}
    assert dropped == {0: 4}
    reqs = read_recorded_requests(spark, f"{out}/requests").collect()
    assert len(reqs) == 16 and {r["url"].rsplit("/", 1)[1] for r in reqs} == {"data", "type", "modality", "language"}
