"""Plan shape: one JSON parse per record, no Python in the counting path, filters reach the scan."""

import json

from rows import log_rows
from rcflow.operators.counts import dimension_counts
from rcflow.operators.events import reader_events
from rcflow.plans.readers import reader_documents
from rcflow.sources.log import read_log, topic_tail


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counters_parse_once_without_python(spark):
    doc = json.dumps({"type": "edit", "modality": "wikipedia", "server_name": "en.wikipedia.org"})
    log = log_rows(spark, [("enwiki", 0, i, 1000 * i, doc) for i in range(20)])
    plan = _plan(dimension_counts(reader_events(log, "summary"), "summary"))
    assert plan.count("parseJson(") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_topic_and_partition_filters_reach_the_scan(spark, tmp_path):
    doc = json.dumps({"type": "edit", "modality": "wikidata"})
    rows = [(t, p, i, 1000 * i, doc) for t in ("enwiki", "dewiki") for p in (0, 1) for i in range(5)]
    log_rows(spark, rows).write.partitionBy("topic").parquet(str(tmp_path / "log"))
    df = topic_tail(read_log(spark, str(tmp_path / "log")), "enwiki", {"enwiki": 2})
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(topic" in plan and "enwiki" in plan
    assert "EqualTo(partition,0)" in plan
    assert sorted(r["offset"] for r in df.collect()) == [3, 4]


def test_tail_reads_topics_without_offsets_from_the_start(spark):
    doc = json.dumps({"type": "edit", "modality": "wikidata"})
    rows = [(t, p, i, 1000 * i, doc) for t in ("enwiki", "dewiki") for p in (0, 1) for i in range(4)]
    df = topic_tail(log_rows(spark, rows), "enwiki,dewiki", {"enwiki": 1})
    assert sorted((r["topic"], r["offset"]) for r in df.collect()) == [
        ("dewiki", 0), ("dewiki", 1), ("dewiki", 2), ("dewiki", 3), ("enwiki", 2), ("enwiki", 3)]


def test_running_before_spans_days(spark):
    import datetime as dt
    import random

    from rcflow.operators.ordering import running_before

    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    times = sorted({base + dt.timedelta(seconds=rnd.randrange(4 * 86_400)) for _ in range(200)})
    vals = [rnd.randrange(-50, 50) for _ in times]
    df = spark.createDataFrame(list(zip(times, vals)), "b timestamp, v bigint")
    got_sum = {r["b"]: r["_before"] for r in running_before(df, "b", "v").collect()}
    got_max = {r["b"]: r["_before"] for r in running_before(df, "b", "v", how="max").collect()}
    assert got_sum == {t: sum(vals[:i]) for i, t in enumerate(times)}
    assert got_max == {t: (max(vals[:i]) if i else None) for i, t in enumerate(times)}


def test_both_profiles_share_one_scan(spark, tmp_path):
    from rcflow.plans import jobs
    from rcflow.plans.reports import profile_language_diff

    log_rows(spark, [("enwiki", 0, i, 1000 * i, "{}") for i in range(9)]).write.parquet(f"{tmp_path}/change_log.parquet")
    log = spark.read.parquet(f"{tmp_path}/change_log.parquet")
    for df in (jobs.count_distinct_keys(spark, str(tmp_path)), profile_language_diff(log)):
        assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_documents_are_dealt_out_once(spark):
    doc = json.dumps({"type": "edit", "modality": "wikidata"})
    log = log_rows(spark, [("enwiki", 0, i, 1000 * i, doc) for i in range(20)])
    docs, _ = reader_documents(spark, log, "direct", partition=None)
    # Events move once, to the task of their batch; what else moves are grids and counters.
    exchanges = [line for line in _plan(docs).splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 5 and not any("event_json" in line for line in exchanges)
    assert docs.where("channel = 'data'").first()["count"] == 20
