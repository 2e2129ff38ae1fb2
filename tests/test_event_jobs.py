"""Event table, repair, retention and the whole feed against plain-Python statements of their rules."""

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

import brute as B
from rcflow.operators.events import reader_events
from rcflow.plans import event_table, jobs
from rcflow.plans.event_table import EVENT_COLUMNS, load_events, read_table
from rcflow.plans.repair import repair_log
from rcflow.sources.log import read_log
from rows import log_rows
from test_against_python import _frames, _ms

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(tables):
    return B.log_records(os.path.join(tables, "change_log.parquet"))


def family(wiki):
    for part, label in (("mediawiki", "wikimedia"), ("wikidata", "wikidata"), ("wiktionary", "wiktionary"), ("commonswiki", "wikicommons")):
        if part in wiki:
            return label
    return "wikipedia" if len(wiki) == 6 else "wikiother"


def typed(r):
    """A record's row of the event table, or None."""
    if B.reason(r["value"]) is not None:
        return None
    d = B.strict(r["value"])
    inner = lambda outer, key: d[outer].get(key) if isinstance(d.get(outer), dict) else None
    only = lambda ok, v: v if ok(v) else None
    boolean = lambda v: type(v) is bool
    if not B.is_str(inner("meta", "id")):
        return None
    seconds = only(lambda v: B.is_int(v) and B.is_epoch(v), d.get("timestamp"))
    return (inner("meta", "id"), r["topic"], r["ms"], None if seconds is None else seconds * 1000, d["type"], d["modality"],
            only(B.is_int, d.get("namespace")), only(B.is_str, d.get("title")), only(B.is_str, d.get("user")), only(boolean, d.get("bot")),
            only(boolean, d.get("minor")), *(only(B.is_int, inner(o, k)) for o in ("length", "revision") for k in ("old", "new")))


def expected_events(records):
    firsts = {}
    for r in sorted(records, key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"])):
        row = typed(r)
        if row:
            firsts.setdefault(row[0], row)
    return firsts


def table_rows(df):
    return {r[0]: (r[0], r[1], _ms(r[2]), r[3] and _ms(r[3]), *r[4:]) for r in df.select(*EVENT_COLUMNS).collect()}


def test_event_table_in_any_order_of_loading(spark, tables, records, tmp_path):
    path, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    log = read_log(spark, f"{tables}/change_log.parquet")
    # The later half comes first, so the other one moves events to earlier days.
    middle = log.selectExpr("percentile(unix_millis(timestamp), 0.5)").first()[0]
    late = F.unix_millis("timestamp") >= F.lit(middle)
    counts = [load_events(spark, part, path, quarantine) for part in (log.where(late), log.where(~late), log)]
    want = expected_events(records)
    assert counts[2] == 0 and counts[0] + counts[1] >= len(want)
    assert table_rows(read_table(spark, path)) == want
    assert read_table(spark, path).count() == len(want)
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == sum(typed(r) is None for r in records)


EVENT = '{"type":"edit","modality":"wikicommons","meta":{"id":"%s"}}'
DAY = 86_400_000


def days_of(path):
    return {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("day=")}


def test_only_touched_days_are_written(spark, tmp_path):
    path, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    load = lambda *rows: load_events(spark, log_rows(spark, rows), path, quarantine)
    assert load(("c", 0, 5, 2 * DAY, EVENT % "a"), ("c", 0, 6, 3 * DAY, EVENT % "b"), ("c", 0, 7, 4 * DAY, "{")) == 2
    before = days_of(path)
    assert load(("c", 0, 1, 0, EVENT % "a"), ("c", 0, 8, 5 * DAY, EVENT % "b"), ("c", 0, 7, 4 * DAY, "{")) == 1
    after = days_of(path)
    assert before["day=1970-01-04"] == after["day=1970-01-04"] and before["day=1970-01-03"] != after["day=1970-01-03"]
    assert {(r.event_uuid, _ms(r.arrived_at)) for r in read_table(spark, path).collect()} == {("a", 0), ("b", 3 * DAY)}
    assert spark.read.parquet(quarantine).count() == 1
    # An event can come back to a day that it has left, in another record.
    assert load(("c", 0, 9, 2 * DAY + 1, EVENT % "d")) == 1 and read_table(spark, path).count() == 3


def test_repair(spark, tables, records, tmp_path):
    hosts = {r.dbname: r.server_name for r in spark.read.parquet(f"{tables}/sites.parquet").collect()}
    want = {}
    for r in records:
        before = B.reason(r["value"])
        if before is None:
            continue
        d = B.strict(r["value"])
        if d is not None:
            if not B.is_str(d.get("modality")):
                d["modality"] = family(r["topic"])
            host = d.get("server_name")
            if d["modality"] in ("wikipedia", "wiktionary") and not (B.is_str(host) and len(host) > 1) and r["topic"] in hosts:
                d["server_name"] = hosts[r["topic"]]
        after = before if d is None else B.reason(json.dumps(d))
        want[r["topic"], r["partition"], r["offset"]] = (before, after, d if after is None else None)
    log, sites = read_log(spark, f"{tables}/change_log.parquet"), spark.read.parquet(f"{tables}/sites.parquet")
    got = repair_log(spark, log, sites, str(tmp_path / "out")).collect()
    assert {tuple(r[:3]): (r[3], r[4], r[5] and json.loads(r[5])) for r in got} == want and len(got) == len(want)
    repaired = read_log(spark, str(tmp_path / "out/repaired"))
    mended = sum(v[2] is not None for v in want.values())
    assert (mended or not tables.endswith("odd")) and reader_events(repaired).count() == mended
    assert reader_events(log.unionByName(repaired)).count() == reader_events(log).count() + mended
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == len(want) - mended


def test_editor_retention(spark, tables, records):
    days = collections.defaultdict(set)
    for r in records:
        d = B.strict(r["value"]) if B.reason(r["value"]) is None else {}
        if B.is_str(d.get("user")) and d.get("bot") is False:
            days[d["user"]].add(B.day(r["ms"]))
    last = max(max(v) for v in days.values())
    want = {}
    for cohort in {min(v) for v in days.values()}:
        editors = [v for v in days.values() if min(v) == cohort]
        for k in range((last - cohort).days + 1):
            day = cohort + dt.timedelta(days=k)
            active = sum(day in v for v in editors)
            want[cohort, day] = (len(editors), active, active / len(editors))
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.editor_retention(spark, tables).collect()} == want


def test_retention_over_more_days_than_a_number_has_bits(spark):
    from rcflow.plans.reports import editor_retention

    event = '{"type":"edit","modality":"wikicommons","user":"u","bot":false}'
    log = log_rows(spark, [("c", 0, i, d * DAY, event) for i, d in enumerate([63, 64, 127, 200])])
    got = editor_retention(log).where("active = 1").collect()
    assert sorted((r.day - dt.date(1970, 1, 1)).days for r in got) == [63, 64, 127, 200]
    assert editor_retention(log.limit(0)).collect() == []


def test_feed_to_documents(spark, tables):
    batches = collections.defaultdict(list)
    for _, _, data in _frames(os.path.join(tables, "capture_lines.parquet")):
        d = B.strict(data)
        if d is None or not B.is_str(d.get("wiki")) or not d["wiki"] or not B.is_int(d.get("timestamp")):
            continue
        d |= {"producer_time": 1000 * d["timestamp"], "modality": family(d["wiki"])}
        batches[B.hour(d["producer_time"])].append(d if B.reason(json.dumps(d), "direct") is None else None)
    got = jobs.feed_to_documents(spark, tables).collect()
    assert len(got) == 4 * ((max(batches) - min(batches)) // 3_600_000 + 1)
    for r in got:
        events = [d for d in batches.get(_ms(r.batch_start), []) if d is not None]
        body = json.loads(r.body)
        if r.channel == "data":
            assert (body["count"], body["list"]) == (len(events), events)
            continue
        counts = collections.Counter()
        for d in events:
            own = r.channel != "language" or d["modality"] == "wikipedia"
            key = (d["server_name"][:2] if own else d["modality"]) if r.channel == "language" else d[r.channel]
            counts[key] += own
        assert [(x["key"], x["value"]) for x in body["list"]] == sorted(counts.items()) and r["count"] == len(counts)


def test_first_load_writes_events_once(spark, tmp_path, monkeypatch):
    staged = []
    monkeypatch.setattr(event_table, "new_work_path", lambda _, name: staged.append(name) or str(tmp_path / f"{name}-{len(staged)}"))
    value = json.dumps({"type": "edit", "modality": "wikidata", "meta": {"id": "e1"}})
    log = log_rows(spark, [("wikidatawiki", 0, 1, 2000, value), ("wikidatawiki", 0, 0, 1000, value)])
    assert load_events(spark, log, str(tmp_path / "events"), str(tmp_path / "rejected")) == 1
    assert staged == ["typed-events"]
    assert read_table(spark, str(tmp_path / "events")).first()["arrived_at"].second == 1
