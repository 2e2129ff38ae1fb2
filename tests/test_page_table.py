"""The table of pages against a plain-Python statement of its rules."""

import json
import os

import pytest
from pyspark.sql import functions as F

import brute as B
from rcflow.plans.page_table import load_pages, page_changes, read_pages
from rcflow.sources.log import read_log
from rows import log_rows
from test_against_python import _ms


def expected(records):
    revisions, deletions = {}, {}
    for r in sorted(records, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        if B.reason(r["value"]) is not None:
            continue
        d = B.strict(r["value"])
        inner = lambda o: d[o].get("new") if isinstance(d.get(o), dict) and B.is_int(d[o].get("new")) else None
        at = d.get("timestamp") if B.is_int(d.get("timestamp")) and B.is_epoch(d["timestamp"]) else None
        if not B.is_str(d.get("title")):
            continue
        page = r["topic"], d["title"]
        if d["type"] in ("edit", "new") and inner("revision") is not None:
            revisions.setdefault((r["topic"], inner("revision")), (page, inner("length"), d["user"] if B.is_str(d.get("user")) else None, at))
        if d["type"] == "log" and d.get("log_action") == "delete" and at is not None:
            deletions[page] = max(at, deletions.get(page, at))
    pages = {}
    for (_, revision), (page, *latest) in sorted(revisions.items()):
        pages[page] = (pages.get(page, [0])[0] + 1, revision, *latest)
    return {page: (*row, row[4] is not None and deletions.get(page, row[4] - 1) >= row[4]) for page, row in pages.items()}


def found(spark, path):
    rows = read_pages(spark, path).collect()
    pages = {(r.topic, r.title): (r.revisions, r.revision, r.length, r.editor, r.edited_at and _ms(r.edited_at) // 1000, r.deleted) for r in rows}
    assert len(pages) == len(rows)
    return pages


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_in_any_order_of_loading(spark, data_dir, tmp_path, folder):
    path = os.path.join(data_dir, folder, "change_log.parquet")
    log, want = read_log(spark, path), expected(B.log_records(path))
    late = F.pmod(F.xxhash64("offset", "topic"), F.lit(2)) == 0
    for part in (log.where(late), log.where(~late), log):
        load_pages(spark, part, str(tmp_path / "pages"))
    assert found(spark, str(tmp_path / "pages")) == want and want
    load_pages(spark, log, str(tmp_path / "once"))
    assert found(spark, str(tmp_path / "once")) == want
    assert spark.read.parquet(str(tmp_path / "once/revisions")).count() == sum(v[0] for v in want.values())


def event(type_="edit", title="P", revision=1, at=100, **more):
    return json.dumps({"type": type_, "modality": "wikicommons", "title": title, "revision": {"new": revision}, "timestamp": at, "user": "u", **more})


def test_late_records_move_revisions_between_pages(spark, tmp_path):
    path = str(tmp_path / "pages")
    load = lambda *rows: load_pages(spark, log_rows(spark, rows), path)
    load(("a/b %", 0, 5, 50, event(title="New")), ("a/b %", 0, 6, 60, event(title="New", revision=2, length={"new": 7})), ("7", 0, 1, 1, event(revision=None)))
    assert found(spark, path) == {("a/b %", "New"): (2, 2, 7, "u", 100, False)}
    # The first record of revision 1 comes late and has another title; a deletion comes before its page.
    load(("a/b %", 1, 0, 40, event(title="Old", at=None, user=None)), ("7", 0, 2, 2, event("log", "p ", at=100, log_action="delete")))
    assert found(spark, path) == {("a/b %", "New"): (1, 2, 7, "u", 100, False), ("a/b %", "Old"): (1, 1, None, None, None, False)}
    load(("7", 0, 3, 3, event("new", "p ")), ("7", 0, 4, 4, event("new", "p", revision=2)), ("a/b %", 0, 9, 9, event("log", "Old", log_action="delete")))
    assert {k: v[5] for k, v in found(spark, path).items()} == {("a/b %", "New"): False, ("a/b %", "Old"): False, ("7", "p "): True, ("7", "p"): False}


def test_only_whole_seconds_that_a_timestamp_holds_are_times(spark, tmp_path):
    times = [100, -62135596800, 253402300799, 253402300800, 2**62, 100.5, "100", None]
    rows = [("a", 0, i, i, event(title=f"P{i}", revision=i, at=at)) for i, at in enumerate(times)]
    load_pages(spark, log_rows(spark, rows + rows[:2]), str(tmp_path / "pages"))
    got = read_pages(spark, str(tmp_path / "pages")).select("title", F.unix_seconds("edited_at"), "revisions").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {f"P{i}": (at if i < 3 else None, 1) for i, at in enumerate(times)} and len(got) == len(times)


def test_each_field_is_read_once(spark):
    plan = page_changes(log_rows(spark, [("a", 0, 1, 1, event())]))._jdf.queryExecution().executedPlan().toString()
    # For its kind and for its value, however many filters use it.
    assert {f: plan.count(f"$.{f},") for f in ("title", "timestamp", "revision.new", "log_action")} == dict.fromkeys(("title", "timestamp", "revision.new", "log_action"), 2)


def test_nothing_to_load(spark, tmp_path):
    load_pages(spark, log_rows(spark, [("a", 0, 1, 1, None)]), str(tmp_path / "pages"))
    assert read_pages(spark, str(tmp_path / "pages")).collect() == []
