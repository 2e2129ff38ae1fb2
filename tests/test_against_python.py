"""Jobs against plain-Python statements of the same rules on the sf0.001 and odd tables."""

import collections
import os

import pytest

import brute as B
from rcflow.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(tables):
    return B.log_records(os.path.join(tables, "change_log.parquet"))


def _ms(ts):
    import datetime as dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1000)


def test_validation_reasons(spark, tables, records):
    exp = collections.Counter(B.reason(r["value"]) for r in records)
    exp.pop(None, None)
    got = {r["reason"]: r["records"] for r in jobs.log_validation_report(spark, tables).collect()}
    assert got == dict(exp)


def test_summary_counters(spark, tables, records):
    exp = collections.Counter()
    events = collections.Counter()
    for r in records:
        if B.reason(r["value"]) is not None:
            continue
        d = B.strict(r["value"])
        h = B.hour(r["ms"])
        events[h] += 1
        lang = d["server_name"][:2] if d["modality"] in ("wikipedia", "wiktionary") else d["modality"]
        for dim, key in (("type", d["type"]), ("modality", d["modality"]), ("language", lang)):
            if key != "":
                exp[(h, dim, key)] += 1
    got = {(_ms(r[0]), r[1], r[2]): r[3] for r in jobs.summarize_dimensions(spark, tables).collect()}
    assert got == dict(exp)
    got_events = {_ms(r[0]): r[1] for r in jobs.count_events(spark, tables).collect()}
    assert got_events == dict(events)


def test_direct_language(spark, tables, records):
    exp = collections.Counter()
    for r in records:
        if B.reason(r["value"], "direct") is not None:
            continue
        d = B.strict(r["value"])
        w = d["modality"] == "wikipedia"
        exp[(B.hour(r["ms"]), d["server_name"][:2] if w else d["modality"])] += 1 if w else 0
    got = {(_ms(r[0]), r[1]): r[2] for r in jobs.count_by_weighted_language(spark, tables).collect()}
    assert got == dict(exp)


def test_editor_sessions(spark, tables, records):
    seen, per = set(), collections.defaultdict(list)
    for r in records:
        d = B.strict(r["value"])
        if d is None:
            continue
        meta = d.get("meta")
        eid = meta.get("id") if isinstance(meta, dict) else None
        if not (B.is_str(d.get("wiki")) and B.is_str(d.get("user")) and B.is_str(eid) and B.is_epoch(d.get("timestamp"))):
            continue
        if eid in seen:
            continue
        seen.add(eid)
        per[(d["wiki"], d["user"])].append(d["timestamp"])
    exp = set()
    for (w, u), ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > 1800:
                exp.add((w, u, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        exp.add((w, u, start, last, n))
    got = {(r[0], r[1], _ms(r[2]) / 1000, _ms(r[3]) / 1000, r[4]) for r in jobs.editor_sessions(spark, tables).collect()}
    assert got == {(a, b, float(c), float(d), e) for a, b, c, d, e in exp}


def test_first_seen(spark, tables, records):
    first, copies = {}, collections.Counter()
    for r in sorted(records, key=lambda r: (r["ms"], r["topic"], r["partition"], r["offset"])):
        d = B.strict(r["value"])
        meta = d.get("meta") if d else None
        eid = meta.get("id") if isinstance(meta, dict) else None
        if not B.is_str(eid):
            continue
        copies[eid] += 1
        first.setdefault(eid, (r["topic"], r["partition"], r["offset"]))
    got = {r[0]: (r[1], r[2], r[3], r[4]) for r in jobs.stream_dedup_events(spark, tables).collect()}
    assert got == {k: (*v, copies[k]) for k, v in first.items()}


def test_late_events(spark, tables, records):
    m, exp = None, collections.Counter()
    for r in sorted(records, key=lambda r: (r["ms"], r["topic"], r["partition"], r["offset"])):
        d = B.strict(r["value"])
        if d is None or not B.is_epoch(d.get("timestamp")) or not B.is_str(d.get("modality")):
            continue
        et = d["timestamp"]
        if m is None or et >= m - 3600:
            exp[(int(et // 3600) * 3600, d["modality"])] += 1
        m = et if m is None else max(m, et)
    got = {(_ms(r[0]) // 1000, r[1]): r[2] for r in jobs.event_time_counts_watermark(spark, tables).collect()}
    assert got == dict(exp)


def test_edits_editors_and_bots(spark, tables, records):
    edits, editors, bots = {}, collections.defaultdict(set), collections.Counter()
    for r in records:
        if B.reason(r["value"]) is not None:
            continue
        d = B.strict(r["value"])
        day = B.day(r["ms"])
        bots[(day, d["modality"], "n")] += 1
        bots[(day, d["modality"], "b")] += d.get("bot") is True
        if B.is_str(d.get("user")):
            editors[(r["topic"], day)].add(d["user"])
        ln = d.get("length")
        if d["type"] == "edit" and isinstance(ln, dict) and B.is_int(ln.get("old")) and B.is_int(ln.get("new")):
            delta = ln["new"] - ln["old"]
            e = edits.setdefault((r["topic"], day), [0, 0, 0])
            e[0] += 1
            e[1] += max(delta, 0)
            e[2] += max(-delta, 0)
    got = {(r[0], r[1]): [r[2], r[3], r[4]] for r in jobs.edit_size_by_wiki_day(spark, tables).collect()}
    assert got == edits
    got = {(r[0], r[1]): r[2] for r in jobs.distinct_editors_daily(spark, tables).collect()}
    assert got == {k: len(v) for k, v in editors.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.bot_share_by_family(spark, tables).collect()}
    assert got == {(d, m): (bots[(d, m, "n")], bots[(d, m, "b")]) for d, m, k in bots if k == "n"}


def _frames(lines_path):
    import pyarrow.parquet as pq

    files = collections.defaultdict(list)
    for r in pq.read_table(lines_path).to_pylist():
        files[r["capture_file"]].append((r["line_no"], r["line"]))
    out = []
    for f in sorted(files):
        lines = [(n, t[:-1] if t.endswith("\r") else t) for n, t in sorted(files[f])]
        cur = []
        for n, t in lines:
            if t == "":
                data = [v for k, v, _ in cur if k == "data"]
                if data:
                    out.append((f, cur[0][2], "\n".join(data)))
                cur = []
                continue
            if t.startswith(":"):
                cur.append(("", "", n))
                continue
            k, _, v = t.partition(":") if ":" in t else (t, "", "")
            cur.append((k, v[1:] if v.startswith(" ") else v, n))
    return [(f, n, d) for f, n, d in out]


def test_capture_frames_and_sequence(spark, tables):
    exp = _frames(os.path.join(tables, "capture_lines.parquet"))
    got = sorted((r["capture_file"], r["message_line"], r["data"]) for r in jobs.read_sse_capture(spark, tables).collect())
    assert got == sorted(exp)
    accepted = [(f, n) for f, n, d in sorted(exp)
                if (B.strict(d) or {}).get("wiki") not in (None, "") and B.is_str(B.strict(d).get("wiki"))]
    seq = {(r[0], r[1]): r[2] for r in jobs.assign_sequence(spark, tables).collect()}
    assert seq == {k: i + 1 for i, k in enumerate(accepted)}


def _accepted(records, profile="summary"):
    for r in records:
        if B.reason(r["value"], profile) is None:
            yield r, B.strict(r["value"])


def test_extract_and_parse(spark, tables, records):
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in jobs.extract_fields_direct(spark, tables).collect()}
    exp = {}
    for r in records:
        d = B.strict(r["value"]) or {}
        vals = tuple(d.get(k) if B.is_str(d.get(k)) else None for k in ("type", "modality", "server_name"))
        why = B.reason(r["value"], "direct")
        exp[(r["topic"], r["partition"], r["offset"])] = (*vals, "not_object" if why == "null_value" else why)
    assert got == exp
    parsed = {(r[0], r[1], r[2]): (r[3], B.strict(r[4]) if r[4] else None) for r in jobs.parse_events(spark, tables).collect()}
    assert parsed == {(r["topic"], r["partition"], r["offset"]): (B.strict(r["value"]) is not None, B.strict(r["value"]))
                      for r in records}


def test_cap_and_top(spark, tables, records):
    batches = collections.defaultdict(list)
    for r in records:
        batches[B.hour(r["ms"])].append((r["ms"], r["topic"], r["partition"], r["offset"]))
    kept = {(t, p, o) for rows in batches.values() for _, t, p, o in sorted(rows)[:10]}
    assert {(r[0], r[1], r[2]) for r in jobs.cap_per_batch_job(spark, tables).collect()} == kept
    per = collections.Counter((B.hour(r["ms"]), r["topic"]) for r, _ in _accepted(records))
    top = collections.defaultdict(list)
    for (h, t), n in per.items():
        top[h].append((-n, t))
    exp = {(h, i + 1): (t, -n) for h, rows in top.items() for i, (n, t) in enumerate(sorted(rows)[:10])}
    got = {(_ms(r[0]), r[1]): (r[2], r[3]) for r in jobs.top_wikis_per_hour(spark, tables).collect()}
    assert got == exp


def test_lag_actions_and_mismatch(spark, tables, records):
    lag = {}
    actions = collections.Counter()
    for r in records:
        d = B.strict(r["value"])
        if d is not None and B.is_int(d.get("producer_time")) and B.is_num(d.get("timestamp")):
            x = d["producer_time"] - 1000 * d["timestamp"]
            e = lag.setdefault(B.hour(r["ms"]), [0, 0, None])
            e[0] += 1
            e[1] += x > 600000
            e[2] = x if e[2] is None else max(e[2], x)
        if B.reason(r["value"]) is None and d["type"] == "log":
            lt = d.get("log_type") if B.is_str(d.get("log_type")) else None
            la = d.get("log_action") if B.is_str(d.get("log_action")) else None
            actions[(B.day(r["ms"]), lt, la)] += 1
    got = {_ms(r[0]): [r[1], r[2], r[3]] for r in jobs.event_lag_report(spark, tables).collect()}
    assert got == {h: [a, b, int(c)] for h, (a, b, c) in lag.items()}
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.log_action_counts(spark, tables).collect()}
    assert got == dict(actions)


def test_sketch_accuracy(spark, tables, records):
    users = collections.defaultdict(set)
    sizes = collections.defaultdict(list)
    for r, d in _accepted(records):
        if B.is_str(d.get("user")):
            users[(B.hour(r["ms"]), d["modality"])].add(d["user"])
        ln = d.get("length")
        if d["type"] == "edit" and isinstance(ln, dict) and B.is_int(ln.get("old")) and B.is_int(ln.get("new")):
            sizes[d["modality"]].append(abs(ln["new"] - ln["old"]))
    est = {(_ms(r[0]), r[1]): r[2] for r in jobs.approx_distinct_editors_hourly(spark, tables).collect()}
    assert set(est) == set(users)
    close = 0
    for k, v in users.items():
        n = len(v)
        if n <= 10:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.15 * n
        close += abs(est[k] - n) <= 0.05 * n
    assert close >= 0.95 * len(users)
    for r in jobs.approx_edit_size_quantiles(spark, tables).collect():
        vals = sorted(sizes[r["modality"]])
        assert r["edits"] == len(vals)
        def reach(x):
            return sum(v <= x for v in vals) / len(vals)

        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in vals
            if any(q - 0.01 <= reach(x) <= q + 0.01 for x in vals):
                assert q - 0.01 <= reach(got) <= q + 0.01
            else:
                # Small family: no value lies within the band; the exact percentile is required.
                assert got == min(x for x in vals if reach(x) >= q)


def test_resume_from_commits(spark, tables, records, tmp_path):
    import pyarrow.parquet as pq

    from rcflow.plans.delivery import resume_summary
    from rcflow.sources.log import read_log

    commits = {}
    for r in pq.read_table(os.path.join(tables, "consumer_offsets.parquet")).to_pylist():
        if r["group_id"] != "summary-consumer":
            continue
        k = (r["topic"], r["partition"])
        rank = (r["committed_at"], r["committed_offset"])
        if k not in commits or rank > commits[k][0]:
            commits[k] = (rank, r["committed_offset"])
    exp = collections.Counter()
    for r in records:
        c = commits.get((r["topic"], r["partition"]))
        if r["partition"] != 0 or (c is not None and r["offset"] < c[1]) or B.reason(r["value"]) is not None:
            continue
        d = B.strict(r["value"])
        lang = d["server_name"][:2] if d["modality"] in ("wikipedia", "wiktionary") else d["modality"]
        for dim, key in (("type", d["type"]), ("modality", d["modality"]), ("language", lang)):
            if key != "":
                exp[(B.hour(r["ms"]), dim, key)] += 1
    log = read_log(spark, os.path.join(tables, "change_log.parquet"))
    offsets = spark.read.parquet(os.path.join(tables, "consumer_offsets.parquet"))
    got = resume_summary(spark, log, offsets, str(tmp_path / "commits"))
    assert {(_ms(r[0]), r[1], r[2]): r[3] for r in got.collect()} == dict(exp)
    new = spark.read.parquet(str(tmp_path / "commits")).collect()
    assert all(r["group_id"] == "summary-consumer" and r["partition"] == 0 for r in new)


def test_wiki_hours_and_language_diff(spark, tables, records):
    per = collections.defaultdict(lambda: [0, 0])
    s_lang, d_lang = collections.Counter(), collections.Counter()
    for r in records:
        e = per[(r["topic"], B.hour(r["ms"]))]
        e[0] += 1
        e[1] += B.reason(r["value"]) is None
        d = B.strict(r["value"])
        h = B.hour(r["ms"])
        if B.reason(r["value"]) is None:
            key = d["server_name"][:2] if d["modality"] in ("wikipedia", "wiktionary") else d["modality"]
            if key != "":
                s_lang[(h, key)] += 1
        if B.reason(r["value"], "direct") is None:
            w = d["modality"] == "wikipedia"
            d_lang[(h, d["server_name"][:2] if w else d["modality"])] += 1 if w else 0
    got = {(r[0], _ms(r[1])): [r[2], r[3]] for r in jobs.per_wiki_hourly_counts(spark, tables).collect()}
    assert got == {k: v for k, v in per.items()}
    keys = set(s_lang) | set(d_lang)
    exp = {k: (s_lang.get(k, 0), d_lang.get(k, 0)) for k in keys if s_lang.get(k, 0) != d_lang.get(k, 0)}
    got = {(_ms(r[0]), r[1]): (r[2], r[3]) for r in jobs.profile_language_diff(spark, tables).collect()}
    assert got == exp


def test_host_mismatch(spark, tables, records):
    import pyarrow.parquet as pq

    hosts = {r["dbname"]: r["server_name"] for r in pq.read_table(os.path.join(tables, "sites.parquet")).to_pylist()}
    exp = collections.Counter()
    for r in records:
        d = B.strict(r["value"])
        if r["topic"] not in hosts or d is None:
            continue
        found = d.get("server_name") if B.is_str(d.get("server_name")) else "(missing)"
        if found != hosts[r["topic"]]:
            exp[(r["topic"], found, hosts[r["topic"]])] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.server_name_mismatch(spark, tables).collect()}
    assert got == dict(exp)


def test_heavy_hitters(spark, tables, records):
    pages, days = collections.Counter(), collections.Counter()
    for r, d in _accepted(records):
        if d["type"] in ("edit", "new") and B.is_str(d.get("title")):
            day = B.day(r["ms"])
            pages[(day, r["topic"], d["title"])] += 1
            days[day] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_heavy_hitter_titles(spark, tables).collect()}
    for (day, topic, title), c in pages.items():
        n = days[day]
        if c >= 0.002 * n:
            assert (day, topic, title) in got
        if (day, topic, title) in got:
            assert c >= 0.001 * n and abs(got[(day, topic, title)] - c) <= 0.1 * c
    assert set(got) <= set(pages)


def test_documents_and_fill(spark, tables, records):
    import json

    counts = {(_ms(r[0]), r[1], r[2]): r[3] for r in jobs.summarize_dimensions(spark, tables).collect()}
    per = collections.defaultdict(list)
    for (h, dim, key), v in counts.items():
        per[(h, dim)].append((key, v))
    docs = {(_ms(r[0]), r[1]): (r[2], json.loads(r[3])) for r in jobs.summary_documents(spark, tables).collect()}
    # Python orders strings by code point, the order the documents promise.
    assert docs == {k: (len(v), {"count": len(v), "list": [{"key": a, "value": b} for a, b in sorted(v)]})
                    for k, v in per.items()}
    events = collections.Counter()
    for r, d in _accepted(records):
        events[r["ms"] - r["ms"] % 600_000] += 1
    fill = {(_ms(r[0]), r[1]): r[2] for r in jobs.fill_empty_batches(spark, tables).collect()}
    lo = min(r["ms"] for r in records)
    lo -= lo % 86_400_000
    hi = max(r["ms"] for r in records)
    hi = hi - hi % 86_400_000 + 86_400_000
    assert {k[0] for k in fill} == set(range(lo, hi, 600_000))
    assert all(fill[(t, "data")] == events.get(t, 0) for t in range(lo, hi, 600_000))


def test_distinct_keys_both_profiles(spark, tables, records):
    exp = collections.defaultdict(set)
    for r in records:
        for profile in ("summary", "direct"):
            if B.reason(r["value"], profile) is not None:
                continue
            d = B.strict(r["value"])
            h = B.hour(r["ms"])
            if profile == "summary":
                lang = d["server_name"][:2] if d["modality"] in ("wikipedia", "wiktionary") else d["modality"]
                items = [("type", d["type"]), ("modality", d["modality"]), ("language", lang)]
                items = [(a, b) for a, b in items if b != ""]
            else:
                lang = d["server_name"][:2] if d["modality"] == "wikipedia" else d["modality"]
                items = [("type", d["type"]), ("modality", d["modality"]), ("language", lang)]
            for dim, key in items:
                exp[(h, profile, dim)].add(key)
    got = {(_ms(r[0]), r[1], r[2]): r[3] for r in jobs.count_distinct_keys(spark, tables).collect()}
    assert got == {k: len(v) for k, v in exp.items()}


def test_capture_file_report(spark, tables):
    import pyarrow.parquet as pq

    frames = _frames(os.path.join(tables, "capture_lines.parquet"))
    files = collections.defaultdict(list)
    for r in pq.read_table(os.path.join(tables, "capture_lines.parquet")).to_pylist():
        files[r["capture_file"]].append((r["line_no"], r["line"]))
    exp = {}
    for f, rows in files.items():
        rows.sort()
        msgs = [d for ff, n, d in frames if ff == f]
        ok = [d for d in msgs if B.strict(d) is not None and B.is_str(B.strict(d).get("wiki")) and B.strict(d)["wiki"] != ""]
        last = rows[-1][1][:-1] if rows[-1][1].endswith("\r") else rows[-1][1]
        exp[f] = (len(rows), len(msgs), len(ok), len(msgs) - len(ok), len(msgs) - len(set(msgs)), last != "",
                  all(t.endswith("\r") for _, t in rows))
    got = {r[0]: tuple(r[1:]) for r in jobs.capture_file_report(spark, tables).collect()}
    assert got == exp


def test_sequence_segments(spark, tables, records):
    rows = sorted((r["ms"], r["topic"], r["partition"], r["offset"], int(r["key"]))
                  for r in records if r["key"] is not None and r["key"].isdigit())
    # Records before the first key 1 form segment 0; segment n starts at the n-th key 1.
    groups = {}
    n = 0
    for i, (ms, t, p, o, k) in enumerate(rows):
        if k == 1:
            n += 1
        groups.setdefault(n, []).append((ms, k))
    exp = {}
    for g, items in groups.items():
        keys = [k for _, k in items]
        exp[g] = (min(keys), max(keys), len(items), len(set(keys)),
                  max(keys) - min(keys) + 1 - len(set(keys)), len(items) - len(set(keys)))
    got = {r["segment"]: (r["first_key"], r["last_key"], r["records"], r["distinct_keys"], r["missing_keys"],
                          r["repeated_keys"]) for r in jobs.sequence_restarts(spark, tables).collect()}
    assert got == exp


def test_volume_anomalies(spark, tables, records):
    import math

    counts = collections.Counter()
    for r, d in _accepted(records):
        counts[(B.hour(r["ms"]), d["modality"])] += 1
    lo = min(r["ms"] for r in records)
    lo -= lo % 86_400_000
    hi = max(r["ms"] for r in records)
    hi = hi - hi % 86_400_000 + 86_400_000
    fams = ["wikimedia", "wikidata", "wiktionary", "wikicommons", "wikipedia", "wikiother"]
    got = {(_ms(r[0]), r[1]): r for r in jobs.hourly_volume_anomalies(spark, tables).collect()}
    assert set(got) == {(h, f) for h in range(lo, hi, 3_600_000) for f in fams}
    for (h, f), r in got.items():
        assert r["events"] == counts.get((h, f), 0)
        base = [counts.get((h - d * 86_400_000, f), 0) for d in (1, 2, 3) if h - d * 86_400_000 >= lo]
        if len(base) < 2:
            assert not r["flagged"]
            continue
        mean = sum(base) / len(base)
        sd = math.sqrt(sum((b - mean) ** 2 for b in base) / len(base))
        z = (r["events"] - mean) / max(sd, math.sqrt(mean), 1.0)
        assert abs(r["expected"] - mean) < 1e-9
        assert r["flagged"] == (abs(z) > 3.0 or (r["events"] == 0 and mean >= 5.0))
