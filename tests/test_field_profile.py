"""The profile of event fields against a walk through each parsed event."""

import collections
import json
import os

import pytest

import brute as B
from rcflow.operators.field_profile import fields_of, profile_event_fields
from rcflow.plans import jobs
from rows import log_rows
from test_against_python import _ms


def kind(v):
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")


def walk(doc, above=()):
    for key, v in doc.items():
        yield ".".join([*above, key]), kind(v)
        if isinstance(v, dict):
            yield from walk(v, (*above, key))


def expected(records):
    """``{(type, path, kind): (events, share, first, last)}`` of records as ``brute.log_records`` gives them."""
    times, totals = collections.defaultdict(list), collections.Counter()
    for r in records:
        doc = B.strict(r["value"])
        if doc is None:
            continue
        type_ = doc.get("type") if B.is_str(doc.get("type")) else None
        totals[type_] += 1
        for field in set(walk(doc)):
            times[type_, *field].append(r["ms"])
    return {k: (len(v), len(v) / totals[k[0]], min(v), max(v)) for k, v in times.items()}


def found(df):
    rows = df.collect()
    got = {(r.type, r.path, r.kind): (r.events, r.share, _ms(r.first_at), _ms(r.last_at)) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_log(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    assert found(jobs.profile_event_fields(spark, tables)) == expected(B.log_records(f"{tables}/change_log.parquet"))


def test_odd_names_and_kinds(spark):
    docs = [{"type": "a", "b.c": 1, "b": {"c": 2, "": None, "x`y: <": {"`": [{"in": {"deep": 1}}, [{"z": 1}]], "after": True}}},
            {"type": "a", "b": [], "n": 1.5, "big": 10**30, "e": 1e300, "é, >": "ü", "line\nend": {}, "select": {"1": "x"}},
            {"type": "", "b": [[], {}], "c": "after"}, {"type": 1}, {}, {"Type": "a"}, {"type": None, "OBJECT": {"ARRAY": {"k": []}}}]
    rows = [("t", 0, i, 1000 * i, json.dumps(d)) for i, d in enumerate(docs)]
    rows += [rows[0], ("t", 0, 90, 5, json.dumps(docs[0])), ("t", 0, 91, 5, None), ("t", 0, 92, 5, "[1]"), ("t", 0, 93, 5, '{"a":1,"a":1}')]
    want = expected([{"value": v, "ms": ms} for _, _, _, ms, v in rows[:len(docs)] + rows[len(docs) + 1:]])
    assert found(profile_event_fields(spark, log_rows(spark, rows))) == want
    assert want["a", "b.c", "number"][0] == 2
    assert profile_event_fields(spark, log_rows(spark, rows).limit(0)).collect() == []


def test_fields_of_a_shape():
    assert fields_of("OBJECT<>") == set()
    assert fields_of("OBJECT<a: ARRAY<OBJECT<b: BIGINT>>, c: DECIMAL(2,1)>") == {("a", "array"), ("c", "number")}
