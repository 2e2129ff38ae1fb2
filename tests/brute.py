"""Plain-Python statements of the readers' rules, for checking the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq


class Duplicate(ValueError):
    pass


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise Duplicate(k)
        out[k] = v
    return out


def _no_constants(name):
    raise ValueError(name)


def strict(text):
    """The JSON object in ``text``, or None when it is not a strict JSON object."""
    if text is None:
        return None
    try:
        doc = json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def is_str(v):
    return isinstance(v, str)


def is_int(v):
    return type(v) is int


def is_num(v):
    return type(v) in (int, float)


def is_epoch(v):
    """A number of epoch seconds between years 1 and 9999, the span a timestamp can hold."""
    return is_num(v) and -62_135_596_800 <= v <= 253_402_300_799


def reason(value, profile="summary"):
    if value is None:
        return "null_value"
    d = strict(value)
    if d is None:
        return "not_object"
    if not is_str(d.get("type")):
        return "bad_type"
    if not is_str(d.get("modality")):
        return "bad_modality"
    fams = ("wikipedia", "wiktionary") if profile == "summary" else ("wikipedia",)
    if d["modality"] in fams and not (is_str(d.get("server_name")) and len(d["server_name"]) >= 2):
        return "bad_server_name"
    return None


def log_records(path):
    """Distinct records ``{topic, partition, offset, timestamp(ms), key, value}``."""
    t = pq.read_table(path).to_pylist()
    seen = {}
    for r in t:
        ts = r["timestamp"]
        ms = int(ts.timestamp() * 1000) if isinstance(ts, dt.datetime) else ts
        k = (r["topic"], r["partition"], r["offset"])
        seen[k] = {**r, "ms": ms}
    return list(seen.values())


def hour(ms):
    return ms - ms % 3_600_000


def day(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
