"""WARC files: exact round trips, and audits that find what was spoilt on purpose."""

import glob
import gzip
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from rcflow.llm import warc
from rcflow.llm.warc import audit_replicas, read_members, read_warc, write_warc


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc"))
    rows = [(i, f"https://a.example/{i}", f"<p>é {i}</p>\r\n\r\n" * (i % 50)) for i in range(300)]
    rows += [(300, None, None), (301, "https://a.example/x y", "x" * 3_000_000), (302, "https://a.example/0", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    assert write_warc(pages, f"file://{folder}/new") == len(rows)
    return rows, f"{folder}/new", read_warc(spark, f"file://{folder}/new").cache()


def test_round_trip(archive):
    rows, folder, records = archive
    got = sorted((r.uri, bytes(r.content)) for r in records.collect())
    assert got == sorted(("".join((u or "").split()), (h or "").encode()) for _, u, h in rows)
    for name in glob.glob(f"{folder}/*.gz"):
        raw = open(name, "rb").read()
        own = sorted(r for r in records.collect() if name.endswith(r.archive))
        assert sum(r.length for r in own) == len(raw)
        assert all(gzip.decompress(raw[r.offset:r.offset + r.length]).startswith(b"WARC/1.0") for r in own)


@pytest.mark.parametrize("least_range", [1 << 18, 600])
def test_audit_finds_what_differs(spark, archive, monkeypatch, least_range):
    monkeypatch.setattr(warc, "_RANGE", least_range)
    records = archive[2]
    assert audit_replicas(records, records).collect() == []
    spoilt = F.when(F.col("uri").endswith("7"), F.concat(F.col("content"), F.lit(b"!"))).otherwise(F.col("content"))
    replica = records.withColumn("content", spoilt).where("uri not like '%13'")  # damaged on purpose
    want = {(r.archive, r.offset): "missing" if r.uri.endswith("13") else "damaged"
            for r in records.collect() if r.uri.endswith(("7", "13"))}
    assert {(r.archive, r.offset): r.state for r in audit_replicas(records, replica).collect()} == want
    assert {r.state for r in audit_replicas(replica, records).collect()} == {"damaged", "extra"}
    assert audit_replicas(records.limit(0), records).count() == records.select("archive", "offset").distinct().count()


def test_damaged_members():
    good = gzip.compress(b"one") + gzip.compress(b"two")
    assert [(o, b) for o, _, b in read_members(io.BytesIO(good))] == [(0, b"one"), (len(gzip.compress(b"one")), b"two")]
    for bad in (good[:-3], good[:-6] + b"~" + good[-5:]):  # cut off, and a byte changed, on purpose
        found = list(read_members(io.BytesIO(bad)))
        assert found[0][2] == b"one" and found[1][2][:1] == b"\0" and sum(n for _, n, _ in found) == len(bad)
    assert list(read_members(io.BytesIO(b""))) == []


@pytest.mark.parametrize("chunk", [1 << 20, 50])
def test_records_behind_damage_are_read(monkeypatch, chunk):
    monkeypatch.setattr(warc, "_CHUNK", chunk)
    members = [warc._record(f"https://a.example/{i}", random.Random(i).randbytes(300), "2026-01-01T00:00:00Z") for i in range(9)]
    starts = [sum(map(len, members[:i])) for i in range(10)]
    data = bytearray(b"".join(members))
    want = list(read_members(io.BytesIO(bytes(data))))
    assert [o for o, _, _ in want] == starts[:-1]
    # Damaged on purpose: a byte within a record, the first byte of one, and all of one with the start of the next.
    data[starts[1] + 200] ^= 1
    data[starts[3]] ^= 1
    data[starts[5]:starts[6] + 20] = bytes(starts[6] + 20 - starts[5])
    found = list(read_members(io.BytesIO(bytes(data))))
    assert [m for m in found if m[2][:1] != b"\0"] == [want[i] for i in (0, 2, 4, 7, 8)]
    spoilt = {o: b"".join(b[1:] for p, _, b in found if p == o and b[:1] == b"\0") for o, _, b in found if b[:1] == b"\0"}
    assert spoilt == {starts[a]: data[starts[a]:starts[b]] for a, b in ((1, 2), (3, 4), (5, 7))}


def test_audit_of_a_damaged_file(spark, archive, tmp_path):
    records = archive[2]
    hurt = records.where("uri = 'https://a.example/7'").first()
    for name in glob.glob(f"{archive[1]}/*.gz"):
        data = bytearray(open(name, "rb").read())
        if name.endswith(hurt.archive):
            data[hurt.offset + hurt.length // 2] ^= 1  # damaged on purpose
        (tmp_path / os.path.basename(name)).write_bytes(data)
    found = audit_replicas(records, read_warc(spark, f"file://{tmp_path}")).collect()
    assert [tuple(r) for r in found] == [(hurt.archive, hurt.offset, "damaged")]


def test_audit_compares_all_headers(spark, tmp_path):
    one = warc._record("https://a.example/", b"same", "2026-01-01T00:00:00Z")
    dates = (f"2026-01-01T00:00:{s:02}Z" for s in range(1, 60))
    other = next(r for d in dates if len(r := warc._record("https://a.example/", b"same", d)) == len(one))
    for name, record in (("a", one), ("b", other)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "x.warc.gz").write_bytes(record)
    a, b = (read_warc(spark, f"file://{tmp_path}/{name}") for name in "ab")
    assert [tuple(r) for r in audit_replicas(a, b).collect()] == [("x.warc.gz", 0, "damaged")]
