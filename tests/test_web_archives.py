"""Audits of web archives, on files that the tests build and damage themselves."""

import base64
import gzip
import hashlib
import os
import random
import zlib

import pytest

from rcflow.operators.web_archives import audit_archive, audit_archives


def record(block, *extra, name="<urn:uuid:1>", length=None, digest=True, end=b"\r\n\r\n"):
    """A packed record; everything in it is made up."""
    lines = [b"WARC/1.0", *extra, f"WARC-Record-ID: {name}".encode(), f"Content-Length: {len(block) if length is None else length}".encode()]
    if digest:
        lines.append(b"WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()))
    return gzip.compress(b"\r\n".join(lines) + b"\r\n\r\n" + block + end, mtime=0)


def states(content):
    """The states in order, after checking that the rows cover the content once."""
    rows, at = list(audit_archive(content)), 0
    for offset, length, _, _ in rows:
        assert offset == at and length > 0
        at += length
    assert at == len(content)
    return [r[3] for r in rows]


def test_states():
    assert states(b"") == []
    assert states(record(b"page") + record(b"")) == ["ok", "ok"]
    assert states(record(b"page", length=3) + record(b"page", length=5) + record(b"page", end=b"\r\n")) == ["bad_length"] * 3
    assert states(record(b"page", length="x") + record(b"p", length=-1) + record(b"p", end=b"\r\n\r\n\r\n")) == ["bad_length"] * 3
    assert states(record(b"page", digest=False)) == ["no_digest"]
    assert states(record(b"page", b"WARC-Block-Digest: sha256:00")) == ["no_digest"]
    assert states(record(b"page", b"warc-block-digest:sha1:AAAA")) == ["bad_digest"]
    lower = base64.b32encode(hashlib.sha1(b"page").digest()).lower()
    assert states(record(b"page", b"warc-block-digest:sha1:" + lower + b" ", digest=False)) == ["ok"]
    # A length that fits comes first, also where there is no digest; a header may lack its end.
    assert states(record(b"page", length=9, digest=False) + gzip.compress(b"WARC/1.1\r\nWARC-Record-ID: a")) == ["bad_length"] * 2
    assert list(audit_archive(gzip.compress(b"WARC/1.1\r\nwarc-record-id:a \r\nWARC-Record-ID: b")))[0][2] == "a"


def test_damage_ends_at_the_next_record():
    one, two = record(b"first" * 50), record(os.urandom(3000))
    broken = bytearray(two)
    broken[len(two) // 2] ^= 1
    assert states(one + bytes(broken) + one) == ["ok", "damaged", "ok"]
    assert states(bytes(9) + one + bytes(7) + bytes(7) + two + two[:-1]) == ["damaged", "ok", "damaged", "ok", "damaged"]
    # Members that hold no record are damage as well, and join what lies beside them.
    assert states(gzip.compress(b"WARC/") + gzip.compress(b"") + b"\x1f\x8b\x08" + one) == ["damaged", "ok"]
    # A record stored unpacked in another's block doesn't count for itself, but does where the outer one is broken.
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    head = b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % len(one)
    outer = packer.compress(head + one + b"\r\n\r\n") + packer.flush()
    assert states(outer) == ["no_digest"] and states(outer[:-1]) == ["damaged", "ok", "damaged"]


@pytest.mark.parametrize("size", [(1 << 16) - 40, 1 << 20, 5_000_000])
def test_long_records(size):
    noise = random.Random(size).randbytes(size)
    assert states(record(noise) + record(b"a" * size) + record(noise)[:-4]) == ["ok", "ok", "damaged"]
    assert states(record(b"p", b"X-Note: " + b"n" * size)) == ["ok"]


def plain_audit(content):
    """The same rules, stated with whole records in memory."""
    rows, at, free = [], 0, 0
    while at < len(content):
        unpacker = zlib.decompressobj(31)
        try:
            data = unpacker.decompress(content[at:])
        except zlib.error:
            data = b""
        if not unpacker.eof or not data.startswith(b"WARC/1."):
            at += 1
            continue
        if free < at:
            rows.append((free, at - free, None, "damaged"))
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = {}
        for line in head.decode().split("\r\n")[1:]:
            fields.setdefault(line.split(":", 1)[0].lower(), line.split(":", 1)[1].strip())
        n, digest = int(fields["content-length"]), fields.get("warc-block-digest", "")
        sha1 = base64.b32encode(hashlib.sha1(rest[:n]).digest()).decode()
        state = ("bad_length" if len(rest) != n + 4 or rest[n:] != b"\r\n\r\n" else "no_digest" if not digest.startswith("sha1:")
                 else "ok" if digest[5:].upper() == sha1 else "bad_digest")
        end = len(content) - len(unpacker.unused_data)
        rows.append((at, end - at, fields.get("warc-record-id"), state))
        at = free = end
    return rows + ([(free, len(content) - free, None, "damaged")] if free < len(content) else [])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stored_archives(spark, data_dir, folder):
    archives = spark.read.parquet(f"{data_dir}/{folder}/web_archives.parquet")
    want = [(r.archive_file, *row) for r in archives.collect() for row in plain_audit(bytes(r.content))]
    assert sorted(map(tuple, audit_archives(archives).collect()), key=str) == sorted(want, key=str) and want


def test_files_without_content(spark):
    files = spark.createDataFrame([("a", None, 1), ("b", bytearray(), 2), (None, bytearray(b"x"), 3)], "archive_file string, content binary, offset int")
    assert [tuple(r) for r in audit_archives(files).collect()] == [(None, 0, 1, None, "damaged")]
    assert audit_archives(files.limit(0)).collect() == []
