"""Audit of stored web archive (WARC) files: which records are whole, and where the damage lies.

An archive file is a row of gzip members, one for each record. A damaged member
doesn't tell where it ends, so the next record is searched for behind it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Generator, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: What a gzip member and what a record begins with.
_MEMBER, _RECORD = b"\x1f\x8b\x08", b"WARC/1."
_END = b"\r\n\r\n"
_STEP = 1 << 16
#: Rows that a task hands over at a time.
_ROWS = 10_000

DAMAGED, BAD_LENGTH, NO_DIGEST, BAD_DIGEST, OK = "damaged", "bad_length", "no_digest", "bad_digest", "ok"
AUDIT_COLUMNS = [("archive_file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()), ("state", pa.string())]


class _Block:
    """What follows a record's header: its size, the digest of the announced bytes, and the end behind them."""

    def __init__(self, announced: int | None):
        self.left, self.digest, self.rest = announced, hashlib.sha1(), b""

    def add(self, data: bytes) -> None:
        if self.left is None:
            return
        self.digest.update(data[:self.left])
        # One byte more than the end has is enough to see that there is too much.
        self.rest = (self.rest + data[self.left:self.left + 5])[:5]
        self.left = max(0, self.left - len(data))

    def fits(self) -> bool:
        return self.left == 0 and self.rest == _END


def _header(head: bytearray) -> dict[bytes, bytes]:
    """The fields of a header by their names in lower case; the first of a name counts."""
    fields = {}
    for line in bytes(head).split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if colon:
            fields.setdefault(name.lower(), value.strip())
    return fields


def _unpacked(content: memoryview, start: int) -> Generator[bytes, None, int | None]:
    """The content of the gzip member at ``start``, piece by piece; returns where the member ends, None if it is broken."""
    unpacker, at, packed = zlib.decompressobj(31), start, b""
    while not unpacker.eof:
        if not packed:
            packed = content[at:at + _STEP]
            at += len(packed)
            if not packed:
                return None
        try:
            data = unpacker.decompress(packed, 16 * _STEP)
        except zlib.error:
            return None
        packed = unpacker.unconsumed_tail
        yield data
    return at - len(unpacker.unused_data)


def _record_at(content: memoryview, start: int) -> tuple[int, str | None, str] | None:
    """End, id and state of the record whose member starts at ``start``; None if none does."""
    pieces, head, block = _unpacked(content, start), bytearray(), None
    while True:
        try:
            data = next(pieces)
        except StopIteration as done:
            end = done.value
            break
        if block is not None:
            block.add(data)
            continue
        seen = len(head)
        head += data
        if head[:len(_RECORD)] != _RECORD[:len(head)]:
            return None
        gap = head.find(_END, max(0, seen - len(_END)))
        if gap >= 0:
            size = _header(head[:gap]).get(b"content-length", b"")
            block = _Block(int(size) if size.isdigit() and len(size) < 20 else None)
            block.add(bytes(head[gap + len(_END):]))
            del head[gap:]
    if end is None or len(head) < len(_RECORD):
        return None
    fields = _header(head)
    name, digest = fields.get(b"warc-record-id"), fields.get(b"warc-block-digest", b"")
    if block is None or not block.fits():
        state = BAD_LENGTH
    elif not digest.startswith(b"sha1:"):
        state = NO_DIGEST
    else:
        state = OK if digest[5:].upper() == base64.b32encode(block.digest.digest()) else BAD_DIGEST
    return end, None if name is None else name.decode("utf-8", "replace"), state


def audit_archive(content: bytes) -> Iterator[tuple[int, int, str | None, str]]:
    """``(offset, length, record_id, state)`` of every record and every damaged stretch; together they cover ``content`` once."""
    view, done, at = memoryview(content), 0, content.find(_MEMBER)
    while at >= 0:
        found = _record_at(view, at)
        if found is None:
            at = content.find(_MEMBER, at + 1)
            continue
        if at > done:
            yield done, at - done, None, DAMAGED
        done, name, state = found
        yield at, done - at, name, state
        at = content.find(_MEMBER, done)
    if done < len(content):
        yield done, len(content) - done, None, DAMAGED


def audit_archives(archives: DataFrame) -> DataFrame:
    """Audit of files given as ``archive_file, content``: one row per record and per damaged stretch between records.

    Columns ``archive_file, offset, length, record_id, state``; the first state that holds is given:

    * ``damaged``: bytes that belong to no whole record, such as broken members, padding and a file's cut-off end;
    * ``bad_length``: what follows the header isn't as long as it says;
    * ``no_digest``: the header gives no SHA-1 of the block;
    * ``bad_digest``: it gives another one;
    * ``ok``.

    Empty and null contents have no rows. Other columns are not looked at. Each file is read by one task.
    """
    schema = pa.schema(AUDIT_COLUMNS)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), AUDIT_COLUMNS)], schema=schema)

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for file, content in zip(batch.column("archive_file"), batch.column("content")):
                for row in audit_archive(content.as_py() or b""):
                    rows.append((file.as_py(), *row))
                    if len(rows) == _ROWS:
                        yield table(rows)
                        rows = []
        if rows:
            yield table(rows)

    return archives.select("archive_file", "content").mapInArrow(
        audited, "archive_file string, offset long, length long, record_id string, state string")
