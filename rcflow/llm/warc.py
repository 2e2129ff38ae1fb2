"""Web archive (WARC) files and audits of their replicas.

An audit hashes every record and then ordered ranges of offsets into a tree for
each archive: the digest of a range covers those of the 64 ranges below it.
Two replicas agree where their roots do. Where they don't, only the branches
that differ are followed, down to the records that are damaged, missing or too
many. Replicas may lie on different clusters: what has to travel are digests.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Generator, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.llm.folders import open_folder
from rcflow.llm.staging import staged

#: Bytes of an archive in one of the lowest ranges, and ranges in one of the next level.
_RANGE, _FANOUT = 1 << 18, 64
#: Levels of ranges; the highest covers 4 TB, more than an archive file holds.
_LEVELS = 5
_CHUNK = 1 << 20
#: How gzip members start, and within how many bytes their content does; a header can hold 64 KB and names.
_MEMBER, _HEADER = b"\x1f\x8b\x08", 1 << 17
RECORD = "archive string, offset long, length long, uri string, content binary, digest string"


def _record(uri: str, content: bytes, date: str) -> bytes:
    """One resource record of the WARC 1.0 format, compressed as a gzip member of its own."""
    name = uuid.UUID(bytes=hashlib.md5(uri.encode() + content).digest())
    lines = ["WARC/1.0", "WARC-Type: resource", f"WARC-Target-URI: {''.join(uri.split())}", f"WARC-Date: {date}",
             f"WARC-Record-ID: <urn:uuid:{name}>", "Content-Type: text/html", f"Content-Length: {len(content)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join([*lines, "", ""]).encode() + content + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", url_col: str = "url", html_col: str = "html") -> int:
    """Writes a record for each page to ``.warc.gz`` files in ``folder``, a new one; returns their number.

    Each task writes one file, which appears under its name when it is complete.
    Null addresses and pages are written empty.
    """
    where, path = open_folder(folder)
    where.create_dir(path, recursive=True)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, n = TaskContext.get(), 0
        where, path = open_folder(folder)
        attempt = f"{path}/_attempt-{task.taskAttemptId()}"
        with where.open_output_stream(attempt) as out:
            for batch in batches:
                for uri, html in zip(batch["url"], batch["html"]):
                    out.write(_record(uri or "", (html or "").encode("utf-8", "surrogatepass"), date))
                    n += 1
        where.move(attempt, f"{path}/pages-{task.partitionId():06d}.warc.gz")
        yield pd.DataFrame({"n": [n]})

    rows = pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInPandas(written, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def _starts_record(data: bytes) -> bool | None:
    """Whether ``data`` starts with a gzip member of a WARC record; None if that takes more bytes to tell."""
    unpacker = zlib.decompressobj(31)
    try:
        start = unpacker.decompress(data, 5)
    except zlib.error:
        return False
    if len(start) == 5 or unpacker.eof or len(data) >= _HEADER:
        return start == b"WARC/"
    return None


def _damaged(offset: int, data: bytes, file) -> Generator[tuple[int, int, bytes], None, tuple[int, bytes]]:
    """The pieces from the damaged member at ``offset`` up to the next record; returns where that is and what was read of it.

    ``data`` is what has been read from ``offset`` on.
    """
    start, at, more = offset, 1, data
    while True:
        found = data.find(_MEMBER, at)
        record = found >= 0 and _starts_record(data[found:found + _HEADER])
        if found >= 0 and not record and (record is False or not more):
            at = found + 1
            continue
        # No record starts before this place. The last two bytes may be the start of one.
        at = found if found >= 0 else max(at, len(data) - 2) if more else len(data)
        last = record or not more
        # Pieces are cut by their distance from the damage, not by how the file was read.
        done = at if last else at - at % _CHUNK
        for i in range(0, done, _CHUNK):
            piece = data[i:min(i + _CHUNK, done)]
            yield start, len(piece), b"\0" + piece
        offset, data, at = offset + done, data[done:], at - done
        if last:
            return offset, data
        more = file.read(_CHUNK)
        data += more


def read_members(file) -> Iterator[tuple[int, int, bytes]]:
    """The gzip members of a stream: offset, length and unpacked bytes of each, one at a time.

    Where a member is damaged, reading goes on at the next one that holds a WARC
    record. What lies before that comes as it is, in pieces that start with a
    null byte and all have the offset of the damaged member.
    """
    offset, data = 0, b""
    while data or (data := file.read(_CHUNK)):
        unpacker, parts, raw = zlib.decompressobj(31), [], []
        try:
            while not unpacker.eof:
                if not data and not (data := file.read(_CHUNK)):
                    raise zlib.error("the file ends within a member")
                raw.append(data)
                parts.append(unpacker.decompress(data))
                data = unpacker.unused_data
        except zlib.error:
            offset, data = yield from _damaged(offset, b"".join(raw), file)
            continue
        size = sum(map(len, raw)) - len(data)
        yield offset, size, b"".join(parts)
        offset += size


def _parsed(record: bytes) -> tuple[str | None, bytes]:
    """Address and content of a record; a null address where it is none."""
    head, gap, body = record.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"WARC/"):
        return None, record
    fields = dict(line.split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    fields = {k.strip().lower(): v.strip() for k, v in fields.items()}
    size = fields.get(b"content-length", b"")
    return fields.get(b"warc-target-uri", b"").decode("utf-8", "replace"), body[:int(size)] if size.isdigit() else body


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ``.warc.gz`` files in ``folder``: archive (file name), offset, length, address, content and digest.

    ``digest`` is the SHA-256 of the whole record with all its headers. A file
    is read by one task as a stream, a record at a time. Damaged places have a
    null address, see :func:`read_members`, and the digest of a piece covers
    those before it; the records behind them are read.
    """
    columns = ["archive", "offset", "length", "uri", "content", "digest"]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            rows, size, before, (where, name) = [], 0, None, open_folder(path)
            with where.open_input_stream(name, compression=None) as file:
                for offset, length, raw in read_members(file):
                    digest = digest if offset == before else hashlib.sha256()
                    digest.update(raw)
                    before = offset
                    rows.append((name.rsplit("/", 1)[-1], offset, length, *_parsed(raw), digest.hexdigest()))
                    size += len(raw)
                    if size >= 8 * _CHUNK:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")
    # A named number of partitions, since these few short rows stand for large files.
    return files.repartition(max(1, files.count()), "path").mapInPandas(records, RECORD)


def hash_tree(records: DataFrame) -> DataFrame:
    """(``archive``, ``level``, ``start``, ``digest``): records at level 0, ranges of offsets above them, the root on top.

    A record counts with all its headers, by the digest from :func:`read_warc`, and with its address and content as they
    are in ``records``. Records that share an offset are all in its digest. Null contents have a digest of their own.
    """
    digest = F.sha2(F.concat_ws("\n", F.col("length").cast("string"), F.coalesce("uri", F.lit("\0")), F.coalesce("digest", F.lit("\0")),
                                F.coalesce(F.sha2("content", 256), F.lit("\0"))), 256)
    join = lambda: F.sha2(F.concat_ws("\n", F.transform(F.array_sort(F.collect_list(F.struct("start", "digest"))),
                                                       lambda x: F.concat_ws(" ", x["start"].cast("string"), x["digest"]))), 256)
    level = records.select("archive", F.col("offset").alias("start"), digest.alias("digest")).groupBy("archive", "start").agg(join().alias("digest"))
    level, size, levels = staged(level, "record-digests"), _RANGE, []
    for k in range(_LEVELS + 1):
        levels.append(level.select("archive", F.lit(k).alias("level"), "start", "digest"))
        above = level.select("archive", (F.floor(F.col("start") / size) * size).alias("_above"), "start", "digest")
        level = above.groupBy("archive", "_above").agg(join().alias("digest")).withColumnRenamed("_above", "start")
        size *= _FANOUT
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out


def audit_replicas(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two replicas of the same archives differ: (``archive``, ``offset``, ``state``), one row for each offset.

    ``state`` is ``damaged`` where both have a record but not the same one,
    ``missing`` where only the first has one, and ``extra`` where only the
    second has. Equal replicas, two empty ones too, give an empty table.
    """
    one, two = staged(hash_tree(records), "tree"), staged(hash_tree(replica), "tree")
    suspects, size = None, _RANGE * _FANOUT ** (_LEVELS - 1)
    for k in range(_LEVELS, -1, -1):
        sides = []
        for side, name in ((one, "a"), (two, "b")):
            nodes = side.where(F.col("level") == k).select("archive", "start", F.col("digest").alias(name))
            if suspects is not None:
                above = F.floor(F.col("start") / size) * size
                nodes = nodes.withColumn("_above", above).join(suspects, ["archive", "_above"], "left_semi").drop("_above")
            sides.append(nodes)
        differing = sides[0].join(sides[1], ["archive", "start"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
        if k == 0:
            state = F.when(F.col("a").isNull(), "extra").when(F.col("b").isNull(), "missing").otherwise("damaged")
            return differing.select("archive", F.col("start").alias("offset"), state.alias("state"))
        size = _RANGE * _FANOUT ** (k - 1)
        suspects = staged(differing.select("archive", F.col("start").alias("_above")), "differing")
