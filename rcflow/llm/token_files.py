"""Files of token ids that give out single documents without unpacking the rest.

A file is a row of independent zstandard frames, each with a checksum and the
ids of some documents. Two skippable frames follow, which zstandard's own tools
pass over: an index of the documents in each frame, and the seek table of the
zstandard seekable format, whose last nine bytes tell a reader where to start.

Payload of a frame: number of documents (u32), their ids (i64 each, with a
byte per id that is 1 for null), their numbers of tokens (u64 each), and the
tokens of all in a row (u32 each). All numbers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rcflow.llm.folders import open_folder
from rcflow.llm.tokens import text_encoder

_SKIPPABLE_INDEX = 0x184D2A50
_SKIPPABLE_SEEK_TABLE = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_SEEK_ENTRY = np.dtype([("size", "<u4"), ("raw_size", "<u4"), ("checksum", "<u4")])
_INDEX_ENTRY = np.dtype([("least", "<i8"), ("greatest", "<i8"), ("docs", "<u4"), ("tokens", "<u8")])
#: Bytes of tokens after which a frame ends. A longer document has a frame of its own.
_FRAME_BYTES = 1 << 18
#: Bytes of a file that a task reads.
_TASK_BYTES = 1 << 24


def _checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


def _payload(docs: list[tuple[int | None, bytes]]) -> bytes:
    names = np.array([d or 0 for d, _ in docs], "<i8")
    nulls = np.array([d is None for d, _ in docs], np.uint8)
    sizes = np.array([len(ids) // 4 for _, ids in docs], "<u8")
    return b"".join([struct.pack("<I", len(docs)), names.tobytes(), nulls.tobytes(), sizes.tobytes(), *(i for _, i in docs)])


def unpack_frame(frame: bytes, checksum: int | None = None) -> list[tuple[int | None, bytes]]:
    """The documents (id, token ids as bytes) of one frame; raises ValueError where it is damaged."""
    try:
        raw = zstandard.ZstdDecompressor().decompress(frame)
    except zstandard.ZstdError as e:
        raise ValueError(f"damaged frame: {e}") from e
    if checksum is not None and _checksum(raw) != checksum:
        raise ValueError("damaged frame: its checksum differs from the seek table's")
    n = struct.unpack_from("<I", raw)[0]
    names = np.frombuffer(raw, "<i8", n, 4).tolist()
    nulls = np.frombuffer(raw, np.uint8, n, 4 + 8 * n)
    ends = 4 * np.cumsum(np.frombuffer(raw, "<u8", n, 4 + 9 * n)).astype(np.int64)
    tokens = raw[4 + 17 * n:]
    return [(None if null else name, tokens[a:b]) for name, null, a, b in zip(names, nulls, [0, *ends[:-1].tolist()], ends.tolist())]


def write_file(out, docs: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Writes (id, token ids as bytes) to the binary stream ``out``; returns the numbers of documents and frames."""
    pack = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    seek, index, waiting, size = [], [], [], 0

    def end_frame():
        raw = _payload(waiting)
        frame = pack(raw)
        out.write(frame)
        names = [d for d, _ in waiting if d is not None] or [0]
        seek.append((len(frame), len(raw), _checksum(raw)))
        index.append((min(names), max(names), len(waiting), size // 4))

    for doc in docs:
        if waiting and size + len(doc[1]) > _FRAME_BYTES:
            end_frame()
            waiting, size = [], 0
        waiting.append(doc)
        size += len(doc[1])
    if waiting:
        end_frame()
    entries = np.array(index, _INDEX_ENTRY).tobytes()
    out.write(struct.pack("<II", _SKIPPABLE_INDEX, len(entries)) + entries)
    entries = np.array(seek, _SEEK_ENTRY).tobytes()
    out.write(struct.pack("<II", _SKIPPABLE_SEEK_TABLE, len(entries) + 9) + entries
              + struct.pack("<IBI", len(seek), _WITH_CHECKSUMS, _SEEKABLE_MAGIC))
    return sum(x[2] for x in index), len(index)


def read_tables(file, size: int) -> pd.DataFrame:
    """The frames of an open file of ``size`` bytes: where each lies, its checksum, and what it holds."""
    file.seek(size - 9)
    n, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE_MAGIC or flags != _WITH_CHECKSUMS:
        raise ValueError("no seek table at the end of the file")
    length = 16 + n * (_SEEK_ENTRY.itemsize + _INDEX_ENTRY.itemsize)
    file.seek(size - 9 - length)
    raw = file.read(length)
    index = np.frombuffer(raw, _INDEX_ENTRY, n, 8)
    seek = np.frombuffer(raw, _SEEK_ENTRY, n, 16 + n * _INDEX_ENTRY.itemsize)
    ends = np.cumsum(seek["size"], dtype=np.int64)
    return pd.DataFrame({"frame": np.arange(n), "at": ends - seek["size"], "size": seek["size"].astype("int64"),
                         "checksum": seek["checksum"].astype("int64"), "least": index["least"],
                         "greatest": index["greatest"], "docs": index["docs"].astype("int64"),
                         "tokens": index["tokens"].astype("int64")})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> int:
    """Writes all documents, in ascending order of id over the files by name; returns their number.

    A document's ids are its text's, by the tokenizer file at ``tokenizer``,
    and ``end_id``; null and empty texts have the end alone. Null ids come
    first; rows that repeat an id are all written, in order of their texts'
    hashes. ``folder`` must be new and reachable from all workers. A file
    appears under its name only when it is complete, so a task that is run
    again after a loss replaces its own file and nothing else.
    """
    end = end_id.to_bytes(4, "little")

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, encoder = TaskContext.get(), text_encoder(tokenizer)
        where, path = open_folder(folder)
        name, attempt = f"tokens-{task.partitionId():06d}.zst", f"_attempt-{task.taskAttemptId()}"
        rows = ((None if pd.isna(doc) else int(doc), ids + end)
                for batch in batches for doc, ids in zip(batch["id"].array, encoder.each(batch["text"])))
        with where.open_output_stream(f"{path}/{attempt}") as out:
            n, frames = write_file(out, rows)
        where.move(f"{path}/{attempt}", f"{path}/{name}")
        yield pd.DataFrame({"docs": [n], "frames": [frames]})

    where, path = open_folder(folder)
    where.create_dir(path, recursive=True)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    return ordered.mapInPandas(written, "docs long, frames long").agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents in ``folder``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary).

    With ``doc_ids`` only these documents, and only the frames that may hold
    them are read. Every frame is checked against both of its checksums.
    """
    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size in zip(batch["path"], batch["length"]):
                where, name = open_folder(path)
                with where.open_input_file(name) as file:
                    yield read_tables(file, size).assign(path=path)

    wanted = None if doc_ids is None else frozenset(doc_ids)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, frames in batch.groupby("path", sort=False):
                where, name = open_folder(path)
                with where.open_input_file(name) as file:
                    for f in frames.itertuples():
                        found = unpack_frame(file.read_at(f.size, f.at), f.checksum)
                        sizes = np.array([len(ids) // 4 for _, ids in found])
                        starts = f.before + np.cumsum(sizes) - sizes
                        rows = [(d, s, ids) for (d, ids), s in zip(found, starts.tolist()) if wanted is None or d in wanted]
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64", "start": "int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zst").load(folder).select("path", "length")
    schema = "frame long, at long, size long, checksum long, least long, greatest long, docs long, tokens long, path string"
    frames = files.repartition("path").mapInPandas(tables, schema)
    # Sums over files first: one row each, so only they are ordered as a whole.
    earlier = (Window.unboundedPreceding, -1)
    before = lambda order: F.coalesce(F.sum("tokens").over(order.rowsBetween(*earlier)), F.lit(0))
    totals = frames.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    totals = totals.select("path", before(Window.orderBy("path")).alias("_file"))
    inside = before(Window.partitionBy("path").orderBy("frame"))
    frames = frames.withColumn("_inside", inside).join(totals, "path").withColumn("before", F.col("_file") + F.col("_inside"))
    if wanted is not None:
        ids = F.array(*[F.lit(i).cast("long") for i in wanted]) if wanted else F.array().cast("array<long>")
        frames = frames.where(F.exists(ids, lambda i: (i >= F.col("least")) & (i <= F.col("greatest"))))
    # A frame's row is small but its documents are not: rows are dealt out by the bytes they stand for.
    frames = frames.select("path", "at", "size", "checksum", "before")
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    frames = frames.repartition(max(spark.sparkContext.defaultParallelism, total // _TASK_BYTES), "path", F.floor(F.col("at") / _TASK_BYTES))
    return frames.mapInPandas(documents, "doc_id long, start long, ids binary")
