"""Packing of token ids into training sequences of one length.

Each task packs the documents it reads, one after the other. What a document
has beyond whole sequences goes to the open window whose fill level makes the
sum of squared numbers of windows per level smallest. That keeps windows of
all levels at hand, so that most of them close full. The few windows that are
open at the end of a task are joined and cut anew; one sequence per task is
padded. No text or token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rcflow.llm.tokens import text_encoder

#: Bytes of ids that a task hands over at once.
_BATCH_BYTES = 8 << 20
#: Sequences that a task may make before its numbers run into the next task's.
_TASK_SEQUENCES = 1 << 40


class Windows:
    """Open windows by fill level."""

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length + 1, np.int64)
        self.at: list[list[list[tuple]]] = [[] for _ in range(length)]  # the pieces of each window, by level

    def place(self, piece: tuple, size: int) -> list[tuple] | None:
        """Adds a piece of ``size`` ids to the best window; returns the window's pieces if that closes it."""
        # Entering a level of n windows adds 2n + 1 to the sum of squares, leaving one takes 2n - 1 from it.
        # A new window leaves no level, and a full one enters none.
        change = 2 * (self.count[size:] - self.count[: self.length + 1 - size]) + 2
        change[0] -= 1
        change[-1] -= 1
        allowed = self.count[: self.length + 1 - size] > 0
        allowed[0] = True
        # Of equally good levels the fullest.
        change = np.where(allowed, change, np.iinfo(np.int64).max)[::-1]
        level = len(change) - 1 - int(change.argmin())
        window = self.at[level].pop() if level else []
        if level:
            self.count[level] -= 1
        window.append(piece)
        if level + size == self.length:
            return window
        self.at[level + size].append(window)
        self.count[level + size] += 1
        return None

    def rest(self) -> Iterator[tuple]:
        """The pieces of all open windows, the fullest first."""
        for level in reversed(self.at):
            for window in level:
                yield from window


def sequences(docs: Iterator[tuple[object, bytes]], length: int) -> Iterator[list[tuple]]:
    """Packs (id, ids as bytes) into sequences, lists of (id, start, ids, ids of the whole document)."""
    windows, full = Windows(length), 4 * length
    for doc, ids in docs:
        total, cut = len(ids) // 4, len(ids) // full * full
        for i in range(0, cut, full):
            yield [(doc, i // 4, ids[i:i + full], total)]
        if cut < len(ids) and (closed := windows.place((doc, cut // 4, ids[cut:], total), (len(ids) - cut) // 4)):
            yield closed
    last, room = [], full
    for doc, start, ids, total in windows.rest():
        while ids:
            last.append((doc, start, ids[:room], total))
            start, ids, room = start + room // 4, ids[room:], room - len(last[-1][2])
            if not room:
                yield last
                last, room = [], full
    if last:
        yield last


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The pieces of all sequences of ``length`` token ids, each id of each document in exactly one piece.

    A document's ids are its text's, by the tokenizer file at ``tokenizer``,
    and ``end_id``; null and empty texts have the end alone. Returns per piece
    the document's id, ``start`` (the document's ids before it), ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens`` (ids of the whole
    document), ``sequence_id`` and ``offset``, its place there. Sequences are
    full but for one per task, which readers pad at its end. Repeated rows are
    packed once for each row; an empty table gives an empty table.
    """
    end = end_id.to_bytes(4, "little")
    columns = ["start", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)] + [
        T.StructField(c, T.BinaryType() if c == "ids" else T.LongType()) for c in columns])

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        encoded = ((doc, ids + end) for batch in batches for doc, ids in zip(batch["id"].array, encoder.each(batch["text"])))
        number, rows, size = TaskContext.get().partitionId() * _TASK_SEQUENCES, [], 0
        table = lambda: pd.DataFrame(rows, columns=schema.names).astype({id_col: "object"})
        for sequence in sequences(encoded, length):
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((None if pd.isna(doc) else doc, start, ids, total, number, offset))
                offset += len(ids) // 4
            number, size = number + 1, size + 4 * offset
            if size >= _BATCH_BYTES:
                yield table()
                rows, size = [], 0
        if rows:
            yield table()

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(packed, schema)
