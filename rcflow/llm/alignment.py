"""Alignment of two tokenizers: where their tokens end together, and which tokens go with each other.

Both tokenizers cut the same bytes. Their token streams are merged in
lockstep: one vector holds the places in both streams for all texts of a batch,
and each step moves every text by one token, that of the stream which lies
behind. Where both have reached the same byte, the text is cut and the two
tokens are linked. Texts that are finished leave the vector. A long text would
hold up the others, so it is cut into stretches first, at bytes where both
streams end, and these move side by side.

How often a pair of ids is linked is counted over the whole corpus, and each
text is told how many of its links are the usual ones. The commonest pairs,
a bounded number, are sent to all tasks; the rest are joined.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rcflow.llm.staging import staged
from rcflow.llm.tokens import CUT, Words, byte_letters, joined_ids, oddly_spaced, text_encoder

#: Tokens of the first tokenizer in one stretch of a text.
STRETCH = 256
#: Bytes of text that are merged at once.
_AT_ONCE = 1 << 21
#: Pairs of ids that are sent to all tasks (12 bytes each), and pairs that a task counts before it passes them on.
COMMON_PAIRS, _COUNTED_PAIRS = 1 << 17, 1 << 20
#: Words whose pieces a worker keeps in each of two halves of its memory.
_KEPT_WORDS = 250_000
#: Spaces with what follows them up to the next space, a line feed, or what follows that.
_SEGMENTS = re.compile(r" +[^ \n]*|\n|[^ \n]+").findall
_B_BITS = 20


class PieceEncoder:
    """Ids of whole texts by a sentencepiece model, with each distinct word encoded once.

    A piece never goes on after a word into the next space, nor over a line
    feed, so a text's pieces are those of its words in a row.
    """

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._by_word = not any("▁" in p.lstrip("▁") or "\n" in p for p in pieces)
        self.lengths = np.array([1 if self._model.is_byte(i) else len(p.replace("▁", " ").encode())
                                 for i, p in enumerate(pieces)], np.int64)
        self.bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        self._known = Words(self._segment)

    def _segment(self, segment: str) -> bytes:
        # The model puts a space before what it is given.
        if not segment:
            ids = []
        elif segment == " ":
            ids = [self._model.piece_to_id("▁")]
        elif segment[0] == " ":
            ids = self._model.encode(segment[1:])
        elif segment == "\n":
            ids = self._model.encode(segment)[1:]
        else:
            ids = self._model.encode("\n" + segment)[2:]
        return np.array(ids, "<u4").tobytes()

    def each(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of a space and each text."""
        alone = {i: np.array(self._model.encode(t), np.uint32) for i, t in enumerate(texts)
                 if not self._by_word or "▁" in t or CUT in t}
        texts = ["" if i in alone else " " + t for i, t in enumerate(texts)]
        cut = [CUT.join(_SEGMENTS(t)) if odd else t.replace(" ", CUT + " ").replace("\n", f"{CUT}\n{CUT}")
               for t, odd in zip(texts, oddly_spaced(texts))]
        self._known = self._known.renewed(_KEPT_WORDS)
        return [alone.get(i, np.frombuffer(ids, "<u4")) for i, ids in enumerate(joined_ids(cut, self._known))]

    def ids(self, text: str) -> np.ndarray:
        """The ids of a space and ``text``."""
        return self.each([text])[0]


class ByteEncoder:
    """Ids of whole texts by a byte-level BPE tokenizer; names of special tokens are ordinary text."""

    def __init__(self, path: str):
        self._encoder = text_encoder(path, plain=True)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = self._encoder.vocabulary()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)

    def each(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of a space and each text."""
        return [np.frombuffer(ids, "<u4") for ids in self._encoder.each(" " + t for t in texts)]


@lru_cache(maxsize=2)
def _encoders(first: str, second: str) -> tuple[ByteEncoder, PieceEncoder]:
    """This worker's encoders."""
    return ByteEncoder(first), PieceEncoder(second)


def _stretches(ends_a: np.ndarray, ends_b: np.ndarray, docs_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches start in both streams: with each text, and after about each 256th token that ends with one of the other."""
    tries = np.arange(STRETCH - 1, len(ends_a) - 1, STRETCH)
    found = np.searchsorted(ends_b, ends_a[tries])
    met = ends_b[np.minimum(found, len(ends_b) - 1)] == ends_a[tries]
    while not met.all():  # the next token of these instead
        tries = np.where(met, tries, np.minimum(tries + 1, len(ends_a) - 1))
        found = np.searchsorted(ends_b, ends_a[tries])
        met = ends_b[np.minimum(found, len(ends_b) - 1)] == ends_a[tries]
    starts_a = np.unique(np.concatenate((docs_a[:-1], tries + 1)))
    starts_a = starts_a[starts_a < len(ends_a)]
    before = np.concatenate(([0], ends_a))[starts_a]
    return starts_a, np.searchsorted(ends_b, before, side="right")


def merged(ends_a: np.ndarray, ends_b: np.ndarray, docs_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (in the first stream, in the second) of all tokens that end together.

    ``ends_a`` and ``ends_b`` are the bytes at which the tokens of all texts
    end, counted through; ``docs_a`` is where each text starts in the first
    stream, and where the last one ends. Both streams end every text at the same byte.
    """
    if not len(ends_a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = _stretches(ends_a, ends_b, docs_a)
    last, links_a, links_b = np.append(a[1:], len(ends_a)), [], []
    while len(a):
        here, there = ends_a[a], ends_b[b]
        cut = here == there
        links_a.append(a[cut])
        links_b.append(b[cut])
        a, b = a + (here <= there), b + (there <= here)
        going = a < last  # the end of a stretch is a cut, so both streams are through at once
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


class _Groups:
    """Writes the groups between cuts as text, such as ``5,6|7;8|9,10``."""

    def __init__(self, n_a: int, n_b: int):
        self._n_a, self._n_b = n_a, n_b
        a, b = [b"%d" % i for i in range(n_a)], [b"%d" % i for i in range(n_b)]
        self._written = [s + end for ids, end in ((a, b","), (a, b"|"), (b, b","), (b, b";")) for s in ids]

    def write(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The written ids of all texts in order, and where each group ends among them."""
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[cuts_a], ends_b[cuts_b] = 1, 1
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        out = np.empty(len(a) + len(b), np.int64)
        # Before a token stand the other tokenizer's tokens of earlier groups and, if it is of the second one, of its own.
        out[np.arange(len(a)) + np.append(0, cuts_b + 1)[group_a]] = a + ends_a * self._n_a
        out[np.arange(len(b)) + (cuts_a + 1)[group_b]] = b + 2 * self._n_a + ends_b * self._n_b
        return list(map(self._written.__getitem__, out.tolist())), cuts_a + cuts_b + 2


@lru_cache(maxsize=2)
def _groups(n_a: int, n_b: int) -> _Groups:
    return _Groups(n_a, n_b)


def _same_bytes(ids: np.ndarray, pieces: list[bytes], raw: bytes) -> bool:
    return b"".join(map(pieces.__getitem__, ids.tolist())) == raw


def align(texts: list[str | None], first: str, second: str) -> pd.DataFrame:
    """For each text ``n_a, n_b, n_groups, groups_sha256, pairs, times``: its tokens, groups and distinct linked pairs."""
    encode_a, encode_b = _encoders(first, second)
    a, b = [], []
    none = np.zeros(0, np.uint32)
    filled = [t or "" for t in texts]
    for text, ids_a, ids_b in zip(filled, encode_a.each(filled), encode_b.each(filled)):
        if not text:
            ids_a, ids_b = none, none
        else:
            raw = (" " + text).encode()
            if not (_same_bytes(ids_a, encode_a.bytes, raw) and _same_bytes(ids_b, encode_b.bytes, raw)):
                ids_a, ids_b = none, none
        a.append(ids_a)
        b.append(ids_b)
    n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    all_a, all_b = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (a, b))
    docs_a = np.append(0, np.cumsum(n_a))
    cuts_a, cuts_b = merged(np.cumsum(encode_a.lengths[all_a]), np.cumsum(encode_b.lengths[all_b]), np.unique(docs_a))
    written, ends = _groups(len(encode_a.bytes), len(encode_b.bytes)).write(all_a, all_b, cuts_a, cuts_b)
    upto = np.searchsorted(cuts_a, docs_a)  # groups before each text
    places = np.append(0, ends)[upto].tolist()
    linked = all_a[cuts_a] << _B_BITS | all_b[cuts_b]
    digests, pairs, times = [], [], []
    for k in range(len(texts)):
        text = b"".join(written[places[k]:places[k + 1]])
        digests.append(hashlib.sha256(text[:-1]).hexdigest() if text else "")
        found, n = np.unique(linked[upto[k]:upto[k + 1]], return_counts=True)
        pairs.append(found.astype("<i8").tobytes())
        times.append(n.astype("<u4").tobytes())
    return pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": np.diff(upto), "groups_sha256": digests, "pairs": pairs, "times": times})


def _in_parts(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in lists, none with much more text than is merged at once."""
    part = texts.str.len().fillna(0).cumsum() // _AT_ONCE
    for _, rows in texts.groupby(part.to_numpy(), sort=False):
        yield [t if isinstance(t, str) else None for t in rows]


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids, and whether no other pair with its second id has more."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new = np.frombuffer(b"".join(batch["pairs"]), "<i8")
            n = np.frombuffer(b"".join(batch["times"]), "<u4")
            both, where = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            pairs, times = both, np.bincount(where, np.concatenate((times, n)), len(both)).astype(np.int64)
            if len(pairs) > _COUNTED_PAIRS:
                yield pd.DataFrame({"pair": pairs, "n": times})
                pairs, times = pairs[:0], times[:0]
        yield pd.DataFrame({"pair": pairs, "n": times})

    counts = aligned.select("pairs", "times").mapInPandas(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # An id has no more partners than the other vocabulary has ids.
    second = F.col("pair").bitwiseAND(F.lit((1 << _B_BITS) - 1))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second)))


def _common(counts: DataFrame) -> DataFrame:
    """The most frequent pairs, at most ``COMMON_PAIRS`` of them."""
    level = F.floor(8 * F.log2("n"))
    kept, least = 0, None
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # at most 8 x 64 rows
        kept += r["count"]
        if kept > COMMON_PAIRS:
            break
        least = r["level"]
    return counts.where(level >= least) if least is not None else counts.limit(0)


def align_tokenizers(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers go together in each text of ``docs``.

    ``first`` is the file of a byte-level BPE tokenizer, ``second`` that of a
    sentencepiece model, which sets a space before each text; so the first
    gets one too. Returns a row for each row of ``docs``: its id, ``n_a`` and
    ``n_b`` (tokens), ``n_groups`` (stretches between bytes where both end a
    token), ``n_links`` (pairs of tokens that end together), ``n_best`` (links whose pair of ids is
    linked most often, over all texts, among those with the same second id),
    ``count_sum`` (how often their pairs are linked, summed over links) and ``groups_sha256``,
    the digest of the groups' ids written as ``5,6|7;8|9,10``.

    A null or empty text, or one that either tokenizer changes, has no tokens:
    zeros and an empty digest. Repeated rows each count. Other columns are left
    out. An empty table gives an empty table.
    """
    @F.pandas_udf("n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary, times binary")
    def aligned(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([align(part, first, second) for part in _in_parts(texts)] or [align([], first, second)])

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), aligned(text_col).alias("found"))
    rows = staged(rows.select("id", "row", "found.*"), "aligned")
    counts = staged(_pair_counts(rows), "linked-pairs")
    common = _common(counts).toPandas().sort_values("pair")
    pairs, n, best = (np.append(common[c].to_numpy(np.int64), 0) for c in ("pair", "n", "best"))

    @F.pandas_udf("n_best long, count_sum long, rare array<long>, rare_times array<long>")
    def summed(own: pd.Series, times: pd.Series) -> pd.DataFrame:
        sizes = own.str.len().to_numpy(np.int64) // 8
        row, ends = np.repeat(np.arange(len(own)), sizes), np.cumsum(sizes)
        pair, n_times = np.frombuffer(b"".join(own), "<i8"), np.frombuffer(b"".join(times), "<u4").astype(np.int64)
        at = np.searchsorted(pairs[:-1], pair)
        known = (at < len(pairs) - 1) & (pairs[at] == pair)
        upto = np.append(0, np.cumsum(~known))[np.append(0, ends)]  # rare pairs before each row
        rare, rare_times = pair[~known], n_times[~known]
        total = lambda values: np.bincount(row, np.where(known, values[at] * n_times, 0), len(own)).astype(np.int64)
        split = lambda x: [x[i:j] for i, j in zip(upto[:-1], upto[1:])]
        return pd.DataFrame({"n_best": total(best), "count_sum": total(n), "rare": split(rare), "rare_times": split(rare_times)})

    sums = staged(rows.withColumn("sums", summed("pairs", "times")).drop("pairs", "times").select("*", "sums.*").drop("sums"),
                  "alignment-sums")
    rest = (sums.select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("rare_times").alias("times"))))
            .join(counts, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("n") * F.col("times")).alias("more_sum")))
    plus = lambda c, more: (F.col(c) + F.coalesce(more, F.lit(0))).alias(c)
    return sums.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256")
