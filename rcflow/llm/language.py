"""Language of texts and of the spans in them.

The script of a word narrows the languages it can be in, and the character
trigrams of the word score those. The best row of languages over all words
of a text, in which every change costs a penalty, then marks the spans: one
odd word does not interrupt a span, a sentence in another language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rcflow.llm.characters import code_points, gram_hashes, slices, sums
from rcflow.llm.training import bounded_sample
from rcflow.llm.words import spare_name

#: Letters of each script: first and last code point. Letters of all scripts that are not named here are a class of their own.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xAA, 0xAA), (0xBA, 0xBA), (0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x2AF),
              (0x1E00, 0x1EFF), (0xA722, 0xA7FF), (0xFF21, 0xFF3A), (0xFF41, 0xFF5A)],
    "greek": [(0x370, 0x373), (0x376, 0x377), (0x37B, 0x37D), (0x386, 0x386), (0x388, 0x3FF), (0x1F00, 0x1FFC)],
    "cyrillic": [(0x400, 0x481), (0x48A, 0x52F), (0x1C80, 0x1C88), (0xA640, 0xA69D)],
    "armenian": [(0x531, 0x556), (0x560, 0x588)],
    "hebrew": [(0x5D0, 0x5F2)],
    "arabic": [(0x620, 0x64A), (0x66E, 0x6D3), (0x6FA, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8C9), (0xFB50, 0xFDFB), (0xFE70, 0xFEFC)],
    "devanagari": [(0x900, 0x963), (0x971, 0x97F)],
    "bengali": [(0x980, 0x9E3)],
    "tamil": [(0xB82, 0xBD7)],
    "thai": [(0xE01, 0xE3A), (0xE40, 0xE4E)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "hangul": [(0x1100, 0x11FF), (0x3131, 0x318E), (0xAC00, 0xD7A3)],
    "kana": [(0x3041, 0x3096), (0x309D, 0x309F), (0x30A1, 0x30FA), (0x30FC, 0x30FF), (0xFF66, 0xFF9D)],
    "han": [(0x3005, 0x3007), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAD9), (0x20000, 0x323AF)],
    "gurmukhi": [(0xA01, 0xA51), (0xA59, 0xA5E), (0xA70, 0xA75)],
    "gujarati": [(0xA81, 0xAE3), (0xAF9, 0xAFF)],
    "oriya": [(0xB01, 0xB63), (0xB71, 0xB71)],
    "telugu": [(0xC00, 0xC63)],
    "kannada": [(0xC80, 0xCE3), (0xCF1, 0xCF3)],
    "malayalam": [(0xD00, 0xD57), (0xD5F, 0xD63), (0xD7A, 0xD7F)],
    "sinhala": [(0xD81, 0xDDF), (0xDF2, 0xDF3)],
    "lao": [(0xE81, 0xECE), (0xEDC, 0xEDF)],
    "tibetan": [(0xF40, 0xFBC)],
    "myanmar": [(0x1000, 0x103F), (0x1050, 0x108F), (0xA9E0, 0xA9EF), (0xA9FA, 0xA9FE), (0xAA60, 0xAA7F)],
    "ethiopic": [(0x1200, 0x135F), (0x1380, 0x138F), (0x2D80, 0x2DDE), (0xAB01, 0xAB2E)],
    "khmer": [(0x1780, 0x17D3), (0x17DC, 0x17DD)],
}
#: Buckets for trigrams, as a power of two.
_GRAM_BITS = 17
_GRAMS = 1 << _GRAM_BITS
#: Words that the search for the best path takes in one go.
_BLOCK = 64
_IMPOSSIBLE = -1e6
_letter = regex.compile(r"\p{L}").search
#: Runs of letters and their marks that belong to a script which is not in SCRIPT_RANGES.
_other_letters = regex.compile("(?V1)[[\\p{L}\\p{M}]--[\\p{Common}\\p{Inherited}\\p{Hiragana}\\p{Katakana}%s]]+" % "".join(
    rf"\p{{{name}}}" for name in SCRIPT_RANGES if name != "kana")).finditer


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: its script (0: no letter of any), and its lower case."""
    script, lower = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint32)
    every = lower.tobytes().decode("utf-32-le", "surrogatepass")
    others = [(m.start(), m.end() - 1) for m in _other_letters(every)]
    for k, ranges in enumerate([*SCRIPT_RANGES.values(), others], 1):
        for first, last in ranges:
            script[first:last + 1] = k
            for c in range(first, last + 1):
                low = every[c].lower()
                lower[c] = ord(low) if len(low) == 1 else c
    return script, lower


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words, runs of letters of one script: where they start, where they end, their script; and trigrams by letter."""
    script_of, lower_of = _tables()
    script = script_of[codes]
    edges = np.flatnonzero(np.diff(script, prepend=np.uint8(0), append=np.uint8(0)))
    starts, ends = edges[:-1], edges[1:]
    inside = script[starts] > 0
    return starts[inside], ends[inside], gram_hashes(np.where(script > 0, lower_of[codes], 0), _GRAM_BITS)


def best_path(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The state of each row of ``scores`` (rows by states) on the path of greatest sum, less ``penalty`` per change.

    Paths run from each of ``starts`` (which ends with the number of rows) to
    the next. Rows are taken in blocks: the best way through each block from
    every state to every other, for all blocks at once; then the best row of
    blocks; then the ways themselves.
    """
    k, sizes = scores.shape[1], np.diff(starts)
    blocks = -(-sizes // _BLOCK)
    first = np.concatenate(([0], np.cumsum(blocks)))
    place = np.arange(len(scores)) + np.repeat(first[:-1] * _BLOCK - starts[:-1], sizes)
    padded = np.zeros((first[-1] * _BLOCK, k))
    padded[place] = scores
    padded = padded.reshape(-1, _BLOCK, k)
    through = np.full((len(padded), k, k), 2 * _IMPOSSIBLE * _BLOCK)
    through[:, np.arange(k), np.arange(k)] = 0
    for t in range(_BLOCK):
        through = np.maximum(through, through.max(2, keepdims=True) - penalty) + padded[:, t, None, :]
    # From block to block, for all texts that have one more.
    order = np.argsort(-blocks, kind="stable")
    at, reach = np.zeros((len(sizes), k)), np.searchsorted(-blocks[order], -np.arange(blocks.max(initial=0)), side="left")
    came, best = np.zeros((first[-1], k), np.int64), np.zeros(first[-1], np.int64)
    for j, n in enumerate(reach):
        some = order[:n]
        ways = at[some, :, None] + through[first[some] + j]
        came[first[some] + j] = ways.argmax(1)
        at[some] = ways.max(1)
    entry, state = np.zeros(first[-1], np.int64), at.argmax(1)
    for j in range(len(reach) - 1, -1, -1):
        some = order[:reach[j]]
        here = first[some] + j
        best[here] = state[some]
        state[some] = entry[here] = came[here, state[some]]
    # Inside the blocks, from the known entry to the known exit.
    rows = np.arange(len(padded))
    value = np.full((len(padded), k), 2 * _IMPOSSIBLE * _BLOCK)
    value[rows, entry] = 0
    changed, source = np.zeros((_BLOCK, len(padded), k), bool), np.zeros((_BLOCK, len(padded)), np.int64)
    for t in range(_BLOCK):
        source[t] = value.argmax(1)
        other = value.max(1, keepdims=True) - penalty
        changed[t] = other > value
        value = np.maximum(value, other) + padded[:, t]
    path = np.zeros((len(padded), _BLOCK), np.int64)
    for t in range(_BLOCK - 1, -1, -1):
        path[:, t] = best
        best = np.where(changed[t][rows, best], source[t], best)
    return path.ravel()[place]


@dataclass
class LanguageModel:
    """Scores of trigrams by language, and the languages of each script."""

    languages: list[str]
    scores: np.ndarray
    by_script: np.ndarray
    common: int
    penalty: float

    def detect(self, texts: list[str]) -> Iterator[tuple[str, float, list[tuple[int, int, str]]]]:
        """Per text its language, the share of its letters in it, and its spans (start, end, language)."""
        codes, text_starts = code_points(texts)
        starts, ends, grams = _words(codes)
        owner = np.searchsorted(starts, text_starts)
        scores = np.empty((len(starts), len(self.languages)))
        step = 200_000
        for i in range(0, len(starts), step):
            a, b = starts[i:i + step], ends[i:i + step]
            edges = np.stack((a, b), 1).ravel() - a[0]
            scores[i:i + step] = sums(self.scores[grams[a[0]:b[-1]]], edges)[::2]
        allowed = self.by_script[_tables()[0][codes[starts]]]
        scores = np.where(allowed, scores, np.where(allowed.any(1, keepdims=True), _IMPOSSIBLE, 0))
        path = best_path(scores, owner, self.penalty)
        letters = sums(np.eye(len(self.languages))[path] * (ends - starts)[:, None], owner)
        for k, text in enumerate(texts):
            a, b = owner[k], owner[k + 1]
            if a == b:
                # Letters that many scripts share can be of any language.
                yield (self.languages[self.common], 0.0, []) if _letter(text) else ("und", 0.0, [])
                continue
            turns = np.concatenate(([a], a + 1 + np.flatnonzero(np.diff(path[a:b])), [b]))
            spans = [(int(starts[i] - text_starts[k]), int(ends[j - 1] - text_starts[k]), self.languages[path[i]])
                     for i, j in zip(turns[:-1], turns[1:])]
            yield self.languages[letters[k].argmax()], float(letters[k].max() / letters[k].sum()), spans


def learn_languages(docs: DataFrame, most_docs: int = 20_000, penalty: float = 12.0, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """A model of the languages in ``lang_col``, from all rows or, if there are more, about ``most_docs`` of them.

    Rows without text or language teach nothing; None if no row does.
    ``penalty`` is what a change of language costs, in natural logarithms of
    likelihood. Only counts by language and trigram reach the driver.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                count = counts.setdefault(lang, np.zeros(_GRAMS + 256, np.int64))
                for part in slices(texts.tolist()):
                    codes, _ = code_points(part)
                    starts, ends, grams = _words(codes)
                    script = _tables()[0][codes]
                    count[:_GRAMS] += np.bincount(grams[script > 0], minlength=_GRAMS)
                    count[_GRAMS:] += np.bincount(script, minlength=256)
        for lang, count in counts.items():
            seen = np.flatnonzero(count)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": count[seen]})

    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = bounded_sample(known.where("lang is not null"), "id", most_docs).where("text is not null").select("text", "lang")
    found = rows.mapInPandas(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), _GRAMS + 256))
    counts[pd.Categorical(found["lang"], languages).codes, found["gram"]] = found["n"]
    grams, scripts = counts[:, :_GRAMS] + 0.5, counts[:, _GRAMS:]
    scores = np.log(grams / grams.sum(1, keepdims=True))
    scores -= scores.max(0)
    letters = scripts[:, 1:].sum(1, keepdims=True)
    by_script = scripts.T > 0.01 * letters.T
    return LanguageModel(languages, scores.T.astype(np.float32), by_script, int(letters.argmax()), penalty)


def detect_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``; columns of these names are replaced.

    ``lang_pred`` is the language of most letters and ``score`` their share.
    ``spans`` are the stretches (start, end, lang) of one language, in
    characters. Null texts and texts without a letter are ``und`` with score 0
    and no spans, and so is everything without a model. Texts are read whole.
    """
    result = T.StructType.fromDDL("lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")

    @F.pandas_udf(result)
    def detected(texts: pd.Series) -> pd.DataFrame:
        rows = [r for part in slices(texts.tolist()) for r in (model.detect(part) if model else [("und", 0.0, [])] * len(part))]
        return pd.DataFrame([(lang, score, [dict(zip(("start", "end", "lang"), s)) for s in spans]) for lang, score, spans in rows],
                            columns=["lang_pred", "score", "spans"])

    found = spare_name(docs, "_found")
    out = docs.withColumn(found, detected(text_col))
    return out.withColumns({c: F.col(found)[c] for c in result.names}).drop(found)
