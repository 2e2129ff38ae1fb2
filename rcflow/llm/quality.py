"""Quality of texts: fixed rules first, then a classifier trained on labelled rows.

The classifier is a logistic regression on hashed trigrams of characters and
hashed words and word pairs, each counted as a share of the text. Its scores
are turned into probabilities on labelled rows that it was not trained on,
and compared with one fixed threshold. Texts are scored many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rcflow.llm.characters import code_points, gram_hashes, slices, sums
from rcflow.llm.training import fit_logistic
from rcflow.llm.words import SPACES, spare_name

SYMBOLS = "#*$%&|<>"
#: Words in the windows that are compared for repeats.
_REPEAT = 5
_BITS = 15
#: Trigrams, words and word pairs each have their own buckets.
FEATURES = 3 << _BITS
#: Shares are small numbers; this brings them to the size that the penalty on weights expects.
_SCALE = 100.0
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _mix(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, base))), dtype=np.uint64)


def _in(codes: np.ndarray, signs: str) -> np.ndarray:
    table = np.zeros(129, bool)
    table[[ord(s) for s in signs]] = True
    return table[np.minimum(codes, 128)]


class Texts:
    """Words of several texts at once: where they are and a 64-bit hash of each."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.codes, self.starts = code_points(texts)
        inside = ~_in(self.codes, SPACES)
        edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
        self.inside, first, last = inside, edges[::2], edges[1::2]
        self.owner = np.searchsorted(first, self.starts)  # the first word of each text, and the end
        # The hash of a word is that of its letters and their places in it, from sums over all letters.
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
            _mix(self.codes.astype(np.uint64) + np.uint64(1)) * _powers(_ODD, len(self.codes))[:-1], dtype=np.uint64)))
        self.words = _mix((total[last] - total[first]) * _powers(_ODD_INVERSE, len(self.codes))[first])

    def counts(self) -> np.ndarray:
        """Per text, the numbers named in ``COUNTS``."""
        n_words = np.diff(self.owner)
        per_text = [n_words, sums(self.inside, self.starts), sums(_in(self.codes, SYMBOLS), self.starts),
                    [repeated_lines(t) for t in self.texts], sums(self._repeated(), self.owner)]
        return np.stack([np.asarray(x).astype(np.int64) for x in per_text], 1)

    def _repeated(self) -> np.ndarray:
        """Whether each word lies in a window of five words that its text has twice or more."""
        n, out = len(self.words) - _REPEAT + 1, np.zeros(len(self.words), bool)
        if n < 1:
            return out
        text = np.repeat(np.arange(len(self.texts)), np.diff(self.owner))
        same = np.flatnonzero(text[:n] == text[_REPEAT - 1:])
        window = text[same].astype(np.uint64)
        for k in range(_REPEAT):
            window = _mix(window * _ODD + self.words[same + k])
        order = np.argsort(window)
        equal = np.diff(window[order]) == 0
        twice = same[order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))]] if len(same) else same
        for k in range(_REPEAT):
            out[twice + k] = True
        return out

    def features(self) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """For trigrams, words and word pairs, the bucket of each and where each text's buckets start."""
        shift = np.uint64(64 - _BITS)
        pairs = _mix(self.words * _ODD + np.concatenate((self.words[1:], np.zeros(min(1, len(self.words)), np.uint64))))
        one, two = ((h >> shift).astype(np.int64) for h in (_mix(self.words), pairs))
        return ((gram_hashes(self.codes, _BITS), self.starts), (one + (1 << _BITS), self.owner), (two + (2 << _BITS), self.owner))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    lines = [x for x in lines if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def _vectors(texts: list[str]) -> Iterator:
    """The features of each text as a sparse vector."""
    found = Texts(texts)
    parts = found.features()
    for k in range(len(texts)):
        size: dict[int, float] = {}
        for buckets, starts in parts:
            own, n = np.unique(buckets[starts[k]:starts[k + 1]], return_counts=True)
            size.update(zip(own.tolist(), (_SCALE * n / max(1, n.sum())).tolist()))
        yield Vectors.sparse(FEATURES, size)


@dataclass
class QualityModel:
    """Weights of the features, and how their sum becomes a probability."""

    intercept: float
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, texts: Texts) -> np.ndarray:
        total = np.full(len(texts.texts), self.intercept)
        for buckets, starts in texts.features():
            total += _SCALE * sums(self.weights[buckets], starts) / np.maximum(1, np.diff(starts))
        return total

    def probability(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(texts) + self.shift, -500, 500)))


def learn_quality(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> QualityModel | None:
    """A model of ``label_col`` (1: good) from labelled rows, such as a ``labelled_sample`` of a corpus.

    Every fifth row is kept from the training and serves to calibrate the
    probabilities. None unless both labels occur.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), text_col, label_col)

    @F.udf(VectorUDT(), useArrow=False)
    def vector(text):
        return next(_vectors([text or ""]))

    for_scores = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(5)) == 0
    fitted = fit_logistic(rows.where(~for_scores), vector(text_col), label_col, penalty=1e-3)
    if fitted is None:
        return None
    model = QualityModel(fitted[0], fitted[1].astype(np.float32))

    @F.pandas_udf("array<double>")
    def raw(texts: pd.Series) -> pd.Series:
        return pd.Series([[x] for part in slices(texts.tolist()) for x in model.raw(Texts(part)).tolist()])

    scale = fit_logistic(rows.where(for_scores), raw(text_col), label_col, penalty=1e-3)
    if scale and scale[1][0] > 0:
        model.shift, model.slope = scale[0], float(scale[1][0])
    return model


def judge_quality(docs: DataFrame, model: QualityModel | None, min_words: int = 10, max_repeat_percent: int = 20,
                  threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of the rules, ``base_failed``, ``quality`` and ``kept``; columns of these names are replaced.

    ``n_words`` words have ``word_chars`` characters; ``n_symbols`` counts
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words in five-word windows that occur
    twice or more in the text. ``base_failed`` are texts with fewer than
    ``min_words`` words or more than ``max_repeat_percent`` percent of repeated ones.
    ``quality`` is the chance of a good text, null without a model; ``kept``
    texts passed the rules and reach ``threshold``, or have no model to judge
    them. Null texts have no words. Texts are read whole.
    """
    result = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("quality", T.DoubleType())])

    @F.pandas_udf(result)
    def judged(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for part in slices(texts.tolist()):
            found = Texts(part)
            parts.append(pd.DataFrame(found.counts(), columns=COUNTS).assign(quality=model.probability(found) if model else None))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=result.names)

    found = spare_name(docs, "_found")
    out = docs.withColumn(found, judged(text_col))
    out = out.withColumns({c: F.col(found)[c] for c in result.names}).drop(found)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("quality") >= threshold, F.lit(True)))
