"""Near-duplicate texts by SimHash fingerprints and a generalised pigeonhole search.

Two fingerprints that differ in at most d bits differ, in at least one of
several parts, in at most that part's threshold, as long as the thresholds plus
one add up to d + 1. Bits that go together are put into one part, and the
thresholds (-1 leaves a part out) are chosen by dynamic programming to make
the fewest candidates, estimated from how often each bit, and each pair of
bits, agrees over all fingerprints. The choice decides the cost, never the
result: every candidate is checked on all 64 bits, and no pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcflow.llm.components import connected_components
from rcflow.llm.groups import bucket_groups
from rcflow.llm.staging import staged

BITS = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shingles whose bits are counted at once.
_AT_ONCE = 1 << 16
#: Fingerprints that one task compares with each other.
_GROUP = 4096
#: What it costs to write, shuffle and group one key, in comparisons of two fingerprints.
_KEY_COST = 50


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of ``text``, as a signed integer.

    A bit is 1 if it is set in over half the XXH64 values of the shingles.
    Words are lower-cased (A-Z), shingles are joined by one space; a text with
    fewer words is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    count = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], gaps + 1))[:count].tolist()
    ends = np.concatenate((gaps, [len(joined)]))[-count:].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for i in range(0, count, _AT_ONCE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[i:i + _AT_ONCE], ends[i:i + _AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _pairs_of_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many fingerprints have both of two bits, for all pairs of bits."""
    both = np.zeros((BITS, BITS))
    for batch in batches:
        bits = _bits(batch["fingerprint"].to_numpy()).astype(np.float32)
        both += bits.T @ bits
    i, j = np.indices(both.shape)
    yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": both.ravel().astype("int64")})


def _agreement(both: np.ndarray, total: int) -> np.ndarray:
    """Chance that two fingerprints agree in bit i and in bit j; on the diagonal, in bit i."""
    one = np.diag(both)
    neither = total - one[:, None] - one[None, :] + both
    return (both**2 + (one[:, None] - both) ** 2 + (one[None, :] - both) ** 2 + neither**2) / total**2


def _parts(agree: np.ndarray, n_parts: int) -> list[list[int]]:
    """The bits in ``n_parts`` parts of about equal width, those that agree together in one part."""
    single = np.diag(agree)
    tied = np.abs(agree - single[:, None] * single[None, :])
    np.fill_diagonal(tied, 0)
    free, parts = set(range(BITS)), []
    for k in range(n_parts):
        part = [max(sorted(free), key=lambda b: tied[b, sorted(free)].sum())]
        free.discard(part[0])
        while len(part) < BITS * (k + 1) // n_parts - BITS * k // n_parts:
            part.append(max(sorted(free), key=lambda b: tied[b, part].sum()))
            free.discard(part[-1])
        parts.append(part)
    return parts


def _cost(part: list[int], threshold: int, agree: np.ndarray, total: int) -> float:
    """Estimated comparisons for the pairs that differ in at most ``threshold`` bits of ``part``."""
    if threshold < 0:
        return 0.0
    match = []  # each bit given the earlier bit that it goes with most
    for k, b in enumerate(part):
        match.append(max([agree[b, b], *(agree[b, a] / agree[a, a] for a in part[:k])]))
    # Sum over all choices of ignored bits of the chance that the others agree.
    sums = [1.0] + [0.0] * threshold
    for m in match:
        sums = [sums[t] * m + (sums[t - 1] if t else 0.0) for t in range(threshold + 1)]
    return math.comb(len(part), threshold) * total * _KEY_COST + sums[threshold] * total**2 / 2


def search_plan(both: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with the threshold of each, by least estimated cost."""
    agree, best = _agreement(both, total), (math.inf, [])
    for n_parts in range(1, max_distance + 2):
        parts = _parts(agree, n_parts)
        plans = {0: (0.0, [])}  # by thresholds-plus-one spent so far
        for part in parts:
            longer: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, min(max_distance - spent, 3, len(part) - 1) + 1):
                    new = cost + _cost(part, t, agree, total)
                    if new < longer.get(spent + t + 1, (math.inf,))[0]:
                        longer[spent + t + 1] = (new, [*chosen, (part, t)])
            plans = longer
        best = min(best, plans.get(max_distance + 1, best), key=lambda p: p[0])
    return [(part, t) for part, t in best[1] if t >= 0]


def _masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """For each part and each choice of bits to ignore, the bits that must agree, as signed integers."""
    masks = []
    for part, threshold in plan:
        for ignored in combinations(part, threshold):
            mask = sum(1 << b for b in part if b not in ignored)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def stars(values: np.ndarray, max_distance: int) -> tuple[list, list]:
    """Links that join the ``values`` reachable from each other by steps of ``max_distance`` bits: (members, roots).

    Each value leaves the search when it is first reached, so a dense group takes few passes.
    """
    members, roots, left = [], [], np.unique(values.astype(np.int64)).view(np.uint64)
    while left.size:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and left.size:
            near = np.bitwise_count(left ^ queue.pop()) <= max_distance
            if near.any():
                found = left[near]
                members.extend(found.view(np.int64).tolist())
                roots.extend([root.view(np.int64).item()] * len(found))
                queue.extend(found)
                left = left[~near]
    return members, roots


def _near(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints of at most ``max_distance`` differing bits."""
    counted = fingerprints.mapInPandas(_pairs_of_bits, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS, BITS))
    for r in counted.collect():  # at most 64 x 64 rows
        both[r.i, r.j] = r.n
    masks = _masks(search_plan(both, max(1, fingerprints.count()), max_distance))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for first, second in zip(batch["first"], batch["second"]):
                values = first if second is None else np.concatenate((first, second))
                members, roots = stars(np.asarray(values, np.int64), max_distance)
                a += members
                b += roots
            yield pd.DataFrame({"a": a, "b": b}, dtype="int64")

    keyed = fingerprints.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("part", "mask"))
    keyed = keyed.select("part", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint")
    values = lambda side: F.transform(side, lambda m: m["fingerprint"]).alias(side)
    groups = bucket_groups(keyed, ["part", "value"], _GROUP).select(values("first"), values("second"))
    return groups.mapInPandas(linked, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text_hash`` (XXH64 of the text), ``fingerprint``, ``component_id`` and ``root``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    document's own included, and null only if no member has an id. ``root``, a
    fingerprint, tells groups apart even where ids repeat. Null, empty and blank texts have fingerprint 0 and are linked like any others.
    Repeated rows are rows of one group. An empty table gives an empty table.
    """
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = staged(docs.select(F.col(id_col).alias(id_col), F.xxhash64(text_col).alias("text_hash"),
                                hashed(text_col).alias("fingerprint")), "fingerprints")
    # Copies are one node, however many there are.
    classes = staged(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_least")), "fingerprint-classes")
    found = connected_components(_near(classes.select("fingerprint"), max_distance))
    joined = classes.join(found, classes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_component"))
    least = joined.groupBy("_component").agg(F.min("_least").alias("component_id"))
    labels = joined.join(least, "_component").select("fingerprint", "component_id", F.col("_component").alias("root"))
    return prints.join(labels, "fingerprint").select(id_col, "text_hash", "fingerprint", "component_id", "root")


def one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their group of :func:`simhash_groups`: the one of smallest id (then text hash).

    Rows equal in id and text are one document, which stays once. Rows that
    repeat an id with another text are documents of their own. A group whose
    members have no id is kept by its smallest text hash.
    """
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("text_hash").alias("hash"))
    chosen = groups.groupBy("root").agg(F.min(row).alias("chosen")).select("chosen")
    own = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    rows = docs.select(F.struct("*").alias("doc"), own.alias("own"))
    return rows.join(chosen, F.col("own") == F.col("chosen")).dropDuplicates(["own"]).select("doc.*")
