"""The manifest tree against one built with the standard library's hash."""

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from rcflow.llm.merkle import _START, _binary, _finished, build_manifest, resumed, verify_copies

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and for each node the (place, run) of every level."""
    ways, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for way, k in zip(ways, where):
            way.append((k % 3, runs[k // 3]))
        where = [k // 3 for k in where]
        nodes = [digest(*r) for r in runs]
    return nodes[0], ways


def expected(rows, changed):
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for s in names}
    root, above = climb([trees[s][0] for s in names])
    out = []
    for s, rest in zip(names, above):
        ordered = sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        for r, way in zip(ordered, trees[s][1]):
            folded = leaf((*r[:2], changed(r[2])))
            for k, run in way + rest:
                folded = digest(*run[:k], folded, *run[k + 1:])
            siblings = [d for k, run in way + rest for i, d in enumerate(run) if i != k]
            out.append((r[0], leaf(r), trees[s][0], root, digest(*siblings), folded, folded == root))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, tree string").repartition(7)
    got = verify_copies(docs, COLUMNS, {"text": F.replace("text", F.lit("b"), F.lit(""))}).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows, lambda t: t and t.replace("b", "")), key=key)


def test_digests_are_the_standard_ones():
    blocks = np.random.default_rng(1).integers(0, 1 << 32, (2, 16, 5), dtype=np.uint32)
    state = np.repeat(_START, 5, axis=1)
    for block in blocks:
        state = resumed(state, block)
    want = [hashlib.sha256(b"".join(b[:, i].astype(">u4").tobytes() for b in blocks)).digest() for i in range(5)]
    assert _binary(_finished(state, np.full(5, 2, np.uint32))) == want


def test_many_documents_and_many_sources(spark):
    rng = random.Random(4)
    rows = [(i * 3, "big", rng.choice(["abc", "é", "", None, "x" * 300])) for i in range(4500)]
    rows += [(i, f"s{i % 2300}", "b" * (i % 3)) for i in range(2600)]
    rng.shuffle(rows)
    check(spark, rows)


def test_small_trees_and_odd_rows(spark):
    for n in (1, 2, 3, 4, 9, 10):
        check(spark, [(i, "only", "ab") for i in range(n)])
    check(spark, [(None, None, None), (None, None, None), (2**60 + 1, None, "b"), (5, "", "b"), (5, "", "b"), (5, "", "c"), (6, "é", "a")])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert build_manifest(docs, COLUMNS).root is None
    assert verify_copies(docs, COLUMNS, {}).collect() == []
