"""Source mixing: targets by repeated sharing, exact budgets, odd rows."""

import random
import re
from collections import defaultdict

import pytest

from rcflow.llm import mixing
from rcflow.llm.mixing import mix_sources, repeated_texts


def targets(sizes, weights, share, most):
    """Share the total by weight; whoever is above the limit stops there and the others share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if part[s] > most * sizes[s]}
        if not full:
            return out | part
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def made_up(rng, n):
    names = ["b", "a", None, "Ä", "z", "tiny"]
    for i in range(n):
        source = rng.choices(names, weights=[60, 10, 9, 8, 12, 1])[0]
        yield i, " ".join(["w"] * rng.choice([0, 1, 3, 20, 400])), source, 1.0


@pytest.mark.parametrize("range_docs", [4_000, 7])
def test_budgets_are_met_to_the_word(spark, monkeypatch, range_docs):
    monkeypatch.setattr(mixing, "RANGE_DOCS", range_docs)
    rows = [*made_up(random.Random(1), 400), (None, None, "a", 0.0), (7, "x y", "a", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == len((r.text or "").split())
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    want = targets(sizes, (3, 1, 2), 1.5, 2)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert {s: abs(taken[s] - want[s]) <= 1 for s in sizes} == dict.fromkeys(sizes, True)
    again = mix_sources(docs.repartition(7)).collect()
    order = lambda rows: sorted((str(r.doc_id), r.text or "", r.taken) for r in rows)
    assert order(again) == order(got)


def test_a_target_just_below_a_whole_pass(spark):
    rows = [(i, "w " * 333, "a") for i in range(3)] + [(i, "w " * 200, "b") for i in range(3, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, weights=(3, 1)).collect()
    assert {r.target for r in got if r.source == "b"} == {599.625}
    assert [r.taken for r in got if r.source == "b"] == [200] * 3
    assert sum(r.taken for r in got if r.source == "a") == 1799


def test_repeats_carry_the_words_taken(spark):
    docs = spark.createDataFrame([(i, f"one\ttwo  three{i} \n", "s") for i in range(8)] + [(9, " ", "s")],
                                 "doc_id long, text string, source string")
    mixed = mix_sources(docs, weights=(1,), share=1.5)
    texts = [r.text for r in repeated_texts(mixed).collect()]
    assert sum(len(re.findall(r"\S+", t)) for t in texts) == sum(r.taken for r in mixed.collect()) == 36
    assert " " in texts


def test_empty_and_blank_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    assert [r.taken for r in mix_sources(spark.createDataFrame([(1, None, None), (2, " ", "a")], schema)).collect()] == [0, 0]
