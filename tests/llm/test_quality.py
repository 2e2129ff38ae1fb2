"""Counts of the quality rules against a plain count, and held-out accuracy of the classifier."""

import random
import re

import pytest

from rcflow.llm.quality import COUNTS, Texts, judge_quality, learn_quality
from rcflow.llm.training import labelled_sample


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = (text or "").split("\n")
    again = sum(bool(x.strip(" \t\n\x0b\f\r")) and x in lines[:i] for i, x in enumerate(lines))
    return [len(words), sum(map(len, words)), sum((text or "").count(s) for s in "#*$%&|<>"), again, len(repeated)]


def made_up(rng, good):
    words = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(1, 8))) for _ in range(rng.randint(15, 80))]
    if not good:
        words = [rng.choice([w.upper() + "!!", w + "$$$", "| " + w]) for w in words]
    return " ".join(words) + "."


def test_counts(odd_texts):
    rng = random.Random(8)
    texts = [t or "" for t in odd_texts if len(t or "") < 6000]
    texts += [rng.choice([" ", "\n"]).join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(200)]
    texts += ["a b c d e\na b c d e\n \n \nx", "<a>|<b>\t#*$%&", "one two three four five " * 2]
    assert Texts(texts).counts().tolist() == [plain_counts(t) for t in texts]


def test_held_out_texts(spark, odd_texts):
    rng = random.Random(9)
    rows = [(i, made_up(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(docs.where("doc_id < 300"))
    got = judge_quality(docs.where("doc_id >= 300").withColumnRenamed("quality", "label"), model).collect()
    assert sum(r.kept == bool(r.label) for r in got) >= 98 and not any(r.base_failed for r in got)
    odd = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    got = judge_quality(odd, model).collect()
    assert len(got) == len(odd_texts) and all(0 <= r.quality <= 1 for r in got)
    assert [r.kept for r in got if r.doc_id < 3] == [False] * 3
    assert got[15].base_failed == (100 * got[15].n_repeat_words > 20 * got[15].n_words) == True  # one word 6,000 times


def test_without_labels_the_rules_decide(spark):
    docs = spark.createDataFrame([(1, "w " * 5, 1), (2, " ".join(map(str, range(50))), 1), (3, None, None)],
                                 "doc_id long, text string, quality int")
    assert learn_quality(docs) is None
    got = {r.doc_id: (r.kept, r.quality) for r in judge_quality(docs, None).collect()}
    assert got == {1: (False, None), 2: (True, None), 3: (False, None)}
    assert judge_quality(docs.limit(0), None).columns == ["doc_id", "text", "quality", *COUNTS, "base_failed", "kept"]


def test_sample_of_labels(spark):
    docs = spark.createDataFrame([(i, "t", 5) for i in range(1000)] + [(None, "t", 5)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i % 700, i % 2) for i in range(1400)] + [(None, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    counts = labelled_sample(docs, labels, "toxic", 5000).groupBy("toxic").count().collect()
    assert {r.toxic: r["count"] for r in counts} == {0: 350, 1: 350}
    assert 50 < labelled_sample(docs, labels, "toxic", 100).count() < 200
