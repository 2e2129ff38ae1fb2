"""SimHash groups against all pairs compared one by one."""

import random

import numpy as np
import pytest
import xxhash

from rcflow.llm import simhash
from rcflow.llm.simhash import fingerprint, one_per_group, search_plan, simhash_groups, stars


def plain_fingerprint(text, k):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, most):
    """Smallest position reachable over pairs of at most ``most`` differing bits."""
    label = list(range(len(values)))
    near = [[j for j, w in enumerate(values) if (v ^ w).bit_count() <= most] for v in values]
    changed = True
    while changed:
        changed = False
        for i, js in enumerate(near):
            low = min(label[j] for j in js)
            changed |= low < label[i]
            label[i] = min(label[i], low)
    return label


@pytest.mark.parametrize("text", [None, "", " \t", "One", "a B", "É é É a\tb  c\n", "w " * 70_000, "x" * 100_000])
def test_fingerprint_follows_its_definition(text):
    for k in (1, 3):
        assert fingerprint(text, k) % (1 << 64) == plain_fingerprint(text, k)


@pytest.mark.parametrize("group", [4096, 5])
def test_groups_match_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "_GROUP", group)
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 60, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            near = list(base)
            for _ in range(rng.randint(0, 2)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
    texts += [None, "", " ", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    for most in (0, 3, 6):
        groups = simhash_groups(docs, 3, most)
        got = {r.doc_id: r.component_id for r in groups.collect()}
        want = components([plain_fingerprint(t, 3) for t in texts], most)
        assert got == dict(enumerate(want))
        assert sorted(r.doc_id for r in one_per_group(docs, groups).collect()) == sorted(set(want))


def test_no_pair_is_missed_whatever_the_statistics():
    rng = np.random.default_rng(1)
    for most in (0, 1, 3, 5):
        for total in (10, 10**5, 10**9):
            bits = (rng.random((500, 64)) < rng.random(64)).astype(float)
            plan = search_plan(bits.T @ bits * total / 500, total, most)
            assert sum(t + 1 for _, t in plan) == most + 1
            used = [b for part, _ in plan for b in part]
            assert len(used) == len(set(used))


def test_stars_reach_over_steps():
    members, roots = stars(np.array([0, 7, 63, 15 << 40, 7]), 3)
    assert set(zip(members, roots)) == {(7, 0), (63, 0)}


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (2, "x y z"), (2, "x y z"), (2, "quite another text here"), (5, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = one_per_group(docs, simhash_groups(docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a b c d"), (2, "quite another text here"), (2, "x y z")]
    empty = docs.limit(0)
    assert one_per_group(empty, simhash_groups(empty)).collect() == []
