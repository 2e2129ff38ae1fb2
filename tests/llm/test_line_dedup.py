"""Shared-line removal against a plain statement of the rule."""

import random
from collections import Counter

from rcflow.llm.line_dedup import drop_shared_lines

SPACES = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(texts, min_docs, min_chars):
    docs = [(t or "").split("\n") for t in texts]
    seen = Counter(k for lines in docs for k in {key(x) for x in lines} if len(k) >= min_chars)
    keep = lambda x: len(key(x)) < min_chars or seen[key(x)] < min_docs
    return [("\n".join(x for x in lines if keep(x)), len(lines), sum(not keep(x) for x in lines)) for lines in docs]


def test_matches_plain_rule_on_odd_texts(spark):
    rng = random.Random(5)
    pool = ["Menu", " menu\t", "MENU\r", "É menu", "é menu", "", "  ", "one", "two ", "a ", " a", "x" * 30_000]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(60)] + [None, "", "\n", "\n\n", "menu"]
    rows = [(i, t, "kept as it is", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines int").repartition(5)
    for min_docs, min_chars in ((10, 1), (3, 4), (2, 1)):
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs, min_docs, min_chars).collect()}
        assert got == dict(enumerate(expected(texts, min_docs, min_chars)))


def test_repeated_rows_and_ids_are_documents_of_their_own(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "a\nc"), (None, "a\nd"), (None, None)]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=2)
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got.collect()) == [
        (0, "", 0), (0, "d", 1), (1, "", 2), (1, "", 2), (1, "c", 1)]


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
