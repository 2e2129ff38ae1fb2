"""Licence rules: base phrases against a plain search, and what single sentences name."""

import random
import re

import pytest

from rcflow.llm.licenses import _AROUND, PHRASES, scan_licenses, signature_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    """n_words, n_base, first, last and labels of the phrases."""
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in hits]
    return (len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits})))


def test_phrases_match_a_plain_search(spark, odd_texts):
    rng = random.Random(8)
    words = "MIT mit license License, LICENSE licence apache general public gnu version 2 0 cc by é <license> . \n".split(" ")
    texts = odd_texts + [" ".join(rng.choices(words, k=rng.choice([3, 30, 3000]))) for _ in range(80)]
    texts += ["mit license", "xmit license", "mit\nlicense", "mit-license", "İmit license", "mit license mit license"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(4)
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), repr(text)[:90]
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.fixture(scope="module")
def labels_of(spark):
    def scan(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return [r for r in sorted(scan_licenses(docs).collect(), key=lambda r: r.doc_id)]
    return scan


SENTENCES = {
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Released under the MIT License.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
    "GNU Lesser General Public Licence v 2.1": "lgpl-2.1",
    "published under the Mozilla Public License 2.0 and the Boost Software License": "bsl-1.0,mpl-2.0",
    "Er fährt mit dem Zug.": "",
    "His driving license expired.": "",
}


def test_sentences(labels_of):
    got = labels_of(list(SENTENCES))
    assert [r.labels for r in got] == list(SENTENCES.values())
    # What lies within a find of higher rank is no find of its own.
    assert [tuple(s) for s in got[0].spans] == [(0, 7, "apache-2.0")]
    assert got[4].score > got[0].score > got[5].score > got[8].score == 0


def test_rules_fit_their_surroundings():
    rules = signature_rules()
    assert len(rules) > 300 and len({(pattern, label) for _, _, pattern, label, *_ in rules}) == len(rules)
    for keyword, near, pattern, *_ in rules:
        assert re.compile(pattern) and pattern.count("<") == 2  # one looks behind
        assert len(pattern.split("<")[1].split(" ")) <= _AROUND


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "mit license"), (None, "mit license")], "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).collect()] == ["mit", "mit"]
    assert scan_licenses(docs.limit(0)).collect() == []
