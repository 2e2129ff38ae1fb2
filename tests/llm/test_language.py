"""Language spans: the best path against all paths, and held-out accuracy on made-up languages."""

import itertools
import random

import numpy as np
import pytest

from rcflow.llm import language
from rcflow.llm.language import best_path, detect_languages, learn_languages

SYLLABLES = {"aa": "ka lo mi tu ren sa", "bb": "the ing ou st er al", "cc": "schö ung ei ver ach", "ru": "при вет мир да но"}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words)) + ". "


@pytest.mark.parametrize("block", [1, 3, 64])
def test_best_path_of_all_paths(monkeypatch, block):
    monkeypatch.setattr(language, "_BLOCK", block)
    rng = np.random.default_rng(block)
    sizes = [0, 1, 7, 3, 0, 6]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    scores = rng.normal(size=(starts[-1], 3))

    def value(path, a):
        return sum(scores[a + i, s] for i, s in enumerate(path)) - 0.8 * sum(p != q for p, q in zip(path, path[1:]))

    found = best_path(scores, starts, 0.8)
    for a, b in zip(starts[:-1], starts[1:]):
        best = max(value(p, a) for p in itertools.product(range(3), repeat=b - a))
        assert value(found[a:b], a) == pytest.approx(best)


def test_held_out_texts_and_spans(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, 60), lang, 0.5) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = learn_languages(docs.where("doc_id % 3 != 1"))
    got = detect_languages(docs.where("doc_id % 3 = 1"), model).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in got) and got
    a, b, c = sentence(rng, "aa", 30), sentence(rng, "bb", 12), sentence(rng, "aa", 500)
    odd = [(0, a + "mi the " + b + "🙂" + c), (1, None), (2, ""), (3, " 12 !"), (4, "漢字"), (5, "𐍈𐍉"), (6, "x"), (7, "привет")]
    got = {r.doc_id: r for r in detect_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [s.lang for s in got[0].spans] == ["aa", "bb", "aa"] and got[0].lang_pred == "aa"
    assert abs(got[0].spans[1].start - len(a)) <= 8 and abs(got[0].spans[1].end - len(a + b) - 7) <= 8
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert all(got[i].lang_pred in SYLLABLES for i in (4, 5, 6)) and got[7].lang_pred == "ru"


def test_every_script_is_learned(spark):
    # Made-up words in Latin, Telugu, Khmer, Ethiopic, Cherokee and, beyond U+FFFF, Adlam letters.
    first = {"aa": 0x61, "te": 0xC15, "km": 0x1780, "am": 0x1210, "chr": 0x13A0, "ff": 0x1E922}
    rng = random.Random(6)
    words = lambda lang: " ".join("".join(chr(first[lang] + rng.randrange(20)) for _ in range(5)) for _ in range(40))
    rows = [(i, words(lang), lang) for i, lang in enumerate([*first, *["aa"] * 4] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = detect_languages(docs.where("doc_id >= 20"), learn_languages(docs.where("doc_id < 20"))).collect()
    assert [(r.lang_pred, r.score) for r in got] == [(r.lang, 1.0) for r in got]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert learn_languages(docs) is None
    assert [r.lang_pred for r in detect_languages(docs, None).collect()] == ["und", "und"]
