"""The toxicity grammar on single clauses, and held-out accuracy. All insults here are made up for the tests."""

import itertools
import random

import pytest

from rcflow.llm.toxicity import INSULTS, SYMBOLS, ToxicityModel, grammar, learn_toxicity, parts, score_toxicity


@pytest.mark.parametrize("text, outcomes", [
    ("what an idiot", {"plain"}), ("you are an idiot", {"aimed"}), ("Sie ist ein Dummkopf!", {"aimed"}),
    ("he is not stupid", {"unmeant"}), ("the critic said the plan was stupid", {"unmeant"}),
    ("I will kill you", {"threat"}), ("we kill time", set()), ("I will never hurt you", set()),
    ("idiotic weather", set()), ("no. stupid", {"plain"}), ("kill. You there", set()), ("", set()), (None, set())])
def test_clauses(text, outcomes):
    found = list(ToxicityModel({"idiot ": 3.0, "stupid ": 3.0, "dummkopf ": 3.0}).clauses(text))
    assert {o for _, c in found for o in c} == outcomes


def test_composed_grammar_does_what_its_parts_do_in_turn():
    whole = grammar()
    for clause in itertools.product(SYMBOLS, repeat=6):
        symbols, weights = list(clause), [0.0] * len(clause)
        for part in parts():
            state = 0
            for k, symbol in enumerate(symbols):
                state, symbols[k], weight = part.step(state, symbol)
                weights[k] += weight
        state = 0
        for k, symbol in enumerate(clause):
            state, out, weight = whole.step(state, symbol)
            assert (out, round(weight, 9)) == (symbols[k], round(weights[k], 9)), clause


def in_order(model):
    """Scores of what is denied, plain, aimed and a threat, which must rise."""
    texts = "nobody is an idiot", "what an idiot", "you are an idiot", "I will kill you"
    return [model.score(model.features(list(model.clauses(t)))) for t in texts]


def made_up(rng, toxic, lang):
    syllables = {"x": "ka lo mi tu ren sa", "y": "vor ung ei lich ach"}[lang].split()
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
    for _ in range(rng.randint(2, 5) if toxic else 0):
        words.insert(rng.randrange(len(words)), {"x": "zorbl", "y": "quengl"}[lang] + rng.choice(syllables))
    return " ".join(w + rng.choice(["", "", "", ".", ",", "\n"]) for w in words)


def test_held_out_texts(spark, odd_texts):
    rng = random.Random(10)
    rows = [(i, made_up(rng, i % 5 == 0, "xy"[i % 2]), int(i % 5 == 0), 9.0) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = learn_toxicity(docs.where("doc_id < 350"))
    assert in_order(model) == sorted(in_order(model)) and len(set(in_order(model))) == 4
    got = score_toxicity(docs.where("doc_id >= 350"), model).collect()
    assert [r.predicted for r in got] == [r.toxic for r in got]
    assert all(0 <= r.score <= 1 and (r.toxic_clauses or not r.toxic) for r in got)
    odd = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(odd, model).collect()] == [0] * len(odd_texts)


def test_rare_insults_are_learned(spark):
    rng = random.Random(3)
    # One toxic text in 60 insults in the smaller language.
    rows = [(i, made_up(rng, i % 4 == 0, "y" if i % 240 in (0, 1, 2, 3) else "x"), int(i % 4 == 0)) for i in range(2400)]
    model = learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert {"zorbl", "quengl"} <= set(model.insults)
    assert not [t for t in model.insults if t[:4] not in ("zorb", "quen") and t.strip() not in INSULTS]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "you are a worthless idiot, you moron", 1), (2, "fine words", 1), (3, None, None)],
                                 "doc_id long, text string, toxic int")
    got = score_toxicity(docs, learn_toxicity(docs)).collect()
    assert [r.predicted for r in got] == [1, 0, 0]
    assert score_toxicity(docs.limit(0), learn_toxicity(docs.limit(0))).collect() == []
