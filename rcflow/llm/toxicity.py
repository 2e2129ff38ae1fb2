"""Toxic texts, found by a weighted grammar over clauses.

A clause is read as a row of word classes: insults, threats, whom they are
aimed at, negations and verbs of reported speech. Small finite-state
transducers each treat one of these matters, and are composed into one: what
is denied or quoted is no attack of the writer's, what is aimed at somebody is
a worse one, and a threat needs somebody to be threatened. Which words insult,
and how much each outcome weighs, is learned from labelled texts; their order,
from denied insults to threats, is not. Words are learned whole and by how they begin, so forms that no label has shown count too.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcflow.llm.staging import staged
from rcflow.llm.training import fit_logistic
from rcflow.llm.words import spare_name

NEGATION = """not never no nobody none neither nor without cannot nicht kein keine keinen keinem keiner nie niemals niemand
    ohne weder ne pas jamais sans aucun aucune personne ni no nunca jamás sin nadie ningún ninguna tampoco""".split()
REPORTING = """said says saying called calls quoted quotes wrote writes claimed claims reported reports accused alleged
    according sagte sagt nannte nennt schrieb schreibt behauptete behauptet zitierte meldete laut angeblich dit disait
    écrit écrivait appelait appelle affirmait prétend selon dijo dice llamó llama escribió escribe afirmó según""".split()
TARGET = """you your yourself he him she her they them du dich dir ihr euch er sie ihn tu te toi vous il elle ils elles lui
    tú ti usted ustedes él ella ellos ellas""".split()
THREATS = """kill hurt destroy beat burn stab shoot strangle murder punch choke crush töten schlagen verletzen umbringen
    verprügeln erschießen erstechen erwürgen vernichten tuer frapper brûler égorger étrangler poignarder écraser détruire
    matar golpear herir quemar apuñalar estrangular aplastar destruir""".split()
INSULTS = """idiot moron imbecile stupid scum loser worthless pathetic dummkopf trottel abschaum wertlos crétin imbécile minable
    abruti idiota imbécil estúpido inútil""".split()
#: Weight of an insult that no label speaks about, as a logarithm of odds. A threat weighs as much as the worst insult.
_UNLEARNED = 3.0
#: What the grammar tells apart in a clause.
OUTCOMES = ("unmeant", "plain", "aimed", "threat")
#: Least weight of each outcome beyond that of the milder ones.
_LEAST_WEIGHTS = (0.0, 0.5, 0.1, 0.1)
_CLAUSES = re.compile(r"[^.!?;\n]+").finditer
_WORDS = re.compile(r"[^\W\d_]+").finditer
_BEGINNINGS = range(4, 9)
#: A learned word is this much likelier in toxic texts, as a logarithm, and in at least so many of them.
_LEAST_LIFT, _LEAST_DOCS = 3.0, 3
#: Share of the words found likelier in toxic texts that may be so by chance.
_BY_CHANCE = 0.05


class Transducer:
    """Rewrites a row of symbols one by one, with a weight for each step.

    ``rules`` maps (state, symbol) to (next state, output, weight). Where
    there is no rule, the symbol passes as it is, and the state is the one in
    ``otherwise``, or the same.
    """

    def __init__(self, rules: dict, otherwise: dict | None = None):
        self.rules, self.otherwise = rules, otherwise or {}

    def step(self, state, symbol: str) -> tuple:
        return self.rules.get((state, symbol)) or (self.otherwise.get(state, state), symbol, 0.0)

    def then(self, other: Transducer, symbols: str) -> Transducer:
        """The transducer that does this one's work and the other's on its output, over all states they reach."""
        rules, waiting, seen = {}, [(0, 0)], {(0, 0): 0}
        while waiting:
            pair = waiting.pop()
            for symbol in symbols:
                mine, out, weight = self.step(pair[0], symbol)
                theirs, out, more = other.step(pair[1], out)
                if (mine, theirs) not in seen:
                    seen[mine, theirs] = len(seen)
                    waiting.append((mine, theirs))
                rules[seen[pair], symbol] = (seen[mine, theirs], out, weight + more)
        return Transducer(rules)


def _within(opening: str, steps: int, changes: dict[str, tuple[str, float]]) -> Transducer:
    """After ``opening``, the next ``steps`` symbols are under its influence and change as told."""
    rules = {(s, opening): (steps, opening, 0.0) for s in range(steps + 1)}
    rules |= {(s, a): (s - 1, b, w) for s in range(1, steps + 1) for a, (b, w) in changes.items()}
    return Transducer(rules, {s: s - 1 for s in range(1, steps + 1)})


#: Classes of words: other, negation, reporting, target, insult, threat.
SYMBOLS = "onrtih"


def parts() -> tuple[Transducer, ...]:
    """What negation, reported speech, threats and targets each do to a clause's word classes, in this order.

    Outputs: i a plain insult, a an aimed one, k a threat to somebody, u an insult that is denied or reported.
    """
    discount = math.log(0.3)
    negation = _within("n", 3, {"i": ("u", discount), "h": ("o", 0.0)})
    # Reported speech lasts to the end of the clause.
    reported = Transducer({(0, "r"): (1, "r", 0.0), (1, "i"): (1, "u", discount), (1, "h"): (1, "o", 0.0)})
    threat = _within("h", 3, {"t": ("k", math.log(1.5))})
    insult = _within("t", 4, {"i": ("a", math.log(1.5))})
    return negation, reported, threat, insult


def grammar() -> Transducer:
    """The four :func:`parts` composed into one transducer."""
    first, *others = parts()
    for part in others:
        first = first.then(part, SYMBOLS)
    return first


def _classes() -> dict[str, str]:
    named = {"n": NEGATION, "r": REPORTING, "t": TARGET, "h": THREATS}
    return {word: name for name, words in named.items() for word in words}


def _terms(text: str) -> set[str]:
    """The distinct words of a text, each followed by a space, and how they begin."""
    words = {m[0] for m in _WORDS(text.lower())}
    return {w + " " for w in words} | {w[:n] for w in words for n in _BEGINNINGS if n < len(w)}


@dataclass
class ToxicityModel:
    """Insulting words (with a space after them) and beginnings of words with their weights; and what outcomes weigh."""

    insults: dict[str, float]
    intercept: float = -4.0
    weights: list[float] = field(default_factory=lambda: [0.5, 2.0, 0.5, 0.5])

    def __post_init__(self):
        self._machine = None

    def __getstate__(self):
        return self.__dict__ | {"_machine": None}

    def _start(self):
        """What each worker builds once."""
        self._grammar, self._class_of, self._machine = grammar(), _classes(), ahocorasick.Automaton()
        for term in {*self.insults, *(w + " " for w in THREATS)}:
            self._machine.add_word(term.rstrip(), term.rstrip())
        self._machine.make_automaton()

    def _weight(self, word: str) -> float:
        """How much ``word`` insults; 0 if it doesn't."""
        found = [self.insults.get(word + " ", 0.0), *(self.insults.get(word[:n], 0.0) for n in _BEGINNINGS if n < len(word))]
        return max(found)

    def _suspect(self, text: str) -> list[int]:
        """Where words begin that may insult or threaten."""
        found = (end - len(term) + 1 for end, term in self._machine.iter(text))
        return sorted({i for i in found if i == 0 or not text[i - 1].isalpha()})

    def clauses(self, text: str | None) -> Iterator[tuple[str, dict[str, float]]]:
        """The clauses that the grammar matches, with the weight of each outcome."""
        if self._machine is None:
            self._start()
        text = (text or "").lower()
        suspects = self._suspect(text)
        if not suspects:
            return
        outcome_of, threat = dict(zip("uiak", OUTCOMES)), max(self.insults.values(), default=_UNLEARNED)
        for clause in _CLAUSES(text):
            while suspects and suspects[0] < clause.start():
                suspects.pop(0)
            if not suspects:
                return
            if suspects[0] >= clause.end():
                continue
            state, found = 0, defaultdict(float)
            for word in _WORDS(clause[0]):
                insult = self._weight(word[0])
                state, out, weight = self._grammar.step(state, "i" if insult else self._class_of.get(word[0], "o"))
                if out in outcome_of:
                    found[outcome_of[out]] += (insult or threat) * math.exp(weight)
            if found:
                yield clause[0].strip(), dict(found)

    def features(self, clauses: list[tuple[str, dict[str, float]]]) -> list[float]:
        """For each outcome, how much is at least as bad, as a logarithm.

        A worse outcome thus has all the weight of a milder one and its own on
        top. No weight is negative, so it never scores lower, whatever the labels say.
        """
        sums = [sum(c.get(o, 0.0) for _, c in clauses) for o in OUTCOMES]
        return [math.log1p(sum(sums[k:])) for k in range(len(OUTCOMES))]

    def score(self, features: list[float]) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.intercept + float(np.dot(self.weights, features))))))


def _count_terms(rows: DataFrame) -> DataFrame:
    """How many of the toxic and of the clean texts have each term."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                count: Counter[str] = Counter()
                for text in texts:
                    count.update(_terms(text or ""))
                n = np.fromiter(count.values(), np.int64, len(count))
                yield pd.DataFrame({"term": pd.Series(list(count), dtype="object"), "toxic": n * label, "clean": n * (1 - label)})

    counts = rows.select("text", F.col("label").cast("long")).mapInPandas(counted, "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _marking_terms(rows: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """The terms that mark toxic texts, and how much likelier they are there, as a logarithm.

    However rare a term is, what counts is whether chance alone would put so many
    of its texts among the toxic ones. Chernoff's bound on that chance is held
    against the number of terms tried (Benjamini and Hochberg's procedure).
    """
    toxic, clean, share = F.col("toxic"), F.col("clean"), n_toxic / (n_toxic + n_clean)
    part = toxic / (toxic + clean)
    evidence = toxic * F.log(part / share) + F.when(clean > 0, clean * F.log((1 - part) / (1 - share))).otherwise(0)
    lift = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))
    # Tenths of the chance's negative logarithm.
    level = F.when(part > share, F.floor(10 * evidence)).otherwise(0)
    terms = staged(_count_terms(rows).where(toxic + clean >= _LEAST_DOCS).select("term", "toxic", lift.alias("lift"), level.alias("level")),
                   "toxic-terms")
    levels = sorted(((r["level"], r["count"]) for r in terms.groupBy("level").count().collect()), reverse=True)
    tried, found, least = sum(n for _, n in levels), 0, math.inf
    for level, n in levels:
        found += n
        if tried * math.exp(-level / 10) <= _BY_CHANCE * found:
            least = level
    if least == math.inf:
        return {}
    marking = terms.where((F.col("level") >= least) & (toxic >= _LEAST_DOCS) & (F.col("lift") >= _LEAST_LIFT))
    return {r["term"]: r["lift"] for r in marking.collect()}


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from labelled rows (1: toxic), such as a ``labelled_sample`` of a corpus.

    Terms that mark toxic texts are those in at least three of them that are
    twenty times as frequent there as elsewhere, and not by chance. Their share
    of all toxic texts does not matter, so insults of a small language are
    learned beside those of a large one. Only these terms reach the driver.
    Without texts of both labels the built-in words and weights are used.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    insults = dict.fromkeys((w + " " for w in INSULTS), _UNLEARNED)
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(insults)
    insults |= _marking_terms(rows, sizes[1], sizes[0])
    model = ToxicityModel(insults)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([model.features(list(model.clauses(t))) for t in texts])

    fitted = fit_logistic(rows, features("text"), "label", penalty=1e-5, least=_LEAST_WEIGHTS)
    return ToxicityModel(insults, fitted[0], fitted[1].tolist()) if fitted else model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, ``predicted`` and ``toxic_clauses``; columns of these names are replaced.

    ``score`` (0 to 1) is the chance that the text is toxic, ``predicted`` is 1
    from ``threshold`` on, and ``toxic_clauses`` are the clauses that the
    grammar matched, in lower case. Null and empty texts have none, and the
    score that goes with that. Texts are read whole.
    """
    @F.pandas_udf("score double, toxic_clauses array<string>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [list(model.clauses(t)) for t in texts]
        return pd.DataFrame({"score": [model.score(model.features(c)) for c in found],
                             "toxic_clauses": [[clause for clause, _ in c] for c in found]})

    found = spare_name(docs, "_found")
    out = docs.withColumn(found, scored(text_col))
    return (out.withColumn("score", F.col(found)["score"]).withColumn("toxic_clauses", F.col(found)["toxic_clauses"])
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop(found))
