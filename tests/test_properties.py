"""Properties: results do not depend on how the input is split, and counters agree with each other."""

import json
import random

from rows import log_rows
from rcflow.operators.counts import count_events, dimension_counts
from rcflow.operators.documents import event_documents
from rcflow.operators.events import reader_events

FAMILIES = ["wikipedia", "wiktionary", "wikidata", "wikicommons", "wikimedia", "wikiother", ""]


def made_up_log(spark, n=400, seed=11):
    """A made-up log with random families, types, hosts, copies and broken values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        fam = rnd.choice(FAMILIES)
        doc = {"type": rnd.choice(["edit", "new", "", "Edit", "log"]), "modality": fam, "i": i}
        if rnd.random() < 0.8:
            doc["server_name"] = rnd.choice(["en.wikipedia.org", "x", "simple.wiktionary.org", "é"])
        value = json.dumps(doc) if rnd.random() > 0.05 else '{"type":'
        rows.append((rnd.choice(["enwiki", "dewiki", "wikidatawiki"]), rnd.randrange(3), i, rnd.randrange(0, 7_200_000), value))
    rows += rows[:15]  # exact copies
    return log_rows(spark, rows)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_does_not_change_results(spark):
    log = made_up_log(spark)
    results = []
    for parts in (1, 3, 7):
        split = log.repartition(parts)
        ev = reader_events(split, "summary", "10 minutes", with_json=True)
        results.append((
            _rows(dimension_counts(ev, "summary")),
            _rows(dimension_counts(reader_events(split, "direct", "10 minutes"), "direct")),
            _rows(event_documents(ev, 7)),
        ))
    assert results[0] == results[1] == results[2]


def test_counters_sum_up(spark):
    log = made_up_log(spark, seed=5)
    ev = reader_events(log, "summary", "10 minutes")
    events = {r[0]: r[1] for r in count_events(ev).collect()}
    counts = dimension_counts(ev, "summary").collect()
    direct_ev = reader_events(log, "direct", "10 minutes")
    wiki = {}
    for r in direct_ev.where("modality = 'wikipedia'").groupBy("batch_start").count().collect():
        wiki[r[0]] = r[1]
    per = {}
    for r in counts:
        per.setdefault((r["batch_start"], r["dimension"]), 0)
        per[(r["batch_start"], r["dimension"])] += r["value"]
    # Only empty modality keys are dropped from the family dimension.
    empty_fam = {r[0]: r[1] for r in ev.where("modality = ''").groupBy("batch_start").count().collect()}
    for b, n in events.items():
        assert per.get((b, "modality"), 0) + empty_fam.get(b, 0) == n
    lang = {}
    for r in dimension_counts(direct_ev, "direct").where("dimension = 'language'").collect():
        lang[r[0]] = lang.get(r[0], 0) + r[3]
    assert {b: v for b, v in lang.items() if v} == {b: v for b, v in wiki.items() if v}
