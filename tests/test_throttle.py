import random

from rows import log_rows
from rcflow.operators.throttle import offset_heartbeats, offset_heartbeats_per_topic, throttle

F5 = [
    ("enwiki", 0, 0, 10000), ("enwiki", 0, 1, 59999), ("dewiki", 0, 0, 60000), ("enwiki", 1, 0, 100000),
    ("enwiki", 0, 2, 130000), ("dewiki", 0, 1, 185000), ("enwiki", 1, 1, 190000),
]


def brute(rows, start, gap, per_topic=False):
    out, last = [], {}
    for t, p, o, ms in sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2])):
        k = t if per_topic else None
        if ms - last.get(k, start) >= gap:
            out.append((ms, o, t))
            last[k] = ms
    return sorted(out)


def test_golden_gate(spark):
    log = log_rows(spark, [(t, p, o, ms, "{}") for t, p, o, ms in F5])
    got = sorted(tuple(r) for r in offset_heartbeats(log, 0).collect())
    assert got == [(60000, 0, "dewiki"), (130000, 2, "enwiki"), (190000, 1, "enwiki")]
    assert got == brute(F5, 0, 60000)


def test_random_against_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        ms = rnd.choice([rnd.randrange(0, 40_000_000), rnd.randrange(3_590_000, 3_610_000)])
        rows.append((rnd.choice(["a", "b", "cc"]), rnd.randrange(3), i, ms))
    rows.append(rows[5])  # an exact copy
    log = log_rows(spark, [(t, p, o, ms, None) for t, p, o, ms in rows])
    start = 1000
    got = sorted(tuple(r) for r in offset_heartbeats(log, start).collect())
    assert got == brute(set(rows), start, 60000)
    per = sorted((r["time"], r["offset"], r["topic"]) for r in offset_heartbeats_per_topic(log, start).collect())
    assert per == brute(set(rows), start, 60000, per_topic=True)


def test_small_gap_and_ties(spark):
    rows = [("t", 0, i, 1000 + (i // 3) * 7) for i in range(300)]
    log = log_rows(spark, [(t, p, o, ms, None) for t, p, o, ms in rows]).select("topic", "partition", "offset", "timestamp")
    got = sorted((r["time"], r["offset"], r["topic"]) for r in throttle(log, 0, gap_ms=20).collect())
    assert got == brute(rows, 0, 20)


def test_per_group_starts(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b"]), 0, i, rnd.randrange(0, 20_000_000)) for i in range(1500)]
    log = log_rows(spark, [(t, p, o, ms, None) for t, p, o, ms in rows]).select("topic", "partition", "offset", "timestamp")
    starts = spark.createDataFrame([("a", 5_000_123)], "topic string, _start bigint")
    got = sorted((r["time"], r["offset"], r["topic"]) for r in throttle(log, 0, 60000, by=["topic"], starts=starts).collect())
    exp = [x for x in brute([r for r in rows if r[0] == "a"], 5_000_123, 60000)]
    exp += brute([r for r in rows if r[0] == "b"], 0, 60000)
    assert got == sorted(exp)
