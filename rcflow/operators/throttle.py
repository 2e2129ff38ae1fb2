"""Throttled heartbeats: emit a record when it is at least ``gap`` after the last emitted one.

The gate is a recurrence: each emission depends on the previous emission,
so neither a comparison with the preceding record nor "first record per
minute" gives the right answer. It is solved in two parallel passes over
time buckets of ``gap * 60``:

1. For each bucket, every possible way into it is tried. The first
   emission of a bucket is the first record at or after ``previous emission
   + gap``; since the previous emission lies in an earlier bucket, it is one
   of the records in the bucket's first ``gap`` or the first record after
   that. For each such candidate the chain of emissions is followed inside
   the bucket (vectorised over candidates) to its last emission.
2. The candidate -> exit tables of the buckets are joined to one for each
   span of 24 buckets in the same way, in parallel; the spans, a few rows
   each, are chained one after the other; and each span hands the emission it
   starts with down to its buckets. A last parallel pass replays every bucket
   from its seed and emits the heartbeats. The whole gate is one lazy plan;
   nothing is collected, and no task's work grows with the length of the log
   but that on the spans.

Only one record per distinct millisecond can ever emit (the first in the tie
order), so records are first reduced to one per (group, millisecond).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rcflow.functions.time import epoch_ms

BUCKET_GAPS = 60
SPAN_BUCKETS = 24


STRIDE = 1 << 40


def _composite(pdf: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Sort a shard by (group, time) and give each row ``group * STRIDE + time - base``.

    Searching the composite for ``composite + gap`` finds the next time at
    least ``gap`` later within the same group for all groups at once; a hit
    in another group means the chain ends.
    """
    pdf = pdf.sort_values([*keys, "time"], kind="stable").reset_index(drop=True)
    group = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy(dtype=np.int64) if keys else np.zeros(len(pdf), np.int64)
    times = pdf["time"].to_numpy(dtype=np.int64)
    base = int(times.min()) if len(times) else 0
    return pdf, group, group * STRIDE + (times - base)


def _next_index(comp: np.ndarray, group: np.ndarray, gap: int, since: np.ndarray | None = None,
                groups: np.ndarray | None = None) -> np.ndarray:
    """The first row at least ``gap`` after each row (or after ``since``) in its group, -1 if there is none.

    ``groups`` are those of the rows searched, where they are not those that search.
    """
    groups = group if groups is None else groups
    nxt = np.searchsorted(comp, (comp if since is None else since) + gap, side="left")
    same = nxt < len(comp)
    same[same] = groups[nxt[same]] == group[same]
    return np.where(same, nxt, -1)


def _follow(nxt: np.ndarray, starts: np.ndarray, max_steps: int, collect: bool = False):
    """Follow chains from ``starts``; return last positions (and every visited position)."""
    pos = starts.copy()
    visited = [pos.copy()] if collect else None
    for _ in range(max_steps + 1):
        step = nxt[pos]
        move = step >= 0
        if not move.any():
            break
        pos = np.where(move, step, pos)
        if collect:
            visited.append(pos[move])
    return pos, (np.concatenate(visited) if collect else None)


def _candidate_exits(keys: list[str], gap: int, bucket_ms: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, group, comp = _composite(pdf, keys)
        times = pdf["time"].to_numpy(dtype=np.int64)
        lo = pdf["_origin"].to_numpy(dtype=np.int64) + pdf["_bucket"].to_numpy(dtype=np.int64) * bucket_ms
        # Candidates: records in the bucket's first gap, plus the first one after it.
        head = times < lo + gap
        first_after = np.searchsorted(comp, comp - times + lo + gap, side="left")
        extra = np.zeros(len(times), dtype=bool)
        ok = first_after < len(times)
        hits = first_after[ok]
        extra[hits[group[hits] == group[ok]]] = True
        starts = np.flatnonzero(head | extra)
        nxt = _next_index(comp, group, gap)
        exits, _ = _follow(nxt, starts, bucket_ms // gap + 1)
        out = pdf.loc[starts, [*keys, "_origin"]].reset_index(drop=True)
        out["entry"] = times[starts]
        out["exit"] = times[exits]
        return out

    return fn


def _replay(keys: list[str], gap: int, bucket_ms: int, out_cols: list[str]):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, group, comp = _composite(pdf, keys)
        times = pdf["time"].to_numpy(dtype=np.int64)
        seeds = np.flatnonzero(times == pdf["_seed"].to_numpy(dtype=np.int64))
        nxt = _next_index(comp, group, gap)
        _, visited = _follow(nxt, seeds, bucket_ms // gap + 1, collect=True)
        return pdf.loc[np.unique(visited), out_cols]

    return fn


def _linked(pdf: pd.DataFrame, by: list[str], gap: int):
    """Candidates of several units sorted by group and entry, and for each the one by which the gate goes on after its exit.

    A unit's exit is its last emission, so the first candidate at least a gap
    after it is the way into a later unit. One search finds it for all groups.
    """
    pdf = pdf.rename(columns={"entry": "time"})
    pdf, group, comp = _composite(pdf, by)
    later = comp + (pdf["exit"] - pdf["time"]).to_numpy(dtype=np.int64)
    return pdf, group, comp, _next_index(comp, group, gap, later)


def _span_exits(by: list[str], gap: int, bucket_ms: int):
    """For every possible way into a span of buckets, the last emission in it."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, group, comp, nxt = _linked(pdf, by, gap)
        times = pdf["time"].to_numpy(dtype=np.int64)
        lo = pdf["_origin"].to_numpy(dtype=np.int64) + pdf["_span"].to_numpy(dtype=np.int64) * SPAN_BUCKETS * bucket_ms
        # The emission before the span is older than ``lo``, so the way in is an entry of its first gap or the next one.
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]] | np.r_[True, times[:-1] < (lo + gap)[:-1]])
        last, _ = _follow(nxt, starts, len(pdf))
        out = pdf.loc[starts, [*by, "_span", "_origin"]].reset_index(drop=True)
        out["entry"], out["exit"] = times[starts], pdf["exit"].to_numpy()[last]
        return out

    return fn


def _chain(by: list[str], unit: str, gap: int, before: str):
    """The entry by which the gate comes into each ``unit``, starting from the time in column ``before``."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, group, comp, nxt = _linked(pdf, by, gap)
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        since = (pdf[before] - pdf["time"]).to_numpy(dtype=np.int64)[first]
        starts = _next_index(comp, group[first], gap, comp[first] + since, group)
        _, visited = _follow(nxt, starts[starts >= 0], len(pdf), collect=True)
        return pdf.loc[np.unique(visited), [*by, unit, "time"]].rename(columns={"time": "_seed"})

    return fn


def throttle(
    records: DataFrame,
    start_ms: int,
    gap_ms: int = 60_000,
    by: Sequence[str] = (),
    tie_order: Sequence[str] = ("topic", "partition", "offset"),
    time_col: str = "timestamp",
    shards: int | None = None,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Records that pass the gate, with ``time`` (epoch ms) added.

    Records are walked in ``(time, *tie_order)`` order per ``by`` group; the
    gate starts at ``start_ms`` (or, for groups listed in ``starts`` with a
    ``_start`` column, at that time); a record passes when ``time - last >=
    gap_ms`` and then ``last`` becomes its time. Buckets are counted from each
    group's start; the ``by`` groups of one bucket are spread over ``shards``
    pandas groups and processed vectorised inside each.
    """
    by = list(by)
    ties = [c for c in tie_order if c not in by]
    bucket_ms = gap_ms * BUCKET_GAPS
    spark = records.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*by, "_bucket"]

    timed = records.withColumn("time", epoch_ms(F.col(time_col)))
    if starts is not None:
        timed = timed.join(starts.select(*by, "_start"), on=by, how="left")
        timed = timed.withColumn("_origin", F.coalesce(F.col("_start"), F.lit(start_ms)).cast("bigint")).drop("_start")
    else:
        timed = timed.withColumn("_origin", F.lit(start_ms).cast("bigint"))
    timed = timed.where(F.col("time") >= F.col("_origin") + F.lit(gap_ms))
    # One row per (group, millisecond): the first record in tie order.
    firsts = timed.groupBy(*by, "_origin", "time").agg(F.min(F.struct(*ties)).alias("_first"))
    firsts = firsts.select(*by, "_origin", "time", *[F.col("_first")[c].alias(c) for c in ties])
    firsts = firsts.withColumn("_bucket", F.floor((F.col("time") - F.col("_origin")) / F.lit(bucket_ms)).cast("bigint"))
    firsts = firsts.withColumn("_shard", F.pmod(F.xxhash64(*by), F.lit(shards)) if by else F.lit(0))
    # Single groups have fewer records, so a task takes several buckets of them at once.
    firsts = firsts.withColumn("_part", F.floor(F.col("_bucket") / (6 if by else 1)))
    units = ["_part", "_shard"]

    def ddl(cols):
        return ", ".join(f"`{c}` {firsts.schema[c].dataType.simpleString()}" for c in cols)

    cand_schema = ddl(keys) + ", _origin BIGINT, entry BIGINT, exit BIGINT"
    candidates = firsts.groupBy(*units).applyInPandas(_candidate_exits(keys, gap_ms, bucket_ms), cand_schema)
    candidates = candidates.withColumn("_span", F.floor(F.col("_bucket") / SPAN_BUCKETS).cast("bigint"))

    span_keys = "".join(f"{c}, " for c in [ddl(by)] if c) + "_span BIGINT"
    shard = F.pmod(F.xxhash64(*by), F.lit(shards)).alias("_shard") if by else F.lit(0).alias("_shard")
    candidates = candidates.select("*", shard)
    spans = candidates.groupBy("_span", "_shard").applyInPandas(
        _span_exits(by, gap_ms, bucket_ms), span_keys + ", _origin BIGINT, entry BIGINT, exit BIGINT")
    into_spans = spans.select("*", shard).groupBy("_shard").applyInPandas(
        _chain(by, "_span", gap_ms, "_origin"), span_keys + ", _seed BIGINT")
    begun = candidates.join(into_spans.select(*by, "_span", (F.col("_seed") - gap_ms).alias("_last")), on=[*by, "_span"])
    seed_df = begun.groupBy("_span", "_shard").applyInPandas(_chain(by, "_bucket", gap_ms, "_last"), ddl(keys) + ", _seed BIGINT")
    out_cols = [*by, "time", *ties]
    # One seed per emitting (group, bucket); adaptive execution broadcasts the
    # seed table when its measured size allows.
    seeded = firsts.join(seed_df, on=keys, how="inner")
    return seeded.groupBy(*units).applyInPandas(_replay(keys, gap_ms, bucket_ms, out_cols), ddl(out_cols))


def offset_heartbeats(log: DataFrame, start_ms: int, gap_ms: int = 60_000) -> DataFrame:
    """One gate for all topics: ``(time, offset, topic)`` per emitted record."""
    hb = throttle(log.select("topic", "partition", "offset", "timestamp").distinct(), start_ms, gap_ms)
    return hb.select("time", "offset", "topic")


def offset_heartbeats_per_topic(log: DataFrame, start_ms: int, gap_ms: int = 60_000) -> DataFrame:
    """A separate gate per topic: ``(topic, time, offset, partition)``."""
    hb = throttle(log.select("topic", "partition", "offset", "timestamp").distinct(), start_ms, gap_ms, by=["topic"])
    return hb.select("topic", "time", "offset", "partition")


def heartbeat_body() -> Column:
    """A heartbeat as JSON: ``{"time", "offset", "topic"}``."""
    return F.to_json(F.struct("time", "offset", "topic"))


def heartbeat_documents(heartbeats: DataFrame) -> DataFrame:
    """``body``: each heartbeat as JSON."""
    return heartbeats.select(heartbeat_body().alias("body"))
