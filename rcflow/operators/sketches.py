"""Bounded-memory estimates: distinct editors, edit-size quantiles, heavy-hitter pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcflow.functions.json import integer_field, string_field
from rcflow.functions.time import utc_date
from rcflow.operators.events import reader_events

# Registers of a distinct-count sketch as a power of two: 16,384, about 12 KB
# per group. Groups of up to a few hundred names are kept as they are, so
# small counts are exact.
DISTINCT_LG_K = 14
# percentile_approx accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_editors_hourly(log: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per hour and stored family: estimated distinct editor names and the exact event count."""
    ev = reader_events(log, "summary", "1 hour", extra={"user": lambda d: string_field(d, "$.user")})
    ev = ev.where(F.col("user").isNotNull())
    return ev.groupBy(F.col("batch_start").alias("hour"), "modality").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_k)).cast("double").alias("editors_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_edit_size_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY, tolerance: float = 0.01,
                               targets: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per stored family: edits and the 50th, 90th and 99th percentile of absolute edit size.

    Each answer is a size that occurs in the data and whose share of sizes at
    or below it lies within ``tolerance`` of the target. The sketch answers
    "smallest value reaching ``q``", which on a small family can overshoot the
    band by one step; so it is also asked at ``q - tolerance`` (just inside the
    band), and a second pass counts how many sizes each candidate reaches to
    keep the candidate nearest the target that stays in the band.
    """
    ev = reader_events(log, "summary", None, extra={
        "old_len": lambda d: integer_field(d, "$.length.old"),
        "new_len": lambda d: integer_field(d, "$.length.new"),
    })
    ev = ev.where((F.col("type") == "edit") & F.col("old_len").isNotNull() & F.col("new_len").isNotNull())
    sizes = ev.select("modality", F.abs(F.col("new_len") - F.col("old_len")).alias("size"))
    inner = tolerance * 0.99
    probes = [p for q in targets for p in (q, max(q - inner, 0.0))]
    cands = sizes.groupBy("modality").agg(
        F.count(F.lit(1)).alias("edits"), F.percentile_approx("size", probes, accuracy).alias("_c"))
    # One row per family; adaptive execution broadcasts it after measuring it.
    joined = sizes.join(cands, on="modality")
    reach = joined.groupBy("modality", "edits", "_c").agg(
        *[F.count(F.when(F.col("size") <= F.col("_c")[i], 1)).alias(f"_le{i}") for i in range(len(probes))])
    picks = []
    for k, q in enumerate(targets):
        at_q, inside = F.col("_c")[2 * k], F.col("_c")[2 * k + 1]
        ok = F.col(f"_le{2 * k}") / F.col("edits") <= q + tolerance
        picks.append(F.when(ok, at_q).otherwise(inside).cast("bigint").alias(f"p{round(q * 100)}"))
    return reach.select("modality", "edits", *picks)


def heavy_hitter_titles(log: DataFrame, support: float = 0.002) -> DataFrame:
    """Per day, pages ``(topic, title)`` with at least ``support`` of the day's edits and new pages.

    Counts are combined map-side per page, so each group holds one running
    count; a day's total is a second tiny aggregate joined back by day.
    """
    ev = reader_events(log, "summary", None, extra={"title": lambda d: string_field(d, "$.title")})
    ev = ev.where(F.col("type").isin("edit", "new") & F.col("title").isNotNull())
    ev = ev.withColumn("day", utc_date(F.col("timestamp")))
    pages = ev.groupBy("day", "topic", "title").agg(F.count(F.lit(1)).alias("c"))
    totals = pages.groupBy("day").agg(F.sum("c").alias("n"))
    return (
        pages.join(totals, on="day")
        .where(F.col("c") >= F.lit(support) * F.col("n"))
        .select("day", "topic", "title", F.col("c").cast("double").alias("est_events"))
    )
