"""Gap-free numbering in a total order, without funnelling rows through one task.

A global ``row_number()`` needs a single partition. Instead rows are cut into
ordered buckets (a prefix of the sort order, e.g. the second of a timestamp or
a block of line numbers). Bucket sizes are counted, prefix sums over the small
bucket table give each bucket's first number, and rows are numbered inside
their bucket in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rcflow.functions.time import floor_time


def ordered_position(
    df: DataFrame,
    order: Sequence[str | Column],
    buckets: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "position",
    start: int = 1,
    weight: str | None = None,
) -> DataFrame:
    """Add ``name``: ``start`` plus the number of rows before this one in ``order``, or the sum of their ``weight``.

    ``buckets`` are columns of ``df`` that order rows coarsely and must be
    consistent with ``order`` (every row of an earlier bucket sorts first).
    Numbering restarts for every value of ``partition_by``.
    """
    part = list(partition_by)
    keys = part + list(buckets)
    # One non-nullable struct key, so the optimizer infers no extra filters
    # for the join and the two branches read the same scan exchange.
    keyed = df.withColumn("_okey", F.struct(*keys))
    size = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = keyed.groupBy("_okey").agg(size.alias("_bucket_rows"))
    before = (Window.partitionBy(*[F.col("_okey")[c] for c in part])
              .orderBy(*[F.col("_okey")[c] for c in buckets])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_okey", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_bucket_first"))
    inside = Window.partitionBy("_okey").orderBy(*order)
    earlier = F.row_number().over(inside) - 1
    if weight:
        earlier = F.coalesce(F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        keyed.join(offsets, on="_okey", how="inner")
        .withColumn(name, F.col("_bucket_first") + earlier + F.lit(start))
        .drop("_bucket_first", "_okey")
    )


def running_before(summary: DataFrame, bucket: str, value: str, how: str = "sum", block: str = "1 day",
                   name: str = "_before") -> DataFrame:
    """Add ``name``: the sum (or max) of ``value`` over all rows with an earlier ``bucket`` time.

    ``summary`` has one row per bucket (e.g. per second of a log's span).
    The prefix is taken in two levels, so no task orders the whole table:
    per-``block`` totals are ordered globally (one row per block), and rows
    are ordered inside their block in parallel. Sums start at 0; a max with
    nothing before it is NULL.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    prior = (Window.unboundedPreceding, -1)
    rows = summary.withColumn("_blk", floor_time(F.col(bucket), block))
    blocks = rows.groupBy("_blk").agg(agg(value).alias("_blk_total"))
    blocks = blocks.withColumn("_blk_before", agg("_blk_total").over(Window.orderBy("_blk").rowsBetween(*prior)))
    rows = rows.join(blocks.select("_blk", "_blk_before"), on="_blk")
    inside = agg(value).over(Window.partitionBy("_blk").orderBy(bucket).rowsBetween(*prior))
    if how == "sum":
        before = F.coalesce(inside, F.lit(0)) + F.coalesce(F.col("_blk_before"), F.lit(0))
    else:
        before = F.greatest(inside, F.col("_blk_before"))
    return rows.withColumn(name, before).drop("_blk", "_blk_before")
