"""Batches: tumbling intervals, load shedding and idle-interval filling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.functions.time import floor_time, interval_ms
from rcflow.operators.ordering import ordered_position

ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]
CHANNELS = ("data", "type", "modality", "language")


def tumble(df: DataFrame, interval: int | str = "1 hour", time_col: str = "timestamp", name: str = "batch_start") -> DataFrame:
    """Add ``batch_start``: the record time floored to a multiple of ``interval`` since the epoch."""
    return df.withColumn(name, floor_time(F.col(time_col), interval))


def cap_per_batch(df: DataFrame, capacity: int, group: str = "batch_start",
                  order: Sequence[str] = ARRIVAL_ORDER) -> tuple[DataFrame, DataFrame]:
    """Keep the first ``capacity`` rows of each batch in ``order``; later ones are dropped.

    Returns ``(kept, report)`` where ``report`` has one row per batch:
    ``records, kept, dropped``. Dropped rows are not deferred to later batches.
    """
    if capacity < 0:
        raise ValueError("capacity must be non-negative")
    bucketed = df.withColumn("_second", F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / 1_000_000))
    kept = (ordered_position(bucketed, order=list(order), buckets=["_second"], partition_by=[group], name="_rank")
            .where(F.col("_rank") <= capacity).drop("_rank", "_second"))
    report = cap_report(df, capacity, group)
    return kept, report


def cap_report(df: DataFrame, capacity: int, group: str = "batch_start") -> DataFrame:
    """Per batch: ``records``, ``kept = min(records, capacity)`` and ``dropped``."""
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("records"))
    kept = F.least(F.col("records"), F.lit(capacity).cast("bigint"))
    return counts.select(group, "records", kept.alias("kept"), (F.col("records") - kept).alias("dropped"))


def _to_ms(t: dt.datetime | str | int) -> int:
    if isinstance(t, int):
        return t
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def interval_grid(spark: SparkSession, start, end, interval: int | str, name: str = "batch_start") -> DataFrame:
    """Every interval start from ``start`` up to (excluding) ``end``, generated in parallel."""
    step = interval_ms(interval)
    lo, hi = _to_ms(start), _to_ms(end)
    return spark.range(lo, hi, step).select(F.timestamp_millis(F.col("id")).alias(name))


def fill_channels(grid: DataFrame, counts: DataFrame, channels: Sequence[str] = CHANNELS,
                  group: str = "batch_start") -> DataFrame:
    """``(group, channel, count)`` for every grid interval and channel, 0 where nothing arrived.

    ``counts`` has ``(group, channel, count)`` rows for the non-idle cells.
    """
    cells = grid.select(group, F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel"))
    return (
        cells.join(counts, on=[group, "channel"], how="left")
        .select(group, "channel", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    )
