"""Removal of old records from the file log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.session import new_work_path
from rcflow.sinks.log import STORED_SCHEMA, clustered_by_record_key, read_file_log
from rcflow.sources.log import LOG_COLUMNS, LOG_KEY

_PARTITION = ["topic", "partition"]


def expiry_report(log: DataFrame, offsets: DataFrame, now: dt.datetime, keep: dt.timedelta) -> DataFrame:
    """What may go: ``topic, partition, start_offset, deleted, kept``, one row for each topic partition of ``log``.

    A partition loses its oldest records only, those below ``start_offset``: the
    first offset stamped within ``keep`` before ``now`` or, if that is lower, the
    next one that a reader of the partition would read. A reader stands where its
    latest commit says, even if that has set it back.
    """
    records = log.select(*LOG_KEY, "timestamp").distinct()
    recent = F.min(F.when(F.col("timestamp") >= F.lit(now - keep), F.col("offset")))
    ends = records.groupBy(*_PARTITION).agg(F.coalesce(recent, F.max("offset") + 1).alias("recent"))
    positions = offsets.groupBy("group_id", *_PARTITION).agg(
        F.max(F.struct("committed_at", "committed_offset"))["committed_offset"].alias("position"))
    readers = positions.groupBy(*_PARTITION).agg(F.min("position").alias("position"))
    starts = ends.join(readers, _PARTITION, "left").select(*_PARTITION, F.least("recent", "position").alias("start_offset"))
    old = F.col("offset") < F.col("start_offset")
    return records.join(starts, _PARTITION).groupBy(*_PARTITION, "start_offset").agg(
        F.count_if(old).alias("deleted"), F.count_if(~old).alias("kept"))


def expire_records(spark: SparkSession, log_path: str, offsets: DataFrame, now: dt.datetime, keep: dt.timedelta) -> DataFrame:
    """Deletes from the file log what :func:`expiry_report` says, and returns the report.

    Only topics that lose records are written again. Each of their partitions
    keeps a mark of where it starts, so that numbering goes on even where no
    record is left. Run it while nothing else writes the log. A stream that
    reads the folder takes rewritten files for new ones: stop it before, and
    let it join the log at its end again.
    """
    path = new_work_path(spark, "expiry")
    expiry_report(read_file_log(spark, log_path), offsets, now, keep).write.parquet(path)
    report = spark.read.parquet(path)
    topics = [r[0] for r in report.where("deleted > 0").select("topic").distinct().collect()]  # names only
    if topics:
        stored = spark.read.schema(STORED_SCHEMA).parquet(log_path).where(F.col("topic").isin(topics))
        starts = report.where("deleted > 0").select(*_PARTITION, F.col("start_offset").alias("new_start"))
        left = stored.join(starts, _PARTITION, "left").where("new_start is null or offset >= new_start")
        marks = starts.select(*[F.lit(None).alias(c) if c not in _PARTITION else c for c in LOG_COLUMNS], F.col("new_start").alias("start_offset"))
        kept = left.select(*LOG_COLUMNS, "start_offset").unionByName(marks)
        # The files that are read stay until all new ones are complete.
        clustered_by_record_key(kept).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic").parquet(log_path)
    return report
