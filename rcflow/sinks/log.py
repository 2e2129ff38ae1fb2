"""Writing the file log.

The file log is parquet partitioned by topic with Kafka's record columns.
Records are appended; a merge only appends records whose
``(topic, partition, offset)`` is not stored yet, so rerunning a merge is
idempotent and overlapping exports are stored once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.operators.ordering import ordered_position
from rcflow.session import new_work_path
from rcflow.sources.log import LOG_COLUMNS, LOG_KEY, LOG_SCHEMA


#: As stored, where ``start_offset`` is set only in marks: rows without an offset that tell where a partition
#: starts since its older records were deleted.
STORED_SCHEMA = LOG_SCHEMA + ", start_offset BIGINT"


def next_offsets(log: DataFrame) -> DataFrame:
    """Per topic partition of a log, the offset its next record gets: ``topic, partition, next_offset``."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def assign_log_positions(records: DataFrame, partitions: int = 1, timestamp=None,
                         key_block: int = 100_000, starts: DataFrame | None = None, keep: Sequence[str] = ("value",)) -> DataFrame:
    """Give routed ``(topic, key, value)`` records a partition, offset and timestamp.

    The partition is the key's hash modulo ``partitions``; offsets count up
    per topic partition in numeric key order, from its ``next_offset`` in
    ``starts`` (see ``next_offsets``) or from 0; numbering is done in key
    blocks so a hot topic is not funnelled through one task. ``keep`` names the
    other columns to return; without ``value``, records are placed before their
    texts are fetched.
    """
    key_num = F.col("key").try_cast("bigint")
    placed = records.withColumn(
        "partition", F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int") if partitions > 1 else F.lit(0)
    ).withColumn("_key_num", key_num).withColumn("_key_block", F.floor(key_num / F.lit(key_block)))
    numbered = ordered_position(placed, order=["_key_num"], buckets=["_key_block"],
                                partition_by=["topic", "partition"], name="offset", start=0)
    if starts is not None:
        numbered = numbered.join(starts.select("topic", "partition", "next_offset"), on=["topic", "partition"], how="left")
        numbered = numbered.withColumn("offset", F.col("offset") + F.coalesce("next_offset", F.lit(0)))
    ts = timestamp if timestamp is not None else F.current_timestamp()
    return numbered.select(
        "key", *keep, "topic", "partition", F.col("offset").cast("bigint").alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
    )


def clustered_by_record_key(records: DataFrame) -> DataFrame:
    """Range-partition and sort records by ``(topic, partition, offset)`` for a topic-partitioned write.

    Each write task then holds a contiguous run of topics, so the log gets
    about one file per task and topic edge instead of one per task and topic;
    a hot topic is split across tasks by offset, and files are sorted by
    offset so offset filters skip row groups.
    """
    return records.repartitionByRange(*LOG_KEY).sortWithinPartitions(*LOG_KEY)


def write_records(records: DataFrame, path: str, mode: str = "append", extra: tuple[str, ...] = ()) -> None:
    """Write log records (plus ``extra`` columns) under ``path``, partitioned by topic."""
    out = clustered_by_record_key(records.select(*LOG_COLUMNS, *extra))
    out.write.mode(mode).partitionBy("topic").parquet(path)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds any data files (hidden and marker files aside)."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(not f.getPath().getName().startswith((".", "_")) for f in fs.listStatus(folder))


def read_file_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored file log (empty with the log's schema when nothing is stored yet)."""
    if not has_table(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path).where("offset is not null").select(*LOG_COLUMNS)


def log_ends(spark: SparkSession, path: str) -> DataFrame:
    """``next_offsets`` of the stored file log, also for partitions that have lost all their records."""
    if not has_table(spark, path):
        return next_offsets(read_file_log(spark, path))
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return stored.groupBy("topic", "partition").agg(F.greatest(F.max("offset") + 1, F.max("start_offset")).alias("next_offset"))


def append_new_records(spark: SparkSession, exports: DataFrame, path: str) -> int:
    """Merge exported records into the file log at ``path``; returns how many were new.

    Exact copies inside the exports collapse; records already stored are
    skipped (an anti join on the record key), so a rerun appends nothing.
    """
    incoming = exports.select(*LOG_COLUMNS).dropDuplicates(LOG_KEY)
    stored = read_file_log(spark, path).select(*LOG_KEY)
    new = incoming.join(stored, on=LOG_KEY, how="left_anti")
    # Written apart first: a recomputed task must not see the records this
    # merge is about to append.
    staged = new_work_path(spark, "merge")
    new.write.parquet(staged)
    new = spark.read.schema(LOG_SCHEMA).parquet(staged)
    n = new.count()
    if n:
        write_records(new, path)
    return n


def write_kafka(records: DataFrame, brokers: str, options: dict | None = None, checkpoint: str | None = None):
    """Append ``(topic, key, value)`` records to Kafka, each to the topic named on it.

    Batch frames are written at once; streaming frames start a query (needs
    ``checkpoint``). Requires the Kafka connector on the classpath.
    """
    out = records.select(F.col("topic"), F.col("key").cast("string"), F.col("value").cast("string"))
    if out.isStreaming:
        writer = out.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
        writer = writer.option("checkpointLocation", checkpoint)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        return writer.start()
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", brokers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
    return None
