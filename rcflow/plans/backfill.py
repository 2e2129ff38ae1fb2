"""Filling holes that a failed ingest left in the log, from the captures of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.functions.json import string_field
from rcflow.operators.validate import BAD_ID, computed_once, ingest_fields, with_doc
from rcflow.plans.ingest import assign_sequence, encode_events, stamp_ingest_time, validated_messages
from rcflow.session import new_work_path
from rcflow.sinks.log import assign_log_positions, has_table, log_ends, read_file_log, write_records

_PLACE = ["capture_file", "message_line"]


def missing_messages(messages: DataFrame, log: DataFrame) -> DataFrame:
    """The first of the ``messages`` of each event that no record of ``log`` holds, whatever its topic.

    Events are told apart by ``event_uuid``, which must not be null. All columns
    go through the shuffle that finds the firsts, so leave texts out.
    """
    known = computed_once(with_doc(log.select("value"), "value"), event_uuid=string_field(F.col("doc"), "$.meta.id")).select("event_uuid")
    others = [c for c in messages.columns if c not in (*_PLACE, "event_uuid")]
    firsts = messages.groupBy("event_uuid").agg(F.min(F.struct(*_PLACE, *others)).alias("first"))
    return firsts.join(known.where("event_uuid is not null").distinct(), "event_uuid", "left_anti").select("event_uuid", "first.*")


def backfill_log(spark: SparkSession, lines: DataFrame, log_path: str, quarantine_path: str, clock_ms: int | None = None,
                 partitions: int = 1) -> DataFrame:
    """Appends the captured events that the file log lacks, each once; returns them as ``event_uuid, topic, value``.

    They are enriched as by the ingest and come behind the offsets in use, in
    the order of their capture, but without sequence keys, which only the ingest
    itself gives out. Messages that the ingest would reject, and those without an
    id, go to the quarantine with a ``reason``, once. A run that broke off is
    made good by the next one.
    """
    checked = validated_messages(lines).withColumn("event_uuid", string_field(F.col("doc"), "$.meta.id"))
    checked = checked.withColumn("reason", F.coalesce("error", F.when(F.col("event_uuid").isNull(), BAD_ID)))
    staged = new_work_path(spark, "captured")
    checked.select(*_PLACE, "data", "event_uuid", F.col("wiki").alias("topic"), "reason").write.parquet(staged)
    checked = spark.read.parquet(staged)
    rejected = checked.where("reason is not null").select(*_PLACE, "data", "reason")
    if has_table(spark, quarantine_path):
        rejected = rejected.join(spark.read.schema(rejected.schema).parquet(quarantine_path).select(*_PLACE), _PLACE, "left_anti")
    rejected.write.mode("append").parquet(quarantine_path)

    accepted = checked.where("reason is null")
    missing, found = new_work_path(spark, "missing"), new_work_path(spark, "found")
    missing_messages(accepted.select(*_PLACE, "event_uuid", "topic"), read_file_log(spark, log_path)).write.parquet(missing)
    # Events get their places in the log before their texts are fetched, which are thus joined and parsed once.
    numbered = assign_sequence(spark.read.parquet(missing)).withColumn("key", F.col("seq").cast("string"))
    placed = assign_log_positions(numbered, partitions, starts=log_ends(spark, log_path), keep=[*_PLACE, "event_uuid"])
    texts = accepted.select(*_PLACE, "data").join(placed.drop("key", "timestamp"), _PLACE)
    encoded = encode_events(stamp_ingest_time(ingest_fields(texts, keep_doc=True), clock_ms))
    encoded.select("event_uuid", F.lit(None).cast("string").alias("key"), "value", "topic", "partition", "offset",
                   F.timestamp_millis("producer_time").alias("timestamp")).write.parquet(found)
    new = spark.read.parquet(found)
    write_records(new, log_path)
    return new.select("event_uuid", "topic", "value")
