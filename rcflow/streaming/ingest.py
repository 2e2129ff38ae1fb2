"""Continuous capture ingest as a restartable Structured Streaming job.

Capture files land in a folder and are read as a text stream. Each
micro-batch numbers its lines per file, splits frames, validates, numbers
accepted messages from where the previous micro-batch stopped, enriches and
writes log records (partitioned by topic) and quarantined messages. Every
output of micro-batch ``n`` is written to its own ``batch=n`` folder in
overwrite mode, and a snapshot after each batch holds the next number and the
next offset of each topic partition, so a retried or restarted batch rewrites
the same rows instead of adding copies, and keys and log offsets neither
restart nor skip. With a heartbeat address, each micro-batch also posts the
heartbeats that its records let through the gate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.plans.ingest import assign_sequence, encode_events, route_records, stamp_ingest_time, validated_messages
from rcflow.session import new_work_path
from rcflow.sinks.log import assign_log_positions, has_table, next_offsets, write_kafka, write_records
from rcflow.sources.capture import number_lines
from rcflow.sources.log import LOG_SCHEMA
from rcflow.streaming.aggregations import heartbeat_stream_batch
from rcflow.streaming.state import Snapshots

#: The next offset of each topic partition; the row without a topic has the next sequence number.
NEXT_SCHEMA = "topic STRING, partition INT, next_offset BIGINT"


@dataclass
class IngestStream:
    """Settings and storage of one ingest stream.

    With ``brokers`` the records also go to Kafka; with ``heartbeat_url``
    heartbeats are posted there, the first ``heartbeat_gap_ms`` after ``heartbeat_start_ms``.
    """

    work_path: str
    clock_ms: int | None = None
    partitions: int = 1
    brokers: str | None = None
    heartbeat_url: str | None = None
    heartbeat_start_ms: int = 0
    heartbeat_gap_ms: int = 60_000
    transport: object | None = None

    @property
    def log(self) -> str:
        return f"{self.work_path}/log"

    @property
    def quarantine(self) -> str:
        return f"{self.work_path}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.work_path}/checkpoint"


def _micro_batch(ist: IngestStream):
    snapshots = Snapshots(f"{ist.work_path}/next", NEXT_SCHEMA)
    beat = heartbeat_stream_batch(f"{ist.work_path}/heartbeats", ist.heartbeat_start_ms, ist.heartbeat_gap_ms,
                                  url=ist.heartbeat_url, transport=ist.transport)[0] if ist.heartbeat_url else None

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = new_work_path(spark, "messages")
        msgs = validated_messages(number_lines(batch))
        # Accepted messages are kept parsed, rejected ones as text.
        msgs = msgs.select("capture_file", "message_line", "doc", "wiki", "error", F.when(F.col("error").isNotNull(), F.col("data")).alias("data"))
        msgs.write.parquet(staged)
        msgs = spark.read.parquet(staged)
        before = snapshots.before(spark, batch_id)
        before = before if before is not None else spark.createDataFrame([], NEXT_SCHEMA)
        first = (before.where("topic is null").first() or [None, None, 1])[2]
        rejected = msgs.where(F.col("error").isNotNull()).select(
            "capture_file", "message_line", "data", F.col("error").alias("reason"))
        rejected.write.mode("overwrite").parquet(f"{ist.quarantine}/batch={batch_id}")
        accepted = msgs.where(F.col("error").isNull())
        routed = route_records(encode_events(stamp_ingest_time(assign_sequence(accepted, first), ist.clock_ms)))
        placed = assign_log_positions(routed, ist.partitions, F.timestamp_millis(F.col("producer_time")),
                                      starts=before.where("topic is not null"))
        out = f"{ist.log}/batch={batch_id}"
        write_records(placed, out, mode="overwrite")
        stored = spark.read.schema(LOG_SCHEMA).parquet(out)
        if ist.brokers:
            write_kafka(stored, ist.brokers)
        if beat:
            beat(stored, batch_id)
        following = spark.createDataFrame([(None, None, first + stored.count())], NEXT_SCHEMA)
        ends = before.where("topic is not null").unionByName(next_offsets(stored))
        ends = ends.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
        snapshots.write(ends.unionByName(following), batch_id)

    return run


def start(lines_stream: DataFrame, ist: IngestStream, trigger: dict | None = None):
    """Start ingest on a stream from ``read_capture_files(..., streaming=True)``."""
    writer = lines_stream.writeStream.foreachBatch(_micro_batch(ist)).option("checkpointLocation", ist.checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stored_log(spark: SparkSession, ist: IngestStream) -> DataFrame:
    """All records the stream has written (``batch`` is the micro-batch folder)."""
    if not has_table(spark, ist.log):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).option("basePath", ist.log).parquet(f"{ist.log}/batch=*")


def quarantined(spark: SparkSession, ist: IngestStream) -> DataFrame:
    return spark.read.parquet(ist.quarantine)
