"""The long-running programs: both readers and the ingest, on a folder or on Kafka.

Spark's triggers time them. A reader joins the log at its end, as it is when
the reader first starts, and reports each interval once the clock has passed it, idle
ones included. A stopped program goes on where it was.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rcflow.sources.capture import read_capture_files
from rcflow.sources.log import LOG_SCHEMA, kafka_tail_options, parse_topics, read_kafka, read_log
from rcflow.streaming import ingest, readers

KAFKA = "kafka://"


def log_stream(spark: SparkSession, source: str, topics: str | None = None, partition: int | None = None,
               after_offsets: Mapping[str, int] | None = None) -> DataFrame:
    """The log as a stream: the file log in a folder, or ``kafka://host:port,...`` with the topics named.

    From Kafka, topics are read from their latest records on, or after the
    offsets given; with ``partition`` only that partition of each.
    """
    if not source.startswith(KAFKA):
        return spark.readStream.schema(LOG_SCHEMA).parquet(source)
    if not parse_topics(topics):
        raise ValueError("name the topics to read from Kafka")
    if partition is None:
        return read_kafka(spark, source.removeprefix(KAFKA), topics, starting_offsets="latest")
    options = kafka_tail_options(topics, after_offsets, partition, others="latest")
    return read_kafka(spark, source.removeprefix(KAFKA), topics, options=options)


def run_reader(spark: SparkSession, source: str, rs: readers.ReaderStream, every: str = "10 seconds") -> StreamingQuery:
    """Start a reader that looks for records, and for intervals to close, every so often."""
    rs.started_ms = rs.started_ms or int(time.time() * 1000)
    readers.join_at_end(spark, rs, None if source.startswith(KAFKA) else read_log(spark, source))
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return readers.start(log_stream(spark, source, rs.topics, rs.partition), rs, {"processingTime": every}, ticks)


def run_ingest(spark: SparkSession, captures: str, ist: ingest.IngestStream, every: str = "10 seconds") -> StreamingQuery:
    """Start the ingest of capture files as they land in a folder."""
    return ingest.start(read_capture_files(spark, captures, streaming=True), ist, {"processingTime": every})
