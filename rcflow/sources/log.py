"""The topic log: one row per record in Kafka's shape.

``key STRING, value STRING, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP``. The file log is a parquet table of that shape,
partitioned by topic; a live log is a Kafka topic set read with the same
columns. A record is identified by ``(topic, partition, offset)``; rows
sharing it are exact copies from overlapping exports.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_KEY = ["topic", "partition", "offset"]
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
LOG_SCHEMA = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a file log (a parquet table, or a folder partitioned by topic).

    The schema is given rather than inferred, so a topic folder named like a
    number still reads back as a string topic. A log stored in a few large
    row groups is parsed by as few tasks, unless the session setting
    ``spark.rcflow.log.partitions`` names a number to deal its records out to.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(path).where("offset is not null")  # rows without one are marks, see ``sinks.log``
    partitions = spark.conf.get("spark.rcflow.log.partitions", None)
    return log.repartition(int(partitions), *LOG_KEY) if partitions else log


def read_kafka(spark: SparkSession, brokers: str, topics: str | Iterable[str], streaming: bool = True,
               starting_offsets: str | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read topics from Kafka into the log's columns (needs the Kafka connector on the classpath).

    ``options`` are added to those of :func:`kafka_options`; for one partition
    of each topic pass those of :func:`kafka_tail_options`.
    """
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    df = reader.options(**kafka_options(brokers, topics, starting_offsets, options)).load()
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def kafka_options(brokers: str, topics: str | Iterable[str], starting_offsets: str | None = None,
                  options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka source: all partitions of ``topics``, unless ``options`` assign some."""
    found = {"kafka.bootstrap.servers": brokers, **(options or {})}
    if "assign" not in found:  # the source takes either, not both
        found["subscribe"] = ",".join(parse_topics(topics) or [])
    if starting_offsets:
        found["startingOffsets"] = starting_offsets
    return found


def kafka_tail_options(topics: str | Iterable[str], after_offsets: Mapping[str, int] | None = None,
                       partition: int = 0, others: str = "earliest") -> dict[str, str]:
    """Kafka source options that read one partition of each topic after given offsets.

    ``assign`` pins the partition; ``startingOffsets`` starts each listed
    topic at the offset after its entry, and topics without an entry at the
    ``earliest`` record or, for a live tail, after the ``latest``.
    """
    import json

    names = parse_topics(topics) or []
    after = after_offsets or {}
    other = {"earliest": -2, "latest": -1}[others]
    starts = {t: {str(partition): (int(after[t]) + 1 if t in after else other)} for t in names}
    return {
        "assign": json.dumps({t: [partition] for t in names}),
        "startingOffsets": json.dumps(starts),
    }


def parse_topics(topics: str | Iterable[str] | None) -> list[str] | None:
    """A comma-separated list (or iterable) of topic names; empty items are ignored. ``None`` means all."""
    if topics is None:
        return None
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t for t in items if t != ""]


def select_topics(df: DataFrame, topics: str | Iterable[str] | None) -> DataFrame:
    """Keep the records of the listed topics (exact, case-sensitive names); pushed down to the scan."""
    names = parse_topics(topics)
    if names is None:
        return df
    return df.where(F.col("topic").isin(names))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: exact copies collapse, re-sends stay.

    Rows sharing the key are exact copies, so a hash-aggregated distinct over
    the row gives the same result as de-duplicating by key.
    """
    return df.distinct()


def read_topics(log: DataFrame, topics: str | Iterable[str] | None = None) -> DataFrame:
    """All partitions of the listed topics, one row per record, columns as stored."""
    return distinct_records(select_topics(log, topics)).select(*LOG_COLUMNS)


def topic_tail(log: DataFrame, topics: str | Iterable[str] | None = None,
               after_offsets: Mapping[str, int] | None = None, partition: int = 0) -> DataFrame:
    """Records of one partition of each listed topic after per-topic offsets (exclusive).

    A topic without an entry in ``after_offsets`` is read from its first record.
    """
    df = select_topics(log, topics).where(F.col("partition") == partition)
    if after_offsets:
        pairs = []
        for topic, offset in after_offsets.items():
            pairs += [F.lit(topic), F.lit(int(offset)).cast("bigint")]
        start = F.create_map(*pairs)[F.col("topic")]
        df = df.where(start.isNull() | (F.col("offset") > start))
    return df


def read_topic_tail(log: DataFrame, topics: str | Iterable[str] | None = None,
                    after_offsets: Mapping[str, int] | None = None, partition: int = 0) -> DataFrame:
    """``topic_tail`` with exact copies collapsed, columns as stored."""
    return distinct_records(topic_tail(log, topics, after_offsets, partition)).select(*LOG_COLUMNS)
