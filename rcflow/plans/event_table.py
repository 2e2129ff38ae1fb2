"""A typed table of change events, each event once, kept up to date load by load.

The table is partitioned by the day on which an event's first record arrived.
Loads may come in any order: one that brings an earlier record of a known event
moves the event to that record's day. Only days that a load changes are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rcflow.functions.json import boolean_field, epoch_seconds_field, integer_field, string_field
from rcflow.functions.time import utc_date
from rcflow.operators.validate import BAD_ID, reader_fields
from rcflow.session import new_work_path
from rcflow.sinks.log import has_table
from rcflow.sources.log import LOG_COLUMNS

EVENT_COLUMNS = ["event_uuid", "topic", "arrived_at", "event_time", "type", "modality", "namespace", "title", "user", "bot", "minor",
                 "old_length", "new_length", "old_revision", "new_revision"]
#: Where an event's record lies; the least is the event's first.
_PLACE = ["arrived_at", "topic", "partition", "offset"]
#: ``moved`` marks what is left of an event in a day that it has left, so that a day without events can be written too.
TABLE_SCHEMA = ("event_uuid STRING, topic STRING, arrived_at TIMESTAMP, event_time TIMESTAMP, type STRING, modality STRING, "
                "namespace BIGINT, title STRING, user STRING, bot BOOLEAN, minor BOOLEAN, old_length BIGINT, new_length BIGINT, "
                "old_revision BIGINT, new_revision BIGINT, partition INT, offset BIGINT, moved BOOLEAN, day DATE")


def typed_events(log: DataFrame) -> DataFrame:
    """Every record with its event's typed fields, and in ``error`` why it has no place in the table (NULL if it has).

    A field that is missing or of another JSON kind is NULL; nothing is converted.
    """
    fields = reader_fields(log.select(*LOG_COLUMNS), "summary", keep_doc=True, null_reason=True)
    doc = F.col("doc")
    seconds = F.when(integer_field(doc, "$.timestamp").isNotNull(), epoch_seconds_field(doc, "$.timestamp"))
    uuid = string_field(doc, "$.meta.id")
    return fields.select(
        uuid.alias("event_uuid"), "topic", F.col("timestamp").alias("arrived_at"), F.timestamp_seconds(seconds).alias("event_time"),
        "type", "modality", integer_field(doc, "$.namespace").alias("namespace"), string_field(doc, "$.title").alias("title"),
        string_field(doc, "$.user").alias("user"), boolean_field(doc, "$.bot").alias("bot"), boolean_field(doc, "$.minor").alias("minor"),
        integer_field(doc, "$.length.old").alias("old_length"), integer_field(doc, "$.length.new").alias("new_length"),
        integer_field(doc, "$.revision.old").alias("old_revision"), integer_field(doc, "$.revision.new").alias("new_revision"),
        "partition", "offset", F.lit(False).alias("moved"), utc_date(F.col("timestamp")).alias("day"), "key", "value",
        F.coalesce("error", F.when(uuid.isNull(), BAD_ID)).alias("error"))


def _place(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in _PLACE])


def _store(rows: DataFrame, path: str) -> None:
    """Replaces the days that ``rows`` have, which must not be read from the table; a large day is dealt out to many tasks."""
    rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def load_events(spark: SparkSession, log: DataFrame, path: str, quarantine_path: str) -> int:
    """Merges the events of ``log`` into the table at ``path``; returns how many were new or had come earlier than known.

    Records without a place in the table are appended to the quarantine with
    their ``reason``, unless they are there. Loading the same records again
    changes nothing, and makes good a load that broke off.
    """
    parsed = new_work_path(spark, "typed-events")
    typed = typed_events(log).withColumn("value", F.when(F.col("error").isNotNull(), F.col("value")))
    typed.write.parquet(parsed)
    typed = spark.read.schema(typed.schema).parquet(parsed)
    _quarantine(spark, typed.where("error is not null"), quarantine_path)
    columns = [c.split()[0] for c in TABLE_SCHEMA.split(", ")]
    # An event's first record is the one with none before it.
    in_order = Window.partitionBy("event_uuid").orderBy(*_PLACE)
    firsts = typed.where("error is null").select(*columns, F.lag("moved").over(in_order).alias("earlier"))
    firsts = firsts.where("earlier is null").drop("earlier")
    if not has_table(spark, path):
        _store(firsts, path)
        return read_table(spark, path).count()
    staged = new_work_path(spark, "first-events")
    firsts.write.parquet(staged)
    firsts = spark.read.schema(firsts.schema).parquet(staged)
    stored = spark.read.schema(TABLE_SCHEMA).parquet(path)
    # Of what is stored, ids and places are enough to see what changes.
    known = stored.where("not moved").select("event_uuid", _place().alias("place"), "day").join(
        firsts.select("event_uuid", _place().alias("came")), "event_uuid")
    least = known.groupBy("event_uuid").agg(F.min("place").alias("least"))
    new = firsts.join(least, "event_uuid", "left").where(F.col("least").isNull() | (_place() < F.col("least"))).drop("least")
    gone = known.join(least, "event_uuid").where(F.col("place") > F.least("least", "came")).select("event_uuid", "place", "day")
    changes = new_work_path(spark, "event-changes")
    new.write.parquet(f"{changes}/new")
    gone.write.parquet(f"{changes}/gone")
    new = spark.read.schema(new.schema).parquet(f"{changes}/new")
    gone = spark.read.schema(gone.schema).parquet(f"{changes}/gone")
    days = [r[0] for r in new.select("day").union(gone.select("day")).distinct().collect()]  # one value a day
    if days:
        touched = stored.where(F.col("day").isin(days)).withColumn("place", _place())
        left = gone.select("event_uuid", "place", F.lit(True).alias("leaves"))
        kept = touched.join(left, ["event_uuid", "place"], "left").withColumn("moved", F.col("moved") | F.coalesce("leaves", F.lit(False)))
        # Written apart first, since they come from the table itself.
        staged = new_work_path(spark, "event-days")
        kept.select(*columns).unionByName(new.select(*columns)).write.parquet(staged)
        _store(spark.read.schema(TABLE_SCHEMA).parquet(staged), path)
    return new.count()


def _quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> None:
    rows = rejected.select("key", "value", "topic", "partition", "offset", F.col("arrived_at").alias("timestamp"),
                           F.col("error").alias("reason")).distinct()
    if has_table(spark, path):
        known = spark.read.schema(rows.schema).parquet(path).select("topic", "partition", "offset")
        rows = rows.join(known, ["topic", "partition", "offset"], "left_anti").select(rows.columns)
        staged = new_work_path(spark, "rejected-events")
        rows.write.parquet(staged)
        rows = spark.read.schema(rows.schema).parquet(staged)
    rows.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The events in the table, in :data:`EVENT_COLUMNS`; a filter on ``arrived_at`` should name ``day`` of the files too."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path).where("not moved").select(*EVENT_COLUMNS)
