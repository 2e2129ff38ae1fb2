"""A table of wiki pages with their latest revision, kept up to date load by load.

Beside the pages lie the revisions and deletions that they come from. They make
the result independent of the order of loads, and tell a revision that is new
from one that is sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.functions.json import MAX_EPOCH_S, MIN_EPOCH_S, integer_field, string_field
from rcflow.operators.events import reader_events
from rcflow.session import new_work_path
from rcflow.sinks.log import has_table

PAGE_SCHEMA = ("topic STRING, title STRING, revisions BIGINT, revision BIGINT, length BIGINT, editor STRING, edited_at TIMESTAMP, "
               "deleted BOOLEAN, part INT")
PAGE_COLUMNS = [c.split()[0] for c in PAGE_SCHEMA.split(", ")][:-1]
REVISION_SCHEMA = ("topic STRING, revision BIGINT, place STRUCT<timestamp: TIMESTAMP, partition: INT, offset: BIGINT>, title STRING, "
                   "length BIGINT, editor STRING, seconds BIGINT, part INT")
DELETION_SCHEMA = "topic STRING, title STRING, seconds BIGINT, part INT"
#: Folders of the table. A wiki lies in one of them, whatever characters its name has.
PARTS = 64


def page_changes(log: DataFrame) -> DataFrame:
    """Revisions, and deletions with a null ``revision``, among the accepted events; copies of a record are left in."""
    fields = {"title": lambda doc: string_field(doc, "$.title"), "revision": lambda doc: integer_field(doc, "$.revision.new"),
              "length": lambda doc: integer_field(doc, "$.length.new"), "editor": lambda doc: string_field(doc, "$.user"),
              "seconds": lambda doc: integer_field(doc, "$.timestamp"), "action": lambda doc: string_field(doc, "$.log_action")}
    events = reader_events(log, "summary", interval=None, dedup=False, extra=fields).where("title is not null")
    events = events.withColumn("seconds", F.when(F.col("seconds").between(MIN_EPOCH_S, MAX_EPOCH_S), F.col("seconds")))
    edits = F.col("type").isin("edit", "new") & F.col("revision").isNotNull()
    deletions = (F.col("type") == "log") & (F.col("action") == "delete") & F.col("seconds").isNotNull()
    return events.where(edits | deletions).select(
        "topic", F.when(edits, F.col("revision")).alias("revision"), F.struct("timestamp", "partition", "offset").alias("place"), "title",
        "length", "editor", "seconds", F.pmod(F.xxhash64("topic"), F.lit(PARTS)).cast("int").alias("part"))


def _firsts(revisions: DataFrame) -> DataFrame:
    """Each revision as its first record has it."""
    row = F.struct("place", "title", "length", "editor", "seconds")
    return revisions.groupBy("part", "topic", "revision").agg(F.min(row).alias("row")).select("part", "topic", "revision", "row.*")


def _stored(spark: SparkSession, path: str, schema: str, parts: list[int]) -> DataFrame:
    if not has_table(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("part").isin(parts))


def load_pages(spark: SparkSession, log: DataFrame, path: str) -> None:
    """Brings the table at ``path`` up to date with the records of ``log``.

    Loads may come in any order and overlap. What a load adds is appended to the
    revisions and deletions; then the pages of the wikis in its folders are made
    anew, which also makes good a load that broke off.
    """
    staged = new_work_path(spark, "page-changes")
    changes = page_changes(log)
    changes.write.parquet(staged)
    changes = spark.read.schema(changes.schema).parquet(staged)
    parts = [r[0] for r in changes.select("part").distinct().collect()]  # at most PARTS numbers
    if not parts:
        return
    known = _stored(spark, f"{path}/revisions", REVISION_SCHEMA, parts).groupBy("topic", "revision").agg(F.min("place").alias("known"))
    new = _firsts(changes.where("revision is not null")).join(known, ["topic", "revision"], "left").where("known is null or place < known")
    _append(new.drop("known"), "revision", f"{path}/revisions")
    known = _stored(spark, f"{path}/deletions", DELETION_SCHEMA, parts).groupBy("topic", "title").agg(F.max("seconds").alias("known"))
    last = changes.where("revision is null").groupBy("part", "topic", "title").agg(F.max("seconds").alias("seconds"))
    _append(last.join(known, ["topic", "title"], "left").where("known is null or seconds > known").drop("known"), "title", f"{path}/deletions")

    latest = F.max(F.struct("revision", "length", "editor", "seconds")).alias("latest")
    pages = _firsts(_stored(spark, f"{path}/revisions", REVISION_SCHEMA, parts)).groupBy("part", "topic", "title").agg(
        F.count(F.lit(1)).alias("revisions"), latest)
    gone = _stored(spark, f"{path}/deletions", DELETION_SCHEMA, parts).groupBy("topic", "title").agg(F.max("seconds").alias("gone"))
    pages = pages.join(gone, ["topic", "title"], "left").select(
        "topic", "title", "revisions", "latest.revision", "latest.length", "latest.editor", F.timestamp_seconds("latest.seconds").alias("edited_at"),
        F.coalesce(F.col("gone") >= F.col("latest.seconds"), F.lit(False)).alias("deleted"), "part")
    pages.repartitionByRange("part", "topic", "title").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "part").parquet(f"{path}/pages")


def _append(rows: DataFrame, key: str, path: str) -> None:
    """Appends rows that ``key`` tells apart within a wiki, so that many tasks can write a large one."""
    rows.repartitionByRange("part", "topic", key).write.mode("append").partitionBy("part").parquet(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages: ``topic, title, revisions, revision, length, editor, edited_at, deleted``."""
    if not has_table(spark, f"{path}/pages"):
        return spark.createDataFrame([], PAGE_SCHEMA).select(*PAGE_COLUMNS)
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{path}/pages").select(*PAGE_COLUMNS)
