"""Repair of log records that the readers reject for a missing family label or host name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.functions.family import SUMMARY_PREFIX_FAMILIES, modality_of
from rcflow.functions.json import string_field
from rcflow.operators.validate import reader_error, with_doc
from rcflow.plans.reports import quarantine
from rcflow.sinks.log import write_records
from rcflow.sources.log import LOG_COLUMNS, LOG_KEY


def mended_records(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Every rejected record with ``reason_before``, ``reason_after`` and the ``mended`` value.

    A missing family label is that of the topic; a missing host name, where the
    family needs one, is that of the site named like the topic. Then the checks
    run again: ``reason_after`` is what still fails, and only where nothing
    does is there a ``mended`` value, with all other fields as they were.
    """
    doc, host = F.col("doc"), F.col("server_name")
    rejected = with_doc(quarantine(log, "summary"), "value")
    hosts = sites.select(F.col("dbname").alias("topic"), F.col("server_name").alias("site_host"))
    fields = rejected.join(hosts, "topic", "left").withColumns({
        "type": string_field(doc, "$.type"),
        "modality": F.coalesce(string_field(doc, "$.modality"), modality_of(F.col("topic"))),
        "server_name": string_field(doc, "$.server_name")})
    lacks_host = F.col("modality").isin(SUMMARY_PREFIX_FAMILIES) & (host.isNull() | (F.length(host) < 2)) & F.col("site_host").isNotNull()
    fields = fields.withColumn("new_host", F.when(lacks_host, F.col("site_host")))
    after = reader_error(doc, F.col("type"), F.col("modality"), F.coalesce("new_host", "server_name"), "summary", F.col("value"))
    fields = fields.withColumn("reason_after", after)
    changed = F.map_filter(F.create_map(F.lit("modality"), F.col("modality"), F.lit("server_name"), F.col("new_host")),
                           lambda k, v: v.isNotNull())
    others = F.map_filter(doc.cast("map<string,variant>"), lambda k, v: ~F.array_contains(F.map_keys(changed), k))
    mended = F.to_json(F.map_concat(others, F.transform_values(changed, lambda k, v: v.cast("variant"))))
    return fields.select(*LOG_COLUMNS, F.col("reason").alias("reason_before"), "reason_after",
                         F.when(F.col("reason_after").isNull(), mended).alias("mended"))


def repair_log(spark: SparkSession, log: DataFrame, sites: DataFrame, out_path: str) -> DataFrame:
    """Stores repaired records as a file log in ``repaired`` under ``out_path``, the others with their ``reason`` in ``quarantine``.

    Readers take the repaired log like any other, alone or in a union with the
    one it comes from, whose broken records they leave out. Returns
    ``topic, partition, offset, reason_before, reason_after, value`` of all rejected records.
    """
    mended_records(log, sites).write.parquet(f"{out_path}/checked")
    checked = spark.read.parquet(f"{out_path}/checked")
    write_records(checked.where("reason_after is null").withColumn("value", F.col("mended")), f"{out_path}/repaired", mode="overwrite")
    rest = checked.where("reason_after is not null").select(*LOG_COLUMNS, F.col("reason_after").alias("reason"))
    rest.write.mode("overwrite").parquet(f"{out_path}/quarantine")
    return checked.select(*LOG_KEY, "reason_before", "reason_after", F.col("mended").alias("value"))
