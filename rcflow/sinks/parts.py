"""Delivery of documents that are larger than a row can be.

Such a document is several rows with the same ``url`` and ``idempotency_key``,
whose ``text`` is joined in order of ``part``. It goes out as one request, whose
body is read from the rows while it is sent. A ledger keeps what became of each
document, so that a delivery that broke off or was refused can be taken up again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcflow.sinks.http import DeliveryError, HttpTransport
from rcflow.sinks.log import has_table

LEDGER = "idempotency_key STRING, accepted BOOLEAN, error STRING"


def with_lengths(parts: DataFrame) -> DataFrame:
    """``parts`` and, for each document, a row without ``part`` that has its ``content_length`` in bytes."""
    lengths = parts.groupBy("url", "idempotency_key").agg(F.sum("bytes").alias("content_length"))
    return parts.select("url", "idempotency_key", "part", "text").unionByName(lengths, allowMissingColumns=True)


def post_parts(parts: DataFrame, ledger: str, transport=None) -> int:
    """Sends every document that the ledger at ``ledger`` doesn't know as accepted; returns how many those were.

    ``parts`` is a stored table with ``url, idempotency_key, part, bytes, text``
    (``bytes``: those of the text), as it is read again for each attempt. Refused
    documents stop no others and are tried again, as often as the transport says;
    ``DeliveryError`` is raised if some are refused to the end. The next call sends
    only these. A task that is lost while it sends is run again and may send documents
    twice, with the same key.
    """
    spark, transport = parts.sparkSession, transport or HttpTransport()
    keys = parts.select("idempotency_key").distinct()

    def waiting(rows: DataFrame) -> DataFrame:
        if not has_table(spark, ledger):
            return rows
        return rows.join(spark.read.schema(LEDGER).parquet(ledger).where("accepted"), "idempotency_key", "left_anti")

    due = left = waiting(keys).count()
    for attempt in range(transport.retries + 1):
        if not left:
            return due
        if attempt:
            time.sleep(transport.backoff_s * 2 ** (attempt - 1))
        transport.deliver_parts(with_lengths(waiting(parts))).write.mode("append").parquet(ledger)
        left = waiting(keys).count()
    if left:
        error = waiting(spark.read.schema(LEDGER).parquet(ledger)).agg(F.first("error")).first()[0]
        raise DeliveryError(f"{left} documents were refused, one of them with {error}")
    return due
