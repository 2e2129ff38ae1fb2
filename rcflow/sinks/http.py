"""HTTP delivery of JSON documents from executors.

Each document is POSTed with ``Content-Type: application/json``,
``Content-Length`` and ``Content-Language: en-US``, plus an
``Idempotency-Key`` so a receiver can drop repeats when a send is retried.
Each document has an outcome of its own: one that is refused after a bounded
number of attempts stops no other. ``post_documents`` fails once all were
tried; ``rcflow.sinks.outbox`` keeps what was refused for the next run.

The transport is pluggable. ``RecordingTransport`` stores each request in a
table instead of sending it, for replay, audits and tests.

Documents that are larger than a row are given in parts, which
``rcflow.sinks.parts`` sends one after the other in a single request.
"""

from __future__ import annotations

import itertools
import time
import urllib.request
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.session import new_work_path

CONTENT_TYPE = "application/json"
CONTENT_LANGUAGE = "en-US"
REQUEST_SCHEMA = (
    "url STRING, method STRING, content_type STRING, content_language STRING, "
    "content_length BIGINT, idempotency_key STRING, body STRING"
)
OUTCOME = "accepted BOOLEAN, attempts INT, error STRING"


def request_headers(length: int, key: str) -> dict[str, str]:
    return {
        "Content-Type": CONTENT_TYPE,
        "Content-Length": str(length),
        "Content-Language": CONTENT_LANGUAGE,
        "Idempotency-Key": key,
    }


class DeliveryError(RuntimeError):
    """Documents that the receiver has refused; all others were delivered."""


class HttpTransport:
    """POST over the network with a timeout and bounded retries."""

    def __init__(self, timeout_s: float = 10.0, retries: int = 3, backoff_s: float = 0.5):
        self.timeout_s = timeout_s
        self.retries = retries
        self.backoff_s = backoff_s

    def send(self, url: str, data: bytes | Iterable[bytes], headers: dict[str, str]) -> None:
        """One request, whose body may come in pieces; raises when it is refused."""
        request = urllib.request.Request(url, data=data, headers=headers, method="POST")
        with urllib.request.urlopen(request, timeout=self.timeout_s) as answer:
            answer.read()

    def attempt(self, url: str, body: str, key: str) -> tuple[bool, int, str | None]:
        """Sends a document until it is accepted or out of retries: whether it was, the attempts, and the last error."""
        data = body.encode("utf-8")
        for attempt in range(self.retries + 1):
            try:
                self.send(url, data, request_headers(len(data), key))
                return True, attempt + 1, None
            except Exception as e:
                error = f"{type(e).__name__}: {e}"
                if attempt < self.retries:
                    time.sleep(self.backoff_s * (2 ** attempt))
        return False, self.retries + 1, error

    def deliver(self, requests: DataFrame) -> DataFrame:
        """``requests`` (with ``url, body, idempotency_key``) plus ``accepted, attempts, error``.

        The executors send each document when its row is computed, so the
        result must be written once and read from there.
        """
        # A plain function sees few documents at a time, and these may be large.
        attempt = F.udf(self.attempt, OUTCOME).asNondeterministic()
        tried = requests.withColumn("outcome", attempt("url", "body", "idempotency_key"))
        return tried.select(*requests.columns, "outcome.*")

    def deliver_parts(self, parts: DataFrame) -> DataFrame:
        """Sends each document of ``parts`` (see ``rcflow.sinks.parts``) once: ``idempotency_key, accepted, error``.

        A task holds a batch of parts at a time, not the document.
        """
        columns = ["idempotency_key", "url", "content_length", F.col("text").cast("binary").alias("text")]
        in_order = parts.repartition("idempotency_key").sortWithinPartitions("idempotency_key", F.col("part").asc_nulls_first())
        return in_order.select(*columns).mapInArrow(self._send_parts, "idempotency_key STRING, accepted BOOLEAN, error STRING")

    def _send_parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for key, document in itertools.groupby(rows, lambda row: row[0].as_py()):
            _, url, length, _ = next(document)
            error = None
            try:
                self.send(url.as_py(), (text.as_py() for *_, text in document), request_headers(length.as_py(), key))
            except Exception as e:
                error = f"{type(e).__name__}: {e}"
            yield pa.record_batch([pa.array([key]), pa.array([error is None]), pa.array([error], pa.string())],
                                  names=["idempotency_key", "accepted", "error"])


class RecordingTransport:
    """Store each request as a row of the compressed JSON table at ``folder`` instead of sending it.

    A repeated delivery adds its requests again; readers keep one per
    idempotency key.
    """

    retries, backoff_s = 0, 0.0

    def __init__(self, folder: str):
        self.folder = folder

    def deliver_parts(self, parts: DataFrame) -> DataFrame:
        parts.write.mode("append").json(self.folder, compression="gzip")
        return parts.where("part is null").select("idempotency_key", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("error"))

    def deliver(self, requests: DataFrame) -> None:
        rows = requests.select(
            "url", F.lit("POST").alias("method"), F.lit(CONTENT_TYPE).alias("content_type"),
            F.lit(CONTENT_LANGUAGE).alias("content_language"),
            F.octet_length("body").cast("bigint").alias("content_length"), "idempotency_key", "body")
        rows.write.mode("append").json(self.folder, compression="gzip")


def outcomes(transport, requests: DataFrame) -> DataFrame:
    """Delivers ``requests``; those of a transport that reports no outcomes are all accepted."""
    tried = transport.deliver(requests)
    if tried is not None:
        return tried
    return requests.withColumns({"accepted": F.lit(True), "attempts": F.lit(1), "error": F.lit(None).cast("string")})


def post_documents(docs: DataFrame, transport=None, url_col: str = "url", body_col: str = "body",
                   key_col: str | None = None) -> None:
    """Deliver every ``(url, body)`` row; without a transport, by HTTP. Raises at the end if any was refused.

    ``key_col`` names a column identifying each document (for example its
    batch and channel); without it the key is a hash of address and body, so
    identical documents to one address count as one.
    """
    url, body = F.col(url_col), F.col(body_col)
    key = F.col(key_col).cast("string") if key_col else F.sha2(F.concat_ws("\n", url, body), 256)
    requests = docs.select(url.alias("url"), body.alias("body"), key.alias("idempotency_key"))
    tried = outcomes(transport or HttpTransport(), requests).select("idempotency_key", "accepted", "error")
    stored = new_work_path(docs.sparkSession, "outcomes")
    tried.write.parquet(stored)
    refused = docs.sparkSession.read.schema(tried.schema).parquet(stored).where("not accepted")
    n, error = refused.agg(F.count(F.lit(1)), F.first("error")).first()
    if n:
        raise DeliveryError(f"{n} documents were refused, one of them with {error}")


def read_recorded_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests written by ``RecordingTransport``, one per idempotency key."""
    df = spark.read.schema(REQUEST_SCHEMA).json(folder)
    return df.dropDuplicates(["idempotency_key"])
