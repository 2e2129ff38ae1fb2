"""Delivery to a receiver that refuses some documents. All documents are made up for the tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rcflow.sinks.http import DeliveryError, HttpTransport, RecordingTransport, post_documents
from rcflow.sinks.outbox import Outbox


def receiver(*refused):
    """Refuses bodies that hold one of the given words; nothing is sent anywhere."""
    class Receiver(HttpTransport):
        def send(self, url, data, headers):
            if any(word.encode() in data for word in refused):
                raise ConnectionError(f"down for {headers['Idempotency-Key']}")

    return Receiver(retries=1, backoff_s=0)


def docs(spark, names, note="first"):
    return spark.createDataFrame([(f"http://r.example/{n}", f'{{"{n}":"{note}"}}', n) for n in names],
                                 "url string, body string, idempotency_key string").repartition(1)


def test_refused_documents_wait_for_the_next_run(spark, tmp_path):
    path = str(tmp_path / "outbox")
    first = Outbox(path, receiver("b", "d")).deliver(docs(spark, "abcdea"))
    assert (first.accepted, first.refused, first.complete) == (3, 2, False)  # those after a refused one are delivered too
    waiting = Outbox(path).waiting(spark).collect()
    assert sorted((r.idempotency_key, r.attempts, r.error) for r in waiting) == [
        ("b", 2, "ConnectionError: down for b"), ("d", 2, "ConnectionError: down for d")]
    # The same documents again, built otherwise, and a new one.
    second = Outbox(path, receiver('"d"')).deliver(docs(spark, "abcdef", "second"))
    assert (second.accepted, second.refused) == (2, 1)
    third = Outbox(path, receiver()).deliver(docs(spark, ""))
    assert (third.accepted, third.complete) == (1, True) and Outbox(path).empty(spark)
    delivered = sorted((r.idempotency_key, r.run, r.body) for r in Outbox(path).delivered(spark).collect())
    assert delivered == [("a", 1, '{"a":"first"}'), ("b", 2, '{"b":"first"}'), ("c", 1, '{"c":"first"}'),
                         ("d", 3, '{"d":"first"}'), ("e", 1, '{"e":"first"}'), ("f", 2, '{"f":"second"}')]


def test_posting_fails_after_all_were_tried(spark):
    with pytest.raises(DeliveryError, match="1 documents were refused, one of them with ConnectionError"):
        post_documents(docs(spark, "abc"), receiver("b"))
    post_documents(docs(spark, "ac"), receiver("b"))


def test_large_documents_are_read_a_few_at_a_time(spark, tmp_path):
    body = F.expr("array_join(transform(sequence(1, 40000), n -> sha2(concat_ws('-', id, n), 256)), '')")  # 2.5 MB that compress badly
    docs = spark.range(6, numPartitions=1).select(F.lit("http://r.example/").alias("url"), body.alias("body"), F.col("id").cast("string").alias("idempotency_key"))
    Outbox(str(tmp_path / "out"), RecordingTransport(str(tmp_path / "sent"))).deliver(docs.coalesce(1), stored=True)
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "out").rglob("*.parquet")]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 6 and max(groups) <= 2
