"""Documents in parts: joined, they are those built in one row. All log records and refusals are made up for the tests."""

import json
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rcflow.plans import jobs
from rcflow.plans.delivery import resume_posting, run_reader_in_parts
from rcflow.plans.readers import reader_documents
from rcflow.sinks.http import DeliveryError, HttpTransport, RecordingTransport
from rows import log_rows

T0 = 1_772_409_600_000
URL = "http://receiver.example/api"


def sample(spark):
    """Two busy minutes, one with a repeated and a broken record, an idle one, and one with a single long event."""
    event = lambda n, text="x": json.dumps({"type": "edit", "modality": "wikidata", "n": n, "text": text}, ensure_ascii=False)
    rows = [("dewiki", n % 3, n, T0 + (n * 611) % 120_000, event(n, "žluť 🐎" * (n % 5))) for n in range(200)]
    rows += [rows[7], ("dewiki", 0, 900, T0 + 5, '{"type":'), ("enwiki", 0, 1, T0 + 200_000, event(1, "long" * 1000))]
    return log_rows(spark, rows)


def bodies(parts):
    rows = sorted(parts.collect(), key=lambda r: (r.batch_start, r.channel, r.part))
    return {key: "".join(r.text for r in found) for key, found in groupby(rows, lambda r: (r.batch_start, r.channel))}


def receiver(folder, refused="never", early=False):
    """Stores the body of each request in a file; refuses those whose address ends in ``refused``, before or after reading them."""
    class Receiver(HttpTransport):
        def send(self, url, data, headers):
            if early and url.endswith(refused):
                raise ConnectionError("hung up")
            pieces = list(data)
            if url.endswith(refused):
                raise ConnectionError("refused")
            body = b"".join(pieces)
            assert len(body) == int(headers["Content-Length"])
            name = headers["Idempotency-Key"].replace(":", "").replace("|", "-")
            with open(f"{folder}/{name}", "xb") as f:  # fails if a document comes twice
                f.write(body)

    return Receiver(retries=1, backoff_s=0)


@pytest.mark.parametrize("part_bytes", [1, 700, 1 << 22])
def test_parts_join_to_the_documents(spark, tmp_path, part_bytes):
    log = sample(spark)
    whole, _ = reader_documents(spark, log, "direct", interval="1 minute", partition=None)
    expected = {(r.batch_start, r.channel): r.body for r in whole.collect()}
    parts = run_reader_in_parts(spark, log, "direct", str(tmp_path), interval="1 minute", part_bytes=part_bytes)
    assert len(expected) == 16 and bodies(parts) == expected
    longest = log.agg(F.max(F.octet_length("value"))).first()[0]
    data = parts.where("channel = 'data'")
    assert data.agg(F.max("bytes")).first()[0] <= part_bytes + longest + 1
    assert data.where("bytes != octet_length(text)").isEmpty()


@pytest.mark.parametrize("early", [True, False])
def test_each_document_is_one_request(spark, tmp_path, early):
    out, got = str(tmp_path / "out"), tmp_path / "received"
    got.mkdir()
    with pytest.raises(DeliveryError, match="4 documents were refused, one of them with ConnectionError"):
        run_reader_in_parts(spark, sample(spark), "direct", out, URL, receiver(got, "/data", early), interval="1 minute", part_bytes=500)
    assert len(list(got.iterdir())) == 12  # a refused document stops no other
    assert resume_posting(spark, out, URL, receiver(got)) == 4
    assert resume_posting(spark, out, URL, receiver(got)) == 0
    expected = bodies(spark.read.parquet(f"{out}/parts"))
    assert sorted(f.read_text() for f in got.iterdir()) == sorted(expected.values())


def test_capacity_and_records_of_requests(spark, tmp_path):
    out = str(tmp_path / "out")
    parts = run_reader_in_parts(spark, sample(spark), "summary", out, URL, RecordingTransport(f"{out}/requests"), interval="1 minute", capacity=3)
    counts = [json.loads(body)["count"] for (_, channel), body in sorted(bodies(parts).items()) if channel == "data"]
    assert counts == [2, 3, 0, 1]  # the broken record took a place
    requests = spark.read.json(f"{out}/requests")
    lengths = {r.idempotency_key: r.content_length for r in requests.where("part is null").collect()}
    sums = {r[0]: r[1] for r in requests.where("part is not null").groupBy("idempotency_key").agg(F.sum(F.octet_length("text"))).collect()}
    assert len(lengths) == 16 and lengths == sums


def test_empty_log(spark, tmp_path):
    assert run_reader_in_parts(spark, log_rows(spark, []), "direct", str(tmp_path), URL, receiver(tmp_path)).isEmpty()


def test_job_gives_the_replayed_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    expected = {(r.batch_start, r.channel): r.body for r in jobs.direct_replay(spark, tables, interval="1 day", endpoint=None).collect()}
    parts = jobs.direct_documents_in_parts(spark, tables, part_bytes=50_000, endpoint=None)
    assert bodies(parts) == expected and parts.where("channel = 'data' and part > 1").count() > 1
