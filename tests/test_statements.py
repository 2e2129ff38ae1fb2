"""Jobs against the SQL statements of what they return, and sliding windows against plain Python."""

import collections
import datetime as dt
import os

import duckdb
import pytest

import brute as B
from rcflow.plans import jobs
from rcflow.plans.sql import load
from test_against_python import _ms

STATEMENTS = {
    jobs.classify_modality: "family_of_names", jobs.tumble_batches: "hourly_record_batches",
    jobs.hourly_family_counts: "records_per_hour_and_family", jobs.records_per_minute: "records_per_minute_of_days",
    jobs.partition_skew: "partition_spread", jobs.partition_zero_coverage: "partition_zero_share_per_day",
    jobs.cap_drop_report: "partition_zero_capacity_drops", jobs.consumer_lag: "reader_lag", jobs.site_coverage: "topics_against_sites",
}


def plain(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_return_what_their_statements_do(spark, data_dir, folder):
    tables, con = os.path.join(data_dir, folder), duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("change_log", "capture_lines", "sites", "consumer_offsets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    rows = lambda found: sorted((tuple(map(plain, r)) for r in found), key=repr)
    for job, name in STATEMENTS.items():
        assert rows(job(spark, tables).collect()) == rows(con.execute(load(name)).fetchall()), name


def test_sliding_windows(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    want = collections.Counter()
    for r in B.log_records(os.path.join(tables, "change_log.parquet")):
        if B.reason(r["value"]) is None:
            last = r["ms"] - r["ms"] % 600_000
            want.update((last - k * 600_000, B.strict(r["value"])["modality"]) for k in range(6))
    assert {(_ms(r[0]), r[1]): r[2] for r in jobs.sliding_window_counts(spark, tables).collect()} == want
