"""Command line: run one job over a folder of tables and write its result, or a live program.

    python -m rcflow JOB TABLES OUTPUT [name=value ...]
    python -m rcflow live-summary SOURCE WORK [endpoint=URL topics=a,b interval="1 minute" every="10 seconds" ...]
    python -m rcflow live-direct SOURCE WORK [...]
    python -m rcflow live-ingest CAPTURES WORK [brokers=host:port heartbeat_url=URL ...]

``JOB`` is a function of ``rcflow.plans.jobs`` (``summary_replay``,
``count_events``, ``offset_heartbeats`` ...); ``TABLES`` holds the log,
capture, site and offset tables; the result is written to ``OUTPUT`` as
parquet. Parameters are passed as ``name=value`` (integers are converted);
jobs that deliver documents record the requests unless ``transport=http``.

Live programs run until they are stopped, or for ``seconds``. ``SOURCE`` is a folder with the
file log or ``kafka://host:port``; ``WORK`` keeps documents, progress and
checkpoints, and a program started on it again goes on from there.
"""

from __future__ import annotations

import sys


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def live(name: str, source: str, work: str, params: dict) -> int:
    """Run a live program until it is stopped."""
    from rcflow.session import get_spark
    from rcflow.streaming.ingest import IngestStream
    from rcflow.streaming.live import run_ingest, run_reader
    from rcflow.streaming.readers import ReaderStream

    timing, seconds = {k: params.pop(k) for k in ("every",) if k in params}, params.pop("seconds", None)
    profile = name.removeprefix("live-")
    if profile == "ingest":
        query = run_ingest(get_spark(), source, IngestStream(work_path=work, **params), **timing)
    elif profile in ("summary", "direct"):
        stream = ReaderStream(profile=profile, work_path=work, partition=0 if profile == "summary" else None, **params)
        query = run_reader(get_spark(), source, stream, **timing)
    else:
        print(f"unknown program: {name}")
        return 2
    if seconds:
        query.awaitTermination(seconds)
        query.stop()
    else:
        query.awaitTermination()
    return 0


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    if argv[0].startswith("live-"):
        return live(*argv[:3], {k: _value(v) for k, v in (p.split("=", 1) for p in argv[3:])})
    from rcflow.plans import jobs
    from rcflow.session import get_spark

    name, tables, output, *params = argv
    fn = getattr(jobs, name, None) or getattr(jobs, f"{name}_job", None)
    if fn is None or name.startswith("_"):
        print(f"unknown job: {name}")
        return 2
    kwargs = dict(p.split("=", 1) for p in params)
    spark = get_spark()
    fn(spark, tables, **{k: _value(v) for k, v in kwargs.items()}).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
