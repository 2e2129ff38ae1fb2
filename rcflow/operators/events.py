"""Accepted reader events: validated, deduplicated, batched.

This is the shared front half of every counting job. The scan stage parses
each value once, keeps only narrow columns (the few fields the readers need)
and drops rejected records, so the shuffle that collapses exact copies moves
tens of bytes per record rather than the whole event text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rcflow.functions.time import floor_time
from rcflow.operators.validate import computed_once, reader_fields
from rcflow.sources.log import LOG_KEY

FieldFn = Callable[[Column], Column]


def reader_events(
    log: DataFrame,
    profile: str = "summary",
    interval: int | str | None = "1 hour",
    dedup: bool = True,
    with_json: bool = False,
    extra: Mapping[str, FieldFn] | None = None,
    on_error: str = "quarantine",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Accepted events of a reader profile, one row per record.

    Columns: ``topic, partition, offset, timestamp, type, modality,
    server_name`` plus ``batch_start`` (when ``interval`` is given),
    ``event_json`` (the event's JSON text, when ``with_json``) and one
    column per ``extra`` field function of the parsed document, and the
    log's columns in ``keep``.

    ``on_error="quarantine"`` (default) leaves rejected records out (see
    ``rcflow.plans.reports.quarantine`` to keep them); ``"fail"`` stops the
    job at the first rejected record instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    need_doc = bool(extra)
    df = log.select(*LOG_KEY, "timestamp", "value", *keep)
    fields = reader_fields(df, profile, keep_doc=need_doc)
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("rejected record "), F.col("topic"), F.lit("/"),
                                         F.col("partition").cast("string"), F.lit("/"),
                                         F.col("offset").cast("string"), F.lit(": "), F.col("error")))
        fields = fields.withColumn("error", F.when(F.col("error").isNotNull(), failure.cast("string")))
    fields = fields.where(F.col("error").isNull())
    if extra:  # callers filter on these, and would otherwise read them from the document again for each filter
        fields = computed_once(fields, **{name: fn(F.col("doc")) for name, fn in extra.items()})
    cols = [*LOG_KEY, "timestamp", "type", "modality", "server_name", *keep, *(extra or {})]
    if with_json:
        # An accepted value is exactly one strict JSON object, so its text is
        # embedded as is (no re-serialisation).
        cols.append(F.col("value").alias("event_json"))
    out = fields.select(*cols)
    if dedup:
        # Rows sharing a record key are exact copies, so a distinct over the
        # narrow row equals de-duplication by key and runs as a hash aggregate.
        out = out.distinct()
    if interval is not None:
        out = out.withColumn("batch_start", floor_time(F.col("timestamp"), interval))
    return out


def events_by_profile(log: DataFrame, profiles=("summary", "direct"), interval: int | str | None = "1 hour",
                      dedup: bool = True) -> DataFrame:
    """Events that any of several profiles accepts, from one scan and one parse.

    ``accepted_<profile>`` tells for each profile whether it does. Use the frame
    as a whole: filters for single profiles would each scan the log again.
    """
    from rcflow.operators.validate import reader_fields_by_profile

    fields = reader_fields_by_profile(log.select(*LOG_KEY, "timestamp", "value"), profiles)
    accepted = [F.col(f"error_{p}").isNull().alias(f"accepted_{p}") for p in profiles]
    narrow = fields.select(*LOG_KEY, "timestamp", "type", "modality", "server_name", *accepted)
    narrow = narrow.where(F.greatest(*[F.col(f"accepted_{p}") for p in profiles]))
    if dedup:
        narrow = narrow.distinct()
    if interval is not None:
        narrow = narrow.withColumn("batch_start", floor_time(F.col("timestamp"), interval))
    return narrow
