"""Operational reports over the topic log: volumes, editors, lag, coverage, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rcflow.functions.family import modality_of
from rcflow.functions.json import boolean_field, boolean_true, integer_field, number_field, string_field
from rcflow.functions.time import floor_time, utc_date, utc_hour_of_day
from rcflow.operators.batching import cap_report, fill_channels, interval_grid
from rcflow.operators.counts import counts_by_profile, dimension_counts
from rcflow.operators.events import events_by_profile, reader_events
from rcflow.operators.ordering import running_before
from rcflow.operators.validate import reader_fields, with_doc
from rcflow.sources.log import LOG_COLUMNS, LOG_KEY, distinct_records

DAY_MS = 86_400_000


def _span(recs: DataFrame, start, end):
    """``(start, end)`` defaulting to the whole UTC days the data covers (end exclusive)."""
    if start is not None and end is not None:
        return start, end
    from rcflow.plans.readers import batch_span

    span = batch_span(recs, DAY_MS) or (0, -DAY_MS)
    return (start if start is not None else span[0]), (end if end is not None else span[1] + DAY_MS)


def _records(log: DataFrame, *cols: str) -> DataFrame:
    """Distinct records, narrowed to the key plus ``cols`` before the shuffle."""
    return log.select(*LOG_KEY, *cols).distinct()


def hourly_family_counts(log: DataFrame) -> DataFrame:
    """Records per hour and project family of the topic name (stored labels ignored)."""
    recs = _records(log, "timestamp")
    return (
        recs.groupBy(floor_time(F.col("timestamp"), "1 hour").alias("hour"), modality_of(F.col("topic")).alias("family"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def per_wiki_hourly_counts(log: DataFrame) -> DataFrame:
    """Records and summary-accepted events per topic and hour."""
    fields = reader_fields(log.select(*LOG_KEY, "timestamp", "value"), "summary")
    recs = fields.select(*LOG_KEY, "timestamp", F.col("error").isNull().alias("ok")).distinct()
    return recs.groupBy("topic", floor_time(F.col("timestamp"), "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("ok"), 1)).alias("accepted"),
    )


def top_wikis_per_hour(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest topics of each hour by accepted events (ties by name)."""
    ev = reader_events(log, "summary", "1 hour").withColumnRenamed("batch_start", "hour")
    counts = ev.groupBy("hour", "topic").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("hour").orderBy(F.col("events").desc(), F.col("topic").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("hour", F.col("rank").cast("int"), "topic", "events")
    )


def bot_share_by_family(log: DataFrame) -> DataFrame:
    """Per day and stored family: events, bot events and their share."""
    ev = reader_events(log, "summary", None, extra={"bot": lambda d: boolean_true(d, "$.bot")})
    out = ev.groupBy(utc_date(F.col("timestamp")).alias("day"), "modality").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("bot"), 1)).alias("bot_events"),
    )
    return out.withColumn("bot_share", F.col("bot_events") / F.col("events"))


def distinct_editors_daily(log: DataFrame) -> DataFrame:
    """Exact distinct editor names per topic and day (names compared exactly)."""
    ev = reader_events(log, "summary", None, extra={"user": lambda d: string_field(d, "$.user")})
    ev = ev.where(F.col("user").isNotNull())
    # Two-level aggregation: (topic, day, user) first, so a hot editor is
    # combined map-side before the distinct count.
    per_user = ev.groupBy("topic", utc_date(F.col("timestamp")).alias("day"), "user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("editors"), F.sum("n").cast("bigint").alias("events")
    )


def editor_retention(log: DataFrame) -> DataFrame:
    """Of the editors first seen on a day, how many are active on each later one: ``cohort_day, day, editors, active, share``.

    An editor's days are bits of a few numbers, one for 64 days. Editors of
    one cohort with the same bits are counted as one row before the bits are
    read, so no editor is joined to days.
    """
    ev = reader_events(log, "summary", None, extra={"user": lambda d: string_field(d, "$.user"), "bot": lambda d: boolean_field(d, "$.bot")})
    number = F.unix_date(utc_date(F.col("timestamp"))).cast("bigint")
    days = ev.where(F.col("user").isNotNull() & ~F.col("bot")).select("user", number.alias("d"))
    bits = days.groupBy("user", F.floor(F.col("d") / 64).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(d, 64) as int))")).alias("bits"), F.min("d").alias("first"))
    editors = bits.groupBy("user").agg(F.min("first").alias("cohort"), F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("days"))
    alike = editors.groupBy("cohort", "days").agg(F.count(F.lit(1)).alias("n")).select("cohort", "n", F.inline("days"))
    set_bits = F.expr("filter(sequence(0, 63), i -> getbit(bits, i) = 1)")
    active = (alike.select("cohort", "n", "block", F.explode(set_bits).alias("bit"))
              .groupBy("cohort", (F.col("block") * 64 + F.col("bit")).alias("d")).agg(F.sum("n").alias("active")))
    # From here on there are at most as many rows as pairs of days.
    sizes = active.where("d = cohort").select("cohort", F.col("active").alias("editors"))
    last = active.agg(F.max("d").alias("last"))
    grid = sizes.join(F.broadcast(last)).withColumn("d", F.explode(F.sequence("cohort", "last")))
    date = lambda c: F.date_from_unix_date(F.col(c).cast("int"))
    return grid.join(active, ["cohort", "d"], "left").fillna(0, ["active"]).select(
        date("cohort").alias("cohort_day"), date("d").alias("day"), "editors", "active", (F.col("active") / F.col("editors")).alias("share"))


def log_action_counts(log: DataFrame) -> DataFrame:
    """Log events per day, log type and action."""
    ev = reader_events(log, "summary", None, extra={
        "log_type": lambda d: string_field(d, "$.log_type"),
        "log_action": lambda d: string_field(d, "$.log_action"),
    })
    return (
        ev.where(F.col("type") == "log")
        .groupBy(utc_date(F.col("timestamp")).alias("day"), "log_type", "log_action")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _edit_deltas(log: DataFrame) -> DataFrame:
    ev = reader_events(log, "summary", None, extra={
        "old_len": lambda d: integer_field(d, "$.length.old"),
        "new_len": lambda d: integer_field(d, "$.length.new"),
    })
    return ev.where((F.col("type") == "edit") & F.col("old_len").isNotNull() & F.col("new_len").isNotNull()).withColumn(
        "delta", F.col("new_len") - F.col("old_len")
    )


def edit_size_by_wiki_day(log: DataFrame) -> DataFrame:
    """Edits, bytes added and bytes removed per topic and day."""
    ev = _edit_deltas(log)
    return ev.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0)).cast("bigint").alias("bytes_added"),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0)).cast("bigint").alias("bytes_removed"),
    )


def event_lag_report(log: DataFrame, late_ms: int = 600_000) -> DataFrame:
    """Per arrival hour: events, events later than ``late_ms`` and the largest lag."""
    parsed = with_doc(log.select(*LOG_KEY, "timestamp", "value"), "value")
    fields = parsed.select(
        *LOG_KEY, "timestamp",
        F.inline(F.array(F.struct(
            integer_field(F.col("doc"), "$.producer_time").alias("producer_time"),
            number_field(F.col("doc"), "$.timestamp").alias("event_time"),
        ))),
    )
    recs = fields.where(F.col("producer_time").isNotNull() & F.col("event_time").isNotNull()).distinct()
    lag = (F.col("producer_time") - F.lit(1000) * F.col("event_time"))
    recs = recs.withColumn("lag_ms", lag)
    return recs.groupBy(floor_time(F.col("timestamp"), "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag_ms") > late_ms, 1)).alias("late_events"),
        F.max("lag_ms").try_cast("bigint").alias("max_lag_ms"),
    )


def latest_commits(offsets: DataFrame, group: str | None = None) -> DataFrame:
    """Latest commit per ``(group_id, topic, partition)`` by time, ties to the larger offset."""
    if group is not None:
        offsets = offsets.where(F.col("group_id") == group)
    latest = F.max_by(F.col("committed_offset"), F.struct("committed_at", "committed_offset"))
    return offsets.groupBy("group_id", "topic", "partition").agg(latest.alias("committed"))


def consumer_lag(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per reader and topic partition: committed position, log end offset and the lag."""
    commits = latest_commits(offsets)
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    out = commits.join(ends, on=["topic", "partition"], how="left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint")
    return out.select("group_id", "topic", "partition", "committed", end.alias("end_offset"),
                      (end - F.col("committed")).alias("lag"))


def partition_skew(log: DataFrame) -> DataFrame:
    """Per topic: partitions with records, records, the largest partition and its share."""
    per_part = _records(log).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    out = per_part.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("n").cast("bigint").alias("records"),
        F.max("n").alias("max_partition_records"),
    )
    return out.withColumn("max_share", F.col("max_partition_records") / F.col("records"))


def partition_zero_coverage(log: DataFrame) -> DataFrame:
    """Per day: records, records in partition 0 and their share."""
    recs = _records(log, "timestamp")
    out = recs.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("partition") == 0, 1)).alias("partition0_records"),
    )
    return out.withColumn("share", F.col("partition0_records") / F.col("records"))


def cap_drop_report(log: DataFrame, capacity: int = 50, interval: int | str = "1 hour") -> DataFrame:
    """Per batch of partition 0: records, kept at ``capacity`` and dropped."""
    recs = _records(log.where(F.col("partition") == 0), "timestamp")
    recs = recs.withColumn("batch_start", floor_time(F.col("timestamp"), interval))
    return cap_report(recs, capacity)


def records_per_minute(spark: SparkSession, log: DataFrame, start=None, end=None) -> DataFrame:
    """Records per minute from ``start`` to ``end`` (default: the data's span), idle minutes as 0."""
    recs = _records(log, "timestamp")
    start, end = _span(recs, start, end)
    counts = recs.groupBy(floor_time(F.col("timestamp"), "1 minute").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"))
    grid = interval_grid(spark, start, end, "1 minute", "minute_start")
    return grid.join(counts, on="minute_start", how="left").select(
        "minute_start", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"))


def site_coverage(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Topics against the site list: in_sites, record count, closed and private flags."""
    per_topic = _records(log).groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    s = sites.select(F.col("dbname").alias("name"), "closed", "private", F.lit(True).alias("_site"))
    t = per_topic.select(F.col("topic").alias("name"), "records")
    out = t.join(s, on="name", how="full_outer")
    return out.select(
        "name",
        F.coalesce(F.col("_site"), F.lit(False)).alias("in_sites"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        "closed",
        "private",
    )


def server_name_mismatch(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Records whose host name differs from the site list's host for their topic."""
    site_hosts = sites.select(F.col("dbname").alias("topic"), F.col("server_name").alias("expected"))
    recs = log.select(*LOG_KEY, "value").join(site_hosts, on="topic", how="inner")
    parsed = with_doc(recs, "value")
    found = F.coalesce(string_field(F.col("doc"), "$.server_name"), F.lit("(missing)"))
    rows = parsed.where(F.col("doc").isNotNull()).select(*LOG_KEY, "expected", found.alias("found")).distinct()
    return (
        rows.where(F.col("found") != F.col("expected"))
        .groupBy("topic", "found", "expected")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("topic", "found", "expected", "records")
    )


def profile_language_diff(log: DataFrame) -> DataFrame:
    """Per hour and language key, where the summary and direct language channels differ."""
    counts = counts_by_profile(events_by_profile(log)).where(F.col("dimension") == "language")
    value = lambda p: F.coalesce(F.sum(F.when(F.col("profile") == p, F.col("value"))), F.lit(0)).cast("bigint")
    out = counts.groupBy(F.col("batch_start").alias("hour"), "key").agg(
        value("summary").alias("summary_value"), value("direct").alias("direct_value"))
    return out.where(F.col("summary_value") != F.col("direct_value"))


def log_validation_report(log: DataFrame) -> DataFrame:
    """Rejected records per first failing reason (summary rules, NULL values reported apart)."""
    fields = reader_fields(log.select(*LOG_KEY, "value"), "summary", null_reason=True)
    rej = fields.where(F.col("error").isNotNull()).select(*LOG_KEY, "error").distinct()
    return rej.groupBy(F.col("error").alias("reason")).agg(F.count(F.lit(1)).alias("records"))


def quarantine(log: DataFrame, profile: str = "summary") -> DataFrame:
    """Rejected records with all their columns and the first failing reason."""
    fields = reader_fields(log.select(*LOG_COLUMNS), profile, null_reason=True)
    return distinct_records(fields.where(F.col("error").isNotNull()).select(*LOG_COLUMNS, F.col("error").alias("reason")))


def channel_counts(log: DataFrame, interval: int | str = "10 minutes") -> DataFrame:
    """Non-idle ``(batch_start, channel, count)`` cells: events (data) and distinct keys per dimension."""
    ev = reader_events(log, "summary", interval)
    data = ev.groupBy("batch_start").agg(F.count(F.lit(1)).alias("count")).withColumn("channel", F.lit("data"))
    keys = dimension_counts(ev, "summary").groupBy("batch_start", F.col("dimension").alias("channel")).agg(
        F.count(F.lit(1)).alias("count"))
    return data.select("batch_start", "channel", "count").unionByName(keys)


def fill_empty_batches(spark: SparkSession, log: DataFrame, interval: int | str = "10 minutes",
                       start=None, end=None) -> DataFrame:
    """Every interval in ``[start, end)`` (default: the data's span) on all four channels, 0 where idle."""
    start, end = _span(log, start, end)
    grid = interval_grid(spark, start, end, interval)
    return fill_channels(grid, channel_counts(log, interval))


def hourly_volume_anomalies(spark: SparkSession, log: DataFrame, baseline_days: int = 3, threshold: float = 3.0,
                            min_expected: float = 5.0, start=None, end=None) -> DataFrame:
    """Flag hours whose accepted-event count per family departs from the same hour on preceding days.

    Every hour of the span is reported for each known family, idle hours as
    0, so an outage shows up as a run of flagged zeros. Events stored under any
    other label, the empty one included, are reported for the hours that have
    them. ``expected`` and
    ``stddev`` come from the same hour of day on the ``baseline_days``
    preceding days; an hour is flagged when its count is more than
    ``threshold`` standard deviations (at least one event) away from
    ``expected``, or when it is idle although ``expected >= min_expected``.
    """
    from rcflow.functions.family import FAMILY_RULES, OTHER_FAMILY, SIX_CHAR_FAMILY

    families = [label for _, label in FAMILY_RULES] + [SIX_CHAR_FAMILY, OTHER_FAMILY]
    ev = reader_events(log, "summary", "1 hour")
    counts = ev.groupBy(F.col("batch_start").alias("hour"), "modality").agg(F.count(F.lit(1)).alias("events"))
    start, end = _span(log, start, end)
    grid = interval_grid(spark, start, end, "1 hour", "hour").select(
        "hour", F.explode(F.array(*[F.lit(f) for f in families])).alias("modality"))
    filled = grid.join(counts, on=["hour", "modality"], how="full_outer").withColumn(
        "events", F.coalesce(F.col("events"), F.lit(0)).cast("bigint"))
    filled = filled.withColumn("_hod", utc_hour_of_day(F.col("hour"))).withColumn("_day", F.unix_date(utc_date(F.col("hour"))))
    w = Window.partitionBy("modality", "_hod").orderBy("_day").rangeBetween(-baseline_days, -1)
    out = filled.select(
        "hour", "modality", "events",
        F.avg("events").over(w).alias("expected"),
        F.stddev_pop("events").over(w).alias("stddev"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    # Counts are roughly Poisson: never trust a spread below sqrt(expected).
    spread = F.greatest(F.col("stddev"), F.sqrt(F.col("expected")), F.lit(1.0))
    z = (F.col("events") - F.col("expected")) / spread
    flagged = (F.col("_n") >= 2) & ((F.abs(z) > threshold) | ((F.col("events") == 0) & (F.col("expected") >= min_expected)))
    return out.select("hour", "modality", "events", "expected", "stddev", z.alias("z_score"),
                      F.coalesce(flagged, F.lit(False)).alias("flagged"))


def sequence_restarts(log: DataFrame, bucket: str = "1 second") -> DataFrame:
    """Numbering segments of the ingest writer's sequence keys.

    The writer numbers records 1, 2, 3, ... and starts again at 1 when it
    restarts. Records with a numeric key are taken in ``(timestamp, topic,
    partition, offset)`` order; each key ``1`` opens a segment. Per segment:
    its time range, first and last key, records, distinct keys, keys missing
    between the smallest and largest (lost numbering) and repeated keys
    (re-sent records).
    """
    recs = log.select(*LOG_KEY, "timestamp", F.col("key").try_cast("bigint").alias("seq")).distinct()
    recs = recs.where(F.col("seq").isNotNull())
    recs = recs.withColumn("_b", floor_time(F.col("timestamp"), bucket)).withColumn(
        "_start", (F.col("seq") == 1).cast("int"))
    order = ["timestamp", *LOG_KEY]
    # Segment starts before each bucket: a prefix sum over the per-bucket
    # summary, taken per day and then per second within each day.
    per_bucket = running_before(recs.groupBy("_b").agg(F.sum("_start").alias("_s")), "_b", "_s")
    recs = recs.join(per_bucket.select("_b", "_before"), on="_b")
    running = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    recs = recs.withColumn("segment", F.col("_before") + F.sum("_start").over(running))
    per_key = recs.groupBy("segment", "seq").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"))
    seg = per_key.groupBy("segment").agg(
        F.min("_t0").alias("started_at"), F.max("_t1").alias("ended_at"),
        F.min("seq").alias("first_key"), F.max("seq").alias("last_key"),
        F.sum("_n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_keys"),
    )
    return seg.select(
        F.col("segment").cast("bigint"), "started_at", "ended_at", "first_key", "last_key", "records", "distinct_keys",
        (F.col("last_key") - F.col("first_key") + 1 - F.col("distinct_keys")).alias("missing_keys"),
        (F.col("records") - F.col("distinct_keys")).alias("repeated_keys"),
    )
