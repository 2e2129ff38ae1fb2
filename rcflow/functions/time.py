"""Interval parsing and epoch-aligned flooring of timestamps."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def interval_ms(interval: int | str) -> int:
    """Milliseconds in an interval given as an int (ms) or text such as ``"10 minutes"``."""
    if isinstance(interval, int):
        ms = interval
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", interval)
        if not m or m.group(2).lower() not in _UNITS_MS:
            raise ValueError(f"unrecognised interval: {interval!r}")
        ms = int(m.group(1)) * _UNITS_MS[m.group(2).lower()]
    if ms <= 0:
        raise ValueError("interval must be positive")
    return ms


def floor_time(ts: Column, interval: int | str) -> Column:
    """Floor a timestamp to a multiple of ``interval`` counted from the epoch (UTC)."""
    ms = interval_ms(interval)
    millis = F.unix_millis(ts.cast("timestamp"))
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(ms)))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (truncated)."""
    return F.unix_millis(ts.cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts.cast("timestamp")) / 86_400).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day (0-23) of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts.cast("timestamp")) / 3_600), F.lit(24)).cast("int")
