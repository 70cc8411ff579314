"""UTC time buckets as integer arithmetic on epoch microseconds.

The results do not depend on the session time zone, stay inside generated
code, and keep parquet min/max statistics usable on the raw column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
# 1970-01-04 (epoch day 3) was a Sunday; weeks here start on Sunday 00:00 UTC.
SUNDAY_EPOCH_DAY = 3

BUCKETS = ("Hour", "Day", "Week")


def _floor(us: Column, step: int) -> Column:
    return us - F.pmod(us, F.lit(step))


def bucket_start(ts: Column, unit: str) -> Column:
    """Start of the UTC minute, hour, day or Sunday-based week holding ts."""
    us = F.unix_micros(ts)
    unit = unit.capitalize()
    if unit == "Minute":
        return F.timestamp_micros(_floor(us, MINUTE_US))
    if unit == "Hour":
        return F.timestamp_micros(_floor(us, HOUR_US))
    if unit == "Day":
        return F.timestamp_micros(_floor(us, DAY_US))
    if unit == "Week":
        day = F.floor(us / F.lit(DAY_US)).cast("long")
        start = day - F.pmod(day - F.lit(SUNDAY_EPOCH_DAY), F.lit(7))
        return F.timestamp_micros(start * F.lit(DAY_US))
    raise ValueError(f"unknown bucket {unit!r}")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def parse_utc(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    moment = parse_utc(value)
    micros = int((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def micros_of(value: str | dt.datetime) -> int:
    moment = parse_utc(value)
    return int((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def check_range(start, end) -> tuple[dt.datetime, dt.datetime]:
    """A closed period; `from >= to` is an error raised before any data is read."""
    a, b = parse_utc(start), parse_utc(end)
    if a >= b:
        raise ValueError(f"period start {a.isoformat()} must be before its end {b.isoformat()}")
    return a, b


def auto_bucket(start, end, bucket: str = "Auto") -> str:
    """Resolve 'Auto': over 90 days -> Week, over 14 days -> Day, else Hour."""
    if bucket.capitalize() in BUCKETS:
        return bucket.capitalize()
    if bucket.lower() != "auto":
        raise ValueError(f"unknown bucket {bucket!r}")
    a, b = parse_utc(start), parse_utc(end)
    span = b - a
    if span > dt.timedelta(days=90):
        return "Week"
    if span > dt.timedelta(days=14):
        return "Day"
    return "Hour"
