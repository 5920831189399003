"""Time expressions that mean the same whatever the session time zone is.

Days, months and midnights are taken in UTC by arithmetic on epoch values,
never through the session's local time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (_SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the month (UTC) of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_midnight(day: Column) -> Column:
    """Timestamp of 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def whole_days_between(start: Column, end: Column) -> Column:
    """floor((end - start) in days), negative when end is earlier."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / (_SECONDS_PER_DAY * 1_000_000))


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 3_600_000_000.0


def utc_ts(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """Parse an ISO text, date or datetime into an aware UTC datetime for use as a literal."""
    if isinstance(value, _dt.datetime):
        dt = value
    elif isinstance(value, _dt.date):
        dt = _dt.datetime(value.year, value.month, value.day)
    else:
        dt = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=_dt.timezone.utc)
    return dt.astimezone(_dt.timezone.utc)


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(utc_ts(value)).cast("timestamp")
