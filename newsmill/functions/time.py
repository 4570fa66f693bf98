"""Time parsing and formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or space, time, optional fraction, optional 'Z'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(text: Column | str) -> Column:
    """Read ISO text as a UTC instant (``TIMESTAMP``); anything outside the accepted forms,
    an impossible date, or null gives null. The 'Z' is made explicit so the session time zone
    never changes the result."""
    s = _col(text)
    zoned = F.concat(F.regexp_replace(s, "Z$", ""), F.lit("Z"))
    return F.when(s.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def utc_day(text: Column | str) -> Column:
    """UTC calendar date of an accepted event-time string (null when not accepted)."""
    s = _col(text)
    return F.when(utc_time(s).isNotNull(), F.to_date(F.substring(s, 1, 10)))


def utc_iso(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, whatever the session zone."""
    shifted = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(shifted, ISO_MICROS)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))
