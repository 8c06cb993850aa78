"""UTC calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(_micros(ts) / F.lit(US_PER_HOUR)) * F.lit(US_PER_HOUR))


def plus_micros(ts: str | Column, us: int | Column) -> Column:
    """Timestamp shifted by a number of microseconds."""
    return F.timestamp_micros(_micros(ts) + (us if isinstance(us, Column) else F.lit(us)))
