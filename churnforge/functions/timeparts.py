"""UTC calendar parts of timestamps, independent of the session time zone.

Spark renders dates of timestamps in the session zone. Monitoring reports are
defined on UTC days, months and hours, so these helpers work on epoch
microseconds, which are the same in every zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp, as a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
