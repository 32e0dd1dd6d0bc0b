"""Calendar fields in UTC, independent of the session time zone.

``year(ts)`` on a Spark timestamp follows ``spark.sql.session.timeZone``.  These helpers go
through the epoch instead, so a job gives the same answer whatever the caller's session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_epoch_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86_400).cast("int"))


def local_date_of_epoch_seconds(seconds: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-seconds value in time zone ``tz`` (a region id such as
    ``Asia/Ho_Chi_Minh``), independent of the session zone."""
    if tz == "UTC":
        return utc_date_of_epoch_seconds(seconds)
    utc_wall = F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def utc_minute_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its minute."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_MINUTE)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a double (microsecond precision)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 1_000_000.0
