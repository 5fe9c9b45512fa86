"""Calendar buckets of a timestamp, always in UTC.

Spark's ``date_trunc``, ``hour`` and ``to_date`` follow the session time zone.
Reports define their days, hours and months in UTC whatever the session says,
so these helpers work from the instant's epoch microseconds instead.  They are
ordinary JVM expressions and keep whole-stage code generation intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of the instant."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of day 0-23 of the instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC clock hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))
