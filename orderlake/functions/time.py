"""Calendar parts of an instant in UTC, independent of the session time zone.

They use epoch arithmetic instead of ``to_date``/``hour``, which follow
``spark.sql.session.timeZone``; a report must not change with the host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _epoch_day(ts: Column) -> Column:
    secs = F.unix_seconds(ts)
    return ((secs - F.pmod(secs, F.lit(_DAY))) / F.lit(_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(_epoch_day(ts))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of a timestamp in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(_DAY)) / F.lit(3600)).cast("int")
