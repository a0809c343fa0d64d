"""UTC calendar buckets that do not depend on the session time zone.

Spark renders a timestamp in ``spark.sql.session.timeZone`` when it turns it
into a date, so ``to_date`` can put one instant on two different days in two
sessions.  These helpers work on epoch microseconds instead, which makes the
bucket a property of the instant alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (NULL stays NULL)."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    hour_start = micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hour_start)
