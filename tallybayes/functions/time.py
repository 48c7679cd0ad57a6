"""Calendar expressions in UTC that do not depend on the session time zone.

Spark formats timestamps in the session time zone. Landing and filing times are reported in
UTC, so these helpers work from microseconds since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_US_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp's UTC calendar month."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def utc_instant(text_value: str) -> Column:
    """A 'YYYY-MM-DD HH:MM[:SS]' literal read as UTC."""
    value = text_value if len(text_value) > 16 else f"{text_value}:00"
    return F.to_timestamp(F.lit(f"{value}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
