"""UTC time helpers; report parameters are fixed instants, never the clock."""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports are reproducible: they take an explicit instant instead of the clock.
DEFAULT_AS_OF = datetime(2024, 1, 31, 0, 0, 0, tzinfo=timezone.utc)

MICROS_PER_DAY = 86_400_000_000


def as_instant(value) -> datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def months_before(value, months: int) -> datetime:
    """Same day-of-month and time ``months`` earlier; the month's last day if it is shorter."""
    t = as_instant(value)
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


def days_before(value, days: float) -> datetime:
    """The instant ``days`` days before ``value``."""
    return as_instant(value) - timedelta(days=days)


def utc_month(column: str | Column) -> Column:
    """'YYYY-MM' of an instant; the library runs its sessions in UTC."""
    return F.date_format(column, "yyyy-MM")


def utc_day_number(column: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of an instant."""
    return F.floor(F.unix_micros(column) / F.lit(MICROS_PER_DAY)).cast("bigint")


def utc_day_of(value) -> int:
    """Days since 1970-01-01 of the UTC calendar date of an instant given in Python."""
    t = as_instant(value)
    return (t.date() - datetime(1970, 1, 1).date()).days


def iso_text(column: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' in UTC, plus '.ffffff' when the fraction is not zero."""
    c = F.col(column) if isinstance(column, str) else column
    fraction = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    return F.when(c.isNotNull(), F.concat(
        F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(F.lit("")),
    ))
