"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the date's calendar month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_trunc("week", c).cast("date")


def as_of_date(as_of) -> Column:
    """A report date parameter: a ``date``/ISO string, or today when None."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def day_start(d: Column) -> Column:
    """First instant of a date in UTC."""
    return F.timestamp_micros(F.unix_date(d).cast("bigint") * F.lit(_MICROS_PER_DAY))
