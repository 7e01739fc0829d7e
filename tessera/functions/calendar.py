"""Calendar attributes of dates, as used by a date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Date or timestamp to the integer yyyymmdd (NULL stays NULL)."""
    d = _col(c).cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week_sunday0(c: Column | str) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def month_abbrev(c: Column | str) -> Column:
    """Three-letter English month name with a capital first letter ('Jan')."""
    return F.date_format(_col(c), "MMM")


def day_abbrev(c: Column | str) -> Column:
    """Three-letter English day name with a capital first letter ('Sun')."""
    return F.date_format(_col(c), "EEE")


def years_crossed(start: Column | str, end: Column | str) -> Column:
    """Calendar year boundaries crossed from ``start`` to ``end``."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("bigint")


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:01 is 1).

    Computed from the wall clock (days, hours and minutes), so it does not
    depend on the session time zone; negative when ``end`` is earlier.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(e.cast("date"), s.cast("date")).cast("bigint")
    return days * 1440 + (F.hour(e) * 60 + F.minute(e)) - (F.hour(s) * 60 + F.minute(s))
