"""Safe parsing of landed text into typed columns.

Raw landing tables keep every value as text so one bad value never fails a
load. These functions turn that text into types and return NULL for anything
that does not have the accepted shape. Spark's own casts are lenient
('2020' is a date, '2020-01-02 junk' too, '1e2' a decimal), so each parser
checks the shape with a regular expression first and only then casts.
All of them are plain Column expressions and run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted after surrounding spaces are removed.
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
ISO_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})"
ISO_TIMESTAMP = rf"^{ISO_DATE}([T ]{ISO_TIME}{ISO_ZONE}?)?\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Remove surrounding spaces only; tabs, CR and LF stay, empty stays empty."""
    return F.trim(_col(c))


def parse_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Optional sign, digits and an optional point; rounds half away from zero.

    Thousands separators, exponents, currency signs, words and overflow give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def parse_money(c: Column | str) -> Column:
    """Money as decimal(12,2)."""
    return parse_decimal(c, 12, 2)


def parse_whole_number(c: Column | str) -> Column:
    """A count with the money syntax, rounded to a whole number ('2.5' gives 3)."""
    return parse_decimal(c, 38, 0)


def parse_iso_timestamp(c: Column | str, trim: bool = True) -> Column:
    """Zone-less timestamp from ISO text.

    Accepts a date, then 'T' or a space and hh:mm:ss with an optional
    fraction, then an optional 'Z' or +hh:mm offset, which is dropped so the
    wall clock is kept. A bare date is midnight. Anything else is NULL.
    Surrounding spaces are ignored unless ``trim`` is false.

    Once the shape is checked, Spark's cast to TIMESTAMP_NTZ does the rest: it
    accepts either separator and a 'Z'; impossible values (day 40, hour 25)
    give NULL. An offset is cut off first, as the cast refuses those above 18
    hours.
    """
    text = F.trim(_col(c)) if trim else _col(c)
    has_offset = (F.length(text) > 10) & F.substring(text, -6, 1).isin("+", "-")
    wall_clock = F.when(has_offset, F.substr(text, F.lit(1), F.length(text) - 6)).otherwise(text)
    return F.when(text.rlike(ISO_TIMESTAMP), wall_clock.try_cast("timestamp_ntz"))


def parse_iso_date(c: Column | str) -> Column:
    """Date from ISO text, optionally followed by an ISO time part (cut off)."""
    return parse_iso_timestamp(c).cast("date")


_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# Posting time as 'Www Mmm dd hh:mm:ss +hhmm yyyy'.
POST_TIME = rf"^[A-Z][a-z]{{2}} ({_MONTHS}) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}\z"


def parse_post_date(c: Column | str) -> Column:
    """The calendar date written in 'Thu May 30 09:45:52 +0000 2024' (offset ignored)."""
    text = _col(c)
    as_iso = F.concat_ws(
        " ",
        F.substring(text, -4, 4),
        F.substring(text, 5, 3),
        F.substring(text, 9, 2),
    )
    return F.when(text.rlike(POST_TIME), F.try_to_timestamp(as_iso, F.lit("yyyy MMM dd")).cast("date"))
