"""Column functions: safe parsing, text, calendar and numeric helpers."""

from tessera.functions.calendar import (
    date_key,
    day_abbrev,
    day_of_week_sunday0,
    minutes_crossed,
    month_abbrev,
    years_crossed,
)
from tessera.functions.numeric import register_sql_functions, sum_of_three
from tessera.functions.parse import (
    clean_text,
    parse_decimal,
    parse_iso_date,
    parse_iso_timestamp,
    parse_money,
    parse_post_date,
    parse_whole_number,
)
from tessera.functions.text import composite_key, split_terms, title_case

__all__ = [
    "clean_text",
    "composite_key",
    "date_key",
    "day_abbrev",
    "day_of_week_sunday0",
    "minutes_crossed",
    "month_abbrev",
    "parse_decimal",
    "parse_iso_date",
    "parse_iso_timestamp",
    "parse_money",
    "parse_post_date",
    "parse_whole_number",
    "register_sql_functions",
    "split_terms",
    "sum_of_three",
    "title_case",
    "years_crossed",
]
