"""Named numeric and text functions, as Column builders and as SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def sum_of_three(a: Column | str, b: Column | str, c: Column | str) -> Column:
    """a + b + c in exact decimal arithmetic; NULL if any argument is NULL.

    f(-10.5, 2, 1000) is 991.5.
    """
    cols = [F.col(x) if isinstance(x, str) else x for x in (a, b, c)]
    return cols[0] + cols[1] + cols[2]


# SQL bodies of the named functions, so SQL users call the same definitions.
SUM_OF_THREE_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION sum_of_three(a DECIMAL(12,2), b DECIMAL(12,2), c DECIMAL(12,2)) "
    "RETURNS DECIMAL(14,2) RETURN a + b + c"
)


TITLE_CASE_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION title_case(s STRING) RETURNS STRING RETURN "
    "array_join(transform(split(s, ' ', -1), w -> concat("
    "CASE WHEN length(upper(substring(w, 1, 1))) = 1 THEN upper(substring(w, 1, 1)) ELSE substring(w, 1, 1) END, "
    "lower(translate(substring(w, 2), 'İΣ', 'iσ')))), ' ')"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register the library's named functions for use from Spark SQL."""
    spark.sql(SUM_OF_THREE_SQL)
    spark.sql(TITLE_CASE_SQL)
