"""Table mutations as pure functions from the old table to the new one.

Parquet tables have no DELETE, MERGE or ALTER; each mutation computes the
new content and the caller writes it as a new table version
(:class:`tessera.storage.TableStore`), so a failed mutation leaves the old
version in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.storage import TableStore, write_text_file


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true; a NULL (unknown) predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def insert_rows(df: DataFrame, columns: Sequence[str], rows: Sequence[Sequence[Any]]) -> DataFrame:
    """Append literal rows given for ``columns``; the table's other columns are NULL on them."""
    spark = df.sparkSession
    schema = T.StructType([df.schema[c] for c in columns])
    new = spark.createDataFrame([tuple(r) for r in rows], schema)
    return df.unionByName(new, allowMissingColumns=True).select(*df.columns)


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each defaulted column that ``df`` does not already have; given columns (even NULL) stay."""
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, value)
    return out


def append_query_results(
    spark: SparkSession, sql_text: str, params: Mapping[str, Any], extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Run a parameterized Spark SQL query; values are bound as parameters, never pasted into the text."""
    result = spark.sql(sql_text, args=dict(params))
    for name, value in (extra or {}).items():
        result = result.withColumn(name, value)
    return result


class LengthViolation(ValueError):
    """A value is longer than its declared column length."""


def check_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> None:
    """Raise :class:`LengthViolation` if any value exceeds its column's declared character length.

    One aggregate over the table counts violations per column.
    """
    if not max_lengths:
        return
    counts = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in max_lengths.items()]).first()
    bad = {c: counts[c] for c in max_lengths if counts[c]}
    if bad:
        raise LengthViolation(f"values longer than declared: {bad}")


def write_declared(
    store: TableStore,
    name: str,
    df: DataFrame,
    schema: T.StructType,
    max_lengths: Mapping[str, int],
    comment: str,
) -> DataFrame:
    """Replace table ``name`` with ``df`` cast to ``schema``, after checking declared lengths.

    On a violation nothing is written and the previous version stays current.
    Column comments travel in the Parquet schema; the table comment is kept
    beside the version it describes.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])
    check_lengths(typed, max_lengths)
    written = store.replace(name, typed)
    version = store.current_version(name)
    write_text_file(store.spark, f"{store.version_path(name, version)}/_COMMENT", comment)
    return written
