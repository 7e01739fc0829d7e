"""Data checks that return DataFrames of findings.

Every check is an aggregate or an anti-join, computed on the executors; a
suite of checks over one table shares a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` that occur more than once, with their counts."""
    return (
        df.select(col)
        .filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def orphans(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no ``field`` of ``parent``."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


@dataclass(frozen=True)
class DataTest:
    """A declared data test: ``unique``, ``not_null`` or ``relationships``."""

    layer: str
    model: str
    column_name: str
    test: str
    parent_model: str | None = None
    parent_field: str | None = None


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def run_tests(tables: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Run declared tests; one row per test with its failure count.

    failures: unique = distinct non-null values occurring more than once;
    not_null = rows with NULL; relationships = child rows with a non-null key
    absent from the parent. Rows are counted per value before anything else,
    so a value that very many rows share costs one row per task. The unique
    and not_null tests of a column share that count.
    """
    by_column: dict[tuple[str, str], list[DataTest]] = {}
    references: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.test == "relationships":
            references.setdefault(t.model, []).append(t)
        else:
            by_column.setdefault((t.model, t.column_name), []).append(t)
    parts = [_value_failures(tables[model], column_tests) for (model, _), column_tests in by_column.items()]
    parts += [_relationship_failures(tables[model], model_tests, tables) for model, model_tests in references.items()]
    return union_all(parts).withColumn("passed", F.col("failures") == 0)


def _result_rows(counts: DataFrame, tests: Sequence[DataTest], failures: Sequence[Column]) -> DataFrame:
    """One result row per test from a one-row aggregate."""
    results = [
        F.struct(
            F.lit(t.layer).alias("layer"),
            F.lit(t.model).alias("model"),
            F.lit(t.column_name).alias("column_name"),
            F.lit(t.test).alias("test"),
            F.coalesce(n, F.lit(0)).cast("bigint").alias("failures"),
        )
        for t, n in zip(tests, failures)
    ]
    return counts.select(F.explode(F.array(*results)).alias("r")).select("r.*")


def _value_failures(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """The unique and not_null tests of one column."""
    value = F.col(tests[0].column_name)
    if any(t.test == "unique" for t in tests):
        per_value = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        counts = per_value.agg(
            F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).alias("unique"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("not_null"),
        )
    else:
        counts = df.agg(F.count_if(value.isNull()).alias("not_null"))
    return _result_rows(counts, tests, [F.col(t.test) for t in tests])


def _relationship_failures(child: DataFrame, tests: Sequence[DataTest], tables: Mapping[str, DataFrame]) -> DataFrame:
    """All reference tests of one child model, by one pass over the child; keys are compared as text."""
    keys = [F.struct(F.lit(i).alias("test"), F.col(t.column_name).cast("string").alias("key")) for i, t in enumerate(tests)]
    used = child.select(F.explode(F.array(*keys)).alias("k")).select("k.*").filter("key IS NOT NULL")
    per_key = used.groupBy("test", "key").agg(F.count(F.lit(1)).alias("n"))
    known = union_all(
        [tables[t.parent_model].select(F.lit(i).alias("test"), F.col(t.parent_field).cast("string").alias("key")) for i, t in enumerate(tests)]
    )
    missing = per_key.join(known, ["test", "key"], "left_anti")
    counts = missing.agg(*[F.sum(F.when(F.col("test") == i, F.col("n"))).alias(f"n{i}") for i in range(len(tests))])
    return _result_rows(counts, tests, [F.col(f"n{i}") for i in range(len(tests))])


def expect(step: str, actual: DataFrame, expected: Column | int | None, description: str) -> DataFrame:
    """One check row: ``actual`` is a one-row, one-column DataFrame (an aggregate).

    passed compares actual and expected NULL-safely as decimal(38,0).
    """
    value = actual.select(actual.columns[0])
    exp = expected if isinstance(expected, Column) else F.lit(expected)
    act = F.col(actual.columns[0]).cast("decimal(38,0)")
    expd = exp.cast("decimal(38,0)")
    return value.select(
        F.lit(step).alias("step"),
        act.eqNullSafe(expd).alias("passed"),
        act.alias("actual"),
        expd.alias("expected"),
        F.lit(description).alias("description"),
    )


def fingerprint(df: DataFrame, name: str | None = None) -> DataFrame:
    """Order-free fingerprint: row count and sum of 60-bit MD5 prefixes of the rows.

    Each row's text is its columns in order joined by '|', NULL written as
    '\\N'; the row hash is the first 15 hex digits of the MD5 of its UTF-8
    bytes read as an unsigned integer. The sum is decimal(38,0), so it cannot
    overflow and does not depend on row order or partitioning.
    """
    row_text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in df.columns])
    row_hash = F.conv(F.substring(F.md5(row_text), 1, 15), 16, 10).cast("decimal(38,0)")
    out = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(row_hash), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("fingerprint"),
    )
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), "row_count", "fingerprint")
    return out


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side.

    Each input is a global aggregate (exactly one row), so the result is one
    row; the join is on a constant key and every side is a bounded broadcast.
    """
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name (duplicates and equal tallies are kept)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    )
