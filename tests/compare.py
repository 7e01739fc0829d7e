"""Compare a Spark result with a DuckDB statement over the same Parquet tables, or read files in pieces of any size."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from contextlib import contextmanager

import duckdb


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        if v == v.to_integral_value():
            return int(v)
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, table_dir: str, sql: str, check_columns: bool = True) -> None:
    cols, expected = duckdb_rows(table_dir, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    if check_columns:
        assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs duckdb {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first differing row:\n spark  {x}\n duckdb {y}"


@contextmanager
def pieces_of(spark, size):
    """Files are cut into pieces of ``size`` bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, str(size))
    try:
        yield
    finally:
        for n, value in before.items():
            spark.conf.set(n, value)
