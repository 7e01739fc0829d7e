"""The rows in which two copies of a table differ.

Copies of a large table are mostly equal. Their keys are dealt into buckets by a
hash, and each copy is first reduced to one order-free fingerprint per bucket.
Only the rows of buckets whose fingerprints differ are then compared one by one,
so equal rows are read but hardly any of them is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a bucket, about.
BUCKET_ROWS = 1000
MAX_BUCKETS = 1 << 20


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def _row_hash(columns: list[str], salt: int) -> Column:
    """A hash of a row that tells NULL from empty text and one column from the next."""
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(salt), *parts).cast("decimal(38,0)")


def differing_rows(first: DataFrame, second: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """``key``, ``difference`` and ``changed_columns`` for each key whose rows differ.

    ``difference`` is 'removed' (only in ``first``), 'added' (only in
    ``second``) or 'changed'; ``changed_columns`` then names the columns, in
    the order of ``first`` and joined by commas. NULL equals only NULL. Keys are
    unique in each copy, and rows without a key are not compared. Both copies
    have the same columns.
    """
    columns = first.columns
    first, second = (df.select(*columns).filter(F.col(key).isNotNull()) for df in (first, second))
    buckets = buckets or max(1, min(MAX_BUCKETS, first.count() // BUCKET_ROWS))
    bucket = _bucket(key, buckets).alias("bucket")
    prints = [df.groupBy(bucket).agg(*[F.sum(_row_hash(columns, s)).alias(f"h{s}") for s in (1, 2)], F.count("*").alias("n")) for df in (first, second)]
    same = reduce(lambda a, b: a & b, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("h1", "h2", "n")])
    unequal = prints[0].alias("a").join(prints[1].alias("b"), "bucket", "full").filter(~same).select("bucket")

    some = [df.withColumn("bucket", bucket).join(F.broadcast(unequal), "bucket", "left_semi").drop("bucket") for df in (first, second)]  # at most MAX_BUCKETS numbers
    left, right = (df.select(F.col(key), F.struct(*columns).alias(name)) for df, name in zip(some, ("old", "new")))
    pairs = left.join(right, key, "full")
    changed = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns])
    kind = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    found = pairs.select(key, kind.alias("difference"), F.when(kind == "changed", changed).alias("changed_columns"))
    return found.filter("difference <> 'changed' OR changed_columns <> ''")
