"""Running totals within keys, however many rows a key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def running_total(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the key's rows up to this one.

    ``order_col`` values have to be distinct within a key. Rows are
    range-partitioned on (keys, order), so a key with very many of them is
    spread over several tasks. Each adds up its own part; the totals of the
    parts before it, one row per part and key, are added afterwards.
    """
    shared_dir(df.sparkSession)
    pieces = df.repartitionByRange(*keys, order_col).withColumn("_piece", F.spark_partition_id()).checkpoint(eager=True)
    local = pieces.withColumn(out_col, F.sum(value_col).over(Window.partitionBy(*keys, "_piece").orderBy(order_col)))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = pieces.groupBy(*keys, "_piece").agg(F.sum(value_col).alias("_total"))
    before = totals.withColumn("_before", F.sum("_total").over(earlier)).filter("_before IS NOT NULL").drop("_total")
    return local.join(before, [*keys, "_piece"], "left").withColumn(out_col, F.col(out_col) + F.coalesce("_before", F.lit(0))).drop("_piece", "_before")
