"""Dense keys and sequences that do not depend on partitioning.

A global ``row_number()`` window moves all rows into one task. Instead the
rows are range-partitioned on the ordering (or left as they are when any
order will do), numbered inside each partition, and shifted by the counts of
all earlier partitions. Only one small row per partition reaches the driver
side of the plan (the per-partition counts, broadcast back as offsets).
The numbered rows are checkpointed first, so both passes see the same
partitions even if an executor is lost and tasks are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def with_row_numbers(
    df: DataFrame,
    col_name: str,
    order_by: Sequence[Column | str] | None = None,
    start: int = 1,
    step: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``col_name`` = start, start+step, ... one value per row.

    With ``order_by`` the numbers follow that total order (ties get distinct
    numbers in an unspecified order); without it any order is used and no
    shuffle is needed.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure a reliable checkpoint folder is set
    if order_by:
        order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
        # Without an explicit count, adaptive execution sizes the range partitions.
        ranged = df.repartitionByRange(num_partitions, *order_cols) if num_partitions else df.repartitionByRange(*order_cols)
        staged = ranged.sortWithinPartitions(*order_cols)
    else:
        staged = df
    staged = staged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    staged = staged.checkpoint(eager=True)

    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0))).select(
        "_part", "_offset", "_first"
    )
    # One row per partition: a bounded broadcast.
    numbered = staged.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + (F.col("_mono") - F.col("_first"))
    return numbered.withColumn(col_name, (F.lit(start) + F.lit(step) * position).cast("bigint")).drop(
        "_part", "_mono", "_offset", "_first"
    )


def dense_keys(df: DataFrame, key_col: str, value_col: str, start: int = 1) -> DataFrame:
    """Distinct non-null ``value_col`` values numbered start, start+1, ... in ascending order.

    Strings compare by Unicode code point (Spark's binary string order).
    Returns ``key_col``, ``value_col``.
    """
    values = df.select(value_col).filter(F.col(value_col).isNotNull()).distinct()
    return with_row_numbers(values, key_col, order_by=[value_col], start=start).select(key_col, value_col)


class StoredSequence:
    """A number sequence whose high-water mark is stored with the data.

    Each call to :meth:`assign` numbers a batch with ``start + step * k``,
    continuing after the previous batch, and then stores the next value as a
    new version of a one-row table. Numbers are never reused, even if rows
    are deleted later.
    """

    def __init__(self, store, name: str, start: int = 1, step: int = 1):
        self.store, self.name, self.start, self.step = store, name, start, step

    def next_value(self) -> int:
        if not self.store.exists(self.name):
            return self.start
        return int(self.store.read(self.name).first()["next_value"])

    def assign(self, df: DataFrame, col_name: str, order_by=None) -> DataFrame:
        """Number ``df`` from the sequence; returns the numbered rows (checkpointed)."""
        first = self.next_value()
        numbered = with_row_numbers(df, col_name, order_by=order_by, start=first, step=self.step)
        numbered = numbered.checkpoint(eager=True)
        count = numbered.count()
        spark = df.sparkSession
        mark = spark.createDataFrame([(first + self.step * count,)], "next_value long")
        self.store.replace(self.name, mark)
        return numbered
