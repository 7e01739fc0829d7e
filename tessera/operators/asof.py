"""As-of join: for each row, the latest row of another table that is not later.

Both sides are put on one time line per key and range-partitioned on (key,
time), so a key with very many rows is spread over several tasks. Each piece
finds the latest match inside it; the first key of a piece may also take the
last match of an earlier piece, which adds one small row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def join_latest(left: DataFrame, right: DataFrame, key: str, left_at: str, right_at: str, out: str) -> DataFrame:
    """``left`` plus ``out``: a struct of the row of ``right`` with the same ``key`` and the latest ``right_at`` up to ``left_at``.

    Of several rows of ``right`` with that time, the greatest by its columns in
    order counts (NULL lowest). ``out`` is NULL where there is no such row, and
    for a NULL key or time. Every row of ``left`` comes back once.
    """
    shared_dir(left.sparkSession)
    matched = F.struct(*right.columns)
    none = F.lit(None)
    versions = (
        right.filter(F.col(key).isNotNull() & F.col(right_at).isNotNull())
        .groupBy(F.col(key).alias("key"), F.col(right_at).alias("at"))
        .agg(F.max(matched).alias("match"))
    )
    rows = left.select(F.struct("*").alias("row"))
    placed = F.col(f"row.{key}").isNotNull() & F.col(f"row.{left_at}").isNotNull()
    probes = rows.filter(placed).select(F.col(f"row.{key}").alias("key"), F.col(f"row.{left_at}").alias("at"), "row")
    # At equal times the match sorts first, so that it counts.
    line = versions.withColumn("is_row", F.lit(False)).unionByName(probes.withColumn("is_row", F.lit(True)), allowMissingColumns=True)
    pieces = line.repartitionByRange("key", "at", "is_row").withColumn("piece", F.spark_partition_id()).checkpoint(eager=True)

    # Only the smallest key of a piece can have begun in an earlier one.
    heads = pieces.groupBy("piece").agg(F.min("key").alias("key"))
    lasts = (
        pieces.filter(~F.col("is_row"))
        .join(F.broadcast(heads.select("key").distinct()), "key")
        .groupBy("key", "piece")
        .agg(F.max(F.struct("at", "match")).alias("last"))
    )
    earlier = Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        heads.join(lasts, ["key", "piece"], "full")
        .withColumn("carried", F.last("last.match", ignorenulls=True).over(earlier))
        .filter(F.col("carried").isNotNull())
        .select("key", "piece", "carried")
    )
    so_far = Window.partitionBy("key", "piece").orderBy("at", "is_row").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        pieces.withColumn("within", F.last("match", ignorenulls=True).over(so_far))
        .filter("is_row")
        .join(F.broadcast(carried), ["key", "piece"], "left")  # at most one row per piece
        .select("row.*", F.coalesce("within", "carried").alias(out))
    )
    alone = rows.filter(~placed).select("row.*", none.cast(found.schema[out].dataType).alias(out))
    return found.unionByName(alone)
