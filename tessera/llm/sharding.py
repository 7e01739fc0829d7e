"""Assignment of documents to shards by jump consistent hashing.

The shard of a key follows from the key and the number of shards alone: there
is no ring table to keep, and going from n to n + 1 shards moves only the keys
that land in the new shard. Everything is column arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import with_row_numbers

# The generator and the bounds of the published jump consistent hash.
_MULTIPLIER = Decimal(2862933555777941757)
_WORD = Decimal(2**64)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of an integer key; a null key counts as 0.

    The published loop jumps ahead while the next position is below the
    number of shards. It makes at most one jump per shard, so a fold over that
    many steps holds it. Products pass 64 bits and are taken in decimals.
    """
    seed = F.coalesce(key.cast("bigint"), F.lit(0)).cast("decimal(20,0)")
    unsigned = F.when(seed < 0, seed + F.lit(_WORD)).otherwise(seed).cast("decimal(20,0)")
    start = F.struct(unsigned.alias("state"), F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))

    def jump(at: Column, _: Column) -> Column:
        state = ((at["state"] * F.lit(_MULTIPLIER) + F.lit(1)) % F.lit(_WORD)).cast("decimal(20,0)")
        top = F.floor(state / F.lit(Decimal(2**33))).cast("bigint")
        ahead = F.floor((at["next"] + 1).cast("double") * (F.lit(float(2**31)) / (top + 1).cast("double"))).cast("bigint")
        moved = F.struct(state.alias("state"), at["next"].alias("shard"), ahead.alias("next"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the number of UTF-8 bytes of the text plus 1, ``slot`` numbers
    the documents of a shard from 0 without gaps in order of their ids, and
    ``grown_shard`` is the shard once there is one more. A null text counts as
    empty. Rows with the same id share a shard and get slots of their own.

    Slots come from range partitions and their counts, so that no shard has to
    pass through one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(id_col), shards).alias("shard"),
        jump_shard(F.col(id_col), shards + 1).alias("grown_shard"),
    )
    numbered = with_row_numbers(rows, "slot", order_by=["shard", id_col], start=0)
    first = numbered.groupBy("shard").agg(F.min("slot").alias("first"))
    placed = numbered.join(F.broadcast(first), "shard")  # one row per shard
    return placed.select(id_col, "size", "text_crc32", "shard", (F.col("slot") - F.col("first")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", shard_col: str = "shard") -> None:
    """Write every row of ``docs`` as Parquet, one folder ``<shard_col>=<n>`` per shard; the column replaces one of its name."""
    docs.withColumn(shard_col, jump_shard(F.col(id_col), shards)).write.partitionBy(shard_col).parquet(path)
