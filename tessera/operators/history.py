"""Type-2 history (slowly changing dimension snapshots).

A history table holds every version of each key with ``valid_from``,
``valid_to`` (exclusive, NULL while open) and ``is_current``. A snapshot run
takes a batch of source rows: a version opens only when its change time is
strictly newer than the key's open version, which it then closes; equal or
older rows change nothing. Runs are therefore idempotent, and replaying
batches in time order gives the same history as one run over all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_by_key
from tessera.session import shared_dir
from tessera.storage import AppendTable, TableStore

HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current")


def next_within_key(df: DataFrame, key: str, order_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = the next greater ``order_col`` value of the same key (NULL for the last).

    ``order_col`` values must be distinct within a key. Rows are first
    range-partitioned on (key, order), so a key with a very large number of
    rows is spread over several partitions instead of one task. The next
    value is found within each (key, partition) piece with ``lead``; the last
    row of a piece then takes the first value of the key's following piece,
    found from one summary row per piece.
    """
    spark = df.sparkSession
    shared_dir(spark)
    pieces = (
        df.repartitionByRange(F.col(key), F.col(order_col))
        .withColumn("_piece", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy(key, "_piece").orderBy(order_col)
    local = pieces.withColumn(out_col, F.lead(order_col).over(within))
    firsts = pieces.groupBy(key, "_piece").agg(F.min(order_col).alias("_first"))
    following = Window.partitionBy(key).orderBy("_piece")
    bridges = firsts.withColumn("_next_first", F.lead("_first").over(following)).select(key, "_piece", "_next_first")
    return (
        local.join(bridges, [key, "_piece"], "left")
        .withColumn(out_col, F.coalesce(F.col(out_col), F.col("_next_first")))
        .drop("_piece", "_next_first")
    )


def snapshot_frames(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    updated_at: str,
    columns: Sequence[str],
) -> DataFrame:
    """The history after one snapshot run of ``source`` (pure function).

    ``columns`` are the tracked source columns (key and ``updated_at``
    included) in output order; the three history columns follow them.
    Source rows with a NULL key or change time are ignored. Several source
    rows with the same key and change time collapse to one whole row.
    """
    cols = list(columns)
    src = source.select(*cols).filter(F.col(key).isNotNull() & F.col(updated_at).isNotNull())
    # One row per (key, change time); the tie-break over the other columns is deterministic.
    src = latest_by_key(src, [key, updated_at], [F.lit(0)])

    if history is None:
        candidates = src
    else:
        open_versions = history.filter(F.col("is_current")).select(
            F.col(key), F.col(updated_at).alias("_open_at")
        )
        candidates = (
            src.join(open_versions, key, "left")
            .filter(F.col("_open_at").isNull() | (F.col(updated_at) > F.col("_open_at")))
            .drop("_open_at")
        )

    new_versions = (
        next_within_key(candidates, key, updated_at, "valid_to")
        .withColumn("valid_from", F.col(updated_at))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*cols, *HISTORY_COLUMNS)
    )
    if history is None:
        return new_versions

    first_new = candidates.groupBy(key).agg(F.min(updated_at).alias("_first_new"))
    closes = F.col("is_current") & F.col("_first_new").isNotNull()
    carried = (
        history.join(first_new, key, "left")
        .withColumn("valid_to", F.when(closes, F.col("_first_new")).otherwise(F.col("valid_to")))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*cols, *HISTORY_COLUMNS)
    )
    return carried.unionByName(new_versions)


def snapshot(
    store: TableStore,
    name: str,
    source: DataFrame,
    key: str,
    updated_at: str,
    columns: Sequence[str],
) -> DataFrame:
    """Run one snapshot of ``source`` into history table ``name``; returns the new version."""
    history = store.read(name) if store.exists(name) else None
    return store.replace(name, snapshot_frames(history, source, key, updated_at, columns))


def history_view(versions: DataFrame, key: str, updated_at: str, columns: Sequence[str]) -> DataFrame:
    """Type-2 history from a table of opened versions: chain them per key by change time."""
    chained = next_within_key(versions.select(*columns), key, updated_at, "valid_to")
    return (
        chained.withColumn("valid_from", F.col(updated_at))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*columns, *HISTORY_COLUMNS)
    )


def replay_snapshots(
    store: TableStore,
    name: str,
    source: DataFrame,
    key: str,
    updated_at: str,
    columns: Sequence[str],
    batch_of: Column,
) -> DataFrame:
    """Replay ``source`` as a series of batches, one snapshot run per batch, in batch order.

    ``batch_of`` assigns each row its batch (for example the calendar date of
    its change time). Each run compares its rows with the open version of
    their keys, appends the versions it opens to the persisted version log
    (an append-only table, one batch per run) and replaces the persisted
    table of open versions. Closing a version needs no rewrite of the log:
    ``valid_to`` is the next opened version's change time, derived when the
    history is read. Replaying the same rows again opens nothing. Only the list of batch values reaches the driver.
    """
    cols = list(columns)
    spark = source.sparkSession
    tagged = (
        source.select(*cols, batch_of.alias("_batch"))
        .filter(F.col(key).isNotNull() & F.col(updated_at).isNotNull() & F.col("_batch").isNotNull())
        .checkpoint(eager=True)
    )
    batches = [r[0] for r in tagged.select("_batch").distinct().orderBy("_batch").collect()]
    log = AppendTable(spark, store.path(name) + "_versions")
    open_name = name + "_open"
    for run, value in enumerate(batches, log.next_batch_id()):
        rows = latest_by_key(tagged.filter(F.col("_batch") == F.lit(value)).drop("_batch"), [key, updated_at], [F.lit(0)])
        if store.exists(open_name):
            open_at = store.read(open_name)
            rows = (
                rows.join(open_at, key, "left")
                .filter(F.col("_open_at").isNull() | (F.col(updated_at) > F.col("_open_at")))
                .drop("_open_at")
            )
        opened = rows.checkpoint(eager=True)
        log.write_batch(run, opened)
        newest = opened.groupBy(key).agg(F.max(updated_at).alias("_open_at"))
        if store.exists(open_name):
            kept = store.read(open_name).join(newest.select(key), key, "left_anti")
            newest = kept.unionByName(newest)
        store.replace(open_name, newest)
    versions = log.read()
    if versions is None:
        return history_view(tagged.drop("_batch").limit(0), key, updated_at, cols)
    # A run that stopped between its two writes opens the same versions again.
    versions = latest_by_key(versions, [key, updated_at], [F.lit(0)])
    return store.replace(name, history_view(versions, key, updated_at, cols))
