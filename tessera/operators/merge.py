"""Keyed upsert (merge) of a source into a stored target table.

The merge is a pure function from the old table to the new one, written as a
new version of the table (see :mod:`tessera.storage`), so a merge that stops
midway leaves the old version current and a rerun produces the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_by_key
from tessera.storage import AppendTable, TableStore


#: Keys that are looked up one by one.
FEW_KEYS = 1000


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def merge_frames(
    target: DataFrame | None,
    source: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[Column | str] | None = None,
    keep_null_keys: bool = False,
) -> DataFrame:
    """The merged table as a DataFrame.

    Without ``order_by`` the source wins every matched key: target rows whose
    key occurs in the source are replaced, new keys are inserted, the rest is
    kept. The source must then have unique keys (deduplicate it first).
    With ``order_by`` each key keeps the greatest row among target and source,
    so a newer but "smaller" source row does not replace the stored one and
    batches can arrive in any order with the same final result.
    Rows with a NULL key never match; they are appended when ``keep_null_keys``.
    """
    keys = _as_list(key)
    columns = source.columns
    null_key = None
    for k in keys:
        null_key = source[k].isNull() if null_key is None else (null_key | source[k].isNull())
    source_keyed = source.filter(~null_key)
    target = None if target is None else target.select(*columns)
    target_keyed = None if target is None else target.filter(~null_key_of(target, keys))

    if order_by is not None:
        both = source_keyed if target is None else target_keyed.unionByName(source_keyed)
        merged = latest_by_key(both, keys, order_by)
    elif target is None:
        merged = source_keyed
    else:
        kept = target_keyed.join(source_keyed.select(*keys), keys, "left_anti")
        merged = kept.unionByName(source_keyed)

    if keep_null_keys:
        # NULL keys never match. Stored ones stay; a source row is added only
        # if it is not already stored (multiset difference), so reruns with
        # the same source add nothing.
        source_null = source.filter(null_key)
        if target is not None:
            target_null = target.filter(null_key_of(target, keys))
            merged = merged.unionByName(target_null).unionByName(source_null.exceptAll(target_null))
        else:
            merged = merged.unionByName(source_null)
    return merged


def null_key_of(df: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        cond = df[k].isNull() if cond is None else (cond | df[k].isNull())
    return cond


def upsert(
    store: TableStore,
    name: str,
    source: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[Column | str] | None = None,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Merge ``source`` into table ``name`` of ``store``; the first run creates it.

    Returns the new version read back. Rerunning with the same source leaves
    the table's content unchanged.
    """
    target = store.read(name) if store.exists(name) else None
    merged = merge_frames(target, source, key, order_by, keep_null_keys)
    return store.replace(name, merged)


def bloom_filters(keys: Sequence[str]) -> dict[str, str]:
    """Options of a Parquet write that gives files Bloom filters of the keys."""
    filters = {f"parquet.bloom.filter.enabled#{k}": "true" for k in keys}
    # Two sizes are tried for each filter; more would slow the write.
    return filters | {"parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.candidates.number": "2"}


def rows_of_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys``, which has the key columns only.

    Up to ``FEW_KEYS`` keys are sought in the files' Bloom filters, more by a join.
    """
    names = keys.columns
    wanted = keys.dropna().distinct()
    few = wanted.limit(FEW_KEYS + 1).collect()
    if len(few) <= FEW_KEYS:
        # Spark hands lists of up to ten values to the files.
        lists = [[r[0] for r in few[i : i + 10]] for i in range(0, len(few), 10)]
        rows = rows.filter(reduce(or_, [F.col(names[0]).isin(some) for some in lists], F.lit(False)))
    if len(few) > FEW_KEYS or len(names) > 1:
        rows = rows.join(wanted, names, "left_semi")
    return rows


class KeyedTable:
    """A keyed table kept as a series of merged batches; the winner of each key is picked when it is read.

    A merge writes its own rows and nothing else, with as many tasks as they
    need. Each batch has an id and is written whole or not at all, so a merge
    that stopped midway is invisible, and repeating it under its id replaces
    it. :meth:`compact` stores the current winners, from which later reads
    start; it changes no result and may stop at any point.

    With ``order_by`` each key keeps its greatest row, whatever the order of
    the batches. Without it the newest batch wins, and a batch must have unique
    keys. Rows with a NULL key never match. If they are kept, a merge adds only
    those that earlier batches lack (counting repeats), so merging the same
    source again adds nothing.

    Files carry Bloom filters of the keys, so that :meth:`lookup` of a few keys
    passes over most of a large table.
    """

    def __init__(self, spark, path: str, key: str | Sequence[str], order_by: Sequence[Column | str] | None = None):
        self.keys = _as_list(key)
        self.order_by = order_by
        self.batches = AppendTable(spark, f"{path.rstrip('/')}/merged")
        self.compacted = AppendTable(spark, f"{path.rstrip('/')}/compacted")

    def _rows(self, before: int | None = None) -> tuple[DataFrame | None, bool]:
        """All rows that can still win, from batches below ``before``, and whether they are one batch."""
        inside = [i for i in self.batches.batch_ids() if before is None or i < before]
        bases = [i for i in self.compacted.batch_ids() if before is None or i < before]
        frames = [self.compacted.read(only=bases[-1:])] if bases else []
        later = [i for i in inside if not bases or i > bases[-1]]
        if later:
            frames.append(self.batches.read(only=later))
        if not frames:
            return None, True
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1]), len(frames) == 1 and len(later) < 2

    def _write(self, table: AppendTable, batch_id: int, rows: DataFrame) -> None:
        table.write_batch(batch_id, rows, **bloom_filters(self.keys))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame | None:
        """The rows of the keys in ``keys``, as of the batches below ``before`` if given; None while the table is empty."""
        rows, _ = self._rows(before)
        if rows is None:
            return None
        return latest_by_key(rows_of_keys(rows, keys.select(*self.keys)), self.keys, self.order_by or ["_merge"]).drop("_merge")

    def _winners(self) -> DataFrame:
        rows, one_batch = self._rows()
        if rows is None:
            raise FileNotFoundError(f"no merged batch under {self.batches.path}")
        if one_batch and self.order_by is None:
            return rows
        return latest_by_key(rows, self.keys, self.order_by or ["_merge"], keep_null_keys=True)

    def read(self) -> DataFrame:
        return self._winners().drop("_merge")

    def merge(self, source: DataFrame, keep_null_keys: bool = False, batch_id: int | None = None) -> DataFrame:
        """Merge ``source`` as batch ``batch_id`` (by default a new one); returns the table."""
        batch_id = self.batches.next_batch_id() if batch_id is None else batch_id
        null_key = null_key_of(source, self.keys)
        added = source.filter(~null_key)
        if keep_null_keys:
            unmatched, (stored, _) = source.filter(null_key), self._rows(before=batch_id)
            if stored is not None:
                stored = stored.select(*source.columns)
                unmatched = unmatched.exceptAll(stored.filter(null_key_of(stored, self.keys)))
            added = added.unionByName(unmatched)
        self._write(self.batches, batch_id, added.withColumn("_merge", F.lit(batch_id).cast("bigint")))
        return self.read()

    def compact(self, least: int = 1) -> None:
        """Store the winners so far, if there are ``least`` new batches; later reads take them in place of all batches up to now."""
        ids, stored = self.batches.batch_ids(), self.compacted.batch_ids()
        if len([i for i in ids if not stored or i > stored[-1]]) >= least:
            self._write(self.compacted, ids[-1], self._winners())
