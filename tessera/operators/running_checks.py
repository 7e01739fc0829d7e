"""Data tests of tables that grow: each batch is tested against what is known of its keys.

A full run of unique and relationship tests counts every key of every table.
Here the counts are kept. A batch looks up those of its own keys, and stores how
they and the number of failures change; older rows are never read again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.checks import RESULT_SCHEMA, DataTest, union_all
from tessera.operators.merge import KeyedTable
from tessera.storage import AppendTable

#: Rows with a key in the tested table (n) and in the one that it refers to (parents).
_COUNTS = ("n", "parents")


class RunningTests:
    """The results of ``tests`` over all batches added so far, kept in folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, tests: Sequence[DataTest]):
        self.spark, self.tests = spark, list(tests)
        self.counts = KeyedTable(spark, f"{path}/counts", "id")
        self.changes = AppendTable(spark, f"{path}/changes")

    def _keys(self, tables: Mapping[str, DataFrame]) -> DataFrame | None:
        """Counts of the batch per test and key; ``id`` names both."""
        parts = []
        for i, t in enumerate(self.tests):
            sides = [] if t.test == "not_null" else [(t.model, t.column_name, "n")]
            if t.test == "relationships":
                sides.append((t.parent_model, t.parent_field, "parents"))
            for model, column, side in sides:
                if model in tables:
                    keys = tables[model].select(F.col(column).cast("string").alias("key")).dropna().groupBy("key").agg(F.count("*").alias("rows"))
                    counts = [F.when(F.lit(c == side), F.col("rows")).otherwise(0).alias(c) for c in _COUNTS]
                    parts.append(keys.select(F.concat(F.lit(f"{i}:"), "key").alias("id"), F.lit(i).alias("test"), *counts))
        return union_all(parts).groupBy("id", "test").agg(*[F.sum(c).alias(c) for c in _COUNTS]) if parts else None

    def _failures(self, side: str):
        """What one key adds to the failures of its test."""
        unique = F.col("test").isin([i for i, t in enumerate(self.tests) if t.test == "unique"])
        n, parents = (F.coalesce(F.col(f"{side}_{c}"), F.lit(0)) for c in _COUNTS)
        return F.when(unique, (n > 1).cast("bigint")).otherwise(F.when(parents == 0, n).otherwise(0))

    def add(self, tables: Mapping[str, DataFrame], batch_id: int | None = None) -> None:
        """Test the rows that were appended to some of the tables. Repeating the batch under its id changes nothing."""
        batch_id = self.changes.next_batch_id() if batch_id is None else batch_id
        nulls = [
            tables[t.model].agg(F.lit(i).alias("test"), F.count_if(F.col(t.column_name).isNull()).alias("failures"))
            for i, t in enumerate(self.tests)
            if t.test == "not_null" and t.model in tables
        ]
        changes = union_all(nulls) if nulls else self.spark.createDataFrame([], "test int, failures bigint")
        new = self._keys(tables)
        if new is not None:
            new = new.persist()
            old = self.counts.lookup(new, before=batch_id)
            known = new if old is None else new.join(old.select("id", *[F.col(c).alias(f"old_{c}") for c in _COUNTS]), "id", "left")
            before = {f"old_{c}": F.coalesce(f"old_{c}", F.lit(0)) if old is not None else F.lit(0) for c in _COUNTS}
            known = known.withColumns(before).withColumns({f"new_{c}": F.col(c) + F.col(f"old_{c}") for c in _COUNTS})
            changes = changes.unionByName(known.groupBy("test").agg(F.sum(self._failures("new") - self._failures("old")).alias("failures")))
            self.counts.merge(known.select("id", "test", *[F.col(f"new_{c}").alias(c) for c in _COUNTS]), batch_id=batch_id)
        self.changes.write_batch(batch_id, changes)
        if new is not None:
            new.unpersist()

    def results(self) -> DataFrame:
        """One row per test, as :func:`tessera.operators.checks.run_tests` gives them over all rows."""
        names = [(i, t.layer, t.model, t.column_name, t.test) for i, t in enumerate(self.tests)]
        declared = self.spark.createDataFrame(names, "id int, layer string, model string, column_name string, test string")
        changes = self.changes.read()
        if changes is None:
            changes = self.spark.createDataFrame([], "test int, failures bigint")
        found = changes.groupBy(F.col("test").alias("id")).agg(F.sum("failures").alias("failures"))
        rows = declared.join(found, "id", "left").withColumn("failures", F.coalesce("failures", F.lit(0)))
        return rows.withColumn("passed", F.col("failures") == 0).select(RESULT_SCHEMA.names)
