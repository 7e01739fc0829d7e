"""Patient history kept current from a stream of patient versions in any order.

A micro-batch looks up the times of the versions that are stored for its own
patients. It adds its new versions and the intervals that they change: their
own, and the end of the version before each. Nothing else is written, so the
history of other patients is left alone, and a version that comes late takes
its place between its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.history import HISTORY_COLUMNS
from tessera.operators.merge import bloom_filters, rows_of_keys
from tessera.storage import AppendTable
from tessera.streaming.available import consume_available

#: What changes for one version: its row (only when it is new) or where its interval ends.
_CHANGES = "valid_from bigint, valid_to bigint, is_interval boolean, version string"
#: The end of an open interval.
_OPEN = 2**63 - 1


class HistoryStream:
    """A type-2 history in ``table``, fed by streams of versions with the given columns.

    Versions without a key or change time are ignored. Of several with the same
    ones, the first to come is kept whole. Times are wall clocks; the session's
    time zone has to be UTC.
    """

    def __init__(self, table: AppendTable, key: str, updated_at: str, columns: Sequence[str], schema: StructType):
        self.table, self.key, self.updated_at = table, key, updated_at
        self.kind = {f.name: f.dataType.simpleString() for f in schema}
        self.columns = list(columns)
        self.others = [c for c in columns if c not in (key, updated_at)]

    def consume(self, versions: DataFrame, checkpoint_dir: str) -> DataFrame:
        """Add what a stream of versions holds now; returns the history."""
        packed = versions.select(
            F.col(self.key).alias("key"),
            F.unix_micros(F.col(self.updated_at).cast("timestamp")).alias("valid_from"),
            F.to_json(F.struct(*self.others)).alias("version"),
        ).filter("key IS NOT NULL AND valid_from IS NOT NULL")
        consume_available(packed, self.table, checkpoint_dir, self.add)
        return self.read()

    def add(self, versions: DataFrame, batch_id: int) -> None:
        """Store the versions of one batch that are new, and the intervals that they change; repeating it changes nothing."""
        new = versions.groupBy("key", "valid_from").agg(F.first("version").alias("version")).persist()
        times = new.withColumn("is_new", F.lit(True))
        stored = self._stored(only=[i for i in self.table.batch_ids() if i != batch_id])
        if stored is not None:
            known = rows_of_keys(stored.filter("NOT is_interval").select("key", "valid_from"), new.select("key"))
            both = times.unionByName(known.withColumns({"version": F.lit(None).cast("string"), "is_new": F.lit(False)}))
            times = both.groupBy("key", "valid_from").agg(F.max("version").alias("version"), F.min("is_new").alias("is_new"))
        of_key = Window.partitionBy("key").orderBy("valid_from")
        end, before_new = F.lead("valid_from", 1, _OPEN).over(of_key), F.lead("is_new", 1, False).over(of_key)
        changed = times.select("*", end.alias("valid_to"), before_new.alias("before_new")).filter("is_new OR before_new")
        rows = changed.withColumn("is_interval", F.explode(F.when(F.col("is_new"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))))
        version = F.when(F.col("is_interval"), "").otherwise(F.col("version"))
        self.table.write_batch(batch_id, rows.select("key", "valid_from", "valid_to", "is_interval", version.alias("version")), ["is_interval"], **bloom_filters(["key"]))
        new.unpersist()

    def _stored(self, only: list[int] | None = None) -> DataFrame | None:
        return self.table.read(f"key {self.kind[self.key]}, {_CHANGES}", only=only)

    def read(self) -> DataFrame:
        """The history: each version with ``valid_from``, ``valid_to`` (NULL while open) and ``is_current``."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(f"no history under {self.table.path}")
        # Versions that come later can only end an interval earlier.
        end = F.min(F.when(F.col("is_interval"), F.col("valid_to")))
        whole = stored.groupBy("key", "valid_from").agg(F.max("version").alias("version"), end.alias("valid_to"))
        schema = ", ".join(f"`{c}` {self.kind[c]}" for c in self.others)
        start, end = (F.timestamp_micros(F.nullif(c, F.lit(_OPEN))).cast("timestamp_ntz") for c in (F.col("valid_from"), F.col("valid_to")))
        history = whole.select(F.col("key").alias(self.key), F.from_json("version", schema).alias("v"), start.alias("valid_from"), end.alias("valid_to"))
        known = history.select(self.key, F.col("valid_from").alias(self.updated_at), "v.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
        return known.select(*self.columns, *HISTORY_COLUMNS)
