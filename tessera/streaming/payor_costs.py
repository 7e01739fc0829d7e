"""Monthly cost and coverage per payor, kept current from a stream of encounter records.

An encounter counts with its winning record. When a better one arrives, the
change that a micro-batch stores takes back what the earlier record had added,
also where payor or month differ. Totals are the sums of all changes. Of the
records that count so far, a micro-batch looks up only those of its own
encounters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import KeyedTable
from tessera.plans.health.bronze import bronze_view
from tessera.plans.health.silver import ENCOUNTER_ORDER, latest_encounters
from tessera.storage import AppendTable
from tessera.streaming.available import consume_available

GROUPS = ("payor_id", "year", "month_number")
SUMS = ("total_claim_cost", "payer_coverage")
#: Counted records that a read may have to go through, in merged batches.
COMPACT_AFTER = 32


class PayorCosts:
    """The totals in folder ``path``, fed by streams of raw encounter records in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self.counted = KeyedTable(spark, f"{path}/counted", "encounter_id", ENCOUNTER_ORDER)
        self.changes = AppendTable(spark, f"{path}/changes")

    def consume(self, raw: DataFrame, checkpoint_dir: str) -> DataFrame:
        """Add what a stream holds now; returns the totals."""
        consume_available(raw, self.counted.batches, checkpoint_dir, self.add)
        self.counted.compact(least=COMPACT_AFTER)
        return self.read()

    def add(self, raw: DataFrame, batch_id: int) -> None:
        """Count the records of one batch; repeating it changes nothing."""
        winners = latest_encounters(bronze_view(raw, "bronze_encounters"))
        period = F.year("start_time").alias("year"), F.month("start_time").alias("month_number")
        new = winners.select("encounter_id", *ENCOUNTER_ORDER, "payor_id", *period).persist()
        old = self.counted.lookup(new, before=batch_id)
        if old is None:
            added, removed = new, new.limit(0)
        else:
            rank = {side: F.struct(*[F.col(f"{side}.{c}") for c in ENCOUNTER_ORDER]) for side in ("new", "old")}
            pairs = new.alias("new").join(old.alias("old"), F.col("new.encounter_id") == F.col("old.encounter_id"), "left")
            better = pairs.filter(F.col("old.encounter_id").isNull() | (rank["new"] > rank["old"]))
            added, removed = better.select("new.*"), better.filter("old.encounter_id IS NOT NULL").select("old.*")
        signed = added.withColumn("sign", F.lit(1)).unionByName(removed.withColumn("sign", F.lit(-1)))
        sums = [F.sum(F.col(c) * F.col("sign")).cast("decimal(22,2)").alias(c) for c in SUMS]
        known = [F.sum(F.when(F.col(c).isNotNull(), F.col("sign")).otherwise(0)).alias(f"{c}_known") for c in SUMS]
        self.changes.write_batch(batch_id, signed.groupBy(*GROUPS).agg(F.sum("sign").alias("encounters"), *sums, *known))
        self.counted.merge(new, batch_id=batch_id)
        new.unpersist()

    def read(self) -> DataFrame:
        """Encounters, claim cost and coverage per payor and month; a sum without any known amount is NULL."""
        changes = self.changes.read()
        if changes is None:
            raise FileNotFoundError(f"nothing was counted under {self.changes.path}")
        totals = changes.groupBy(*GROUPS).agg(*[F.sum(c).alias(c) for c in changes.columns if c not in GROUPS]).filter("encounters > 0")
        sums = [F.when(F.col(f"{c}_known") > 0, F.coalesce(c, F.lit(0))).cast("decimal(22,2)").alias(c) for c in SUMS]
        return totals.select(*GROUPS, "encounters", *sums)
