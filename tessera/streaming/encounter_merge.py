"""Keep silver encounters current from a stream of landed encounter records.

Each micro-batch is parsed with the bronze rules, reduced to one winning
record per encounter id, and merged into the stored silver table with the
same winner rule (latest stop, then highest claim cost, then highest
coverage). Because "keep the winner" is associative and commutative, the
final table does not depend on how the stream is split into batches or in
which order they arrive, and replaying a batch after a restart changes
nothing. Progress is kept in the stream's checkpoint folder. A micro-batch
writes only its own rows, as a batch of its own: one that stopped midway is
invisible, and its replay takes its place. After many batches the winners so far
are stored together, so that reads stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.merge import KeyedTable
from tessera.plans.health.bronze import BRONZE_SPECS, bronze_view
from tessera.plans.health.silver import ENCOUNTER_ORDER, latest_encounters
from tessera.streaming import ANY_AGE
from tessera.streaming.available import consume_available

#: Merged batches that a read may have to go through.
COMPACT_AFTER = 32

RAW_ENCOUNTER_SCHEMA = T.StructType(
    [T.StructField(src, T.StringType()) for _, src, _ in BRONZE_SPECS["bronze_encounters"]]
)


def merge_encounter_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw encounter rows into the silver table."""
    source = latest_encounters(bronze_view(batch, "bronze_encounters"))
    table.merge(source, batch_id=batch_id)


def run_encounter_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every raw encounter file available under ``landing_dir``; returns the table.

    Runs with an available-now trigger: it consumes what has landed, in
    micro-batches, and stops. Rerunning with the same checkpoint resumes
    after the last committed batch.
    """
    table = KeyedTable(spark, table_path, "encounter_id", ENCOUNTER_ORDER)
    reader = spark.readStream.option("maxFileAge", ANY_AGE).schema(RAW_ENCOUNTER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    consume_available(stream, table.batches, checkpoint_dir, lambda batch, batch_id: merge_encounter_batch(table, batch, batch_id))
    table.compact(least=COMPACT_AFTER)
    return table.read()
