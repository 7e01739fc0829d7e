"""Load every file under a folder into an append-only table; a rerun takes only new files.

The folder is read with Structured Streaming's file source and an
available-now trigger: the source's checkpoint remembers which files were
read, and each micro-batch is written as a batch of its own, so one that is
replayed after a restart replaces its own earlier attempt and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.sources.delimited import DelimitedFormat, read_delimited
from tessera.storage import AppendTable
from tessera.streaming import ANY_AGE
from tessera.streaming.available import consume_available


def load_folder(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType,
    table: AppendTable,
    checkpoint_dir: str,
    options: dict[str, str] | None = None,
    run_col: str | None = None,
) -> DataFrame | None:
    """Append the rows of files not loaded before, at any depth; returns the whole table.

    ``run_col`` adds a column with the number of the run that loaded the row,
    from 1; runs that find nothing new take no number. An empty file has no rows.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true")
    rows = reader.format(file_format).schema(schema).options(**(options or {})).load(folder)
    return _append(rows, lambda batch: batch, schema, table, checkpoint_dir, run_col)


def load_delimited_folder(
    spark: SparkSession, folder: str, fmt: DelimitedFormat, schema: StructType, table: AppendTable, checkpoint_dir: str, run_col: str | None = None
) -> DataFrame | None:
    """:func:`load_folder` for delimited files; those with quoted line breaks are read in pieces, however large they are.

    The stream has the names of new files only, and each micro-batch reads the files that it names.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true")
    files = "path string, modificationTime timestamp, length bigint, content binary"
    names = reader.format("binaryFile").schema(files).load(folder).select("path")  # no content is read

    def read(batch: DataFrame) -> DataFrame:
        paths = [r["path"] for r in batch.collect()]  # as many as Spark's reader lists on the driver anyway
        return read_delimited(spark, paths, fmt, schema) if paths else spark.createDataFrame([], schema)

    return _append(names, read, schema, table, checkpoint_dir, run_col)


def _append(stream: DataFrame, read: Callable[[DataFrame], DataFrame], schema: StructType, table: AppendTable, checkpoint_dir: str, run_col: str | None) -> DataFrame | None:
    """Append what ``read`` makes of each micro-batch; returns the whole table."""
    if run_col:
        schema = StructType([*schema.fields, StructField(run_col, IntegerType())])
        loaded = table.read(schema)
        last = loaded.agg(F.max(run_col)).first()[0] if loaded is not None else None
        run = F.lit((last or 0) + 1)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = read(batch)
        table.write_batch(batch_id, rows.withColumn(run_col, run) if run_col else rows)

    consume_available(stream, table, checkpoint_dir, write)
    return table.read(schema)
