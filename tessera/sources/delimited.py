"""Delimited files: dialects, reads in place, positional peeks, strict loads and landing.

A :class:`DelimitedFormat` names the parse options once (like a warehouse
file format object) and turns them into ``DataFrameReader`` options. Reads
are ordinary Spark file scans: files are split across tasks, compression is
chosen by file suffix, and a header line is dropped at the start of each
file. Files whose values may hold record separators (quoted line breaks) are
split as well; :mod:`tessera.sources.quoted` finds their records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import shared_dir
from tessera.sources.landing import is_open_store, list_folder
from tessera.sources.quoted import quoted_records
from tessera.storage import AppendTable

# A null marker that never occurs in text: with it, an unquoted empty field
# reads as NULL while a quoted empty field ("") stays an empty string.
_NEVER = "\u0000\u0001"


@dataclass(frozen=True)
class DelimitedFormat:
    """Named parse options for delimited text."""

    sep: str = ","
    header_lines: int = 1
    quote: str | None = None
    record_sep: str | None = None
    trim_space: bool = False
    empty_is_null: bool = True
    values_span_records: bool = False

    def options(self) -> dict[str, str]:
        opts = {
            "sep": self.sep,
            "header": "true" if self.header_lines == 1 else "false",
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": str(self.trim_space).lower(),
            "ignoreTrailingWhiteSpace": str(self.trim_space).lower(),
        }
        if self.quote:
            opts.update(quote=self.quote, escape=self.quote)
            if not self.empty_is_null:
                opts["nullValue"] = _NEVER
        else:
            opts["quote"] = ""
        if self.record_sep:
            opts["lineSep"] = self.record_sep
        if self.values_span_records:
            opts["multiLine"] = "true"
        return opts

    @property
    def splits_by_quotes(self) -> bool:
        """Whether only the quotes tell where a record ends."""
        return self.values_span_records and bool(self.quote)


def text_schema(columns: Sequence[str]) -> T.StructType:
    """All-text schema with the given column names."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_delimited(spark: SparkSession, paths: str | Sequence[str], fmt: DelimitedFormat, schema: T.StructType) -> DataFrame:
    """Read delimited files with ``fmt``; columns are matched by position to ``schema``.

    Files with more than one header line are read through
    :func:`skip_leading_records`.
    """
    if fmt.splits_by_quotes:
        return parse_records(_records(spark, paths, fmt), fmt, schema)
    if fmt.header_lines > 1:
        return skip_leading_records(spark, paths, fmt, schema)
    reader = spark.read.options(**fmt.options()).schema(schema)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def _records(spark: SparkSession, paths: str | Sequence[str], fmt: DelimitedFormat) -> DataFrame:
    return quoted_records(spark, paths, fmt.sep, fmt.quote, fmt.record_sep, fmt.trim_space, fmt.header_lines)


def parse_records(records: DataFrame, fmt: DelimitedFormat, schema: T.StructType, col: str = "record", keep: Sequence[str] = (), **options: str) -> DataFrame:
    """The fields of records given as text, by position, after the columns to ``keep``."""
    unused = ("header", "lineSep")
    opts = {k: v for k, v in fmt.options().items() if k not in unused} | options
    return records.select(*keep, F.from_csv(col, schema.simpleString(), opts).alias("_fields")).select(*keep, "_fields.*")


def read_with_damage(spark: SparkSession, paths: str | Sequence[str], fmt: DelimitedFormat, columns: Sequence[str], damaged_col: str = "damaged_record") -> DataFrame:
    """Quoted files as text columns and ``damaged_col``: the text of a record that does not have one field for each column.

    The columns of a damaged record are NULL. Other records have NULL in ``damaged_col``, whatever stands next to them.
    """
    records = _records(spark, paths, fmt)
    fields = parse_records(records, fmt, text_schema([*columns, "_corrupt"]), keep=["record"], columnNameOfCorruptRecord="_corrupt")
    damaged = F.col("_corrupt").isNotNull()
    return fields.select(*[F.when(~damaged, F.col(c)).alias(c) for c in columns], F.when(damaged, F.col("record")).alias(damaged_col))


def peek_positional(spark: SparkSession, paths: str | Sequence[str], fmt: DelimitedFormat, n: int) -> DataFrame:
    """Fields 1..n of staged files as text columns c1..cn, without loading them.

    Missing trailing fields are NULL. ``paths`` may be files, folders or globs.
    """
    return read_delimited(spark, paths, fmt, text_schema([f"c{i}" for i in range(1, n + 1)]))


# ---------------------------------------------------------------------------
# Record numbers within files


def with_file_record_numbers(df: DataFrame, file_col: str = "file_name", number_col: str = "row_number") -> DataFrame:
    """Add the source file path and the 1-based record number within that file.

    ``df`` must come straight from a file scan (so ``_metadata`` is
    available). Each split of a file is numbered inside its task; the
    counts of all earlier splits of the same file are then added. Only one
    row per split leaves the tasks for the offsets, and the scan is
    checkpointed so recomputed tasks see the same rows. The numbers
    therefore do not depend on how files are split.
    """
    shared_dir(df.sparkSession)
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    splits = tagged.groupBy("_file", "_block").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = tagged.join(offsets, ["_file", "_block"])
    return numbered.withColumn(number_col, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint")).withColumn(
        file_col, F.col("_file")
    ).drop("_file", "_block", "_mono", "_first", "_offset")


def relative_to(path_col: Column, root: str) -> Column:
    """``path_col`` (a file URI) relative to the folder ``root``."""
    root = root.rstrip("/")
    stripped = F.regexp_replace(path_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    root_plain = root.split(":", 1)[1] if ":" in root.split("/")[0] else root
    root_plain = "/" + root_plain.lstrip("/")
    return F.when(
        F.startswith(stripped, F.lit(root_plain + "/")),
        F.substring(stripped, len(root_plain) + 2, 1 << 30),
    ).otherwise(stripped)


def skip_leading_records(
    spark: SparkSession, paths: str | Sequence[str], fmt: DelimitedFormat, schema: T.StructType
) -> DataFrame:
    """Read files whose first ``fmt.header_lines`` records are headers, dropping exactly those.

    Records are numbered within each file (independent of splitting), the
    leading ones are filtered out, and the rest are parsed with ``from_csv``.
    """
    lines = spark.read.option("lineSep", fmt.record_sep or "\n").text(paths if isinstance(paths, str) else list(paths))
    numbered = with_file_record_numbers(lines, "_file_name", "_record")
    return parse_records(numbered.filter(F.col("_record") > fmt.header_lines), fmt, schema, "value")


# ---------------------------------------------------------------------------
# File listings and views over files in place


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: relative_path, size_bytes, last_modified.

    Every file counts, whatever its size or name. Only in stores that
    :func:`tessera.sources.landing.list_folder` cannot open, Spark's own file
    source lists them, which passes over empty files and names that start with
    '_' or '.'.
    """
    if is_open_store(root):
        return list_folder(spark, root).select("relative_path", "size_bytes", "last_modified")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        relative_to(F.col("path"), root).alias("relative_path"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )


class FileView:
    """A named view over delimited files left where they landed.

    The view names the positional fields. Spark remembers the folder's file
    listing; :meth:`refresh` makes files added later visible.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, fmt: DelimitedFormat, columns: Sequence[str]):
        self.spark, self.name, self.path, self.fmt, self.columns = spark, name, path, fmt, list(columns)

    def define(self) -> DataFrame:
        df = read_delimited(self.spark, self.path, self.fmt, text_schema(self.columns))
        df.createOrReplaceTempView(self.name)
        return self.spark.table(self.name)

    def refresh(self) -> DataFrame:
        self.spark.catalog.refreshByPath(self.path)
        return self.define()


# ---------------------------------------------------------------------------
# Loads


def load_strict(
    spark: SparkSession,
    table: AppendTable,
    paths: str | Sequence[str],
    fmt: DelimitedFormat,
    schema: T.StructType,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Append files to a typed table, casting fields by position; any bad record fails the load.

    Parsing runs in FAILFAST mode over every declared column (the full-width
    write means no column is pruned away, so short records are caught too).
    A load writes only its own rows, as a batch that counts once it is whole:
    a failed load leaves the table as it was. Returns the table.
    """
    typed = {"mode": "FAILFAST", "timestampNTZFormat": timestamp_format, "timestampFormat": timestamp_format}
    if fmt.splits_by_quotes:
        incoming = parse_records(_records(spark, paths, fmt), fmt, schema, **typed)
    else:
        incoming = spark.read.options(**{**fmt.options(), **typed}).schema(schema).csv(paths if isinstance(paths, str) else list(paths))
    table.write_batch(table.next_batch_id(), incoming)
    return table.read(schema)


def land_text_files(
    spark: SparkSession,
    staging: AppendTable,
    paths: str | Sequence[str],
    fmt: DelimitedFormat,
    columns: Sequence[str],
) -> DataFrame:
    """Land delimited files into an all-text staging table; nothing is rejected.

    Returns one row with rows_loaded and rows_rejected. A record the parser
    cannot split into the declared fields still lands (as text), flagged in
    ``_malformed`` and counted as rejected. Values are kept character for
    character.
    """
    schema = text_schema([*columns, "_corrupt"])
    if fmt.splits_by_quotes:
        rows = parse_records(_records(spark, paths, fmt), fmt, schema, columnNameOfCorruptRecord="_corrupt")
    else:
        opts = {**fmt.options(), "columnNameOfCorruptRecord": "_corrupt"}
        rows = spark.read.options(**opts).schema(schema).csv(paths if isinstance(paths, str) else list(paths))
    batch_id = staging.next_batch_id()
    staging.write_batch(batch_id, rows.select(*columns, F.col("_corrupt").isNotNull().alias("_malformed")))
    landed = spark.read.parquet(f"{staging.path}/batch={batch_id}")
    return landed.agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.count_if("_malformed").cast("bigint").alias("rows_rejected")
    )


def load_with_quarantine(
    spark: SparkSession, table: AppendTable, paths: str | Sequence[str], fmt: DelimitedFormat, columns: Sequence[str], damaged_col: str = "damaged_record"
) -> DataFrame:
    """Append quoted files of any size to an all-text table, damaged records set aside; returns the table.

    See :func:`read_with_damage`. The files are parsed once. Damaged records are
    stored in folders of their own: a filter on ``is_damaged`` reads one kind only.
    """
    rows = read_with_damage(spark, paths, fmt, columns, damaged_col)
    table.write_batch(table.next_batch_id(), rows.withColumn("is_damaged", F.col(damaged_col).isNotNull()), partition_by=["is_damaged"])
    return table.read()


def read_value_list(spark: SparkSession, path: str, name: str, record_sep: str = ";") -> DataFrame:
    """Text files that list values, one record up to each ``record_sep``.

    Line breaks (CR LF) are removed from a record and spaces trimmed from its
    ends; records that are then empty are dropped. A CR or LF alone stays.
    """
    records = spark.read.text(path, lineSep=record_sep)
    value = F.trim(F.replace("value", F.lit("\r\n"), F.lit("")))
    return records.select(value.alias(name)).filter(F.col(name) != "")
