"""JSON documents: parsing text into variants, paths, and flattening arrays.

Documents are parsed once into Spark's VARIANT type; paths are then read
with ``try_variant_get``, which matches member names exactly (case
sensitive), gives NULL for a missing member or a JSON null, and never fails
on a type mismatch. Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.json_arrays import read_array_file_elements
from tessera.storage import AppendTable

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text: Column | str) -> Column:
    """JSON text to a variant; NULL when the text is not valid JSON."""
    return F.try_parse_json(_col(text))


def path(doc: Column | str, json_path: str, type_name: str = "variant") -> Column:
    """Value at ``json_path`` cast to ``type_name``; NULL if missing, JSON null or not castable."""
    return F.try_variant_get(_col(doc), json_path, type_name)


def text_at(doc: Column | str, json_path: str) -> Column:
    """The member at ``json_path`` as text (numbers as their JSON text)."""
    return path(doc, json_path, "string")


def integer_at(doc: Column | str, json_path: str) -> Column:
    """The member at ``json_path`` as a bigint when it is a JSON integer, else NULL."""
    value = path(doc, json_path)
    return F.when(F.schema_of_variant(value).isin(*INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))


def array_at(doc: Column | str, json_path: str) -> Column:
    """The array at ``json_path`` as array<variant>; NULL if missing, null or not an array."""
    return path(doc, json_path, "array<variant>")


def array_length(doc: Column | str, json_path: str) -> Column:
    """Length of the array at ``json_path``; 0 when missing, null or not an array."""
    return F.coalesce(F.size(array_at(doc, json_path)), F.lit(0))


def is_object(value: Column | str) -> Column:
    return F.schema_of_variant(_col(value)).startswith("OBJECT")


def flatten(df: DataFrame, doc: Column | str, json_path: str, element: str = "element", index: str | None = None) -> DataFrame:
    """One row per element of the array at ``json_path`` with all input columns kept.

    An empty, missing or null array drops the parent row.
    """
    arr = array_at(doc, json_path)
    if index is None:
        return df.select("*", F.explode(arr).alias(element))
    return df.select("*", F.posexplode(arr).alias(index, element))


def allow_repeated_names(spark: SparkSession) -> None:
    """From now on, of a member named twice in one object the last one counts; otherwise the whole document would be NULL."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_json_documents(spark, paths, strip_outer_array: bool = False) -> DataFrame:
    """JSON files as one variant column ``doc``: one row per document, or per
    element of each file's outer array when ``strip_outer_array`` is set.

    Large files are split either way. An element that is not JSON fails the read.
    """
    allow_repeated_names(spark)
    if strip_outer_array:
        return read_array_file_elements(spark, paths).select(F.parse_json("document").alias("doc"))
    return spark.read.option("singleVariantColumn", "doc").json(paths)


def is_timestamp_without_zone(value: Column | str) -> Column:
    """True when a value, wrapped as a variant, is a zone-less timestamp."""
    return F.schema_of_variant(_col(value).cast("variant")) == "TIMESTAMP_NTZ"


def load_json(spark, paths, table, strip_outer_array: bool = False) -> DataFrame:
    """Append JSON documents from files to a one-column variant table (``doc``).

    ``table`` is an :class:`tessera.storage.AppendTable`; each call writes one
    batch, so a retried call with the same batch replaces its own attempt.
    Variants keep their structure through the Parquet round trip.
    """
    docs = read_json_documents(spark, paths, strip_outer_array)
    table.write_batch(table.next_batch_id(), docs)
    return table.read()


def load_array_texts(spark: SparkSession, paths, table: AppendTable, name: str = "document") -> DataFrame:
    """Append the elements of JSON array files to a one-column table, each with the text it was written with.

    What is not JSON goes to a table of its own, ``<path>_damaged``, with the name of its file, and keeps nothing else from loading.
    """
    damaged = AppendTable(spark, f"{table.path}_damaged")
    batch_id = max(table.next_batch_id(), damaged.next_batch_id())
    found = read_array_file_elements(spark, paths)
    damaged.write_batch(batch_id, found.filter("NOT is_json").select("file_name", "document"))
    table.write_batch(batch_id, found.filter("is_json").select(F.col("document").alias(name)))
    return table.read()
