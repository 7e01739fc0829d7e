"""Versioned Parquet tables on any Hadoop-compatible file system.

Parquet has no MERGE, DELETE or REPLACE, and a job may not overwrite the
table it reads. A table is therefore a folder of immutable versions,
``<root>/<name>/v00000001`` and so on. Each write produces a new version;
Spark's job commit writes ``_SUCCESS`` last, so a version without it is an
interrupted write and readers skip it. Rerunning an interrupted job writes the
same next version again from the same inputs, which makes restarts safe.

Append-only tables (loaded files, micro-batches) are folders of batches,
``<root>/<name>/batch=<id>``, each written with overwrite so a retried batch
replaces its own earlier attempt and never doubles rows. Each batch of another
writer, such as a stream, gets an id of the table's own.

Only one writer per table is assumed; there are no transactions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})$")
_BATCH = re.compile(r"^batch=(\d+)$")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (markers and manifests only)."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


class TableStore:
    """Named versioned tables under one root folder (a layer, such as silver)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> int | None:
        """The newest version whose write committed (newest first, so usually one check)."""
        candidates = sorted(
            (int(m.group(1)) for m in (_VERSION.match(c) for c in list_children(self.spark, self.path(name))) if m),
            reverse=True,
        )
        for version in candidates:
            if path_exists(self.spark, f"{self.version_path(name, version)}/_SUCCESS"):
                return version
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/v{version:08d}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The latest committed version (or a given one)."""
        version = self.current_version(name) if version is None else version
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(name, version))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return the table read back.

        ``df`` may be computed from the current version: the new version is a
        different folder, so nothing is overwritten while it is being read.
        """
        current = self.current_version(name)
        target = self.version_path(name, (current or 0) + 1)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)


class AppendTable:
    """An append-only table made of idempotently written batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batch_ids(self) -> list[int]:
        ids = []
        for child in list_children(self.spark, self.path):
            match = _BATCH.match(child)
            if match and path_exists(self.spark, f"{self.path}/{child}/_SUCCESS"):
                ids.append(int(match.group(1)))
        return sorted(ids)

    def _sources(self) -> dict[str, int]:
        """The batch ids that were given to sources; see :meth:`id_for`."""
        names = (child.rpartition("=") for child in list_children(self.spark, f"{self.path}/_sources"))
        return {source: int(batch_id) for source, _, batch_id in names}

    def next_batch_id(self) -> int:
        return max([-1, *self.batch_ids(), *self._sources().values()]) + 1

    def id_for(self, source: str) -> int:
        """The batch id of ``source``, such as one micro-batch of a stream: a new one at first, later the same again."""
        known = self._sources()
        if source not in known:
            known[source] = self.next_batch_id()
            write_text_file(self.spark, f"{self.path}/_sources/{source}={known[source]}", "")
        return known[source]

    def write_batch(self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = (), **options: str) -> None:
        df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(f"{self.path}/batch={batch_id}")

    def read(self, schema=None, only: list[int] | None = None) -> DataFrame | None:
        """All committed batches (or ``only`` some), or ``None`` while there is none."""
        ids = self.batch_ids() if only is None else only
        if not ids:
            return None
        paths = [f"{self.path}/batch={i}" for i in ids]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", self.path).parquet(*paths).drop("batch")
