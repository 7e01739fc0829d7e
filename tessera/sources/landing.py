"""What a landing folder really holds: every file, empty ones too, with its codec by content.

Spark's own file sources pass over empty files and choose a codec by a file's
name. The listing here is a data source of its own: the folders are found first,
then tasks list them side by side and look at the first bytes of each file.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tessera.session import scratch_dir
from tessera.sources.json_arrays import elements

LISTING = "relative_path string, size_bytes bigint, last_modified timestamp, codec string"
AUDIT = "relative_path string, is_compressed boolean, is_misnamed boolean, content_bytes bigint, documents bigint"
#: Codecs by the first bytes of a file, and the suffixes by which readers know them.
CODECS = {"gzip": (b"\x1f\x8b", ".gz"), "bzip2": (b"BZh", ".bz2"), "zstd": (b"\x28\xb5\x2f\xfd", ".zst")}
#: Folders to look for before the work is dealt out.
FOLDERS = 256
FILES_PER_BATCH = 1000


def open_store(root: str) -> tuple[FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    store, base = FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", root))
    return store, base.rstrip("/")


def is_open_store(root: str) -> bool:
    """Whether Python can open the file system of a folder."""
    try:
        open_store(root)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return False
    return True


def codec_of(start: bytes) -> str | None:
    """The codec of a file by its first bytes."""
    return next((name for name, (magic, _) in CODECS.items() if start.startswith(magic)), None)


class _Folder(InputPartition):
    def __init__(self, path: str, deep: bool):
        self.path, self.deep = path, deep


class _Lister(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[_Folder]:
        store, base = open_store(self.root)
        listed, waiting = [], [base]
        while waiting and len(waiting) + len(listed) < FOLDERS:
            folder = waiting.pop(0)
            listed.append(_Folder(folder, deep=False))
            waiting += [f.path for f in store.get_file_info(FileSelector(folder)) if f.type == FileType.Directory]
        return listed + [_Folder(folder, deep=True) for folder in waiting]

    def read(self, partition: _Folder) -> Iterator[tuple]:
        store, base = open_store(self.root)
        for file in store.get_file_info(FileSelector(partition.path, recursive=partition.deep)):
            if file.type == FileType.File:
                with store.open_input_stream(file.path, compression=None) as content:
                    codec = codec_of(content.read(4)) if file.size else None
                yield file.path[len(base) + 1 :], file.size, file.mtime, codec


class FolderSource(DataSource):
    """``spark.read.format("folder").load(root)``: one row per file at any depth."""

    @classmethod
    def name(cls) -> str:
        return "folder"

    def schema(self) -> str:
        return LISTING

    def reader(self, schema) -> _Lister:
        return _Lister(self.options["path"])


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Path below ``root``, size, time and codec (NULL: none) of every file, whatever its size, depth or name."""
    spark.dataSource.register(FolderSource)
    return spark.read.format("folder").load(root)


def is_misnamed(path: Column, codec: Column) -> Column:
    """Whether the suffix of a file promises another codec than its content has."""
    promised = F.lit(None)
    for name, (_, suffix) in CODECS.items():
        promised = F.when(F.lower(path).endswith(suffix), name).otherwise(promised)
    return ~promised.eqNullSafe(codec)


def audit_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per file: whether it is gzip-compressed, whether its name says otherwise, the length of its content and its JSON documents.

    ``documents`` counts the elements of the JSON array that the content is: 0
    for an empty file, NULL for any other content. Files are dealt over the
    tasks one by one; a task holds the content of one at a time.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            rows = []
            for path, codec in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(f"{base}/{path}", compression=None) as file:
                    content = file.read()
                packed = codec == "gzip"
                if packed:
                    content = _unpacked(content)
                found = None if content is None else elements(content.decode("utf-8", "replace")) if content else []
                rows.append((path, packed, packed != path.lower().endswith(".gz"), None if content is None else len(content), None if found is None else len(found)))
            names = [c.split()[0] for c in AUDIT.split(", ")]
            kinds = [pa.string(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=names)

    files = list_folder(spark, root).select("relative_path", "codec")
    return files.repartition(F.xxhash64("relative_path")).mapInArrow(look, AUDIT)


def _unpacked(content: bytes) -> bytes | None:
    """The content of a gzip file, which may have several parts; None if it is damaged."""
    parts = []
    while content:
        part = zlib.decompressobj(wbits=31)
        try:
            parts.append(part.decompress(content))
        except zlib.error:
            return None
        if not part.eof:
            return None
        content = part.unused_data
    return b"".join(parts)


def readable_paths(spark: SparkSession, root: str) -> list[str]:
    """Paths of all non-empty files under ``root`` for Spark's readers, which choose a codec by name.

    Files whose name says otherwise than their content are copied by the tasks,
    packed as they are, to a new folder under names that fit.
    """
    copies = scratch_dir(spark, "renamed")
    files = list_folder(spark, root).filter("size_bytes > 0").withColumn("misnamed", is_misnamed(F.col("relative_path"), F.col("codec")))

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, base), (target, top) = open_store(root), open_store(copies)
        for batch in batches:
            paths = []
            for path, codec, misnamed in zip(*(c.to_pylist() for c in batch.columns)):
                if not misnamed:
                    paths.append(f"{root.rstrip('/')}/{path}")
                    continue
                renamed = f"{path}{CODECS[codec][1] if codec else '.plain'}"
                target.create_dir(f"{top}/{renamed}".rpartition("/")[0], recursive=True)
                with store.open_input_stream(f"{base}/{path}", compression=None) as old, target.open_output_stream(f"{top}/{renamed}", compression=None) as new:
                    while part := old.read(1 << 22):
                        new.write(part)
                paths.append(f"{copies}/{renamed}")
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    # Spark's readers take the names of all files on the driver as well.
    return sorted(r["path"] for r in files.select("relative_path", "codec", "misnamed").mapInArrow(copy, "path string").collect())
