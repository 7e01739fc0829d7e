"""URL verdicts from a memory-mapped, sorted array of digests.

The entries of a filter list (a host, or a host and the start of a path) are
hashed with 64-bit xxhash and sorted. Executors map the array into memory, so
that all workers of a machine share it and its size is bound by disk only.
Each URL is looked up by every host suffix and path start that an entry could
have, with a binary search over a whole batch at once; a digest that is found
counts only if the stored text is equal too.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def hosts_named(pages: DataFrame, pattern: str, url_col: str = "url") -> DataFrame:
    """Column ``host``: each host of ``pages`` once whose name has a match of the regular expression; user names do not count."""
    hosts = pages.select(host_of(F.col(url_col)).alias("host"))
    return hosts.filter(F.substring_index("host", "@", -1).rlike(pattern)).distinct()


class UrlFilter:
    """Filter entries as files that every executor maps into memory.

    ``rules`` are (entry, verdict) pairs and ``blocked`` are entries to block;
    an entry is a host with an optional path, such as ``example.com/ads/``. It
    fits its host and all subdomains if the URL's path starts with its path.
    Of several that fit, a rule goes before a blocked entry, and a longer one
    before a shorter one. Repeated entries count once, the first rule first.
    """

    def __init__(self, spark: SparkSession, rules: Iterable[tuple[str, str]], blocked: Iterable[str]):
        entries: dict[str, tuple[bool, str]] = {}
        for entry, verdict in rules:
            entries.setdefault(entry, (True, verdict))
        for entry in blocked:
            entries.setdefault(entry, (False, "block"))
        texts = sorted(entries, key=lambda e: xxhash.xxh64_intdigest(e.encode()))
        self.verdicts = sorted({v for _, v in entries.values()})
        #: The lengths that the path of an entry can have.
        self.path_lengths = sorted({len(e) - e.index("/") if "/" in e else 0 for e in texts})
        encoded = [e.encode() for e in texts]
        columns = {
            "digest": np.array([xxhash.xxh64_intdigest(e) for e in encoded], dtype="<u8"),
            "end": np.cumsum([len(e) for e in encoded], dtype="<i8"),
            "kind": np.array([entries[e][0] << 7 | self.verdicts.index(entries[e][1]) for e in texts], dtype="u1"),
            "text": np.frombuffer(b"".join(encoded), dtype="u1"),
        }
        self.name = f"url-filter-{uuid.uuid4().hex}"
        folder = os.path.realpath(tempfile.mkdtemp(prefix="url-filter-"))
        for column, values in columns.items():
            path = os.path.join(folder, f"{self.name}.{column}")
            values.tofile(path)
            spark.sparkContext.addFile(path)

    def _mapped(self, column: str, kind: str) -> np.ndarray:
        path = SparkFiles.get(f"{self.name}.{column}")
        return np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.empty(0, dtype=kind)

    def judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds ``rule`` and ``verdict`` to batches that have ``host`` and ``path``."""
        digests, ends, kinds, text = (self._mapped(*c) for c in (("digest", "<u8"), ("end", "<i8"), ("kind", "u1"), ("text", "u1")))
        for batch in batches:
            probes, owners = [], []
            for i, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
                starts = [path[:n] for n in self.path_lengths if n <= len(path)]
                while host:
                    probes += [host + start for start in starts]
                    owners += [i] * len(starts)
                    host = host.partition(".")[2]
            hashes = np.array([xxhash.xxh64_intdigest(p.encode()) for p in probes], dtype=np.uint64)
            at = np.searchsorted(digests, hashes)
            best: dict[int, tuple[bool, int, str, str]] = {}
            for k in np.flatnonzero(digests[np.minimum(at, len(digests) - 1)] == hashes) if len(digests) else ():
                probe, j = probes[k], at[k]
                while j < len(digests) and digests[j] == hashes[k]:  # equal digests stand side by side
                    if text[ends[j - 1] if j else 0 : ends[j]].tobytes() == probe.encode():
                        found = (bool(kinds[j] >> 7), len(probe), probe, self.verdicts[kinds[j] & 127])
                        best[owners[k]] = max(best.get(owners[k], found), found)
                    j += 1
            hits = [best.get(i) for i in range(batch.num_rows)]
            rule = pa.array([h[2] if h and h[0] else None for h in hits], pa.string())
            verdict = pa.array([h[3] if h else "allow" for h in hits], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], names=[*batch.schema.names, "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], blocked: Iterable[str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, ``rule`` (the rule that decided, else null) and ``verdict``.

    A URL that no rule fits is blocked if an entry of ``blocked`` fits, else
    allowed. A null URL or one without ``://`` has an empty host and path and
    is allowed. Other columns of ``pages`` are not read.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    schema = parts.withColumn("rule", F.lit("").cast("string")).withColumn("verdict", F.lit("").cast("string")).schema
    for field in schema:
        field.nullable = True
    return parts.mapInArrow(UrlFilter(pages.sparkSession, rules, blocked).judge, schema)
