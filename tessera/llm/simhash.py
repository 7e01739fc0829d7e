"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint: a bit is set if more than half of the
hashes of its word shingles have it. Fingerprints within a few bits of one
another are linked, and linked documents form a group.

Two fingerprints of eight bytes that differ in at most four bits agree in at
least four byte positions. An inverted index over byte positions therefore
finds every pair: it lists fingerprints by the bytes at three positions, for
20 choices of positions such that any four agreeing positions contain one of
them. Within a list, the shared positions of each pair are counted, pairs
with fewer than the guaranteed number go, and the rest is verified bit by bit.

Equal fingerprints are merged before the search. Lists that are long are cut
into blocks, and pairs of blocks are compared in tasks of their own; a task
returns only the links that join its fingerprints, not all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import read_through, unused_name
from tessera.session import scratch_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of one list that a task compares with one another.
BLOCK = 4096

# Bytes 0-7 in three sets: triples within a set, and pairs of a set with one byte of the next.
_SETS = ((0, 1, 2), (3, 4, 5), (6, 7))
POSITIONS = [t for s in _SETS for t in combinations(s, 3)] + [
    (*pair, other) for i, s in enumerate(_SETS) for pair in combinations(s, 2) for other in _SETS[(i + 1) % 3]
]


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, A-Z in lower case; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - shingle_words].tolist()]
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns id and ``fingerprint`` (the 64 bits as a signed long), one row per row of ``docs``."""

    def compute(batches):
        for batch in read_through(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "fingerprint"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return rows.mapInArrow(compute, docs.select(id_col, F.lit(0).cast("bigint").alias("fingerprint")).schema)


def _joined(prints: np.ndarray, other: np.ndarray | None, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``max_bits`` of one another: a spanning forest."""
    everyone = prints if other is None else np.concatenate([prints, other])
    root = np.arange(len(everyone))
    links = []
    for i in range(len(prints)):
        first = i + 1 if other is None else len(prints)
        differing = everyone[first:] ^ prints[i]
        octets = differing.view(np.uint8).reshape(-1, 8)
        shared = (octets == 0).sum(axis=1)
        near = np.flatnonzero(shared >= 8 - max_bits)
        near = first + near[np.bitwise_count(differing[near]) <= max_bits]
        new = near[root[near] != root[i]]
        _, one_each = np.unique(root[new], return_index=True)
        for j in new[one_each]:
            links.append((int(prints[i]), int(everyone[j])))
            root[root == root[j]] = root[i]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect every two distinct fingerprints within ``max_bits`` (4 at most) of one another."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the byte index finds pairs of up to {MAX_BITS} differing bits")

    def octet(i: int):
        return F.shiftright("fingerprint", 8 * i).bitwiseAND(F.lit(255))

    keys = [
        F.lit(n << 24) + F.shiftleft(octet(a), 16) + F.shiftleft(octet(b), 8) + octet(c) for n, (a, b, c) in enumerate(POSITIONS)
    ]
    listed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("list"))
    sizes = listed.groupBy("list").count().filter("count > 1").withColumn("blocks", F.ceil(F.col("count") / F.lit(block)).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(o, own).alias("i"), F.greatest(o, own).alias("j")))
    dealt = listed.join(sizes, "list").select("fingerprint", "list", own.alias("own"), F.explode(others).alias("pair"))

    def compare(batch: pa.Table) -> pa.Table:
        links = []
        values = batch.column("fingerprint").to_numpy().view(np.uint64)
        owner, i, j = (batch.column(c).to_numpy() for c in ("own", "i", "j"))
        lists = batch.column("list").to_numpy()
        order = np.lexsort((owner, j, i, lists))
        change = np.flatnonzero((np.diff(lists[order]) != 0) | (np.diff(i[order]) != 0) | (np.diff(j[order]) != 0)) + 1
        for rows in np.split(order, change):
            left = values[rows[owner[rows] == i[rows[0]]]]
            right = None if i[rows[0]] == j[rows[0]] else values[rows[owner[rows] == j[rows[0]]]]
            links += _joined(left, right, max_bits)
        a, b = np.array(links, dtype=np.uint64).reshape(-1, 2).T
        return pa.table({"a": a.view(np.int64) if a.flags.contiguous else a.copy().view(np.int64), "b": b.copy().view(np.int64)})

    # Many short lists share a group, so that Python is not called for each.
    groups = 16 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flat = dealt.select("fingerprint", "list", "own", "pair.i", "pair.j", F.pmod(F.xxhash64("list", "pair"), F.lit(groups)).alias("part"))
    return flat.groupBy("part").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Columns id, ``fingerprint`` (16 hex digits) and ``component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Null, empty and blank texts have fingerprint zero and are linked
    like any other. Rows without an id take part; their group is named by the
    smallest id in it, null if it has none.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "simhash")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(f"{folder}/documents")
    known = spark.read.parquet(f"{folder}/documents")
    distinct = known.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    near_links(distinct, max_bits).write.parquet(f"{folder}/links")
    groups = connected_components(spark.read.parquet(f"{folder}/links"))
    reached = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    named = reached.join(smallest, "component").select("fingerprint", "component_id")
    return known.join(named, "fingerprint").select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id, rows without an id last.

    Rows are told apart by id and text, so different texts with the same id
    are judged each on its own. Of equal ids in a group one row stays.
    """
    row = unused_name(docs, "row")
    known = docs.withColumn(row, F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    groups = near_duplicate_groups(known, row, text_col, **options)
    keep = groups.filter(F.col(row) == F.col("component_id")).select(row)
    return known.join(keep, row, "left_semi").dropDuplicates([row]).select(docs.columns)
