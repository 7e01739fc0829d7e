"""Packing of tokenised documents into training sequences, related ones side by side.

Each document's token counts are hashed into a short vector and projected to
three dimensions. Documents are sorted by their place on a Hilbert curve
through that space, so that neighbours on the curve have similar words, and are
laid end to end along it. The stream is cut every ``length`` tokens: all
sequences but the very last are full.
"""

from __future__ import annotations

import re
import zlib
from struct import pack as pack_integers

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.frames import read_through
from tessera.session import scratch_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS = 3
BITS = 10
_BUCKETS = 256
#: Words whose ids a worker remembers at most.
REMEMBERED = 1_000_000

_SPREAD = np.random.default_rng(7).standard_normal((_BUCKETS, DIMENSIONS))
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)").fullmatch
# Byte-level vocabularies write a printable byte as its Latin-1 character and the others as characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokenizer(dict):
    """Token ids of white-space separated words as little-endian 32-bit integers, remembered by word.

    Words repeat far more often than they differ, so most need no tokenizer.
    Whether the tokenizer treats words (and letters before punctuation)
    independently is tried out once; if not, texts are tokenized whole.
    """

    def __init__(self, file: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(file)
        probe = ["Ab", "cd'", "é,", "1.5", "x"]
        self.by_word = self._encode("\n Ab\tcd' é,\r\n1.5  x ") == b"".join(map(self._encode, probe))
        self.by_part = self.by_word and all(
            self._encode(w + p) == self._letters(w.lower()) + self._encode(p) for w in ("Abé", "THE", "ÜberßÐ", "àíÿ") for p in ("%%%", ",***", ".", "!")
        )

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a word of lower-case letters, straight from the merges: what text goes through before leaves it as it is."""
        pieces = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_CHARACTERS))
        return pack_integers(f"<{len(pieces)}I", *[p.id for p in pieces])

    def __missing__(self, word: str) -> bytes:
        found = _WORD(word) if self.by_part and "'" not in word else None
        if found and (found[2] or word != word.lower()):
            ids = self[found[1].lower()] + self[found[2]]
        elif found:
            ids = self._letters(word)
        else:
            ids = self._encode(word)
        if len(self) >= REMEMBERED:
            self.clear()
            self[""] = b""
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")))


_tokenizers: dict[str, WordTokenizer] = {}


def hilbert_key(places: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points (rows) with integer coordinates below 2^bits."""
    x = places.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns of each level
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def place(ids: np.ndarray) -> np.ndarray:
    """Coordinates below 2^BITS of a document's hashed token counts."""
    counts = np.bincount((ids * np.uint32(2654435761)) >> np.uint32(24), minlength=_BUCKETS).astype(float)
    point = counts @ _SPREAD / np.linalg.norm(counts)
    return np.clip((point / 4 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def tokenize(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str) -> DataFrame:
    """Columns id, ``curve`` (Hilbert key), ``tokens`` and ``ids`` (zstandard-compressed 32-bit ids)."""

    def encode(batches):
        known = _tokenizers.get(tokenizer_file)
        if known is None:
            known = _tokenizers[tokenizer_file] = WordTokenizer(tokenizer_file)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in read_through(batches):
            packed, places, sizes = [], [], []
            for text in batch.column(1).to_pylist():
                ids = known.ids(text or "") + end
                packed.append(compress(ids))
                places.append(place(np.frombuffer(ids, dtype="<u4")))
                sizes.append(len(ids) // 4)
            curve = hilbert_key(np.array(places, dtype=np.int64).reshape(-1, DIMENSIONS))
            columns = [batch.column(0), pa.array(curve, pa.int64()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "curve", "tokens", "ids"])

    more = {"curve": "bigint", "tokens": "bigint", "ids": "binary"}
    schema = docs.select(id_col, *[F.lit(None).cast(k).alias(c) for c, k in more.items()]).schema
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset (and ``ids`` if asked for).

    A document is its token ids and one more that ends it; a null text counts
    as empty and has that one alone. ``start`` counts the document's tokens
    before the piece, ``offset`` those before it in its sequence, and
    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    Rows with the same id are packed each on its own.

    Tokenised documents are written once. Their places in the stream come from
    range partitions of (curve, id) and running sums, without the tokens.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "packing")
    tokenize(docs, tokenizer_file, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/tokens")
    stored = spark.read.parquet(f"{folder}/tokens")

    def running(batches):
        total = 0
        for batch in batches:
            before = np.cumsum(batch.column(1).to_numpy(zero_copy_only=False))
            start = total + np.concatenate([[0], before[:-1]]).astype(np.int64)
            total += int(before[-1]) if len(before) else 0
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(start[: len(before)])], names=["row", "tokens", "part", "start"])

    order = ["curve", id_col, "row"]
    sorted_rows = stored.select("row", "tokens", *order[:2]).repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = sorted_rows.select("row", "tokens", F.spark_partition_id().alias("part"))
    numbered.mapInArrow(running, "row bigint, tokens bigint, part int, start bigint").write.parquet(f"{folder}/order")
    placed = spark.read.parquet(f"{folder}/order")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per partition.
    at = placed.join(F.broadcast(parts), "part").select("row", (F.col("start") + F.col("before")).alias("at"))

    def cut(batches):
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in read_through(batches):
            rows = []
            for i, (packed, begin) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                ids = memoryview(decompress(packed))
                tokens, start = len(ids) // 4, 0
                while start < tokens:
                    sequence, offset = divmod(begin + start, length)
                    n = min(length - offset, tokens - start)
                    part = ids[4 * start : 4 * (start + n)]
                    rows.append((i, start, n, zlib.crc32(part), tokens, sequence, offset, np.frombuffer(part, "<u4") if with_ids else None))
                    start += n
            which, *columns, pieces = zip(*rows) if rows else [()] * 8
            arrays = [batch.column(0).take(pa.array(which, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)]
            if with_ids:
                arrays.append(pa.array(pieces, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    names = [id_col, *columns, *["ids"] * with_ids]
    kinds = [F.lit(None).cast("bigint").alias(c) for c in columns] + [F.lit(None).cast("array<bigint>").alias("ids")] * with_ids
    return stored.join(at, "row").select(id_col, "ids", "at").mapInArrow(cut, docs.select(id_col, *kinds).schema)
