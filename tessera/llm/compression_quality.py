"""Quality rules on compressed size.

Repetitive text compresses far better than prose, and encoded or random text
far worse. The share of its size that zstandard leaves of a document, and of
each chunk of fixed size, must lie in a band that depends on the length: short
texts compress less, because there is less to repeat. A single chunk above its
band rejects a text of any length, since prose never compresses that badly. A
long text may have a few chunks below theirs, such as a table of contents.

UTF-8 spends two or three bytes on a letter of most alphabets but the Latin one,
which would make the same prose look repetitive. Texts in other scripts are
therefore measured in a form with one byte a letter, and two where a script has
thousands of characters.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (bytes up to, least share, greatest share) of compressed size; the last band has no end.
BANDS = (
    (256, 0.50, 1.05),
    (512, 0.50, 0.85),
    (1024, 0.46, 0.80),
    (2048, 0.43, 0.70),
    (4096, 0.41, 0.70),
    (16384, 0.37, 0.65),
    (None, 0.33, 0.65),
)
CHUNK_BYTES = 4096
#: A document is rejected if more than this share of its chunks compresses too well.
MAX_REPETITIVE_CHUNKS = 0.1
LEVEL = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
#: First bytes of letters beyond the Latin alphabets; 0xE2 is left out, as it begins dashes and quotes.
_OTHER_SCRIPTS = bytes({*range(0xCD, 0xF5)} - {0xE2})
#: From here on scripts have more characters than a byte can tell apart.
_LARGE_SCRIPTS = 0x2E80


def by_letter(text: bytes) -> bytes:
    """A UTF-8 text as it is, or with one or two bytes a character if more than a tenth of its bytes begin letters of other scripts."""
    if 10 * (len(text) - len(text.translate(None, _OTHER_SCRIPTS))) <= len(text):
        return text
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    pairs = np.stack([codes >> 8 & 0xFF, codes & 0xFF], axis=1).astype(np.uint8)
    small = codes < _LARGE_SCRIPTS
    pairs[small, 1] = np.where(codes < 0x80, codes, codes & 0x7F | 0x80)[small]
    wanted = np.ones(pairs.shape, dtype=bool)
    wanted[small, 0] = False
    return pairs[wanted].tobytes()


def band_side(size: int, compressed: int, bands=BANDS) -> int:
    """0 in the band for ``size``, -1 below it (repetitive), 1 above it (encoded or random)."""
    low, high = next((low, high) for end, low, high in bands if end is None or size <= end)
    return (compressed > high * size) - (compressed < low * size)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    total = end = 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            total += i + window - max(i, end)
            end = i + window
    return total


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(text: bytes, compress, bands=BANDS) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio, bad_chunks, base_failed, kept."""
    words = text.split()
    n = len(words)
    repeated = repeated_words(words)
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    n_symbols, dup_lines, word_chars = len(text) - len(text.translate(None, _SYMBOLS)), repeated_lines(text), len(b"".join(words).translate(None, _CONTINUATION))
    text = by_letter(text)
    size = len(text)
    packed = len(compress(text)) if size else 0
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, size, CHUNK_BYTES)]
    # A last chunk that is short says little beside full ones.
    chunks = chunks[:-1] if len(chunks) > 1 and len(chunks[-1]) < CHUNK_BYTES // 2 else chunks
    sides = [band_side(len(c), len(compress(c)), bands) for c in chunks] if len(chunks) > 1 else []
    chunks_pass = 1 not in sides and sides.count(-1) <= MAX_REPETITIVE_CHUNKS * len(sides)
    kept = not base_failed and band_side(size, packed, bands) == 0 and chunks_pass
    return (
        n,
        word_chars,
        n_symbols,
        dup_lines,
        repeated,
        packed / size if size else None,
        len(sides) - sides.count(0),
        base_failed,
        kept,
    )


def rate_compression(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands=BANDS) -> DataFrame:
    """One row per document: id, counts of words, characters, symbols and repeats, ``ratio``, ``bad_chunks``, ``base_failed``, ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    of their words in repeated three-word runs; they are never kept. Null and
    empty texts have no words. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    fields = {c: "bigint" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    fields |= {"ratio": "double", "bad_chunks": "bigint", "base_failed": "boolean", "kept": "boolean"}
    schema = rows.select(id_col, *[F.lit(None).cast(kind).alias(c) for c, kind in fields.items()]).schema

    def rate(batches):
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        kinds = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
        for batch in batches:
            measured = zip(*(measure(t or b"", compress, bands) for t in batch.column(1).to_pylist()))
            columns = list(measured) or [[] for _ in fields]
            arrays = [pa.array(c, kinds[k]) for c, k in zip(columns, fields.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[id_col, *fields])

    return rows.mapInArrow(rate, schema)
