"""Removal of passages that an earlier document already holds.

A passage counts as repeated if ``window`` consecutive words of a document
also occur in a document with a smaller id. Every document is cut into
non-overlapping blocks of (window + 1) / 2 words, so that each window, however
it is shifted, holds one whole block. The blocks are indexed, every rolling
run of the same length is looked up in that index, and the hits are extended
to whole windows; overlapping windows join into maximal exact repeats.

How the work is dealt out: documents are spread by a hash over groups of a few
megabytes each, so that a task holds little at once however large the corpus is.
Groups exchange packed arrays of hashes, which are dealt to places by hash value,
and never texts or pairs of documents; a passage that very many documents share
costs one entry per group. The three passes over the documents read the same
shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import IS_SPACE, covered, windows, word_hashes
from tessera.llm.frames import unused_name

#: Word run that counts as a repeated passage.
WINDOW = 13
#: Bytes of text in a group, about; a longer text is a group's own.
GROUP_BYTES = 1 << 22
_NO_ID = 2**63 - 1


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    words_col: str = "n_words",
    removed_col: str = "n_removed",
) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut from the text.

    Adds ``words_col`` (words before) and ``removed_col`` (words cut); they
    replace columns of these names. ``id_col`` must be an integer column.
    Words are runs of characters other than ASCII white space. White space
    before a cut stays, that after it goes with it.

    Null and empty texts have no words and stay as they are. Texts shorter
    than a window are never cut. Rows with the same id do not cut one another;
    rows without an id count as later than all others.
    """
    spark = docs.sparkSession
    n_places = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_groups = max(n_places, int(n_bytes) // GROUP_BYTES)
    kept = docs.drop(words_col, removed_col)
    group, key = unused_name(kept, "group"), unused_name(kept, "key")
    with_key = kept.withColumn(key, F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID)))
    # The text takes part, so that rows that share an id, or have none, are spread too.
    grouped = with_key.withColumn(group, F.pmod(F.xxhash64(key, text_col), F.lit(n_groups)).cast("int"))
    block = (window + 1) // 2

    def texts(table: pa.Table) -> list[bytes | None]:
        return table.column(text_col).cast(pa.binary()).to_pylist()

    def packed(names: tuple[str, str], sender: int, places: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """One row per receiving place, each column's values as one binary."""
        pa.default_memory_pool().release_unused()  # what earlier groups took
        order = np.argsort(places, kind="stable")
        to, first = np.unique(places[order], return_index=True)
        cut = [[part.tobytes() for part in np.split(c[order], first[1:])] if len(to) else [] for c in columns]
        fields = {names[0]: pa.array(to, pa.int32()), names[1]: pa.array(np.full(len(to), sender), pa.int32())}
        return pa.table(fields | {f"v{i}": pa.array(c, pa.binary()) for i, c in enumerate(cut)})

    def unpacked(table: pa.Table, column: str, kind: str) -> list[np.ndarray]:
        return [np.frombuffer(x, dtype=kind) for x in table.column(column).to_pylist()]

    def short(hashes: np.ndarray) -> np.ndarray:
        """31 bits beside those that choose the place; the lowest bit is left for a flag."""
        return ((hashes >> np.uint64(33)) << np.uint64(1)).astype(np.uint32)

    def places(hashes: np.ndarray) -> np.ndarray:
        return ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(n_places)).astype(np.int32)

    def within(counts: np.ndarray) -> np.ndarray:
        """Place of each word in its own text."""
        return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)

    def send_blocks(keys: tuple, table: pa.Table) -> pa.Table:
        """Every distinct rolling run of the group, flagged if it is a block of the index somewhere."""
        hashes, counts = word_hashes(texts(table))
        runs, starts = windows(hashes, counts, block)
        flagged = (short(runs) | (within(counts)[starts] % block == 0)).astype(np.uint32)
        entries = np.unique((places(runs).astype(np.uint64) << np.uint64(32)) | flagged)
        return packed(("place", "sender"), keys[0].as_py(), (entries >> np.uint64(32)).astype(np.int32), entries.astype(np.uint32))

    def look_up(keys: tuple, table: pa.Table) -> pa.Table:
        """The runs that are blocks in another group, returned to their groups."""
        parts = unpacked(table, "v0", "<u4")
        senders = np.repeat(table.column("sender").to_numpy(), [len(p) for p in parts])
        values = np.concatenate(parts)
        is_block = (values & np.uint32(1)) == 1
        order = np.argsort(values[is_block], kind="stable")
        blocks, first = np.unique(values[is_block][order], return_index=True)
        if not len(blocks):
            return packed(("g", "sender"), keys[0].as_py(), senders[:0], values[:0])
        holders = senders[is_block][order]
        low, high = np.minimum.reduceat(holders, first), np.maximum.reduceat(holders, first)
        wanted = values | np.uint32(1)
        at = np.minimum(np.searchsorted(blocks, wanted), len(blocks) - 1)
        hit = (blocks[at] == wanted) & ((low[at] != senders) | (high[at] != senders))
        return packed(("g", "sender"), keys[0].as_py(), senders[hit], wanted[hit])

    def in_several(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest owner of each value, and whether it has others."""
        order = np.argsort(values, kind="stable")
        distinct, first, back = np.unique(values[order], return_index=True, return_inverse=True)
        least, most = np.empty_like(owners), np.empty_like(owners)
        least[order] = np.minimum.reduceat(owners[order], first)[back]
        most[order] = np.maximum.reduceat(owners[order], first)[back]
        return least, least != most

    def extend(keys: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        """Every distinct whole window around a hit, with the smallest id that has it in this group."""
        hashes, counts = word_hashes(texts(table))
        ids = np.repeat(table.column(key).to_numpy(), counts)
        found, where = np.empty(0, np.uint64), np.empty(0, np.int64)
        runs, starts = windows(hashes, counts, block)
        if len(runs):
            codes = (places(runs).astype(np.uint64) << np.uint64(32)) | short(runs) | np.uint64(1)
            known = [
                (np.uint64(place) << np.uint64(32)) | part.astype(np.uint64)
                for place, part in zip(hits.column("sender").to_pylist(), unpacked(hits, "v0", "<u4"))
            ]
            hit = in_several(runs, ids[starts])[1]
            if known:
                hit |= np.isin(codes, np.concatenate(known))
            found, where = windows(hashes, counts, window)
            # A window is a candidate if a hit starts in its first window - block + 1 words.
            spread_back = covered(len(hashes) + window, starts[hit], window - block + 1)
            near = spread_back[where + window - block] if len(where) else np.empty(0, bool)
            found, where = found[near], where[near]
        order = np.lexsort((ids[where], found))
        found, owners = found[order], ids[where][order]
        first = np.flatnonzero(np.diff(found, prepend=~found[:1]) != 0)
        found, owners = found[first], owners[first]
        return packed(("place", "sender"), keys[0].as_py(), places(found), found, owners)

    def find_earlier(keys: tuple, table: pa.Table) -> pa.Table:
        """The windows that a smaller id of another group holds, returned to their groups."""
        parts = unpacked(table, "v0", "<u8")
        senders = np.repeat(table.column("sender").to_numpy(), [len(p) for p in parts])
        found, owners = np.concatenate(parts), np.concatenate(unpacked(table, "v1", "<i8"))
        late = in_several(found, owners)[0] < owners if len(found) else np.empty(0, bool)
        return packed(("g", "sender"), keys[0].as_py(), senders[late], found[late])

    def cut(keys: tuple, table: pa.Table, earlier: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        data = texts(table)
        hashes, counts = word_hashes(data)
        gone = np.zeros(len(hashes), dtype=bool)
        found, where = windows(hashes, counts, window)
        if len(found):
            ids = np.repeat(table.column(key).to_numpy(), counts)[where]
            late = in_several(found, ids)[0] < ids
            known = unpacked(earlier, "v0", "<u8")
            if known:
                late |= np.isin(found, np.concatenate(known))
            gone = covered(len(hashes), where[late], window)
        ends = np.cumsum(counts)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[ends], prepend=0) if len(ends) else ends
        for i in np.flatnonzero(removed):
            data[i] = without_words(data[i], gone[ends[i] - counts[i] : ends[i]])
        out = table.drop_columns([group, key])
        at = out.column_names.index(text_col)
        out = out.set_column(at, text_col, pa.array(data, pa.binary()).cast(pa.string()))
        return out.append_column(words_col, pa.array(counts, pa.int64())).append_column(removed_col, pa.array(removed, pa.int64()))

    by_group = grouped.groupBy(group)
    sent = "place int, sender int, v0 binary"
    back = "g int, sender int, v0 binary"
    blocks = by_group.applyInArrow(send_blocks, sent)
    hits = blocks.groupBy("place").applyInArrow(look_up, back)
    candidates = by_group.cogroup(hits.groupBy("g")).applyInArrow(extend, sent + ", v1 binary")
    earlier = candidates.groupBy("place").applyInArrow(find_earlier, back)
    schema = kept.withColumn(words_col, F.lit(0).cast("bigint")).withColumn(removed_col, F.lit(0).cast("bigint")).schema
    return by_group.cogroup(earlier.groupBy("g")).applyInArrow(cut, schema)


def without_words(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the flagged words and the white space after each."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True) & ~IS_SPACE[data])
    keep = np.repeat(~gone, np.diff(np.append(starts, len(data))))
    return text[: starts[0]] + data[starts[0] :][keep].tobytes()
