"""Ranked lexical search over posting lists that are blocked by similarity.

Documents are ordered by a sketch of their terms, so that similar ones are
neighbours, and cut into segments. Within a segment, the posting list of each
term is cut into blocks of neighbours, and a block keeps, for every term, the
greatest impact that any of its documents has (the coordinatewise maximum). The
dot product of a query with that summary is an upper bound for all documents of
the block: a block is skipped only if its bound is below the score of the k-th
best document found so far. Results are therefore exact.

An index is a table with one row per block, and one per segment for the ids of
its documents. It covers the terms of a given set
of queries, as others cannot add to their scores.

The score of a document is the sum over a query's terms, once each, of
``weight * impact`` in whole numbers; see :func:`term_weight` and
:func:`impacts_of`. Terms are runs of digits, letters and non-ASCII characters,
with A-Z in lower case.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import read_through
from tessera.session import scratch_dir

#: Documents of a block. Lists of fewer documents have no summaries and are always read.
BLOCK = 512
#: Postings of a segment.
SEGMENT = 1 << 18
#: Words of the queries that are answered together.
QUERY_WORDS = 1_000_000
#: Bits of the sketch by which documents are ordered.
SKETCH = 32

_SPLIT = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
#: What the row with a segment's ids has in place of a term.
ID_ROW = -1
VECTOR_SCHEMA = "id bigint, n bigint, terms array<int>, counts array<int>"
INDEX_SCHEMA = (
    "segment bigint, term int, places array<int>, ids array<bigint>, impacts array<int>, summary_terms array<int>, summary array<int>"
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, with repeats."""
    return text.translate(_SPLIT).split() if text else []


def term_weight(df: int, n_docs: int) -> int:
    """Weight of a term that ``df`` of ``n_docs`` documents have."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def impacts_of(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document of ``lengths`` terms that has it ``counts`` times, before its weight."""
    norm = 50 + 50 * lengths * n_docs // max(n_terms, 1)
    return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


def _lists(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array, and the length of each list."""
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)


def _to_lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, kind))


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of runs given by their starts and lengths, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def term_vectors(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per document: its number of terms, and which of the ``vocabulary`` it has how often."""
    number = {term: i for i, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read_through(batches):
            sizes, lengths, terms, counts = [], [], [], []
            for text in batch.column(1):
                found = Counter(terms_of(text.as_py()))
                held = sorted((number[t], found[t]) for t in found.keys() & number.keys())
                sizes.append(found.total())
                lengths.append(len(held))
                terms += [t for t, _ in held]
                counts += [c for _, c in held]
            columns = [batch.column(0), pa.array(sizes, pa.int64()), _to_lists(terms, lengths, pa.int32()), _to_lists(counts, lengths, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary"))
    return rows.filter("id IS NOT NULL").mapInArrow(count, VECTOR_SCHEMA)


def _summaries(vectors: np.ndarray, terms: np.ndarray, impacts: np.ndarray, block: np.ndarray, places: np.ndarray, n_blocks: int, width: int):
    """(block, term, greatest impact) over the vectors of each block's documents; ``vectors`` has where each document's terms start.

    ``block`` ascends and has a block for each of ``places``. Blocks are taken a few at a time, which bounds the memory.
    """
    at_once = max(1, min((1 << 21) // width, (1 << 20) * n_blocks // int((vectors[places + 1] - vectors[places]).sum() + 1)))
    for first in range(0, n_blocks, at_once):
        a, b = np.searchsorted(block, [first, first + at_once])
        docs = places[a:b]
        lengths = vectors[docs + 1] - vectors[docs]
        held = _gather(vectors[docs], lengths)
        most = np.zeros(at_once * width, dtype=np.int32)
        np.maximum.at(most, np.repeat(block[a:b] - first, lengths) * width + terms[held], impacts[held])
        cells = np.flatnonzero(most)
        yield (first + cells // width).astype(np.int32), (cells % width).astype(np.int32), most[cells]


def blocked_lists(ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, impacts: np.ndarray, width: int, segment: int) -> pa.RecordBatch:
    """The blocks of one segment, whose documents come in order of similarity; see ``INDEX_SCHEMA``."""
    vectors = np.concatenate([[0], np.cumsum(lengths)])
    order = np.argsort(terms, kind="stable")
    places, of = np.repeat(np.arange(len(ids)), lengths)[order], terms[order]
    # A block starts with each term and after every BLOCK documents of its list.
    run_starts = np.flatnonzero(np.diff(of, prepend=-1))
    run_lengths = np.diff(np.append(run_starts, len(of)))
    starts = np.flatnonzero((np.arange(len(of)) - np.repeat(run_starts, run_lengths)) % BLOCK == 0)
    sizes = np.diff(np.append(starts, len(of)))
    long_list = np.repeat(run_lengths >= BLOCK, run_lengths)
    summarised = np.flatnonzero(long_list[starts])
    block = np.repeat(np.arange(len(summarised)), sizes[summarised])
    parts = list(_summaries(vectors, terms, impacts, block, places[long_list], len(summarised), width))
    owner, held, most = (np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int32) for i in range(3))
    summary_sizes = np.zeros(len(starts), dtype=np.int64)
    summary_sizes[summarised] = np.bincount(owner, minlength=len(summarised))
    # The last row has the ids.
    sizes, summary_sizes, no_ids = np.append(sizes, 0), np.append(summary_sizes, 0), np.zeros(len(starts) + 1, np.int64)
    no_ids[-1] = len(ids)
    columns = [
        pa.array(np.full(len(sizes), segment), pa.int64()),
        pa.array(np.append(of[starts], ID_ROW), pa.int32()),
        _to_lists(places, sizes, pa.int32()),
        _to_lists(ids, no_ids, pa.int64()),
        _to_lists(impacts[order], sizes, pa.int32()),
        _to_lists(held, summary_sizes, pa.int32()),
        _to_lists(most, summary_sizes, pa.int32()),
    ]
    names = ["segment", "term", "places", "ids", "impacts", "summary_terms", "summary"]
    return pa.RecordBatch.from_arrays(columns, names=names)


def build_index(vectors: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """The blocks of all posting lists of ``vectors``, as :func:`term_vectors` gives them."""
    width = len(weights)
    signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (width, SKETCH)) * weights[:, None].astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds impacts in place of counts, and which side of some random planes through the origin a document lies on."""
        for whole in read_through(batches):
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                terms, lengths = _lists(batch, "terms")
                counts, _ = _lists(batch, "counts")
                impacts = impacts_of(counts.astype(np.int64), np.repeat(batch.column("n").to_numpy(), lengths), n_docs, n_terms)
                sums = np.add.reduceat(signs[terms] * impacts[:, None].astype(np.float32), np.cumsum(lengths) - lengths)
                key = (sums > 0) @ (1 << np.arange(SKETCH, dtype=np.int64))
                columns = [batch.column("id"), batch.column("terms"), _to_lists(impacts, lengths, pa.int32()), pa.array(key, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "terms", "impacts", "sketch"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Collects neighbours until a segment is full."""
        segment, held, size = TaskContext.get().partitionId() << 32, [], 0

        def blocks() -> pa.RecordBatch:
            terms, impacts = (np.concatenate([_lists(b, name)[0] for b in held]) for name in ("terms", "impacts"))
            lengths = np.concatenate([_lists(b, "terms")[1] for b in held])
            return blocked_lists(np.concatenate([b.column("id").to_numpy() for b in held]), lengths, terms, impacts, width, segment)

        for whole in read_through(batches):
            for first in range(0, whole.num_rows, 1000):
                held.append(whole.slice(first, 1000))
                size += len(held[-1].column("terms").flatten())
                if size >= SEGMENT:
                    yield blocks()
                    segment, held, size = segment + 1, [], 0
        if held:
            yield blocks()

    sketched = vectors.filter("size(terms) > 0").mapInArrow(sketch, "id bigint, terms array<int>, impacts array<int>, sketch bigint")
    near = sketched.repartitionByRange("sketch", "id").sortWithinPartitions("sketch", "id")
    return near.select("id", "terms", "impacts").mapInArrow(cut, INDEX_SCHEMA)


class Segment:
    """The blocks of one segment, ready for queries."""

    def __init__(self, blocks: pa.Table, width: int):
        blocks = blocks.combine_chunks().sort_by("term").to_batches()[0]
        self.terms = blocks.column("term").to_numpy()
        self.places, self.sizes = _lists(blocks, "places")
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.summary_terms, self.summary_sizes = _lists(blocks, "summary_terms")
        self.summary, _ = _lists(blocks, "summary")
        self.summary_starts = np.cumsum(self.summary_sizes) - self.summary_sizes
        self.ids, _ = _lists(blocks, "ids")
        # The vectors of the documents, from the lists that they stand in.
        order = np.argsort(self.places, kind="stable")
        self.vector_terms = np.repeat(self.terms, self.sizes)[order]
        self.vector_impacts = _lists(blocks, "impacts")[0][order].astype(np.int64)
        self.lengths = np.bincount(self.places, minlength=len(self.ids))
        self.vectors = np.cumsum(self.lengths) - self.lengths
        self.weights = np.zeros(width, dtype=np.int64)

    def _dot(self, starts: np.ndarray, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Dot products of the current query with vectors given as runs, none of them empty."""
        held = _gather(starts, lengths)
        return np.add.reduceat(self.weights[terms[held]] * values[held], np.cumsum(lengths) - lengths) if len(held) else np.empty(0, np.int64)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents of the segment with a score above 0, ties by id."""
        self.weights[terms] = weights
        blocks = np.flatnonzero(np.isin(self.terms, terms))
        bounds = np.full(len(blocks), np.iinfo(np.int64).max)
        known = self.summary_sizes[blocks] > 0
        bounds[known] = self._dot(self.summary_starts[blocks[known]], self.summary_sizes[blocks[known]], self.summary_terms, self.summary)
        order = np.argsort(-bounds, kind="stable")
        blocks, bounds = blocks[order], bounds[order]
        seen = np.zeros(len(self.ids), dtype=bool)
        ids, scores, floor, read = np.empty(0, np.int64), np.empty(0, np.int64), 1, 0
        while read < len(blocks) and bounds[read] >= floor:
            # The most promising blocks first, then twice as many each time.
            some = blocks[read : max(2 * read, 4)]
            some = some[bounds[read : read + len(some)] >= floor]
            read += len(some)
            docs = np.unique(self.places[_gather(self.starts[some], self.sizes[some])])
            docs = docs[~seen[docs]]
            seen[docs] = True
            ids = np.concatenate([ids, self.ids[docs]])
            scores = np.concatenate([scores, self._dot(self.vectors[docs], self.lengths[docs], self.vector_terms, self.vector_impacts)])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            if len(ids) == k:
                floor = max(1, scores[-1])
        self.weights[terms] = 0
        return ids[scores > 0], scores[scores > 0]


def search(index: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, k: int) -> DataFrame:
    """Columns ``query``, ``id`` and ``score``: at least the k best documents of every query, given as (number, terms)."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = Segment(pa.Table.from_batches(batches), len(weights))
        for first in range(0, len(queries), 1000):
            some = queries[first : first + 1000]
            ids, scores = zip(*(segment.best(terms, weights[terms], k) for _, terms in some))
            numbers = np.repeat([number for number, _ in some], [len(i) for i in ids])
            columns = [pa.array(numbers, pa.int32()), pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(scores), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "score"])

    return index.groupBy("segment").applyInArrow(answer, "query int, id bigint, score bigint")


def _answer(docs: DataFrame, items: DataFrame, k: int, id_col: str, text_col: str, item_col: str) -> DataFrame:
    """:func:`rank_documents` for items whose words are few enough for one index."""
    spark = docs.sparkSession
    asked: dict[int | None, set[bytes]] = {}
    for row in items.collect():  # at most about QUERY_WORDS words
        asked.setdefault(row["item"], set()).update(terms_of(row["text"]))
    vocabulary = sorted(set().union(*asked.values()))
    number = {term: i for i, term in enumerate(vocabulary)}
    folder = scratch_dir(spark, "ranked-search")
    term_vectors(docs, vocabulary, id_col, text_col).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = {r["term"]: r["df"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()}
    weights = np.array([term_weight(df.get(i, 0), n_docs) for i in range(len(vocabulary))], dtype=np.int64)
    build_index(vectors, weights, n_docs, n_terms).write.parquet(f"{folder}/index")
    names = list(asked)
    queries = [(i, np.array(sorted(number[t] for t in asked[name]), dtype=np.int64)) for i, name in enumerate(names)]
    found = search(spark.read.parquet(f"{folder}/index"), [q for q in queries if len(q[1])], weights, k)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    named = spark.createDataFrame(list(enumerate(names)), f"query int, {item_col} bigint")
    return ranked.join(F.broadcast(named), "query").select(item_col, "rank", F.col("id").alias(id_col), "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: item, ``rank`` from 1, id, ``score``; equal scores by id.

    Ids are whole numbers. Documents without an id take no part; null and empty
    texts have no terms and are never found. Rows of ``docs`` with equal ids
    are documents of their own, while the texts of items with equal ids (null
    too) are one query together. Items without terms, and items that no
    document shares a term with, have no rows. Texts may be of any length, and
    other columns are not looked at.

    Items are answered in parts of about ``QUERY_WORDS`` words, each with an index of its own.
    """
    asked = items.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    words = asked.agg(F.sum(F.size(F.split(F.col("text").cast("string"), r"\W+")))).first()[0] or 0
    parts = 1 + int(words) // QUERY_WORDS
    part = F.pmod(F.xxhash64("item"), F.lit(parts))
    answers = [_answer(docs, asked.filter(part == i), k, id_col, text_col, item_col) for i in range(parts)]
    whole = answers[0]
    for answer in answers[1:]:
        whole = whole.unionByName(answer)
    return whole
