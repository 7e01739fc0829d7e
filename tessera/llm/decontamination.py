"""Removal of benchmark passages from training texts.

The normalised words of all test items form one generalised suffix automaton:
the smallest machine that accepts every run of words of any item. Training
words stream through it, which gives the longest run of item words that ends
at each word. Runs of ``window`` words or more, and items shorter than that
which occur whole, are hits.

The test items may be many: they are cut into parts of a bounded number of
words, each with an automaton of its own, which a task builds and writes to the
shared folder. Executors fetch the parts as files and hold one at a time; the
documents are read once.
"""

from __future__ import annotations

import os
import pickle
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import read_through, unused_name
from tessera.session import scratch_dir

#: Words of an item that count as a leak.
WINDOW = 10
#: Words of test items per automaton; a word takes up to about a kilobyte.
PART_WORDS = 200_000
#: Bytes of an automaton per stored row.
PIECE_BYTES = 1 << 22
#: Share of leaked words above which a document is dropped whole.
MAX_COVERAGE = 0.5

# Digits, lower-case a-z and all bytes of non-ASCII characters are kept.
_NORMAL = bytes(
    c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256)
)
#: A normalised word, as a regular expression on the text.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def normal_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters a-z and non-ASCII characters, A-Z in lower case."""
    return text.translate(_NORMAL).split() if text else []


class SuffixAutomaton:
    """Generalised suffix automaton over the words of (name, words) items."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.length, self.link = [0], [-1]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        n = len(self.next)
        #: Names of the items that have the state's run of ``window`` words, or of whole shorter items by length.
        self.names: list[dict[int, set]] = [{} for _ in range(n)]
        for name, words in items:
            for length, state in self._ends(words):
                self.names[state].setdefault(length, set()).add(name)
        #: The state itself or the nearest suffix of it that has names, else -1.
        self.named = [-1] * n
        for state in sorted(range(n), key=self.length.__getitem__):
            parent = self.link[state]
            self.named[state] = state if self.names[state] else self.named[parent] if parent >= 0 else -1

    def _new(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for ``state``'s longest run followed by ``word``, split off if it shares one with longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _ends(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(length, state) of each window of an item, or of the whole item if it is shorter."""
        size, state = min(self.window, len(words)), 0
        for i, word in enumerate(words):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i >= size - 1:
                yield size, state

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged [start, end) spans of hit words, and the names of the items that have them."""
        edges, link, length, named = self.next, self.link, self.length, self.named
        spans: list[list[int]] = []
        found: set = set()
        state = run = 0
        for i, word in enumerate(words):
            to = edges[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = edges[state].get(word)
            if to is None:
                continue
            state = to
            run += 1
            at = named[state]
            while at >= 0:
                for size, names in self.names[at].items():
                    if size <= run:
                        found |= names
                        start = i + 1 - size
                        while spans and start <= spans[-1][1]:
                            start = min(start, spans.pop()[0])
                        spans.append([start, i + 1])
                at = link[at]
                at = named[at] if at >= 0 else -1
        return spans, found


def _automata(items: DataFrame, id_col: str, text_col: str, window: int, part_words: int) -> list[tuple[str, str]]:
    """(file, part) of each automaton, built by tasks of its own; executors know the files by name. None without words."""
    spark = items.sparkSession
    total = items.select(F.sum(F.regexp_count(F.col(text_col).cast("string"), F.lit(_WORD)))).first()[0] or 0
    # Tasks get three quarters of a part on average, so that few have to start a second one.
    tasks = 1 + 4 * total // (3 * part_words)
    dealt = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).repartition(tasks)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for batch in batches:
            for name, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = normal_words(text)
                part.append((name, words))
                size += len(words)
                if size >= part_words:
                    yield from _stored(SuffixAutomaton(part, window))
                    part, size = [], 0
        if size:
            yield from _stored(SuffixAutomaton(part, window))

    folder = scratch_dir(spark, "test-items")
    dealt.mapInArrow(build, "part string, piece binary").write.parquet(folder)
    parts = spark.read.parquet(folder).select(F.input_file_name(), "part").distinct().collect()  # one row per automaton
    for path in {path for path, _ in parts}:
        spark.sparkContext.addFile(path)
    return sorted((os.path.basename(path), part) for path, part in parts)


def _stored(automaton: SuffixAutomaton) -> Iterator[pa.RecordBatch]:
    """Rows of a name for the automaton and a piece of it."""
    part, data = uuid.uuid4().hex, pickle.dumps(automaton)
    for at in range(0, len(data), PIECE_BYTES):
        yield pa.RecordBatch.from_pydict({"part": [part], "piece": [data[at : at + PIECE_BYTES]]})


def _loaded(file: str, part: str) -> SuffixAutomaton:
    rows = pq.read_table(SparkFiles.get(file), columns=["piece"], filters=[("part", "==", part)], partitioning=None)
    return pickle.loads(b"".join(rows.column("piece").to_pylist()))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    part_words: int = PART_WORDS,
    with_rest: bool = False,
) -> DataFrame:
    """All columns of ``docs`` plus ``leak``: n_words, spans (word indexes, end excluded), items (ids as sorted text).

    With ``with_rest`` it also has rest, the text without the spans; null if there are none.
    An existing column ``leak`` is replaced. Null and empty texts have no
    words and no leaks; items without words never match. Repeated items count
    once; an item without an id leaks but is not listed.
    """
    parts = _automata(items, item_id_col, item_text_col, window, part_words)
    kept = docs.drop("leak")
    kind = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>" + (",rest:string>" if with_rest else ">")

    @F.pandas_udf(kind)
    def leak(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        loaded: list = [None, SuffixAutomaton([], window)]
        for batch in read_through(texts):
            counts = [0] * len(batch)
            spans: list[list] = [[] for _ in counts]
            names: list[set] = [set() for _ in counts]
            for part in parts or [None]:
                if loaded[0] != part:
                    loaded[:] = None, None
                    loaded[:] = part, _loaded(*part)
                # Words are split again for each part: those of a whole batch take ten times its size.
                for i, text in enumerate(batch):
                    words = normal_words(text)
                    counts[i] = len(words)
                    more, found = loaded[1].scan(words)
                    if more:
                        spans[i] = merged(spans[i] + more)
                        names[i] |= found
            columns = {
                "n_words": counts,
                "spans": [[{"start": a, "end": b} for a, b in s] for s in spans],
                "items": [sorted(n - {None}) for n in names],
            }
            if with_rest:
                columns["rest"] = pd.Series([without_spans(t, s) if s else None for t, s in zip(batch, spans)], dtype=object)
            yield pd.DataFrame(columns)

    # Else a later filter on the result would run the scan a second time.
    leak = leak.asNondeterministic()
    return kept.withColumn("leak", leak(F.col(text_col).cast("binary")))


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, those that touch joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def remove_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", max_coverage: float = MAX_COVERAGE, **options) -> DataFrame:
    """``docs`` with leaked passages cut from the texts; documents of which more than ``max_coverage`` leaked are dropped.

    A cut reaches from the first leaked word to the next kept one. Documents
    without leaks keep their text as it is.
    """
    found = find_leaks(docs.withColumnRenamed("leak", hidden := unused_name(docs, "leak")), items, text_col=text_col, with_rest=True, **options)
    hit = F.aggregate("leak.spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    kept = found.filter(hit <= F.col("leak.n_words") * F.lit(float(max_coverage)))
    # The scan cuts the texts too: a second function would keep another Python process per task, with memory of its own.
    text = F.when(F.size("leak.spans") > 0, F.col("leak.rest")).otherwise(F.col(text_col))
    return kept.withColumn(text_col, text).drop("leak").withColumnRenamed(hidden, "leak")


def without_spans(text: bytes | None, spans) -> str | None:
    if text is None or not len(spans):
        return None if text is None else text.decode()
    normal = text.translate(_NORMAL)
    starts = [0] if normal[:1] not in (b"", b" ") else []
    at = normal.find(b" ")
    while at >= 0:
        if normal[at + 1 : at + 2] not in (b"", b" "):
            starts.append(at + 1)
        at = normal.find(b" ", at + 1)
    starts.append(len(text))
    parts, kept_from = [], 0
    for start, end in spans:
        parts.append(text[kept_from : starts[start]])
        kept_from = starts[end]
    return (b"".join(parts) + text[kept_from:]).decode()
