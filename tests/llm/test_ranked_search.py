"""Ranked search against a plain scan of all documents, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import queries, ranked_search

DOCS = "doc_id long, text string, score string, rank string, query int"
ITEMS = "item_id long, text string, rank int"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in asked.items():
        scores = []
        for doc, c in counted:
            m = 100 - 50 + (50 * c.total() * n_docs) // max(n_terms, 1)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in words & c.keys()}
            scores.append((-sum(w * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items()), doc))
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return rows


def made_up(rng, n_docs):
    """Texts in two vocabularies of very unequal words, with copies and odd ones."""
    docs = []
    for i in range(n_docs):
        bag = [f"{'ab'[i % 2]}{int(1.5 ** rng.uniform(0, 14))}" for _ in range(rng.choice([2, 20, 60]))]
        docs.append((i * 3 - 50, " ".join([*bag, "The", "end"])))
    docs += [(10_000 + i, docs[0][1]) for i in range(150)]
    return docs + [(20_000, None), (20_001, ""), (20_002, "..."), (20_003, "Ünder ünder K. a1-b1_A1"), (5, docs[1][1]), (5, docs[1][1]), (None, "a1")]


@pytest.mark.parametrize("k", [1, 7, 50])
def test_best_documents_are_found(spark, monkeypatch, k):
    monkeypatch.setattr(ranked_search, "SEGMENT", 3000)
    monkeypatch.setattr(ranked_search, "BLOCK", 16)
    rng = random.Random(3)
    docs = made_up(rng, 600)
    items = [(i, " ".join(t.split()[:25])) for i, t in docs[:12]] + [(900, "the END"), (901, "Ünder nowhere"), (902, None), (903, "nowhere"), (None, "a1"), (0, "b2 b3"), (0, "b2 b4")]
    found = ranked_search.rank_documents(
        spark.createDataFrame([(i, t, "x", "y", 1) for i, t in docs], DOCS), spark.createDataFrame([(i, t, 9) for i, t in items], ITEMS), k
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(by_hand(docs, items, k), key=key)


def test_blocks_below_the_bound_are_not_read(monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 10)
    import numpy as np
    import pyarrow as pa

    # 200 documents share term 0; the ten that stand first in order of similarity also have term 1.
    lengths = np.array([2] * 10 + [1] * 190)
    terms = np.concatenate([[0, 1] * 10, [0] * 190])
    blocks = ranked_search.blocked_lists(np.arange(200), lengths, terms, np.full(len(terms), 5), 2, 0)
    segment = ranked_search.Segment(pa.Table.from_batches([blocks]), 2)
    read = []
    dot = segment._dot
    segment._dot = lambda starts, *rest: read.append(len(starts)) or dot(starts, *rest)
    ids, scores = segment.best(np.array([0, 1]), np.array([1, 10]), 5)
    assert ids.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [55] * 5
    assert sum(read[1:]) < 50  # documents scored; the first call is for the bounds


def test_parts_of_many_queries_agree_with_one(spark, monkeypatch):
    docs, items = made_up(random.Random(4), 60), [(i, f"a{i} b{i} end") for i in range(20)]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "QUERY_WORDS", 25)
    assert sorted(map(tuple, ranked_search.rank_documents(*frames, 5).collect())) == sorted(by_hand(docs, items, 5))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert ranked_search.rank_documents(docs, items).count() == 0
    assert ranked_search.rank_documents(spark.createDataFrame([(1, "a", "", "", 1)], DOCS), items.limit(0)).count() == 0


def test_ranked_benchmark_items(spark, tmp_path):
    docs, items = made_up(random.Random(6), 80), [(7, "a1 a2 end"), (8, "b1")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, queries.ranked_documents(spark, str(tmp_path)).collect())) == by_hand(docs, items, 50)
