"""Repeated passages against a brute-force version, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from tessera.llm.substring_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, _group int"


def brute_force(rows, window):
    """(words, removed, kept words) per row."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), w in zip(rows, words):
        for i in range(len(w) - window + 1):
            run = tuple(w[i : i + window])
            first[run] = min(first.get(run, 2**63), 2**63 - 1 if doc_id is None else doc_id)
    out = []
    for (doc_id, _), w in zip(rows, words):
        own = 2**63 - 1 if doc_id is None else doc_id
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < own:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return out


def check(spark, rows, window):
    df = spark.createDataFrame([(i, t, "other", 7) for i, t in rows], SCHEMA)
    got = drop_repeated_passages(df, window=window).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2], r[3])
    actual = sorted(((r["doc_id"], r["n_words"], r["n_removed"], re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in got), key=key)
    expected = sorted(((i, *b) for (i, _), b in zip(rows, brute_force(rows, window))), key=key)
    assert actual == expected
    assert all(r["_group"] == 7 for r in got)
    return got


def test_random_texts(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 40))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices("uvwxyz€é", k=rng.randint(0, 20))) for _ in range(rng.randint(0, 5))]
        rows.append((i * 7 - 40, rng.choice([" ", "\n", "\t "]).join(parts)))
    got = check(spark, rows, 13)
    assert any(r["n_removed"] for r in got) and any(r["n_words"] and not r["n_removed"] for r in got)
    check(spark, rows, 4)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    long = " ".join(f"x{i % 5000}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n "), (4, text), (5, text), (5, text), (None, text), (None, text), (6, "w1 w2"), (7, "a b " + text + " end"), (8, long), (9, "start " + long)]
    got = {(r["doc_id"], r["text"]): r for r in check(spark, rows, 13)}
    assert (7, "a b end") in got


def test_no_rows(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
