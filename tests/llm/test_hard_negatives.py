"""Hard negatives against a plain comparison of all pairs, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tessera.llm import hard_negatives, queries

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id string"


def by_hand(rows, is_anchor, positives=5, negatives=3):
    whole = []
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((i, [math.floor(256 * float(np.float32(x))) for x in vector], label))
    found = []
    for a, vector, label in whole:
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in whole if i != a)
            for p_score, p, _ in [s for s in scored if s[2] == label][:positives]:
                fits = [(s, i) for s, i, other in scored if other != label and 50 * -p_score <= 100 * -s <= 95 * -p_score]
                found += [(a, p, rank, i, -p_score, -s) for rank, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(found)


def made_up(rng, n, size):
    """Vectors around a few centres, with copies and odd ones."""
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = [(i, [0.4 * c + 0.1 * rng.gauss(0, 1) for c in rng.choice(centres)], rng.randrange(4)) for i in range(1, n)]
    rows += [(n + i, rows[0][1], i % 3) for i in range(40)]
    odd = [None, [], [0.0] * size, [None] + [0.1] * (size - 1), [math.nan] * size, [math.inf] * size, rows[3][1][:2]]
    rows += [(2000 + 10 * i, v, 1) for i, v in enumerate(odd)]
    return rows + [(3000, rows[1][1], None), (None, rows[1][1], 1), (-10, rows[2][1], 2)]


@pytest.mark.parametrize("size", [3, 64])
def test_all_hard_negatives_are_found(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rows = made_up(random.Random(size), 400, size)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), "vec_id % 10 = 0")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = by_hand(rows, lambda i: i % 10 == 0)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_intervals_hold_the_scores_and_drop_most_pairs(spark):
    rng = np.random.default_rng(1)
    data = [(i, v.tolist(), 0) for i, v in enumerate(rng.standard_normal((300, 64)) * rng.choice([0.1, 1, 30], (300, 1)))]
    coded = hard_negatives.encode(spark.createDataFrame(data, "id long, items array<double>, label int").select("id", "label", "items"), 64)
    part = hard_negatives.Part(coded.toArrow())
    low, high = part.intervals(part.vectors.astype(float), hard_negatives.rotation(64))
    scores = part.vectors @ part.vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    lengths = np.sqrt(np.diag(scores))
    assert (high < 0.6 * lengths * lengths[:, None]).mean() > 0.8


def test_empty_tables_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, "vec_id % 10 = 0").count() == 0
    rows = spark.createDataFrame([(1, [1.0], 1, "", ""), (2, [1.0], 2, "", "")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows, "vec_id % 10 = 0").count() == 0


def test_mined_embeddings(spark, tmp_path):
    rows = [(i, v, label) for i, v, label in made_up(random.Random(8), 300, 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    moved = [(i, v, (label + 1) % 10 if i is not None and label is not None and i % 7 == 0 else label) for i, v, label in rows]
    found = queries.hard_negative_triples(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == by_hand(moved, lambda i: i % 50 == 0)
