"""License statements against a plain search of every block, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import licenses, queries

PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc", "by the by": "twice", "...": "nothing"}
TEMPLATES = {"short": ["free of any charge"], "long": ["the software may be used by any person free of charge, as it is"], "none": ["- -"]}
SCHEMA = "doc_id long, text string, license string, words string, start long"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, containment):
    found, places, blocks = words(text), [], set()
    for phrase, label in PHRASES.items():
        sought = words(phrase)
        places += [(label, i) for i in range(len(found)) if sought and found[i : i + len(sought)] == sought]
    for label, group in TEMPLATES.items():
        for template in map(words, group):
            for start in range(0, len(found), len(template) or 1):
                block = found[start : start + 2 * len(template)]
                share = len(set(template) & set(block)) / len(set(template)) if template else 0
                if template and share >= containment:
                    blocks.add((label, start, min(start + 2 * len(template), len(found)), round(share, 9)))
    return len(found), sorted(places), blocks


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_every_block_and_phrase_is_found(spark, containment):
    rng = random.Random(5)
    bag = words(" ".join([*PHRASES, *TEMPLATES["long"], *TEMPLATES["short"]])) + ["größe", "x1", "Ünder", "K"]
    texts = [" ".join(rng.choices(bag, k=rng.choice([1, 5, 30, 200]))) for _ in range(150)]
    texts += [None, "", "...", "MIT", "Released under the MIT-License.", "by the by the by", "free\nof any\n# charge", texts[0], " ".join(texts)]
    rows = [(i, t, "old", "w", 7) for i, t in enumerate(texts)] + [(None, "CC BY-NC", "old", "w", 7)]
    result = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA), PHRASES, TEMPLATES, containment).collect()
    assert len(result) == len(rows)
    for row in result:
        got = row["license"]
        n, places, blocks = by_hand(row["text"], containment)
        assert (row["words"], row["start"], got["n_words"]) == ("w", 7, n)
        assert sorted((p["label"], p["start"]) for p in got["phrases"]) == places
        assert {(b["label"], b["start"], b["end"], round(b["containment"], 9)) for b in got["blocks"]} == blocks


def test_no_texts_and_nothing_sought(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert licenses.find_licenses(empty, PHRASES, TEMPLATES).count() == 0
    one = spark.createDataFrame([(1, "a b", "", "", 0)], SCHEMA)
    assert licenses.find_licenses(one, {}, {}).first()["license"].asDict() == {"n_words": 2, "phrases": [], "blocks": []}


def test_labels_of_documents(spark, tmp_path):
    texts = {
        1: "Released under the MIT License. Also under the MIT license",
        2: "This work is licensed under the GNU General Public License,\nversion 3.",
        3: "license version of the general work",
        4: None,
        5: "CC BY-NC. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files,"
        " to deal in the software without restriction",
    }
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.license_labels(spark, str(tmp_path)).collect()}
    assert got[1] == (10, 2, 1, 6, "mit", "mit", 1.0)
    assert got[2] == (12, 0, None, None, "", "gpl", 1.0)
    assert got[3] == (6, 0, None, None, "", "", 0.0)
    assert got[4] == (0, 0, None, None, "", "", 0.0)
    assert got[5][1:] == (1, 0, 0, "cc-by-nc", "cc-by-nc,mit", 1.0)
