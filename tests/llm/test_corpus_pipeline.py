"""Stages from documents to training sequences, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars int, found string, words string, row string, leak string, key string"
ENGLISH = "the of and to in is that it was for on are with as his they be at one have this from or had by hot but some what there".split()
GERMAN = "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()


def sentence(rng, words, n):
    return " ".join(f"{rng.choice(words)}{rng.choice(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Clean documents, and by name what each stage has to act on."""
    rng = random.Random(11)
    clean = {i: sentence(rng, ENGLISH if i % 2 else GERMAN, rng.randint(60, 200)) for i in range(1, 81)}
    passage, item = sentence(rng, ENGLISH, 60), sentence(rng, ENGLISH, 30)
    return {
        "clean": clean,
        "passage": passage,
        "item": item,
        "copies": {101: clean[1], 102: clean[1], 103: clean[2].upper()},
        "with_passage": {201: sentence(rng, ENGLISH, 80) + " " + passage, 202: passage + " " + sentence(rng, ENGLISH, 90)},
        "with_item": {301: f"{sentence(rng, ENGLISH, 70)} {item} {sentence(rng, ENGLISH, 70)}"},
        "mostly_item": {300: f"{item} indeed"},
        "no_letters": {401: None, 402: "", 403: "12 34 ... 56"},
    }


def documents(spark, texts):
    rows = [(i, t, None if t is None else "en" if i is None or i % 2 else "de", len(t or ""), "f", "w", "r", "l", "k") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def table_dir(spark, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [pair for part in corpus.values() if isinstance(part, dict) for pair in part.items()]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    items = [("q1", corpus["item"]), ("q2", None), ("q3", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def texts_after(spark, stage, docs, table_dir):
    out = stage(spark, docs, table_dir)
    assert out.columns == docs.columns and out.dtypes == docs.dtypes
    rows = out.collect()
    assert all((r["found"], r["words"], r["row"], r["leak"], r["key"]) == ("f", "w", "r", "l", "k") for r in rows)
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_documents_without_a_language_go(spark, corpus, table_dir):
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    kept = texts_after(spark, corpus_pipeline.keep_known_languages, docs, table_dir)
    assert set(kept) == {r["doc_id"] for r in docs.select("doc_id").collect()} - set(corpus["no_letters"])


def test_short_texts_with_a_letter_stay(spark, corpus, table_dir):
    short = {501: "A.", 502: "1 x 2", 503: "Qqxz", 504: "7."}
    unlike_any = {505: "qxzj vkqx " * 10}
    docs = documents(spark, {**corpus["clean"], **short}.items()).union(documents(spark, unlike_any.items()).withColumn("lang", F.lit(None)))
    kept = texts_after(spark, corpus_pipeline.keep_known_languages, docs, table_dir)
    assert set(kept) == {*corpus["clean"], 501, 502, 503}


def test_one_near_duplicate_stays(spark, corpus, table_dir):
    texts = {**corpus["clean"], **corpus["copies"]}
    assert texts_after(spark, corpus_pipeline.drop_near_duplicates, documents(spark, texts.items()), table_dir) == corpus["clean"]


def test_repeated_passages_are_cut_once(spark, corpus, table_dir):
    texts = {**corpus["clean"], **corpus["with_passage"], 900: corpus["passage"]}
    kept = texts_after(spark, corpus_pipeline.cut_repeated_passages, documents(spark, texts.items()), table_dir)
    expected = {**texts, 202: texts[202].removeprefix(corpus["passage"] + " ")}
    del expected[900]
    assert kept == expected


def test_test_items_are_removed(spark, corpus, table_dir):
    texts = {**corpus["clean"], **corpus["with_item"], **corpus["mostly_item"]}
    kept = texts_after(spark, corpus_pipeline.remove_test_items, documents(spark, texts.items()), table_dir)
    assert kept == {**corpus["clean"], 301: texts[301].replace(corpus["item"] + " ", "")}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_take_odd_and_no_rows(spark, corpus, table_dir, stage):
    long = sentence(random.Random(12), ENGLISH, 50_000)
    odd = [(None, None), (None, "and the"), (1, None), (1, ""), (2, " \n"), (3, long), (3, long), *list(corpus["clean"].items())[5:]]
    out = stage(spark, documents(spark, odd), table_dir)
    assert out.columns == documents(spark, []).columns
    assert {r["doc_id"] for r in out.collect()} >= set(list(corpus["clean"])[5:])
    assert stage(spark, documents(spark, []), table_dir).count() == 0


def test_all_stages(spark, corpus, table_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids: dict[int, list[int]] = {}
    for r in corpus_pipeline.run(spark, table_dir).orderBy("doc_id", "start").collect():
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
    assert set(ids) == {*corpus["clean"], *corpus["with_passage"], *corpus["with_item"]}
    for i, text in corpus["clean"].items():
        assert ids[i] == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
