"""From raw documents to training sequences, stage by stage.

Each stage is a function of (spark, docs, table_dir) and works on what the one
before it kept. All but the last return the columns of ``docs``. Columns other
than ``doc_id``, ``text``, ``lang`` and ``n_chars`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id, packing, simhash, substring_dedup
from tessera.llm.frames import unused_name
from tessera.llm.queries import held_out, tokenizer_path
from tessera.session import scratch_dir

#: Least share of a text's n-grams that its language must have.
LEAST_SCORE = 0.2
#: Letters from which on a text has enough n-grams for its score to count.
JUDGED_LETTERS = 20


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents without letters and those that hardly resemble any learned language.

    Languages are learned from the rows of ``docs`` that have one; without any
    there is nothing to keep. Null and empty texts go. Texts of a few letters
    have too few n-grams to be judged and stay.
    """
    known = language_id.learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = unused_name(docs, "found")
    judged = docs.withColumn(found, language_id.identify(known, F.col("text"), spark))
    short = F.regexp_count("text", F.lit(r"\p{L}")) < JUDGED_LETTERS
    resembles = (F.col(f"{found}.score") >= LEAST_SCORE) | short
    return judged.filter((F.col(f"{found}.lang") != language_id.UNDETERMINED) & resembles).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents with SimHash fingerprints at most 4 bits apart."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id has; documents of which nothing is left are dropped."""
    words, removed = unused_name(docs, "words"), unused_name(docs, "removed")
    cut = substring_dedup.drop_repeated_passages(docs, words_col=words, removed_col=removed)
    left = cut.filter((F.col(removed) == 0) | (F.col(removed) < F.col(words)))
    return _measured(left.drop(words, removed)).select(docs.columns)


def remove_test_items(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` table; documents that are mostly such passages are dropped."""
    items = spark.read.parquet(f"{table_dir.rstrip('/')}/benchmark.parquet")
    return _measured(decontamination.remove_leaks(docs, items)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens, one row per piece with its token ids."""
    return packing.pack(docs, tokenizer_path(), with_ids=True)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is one, brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", remove_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{table_dir.rstrip('/')}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, table_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
