"""Jobs that apply the text operators to whole tables, with their production parameters.

Each has the form ``job(spark, table_dir) -> DataFrame``; ``table_dir`` holds
``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, hard_negatives, html_text, language_id, licenses, packing, ranked_search, sharding, simhash, substring_dedup, url_filter, web_archive
from tessera.llm.compression_quality import rate_compression
from tessera.session import scratch_dir

#: (host and start of path, verdict) of the crawl.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: What the names of unwanted hosts have: some words anywhere, those that are also parts of harmless ones only on their own.
UNWANTED_NAMES = r"casino|gambling|jackpot|porn|viagra|(?<!\p{L})(?:ads|adult|bets?|betting|escorts?|pills?|poker|sex|spam|xxx)(?!\p{L})"
#: Phrases that give a license, with its label.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Start of the crawl; pages were fetched in order of their ids, one a second.
CRAWL_START = "2024-01-01T00:00:00Z"
SHARDS = 8
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: how many of its words lie in passages of test items, and of which items."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, table_dir, "benchmark"))
    hit = F.aggregate("leak.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "leak.n_words",
        hit.alias("n_hit"),
        F.size("leak.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leak.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("leak.spans") > 0).alias("contaminated"),
    )


def _joined_words(text: Column) -> Column:
    """The words of a text joined by single spaces."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: words in all, words in passages that an earlier document has, and a digest of the rest."""
    cut = substring_dedup.drop_repeated_passages(_table(spark, table_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(_joined_words(F.col("text")).cast("binary"), 256).alias("kept_sha256"))


def archived_captures(spark: SparkSession, table_dir: str) -> DataFrame:
    """All pages written to WARC archives and indexed from there, in order of URL key and time."""
    start = F.unix_timestamp(F.lit(CRAWL_START).cast("timestamp"))
    pages = _table(spark, table_dir, "pages").select("page_id", "url", "html")
    pages = pages.withColumn("captured_at", F.timestamp_seconds(start + F.coalesce("page_id", F.lit(0))))
    folder = scratch_dir(spark, "archives")
    web_archive.write_archives(pages, folder)
    return web_archive.capture_index(spark, folder).withColumnRenamed("id", "page_id")


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its group of near duplicates."""
    return simhash.near_duplicate_groups(_table(spark, table_dir, "documents"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, table_dir, "pages"))


def compression_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: counts of words and repeats, and whether it passes the base and compression rules."""
    return rate_compression(_table(spark, table_dir, "documents"))


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits best and whether the URL is allowed; without a rule, unwanted hosts are blocked."""
    pages = _table(spark, table_dir, "pages")
    # Only the unwanted hosts reach the driver, each once.
    blocked = url_filter.hosts_named(pages, UNWANTED_NAMES).toArrow().column("host").to_pylist()
    return url_filter.judge_urls(pages, URL_RULES, blocked)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning (a third of them)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: the language of its text, as learned from the labelled documents that are not held out."""
    docs = _table(spark, table_dir, "documents")
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    known = language_id.learn_languages(docs.filter(~out))
    found = docs.select("doc_id", out.alias("held_out"), language_id.identify(known, F.col("text"), spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens, similar ones side by side."""
    return packing.pack(_table(spark, table_dir, "documents"), tokenizer_path())


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: its shard of eight by a stable hash of its id, and its shard once there are nine."""
    placed = sharding.assign_shards(_table(spark, table_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def license_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: the licenses that its text states, by phrases alone and with whole license sentences.

    ``score`` is 1 where a phrase stands, else the greatest share of a license sentence that one block of the text holds, or 0.
    """
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, LICENSE_PHRASES)
    starts = F.transform("license.phrases", lambda p: p["start"])
    said = F.transform("license.phrases", lambda p: p["label"])
    held = F.transform("license.blocks", lambda b: b["label"])
    return found.select(
        "doc_id",
        "license.n_words",
        F.size(starts).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(said)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(said, held)), ",").alias("labels"),
        F.when(F.size(said) > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("license.blocks", lambda b: b["containment"])), F.lit(0.0))).alias("score"),
    )


def ranked_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 50 documents that match each test item best, by weighted terms."""
    return ranked_search.rank_documents(_table(spark, table_dir, "documents"), _table(spark, table_dir, "benchmark"))


def hard_negative_triples(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every fiftieth vector and its positives: the hardest negatives. Every seventh vector takes the next label first, as wrong labels do."""
    vectors = _table(spark, table_dir, "embeddings").select("vec_id", "embedding", "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label), "vec_id % 50 = 0")
