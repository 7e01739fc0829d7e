"""Social posts: JSON post documents shredded and flattened into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parse import parse_post_date
from tessera.sources.documents import allow_repeated_names, array_at, array_length, flatten, integer_at, parse_document, text_at


def _posts(spark: SparkSession, table_dir: str) -> DataFrame:
    raw = spark.read.parquet(f"{table_dir.rstrip('/')}/post_docs.parquet")
    allow_repeated_names(spark)
    return raw.select(parse_document("raw_status").alias("doc"))


def hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag element: author name, post id and tag text as stored."""
    flat = flatten(posts, "doc", "$.entities.hashtags", "tag")
    return flat.select(
        text_at("doc", "$.user.name").alias("user_name"),
        integer_at("doc", "$.id").alias("post_id"),
        text_at("tag", "$.text").alias("hashtag"),
    )


def urls(posts: DataFrame) -> DataFrame:
    """One row per linked URL element: author name, post id and display URL."""
    flat = flatten(posts, "doc", "$.entities.urls", "url")
    return flat.select(
        text_at("doc", "$.user.name").alias("user_name"),
        integer_at("doc", "$.id").alias("post_id"),
        text_at("url", "$.display_url").alias("url_used"),
    )


def post_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts normalized to one row per hashtag."""
    return hashtags(_posts(spark, table_dir))


def post_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts normalized to one row per linked URL."""
    return urls(_posts(spark, table_dir))


def hashtag_trends(posts: DataFrame) -> DataFrame:
    """Per month and hashtag: how many posts carry it, its rank in the month and its posts in the month before.

    Letters count in lower case. A hashtag counts once a post; posts without a date don't count.
    """
    tags = F.transform(array_at("doc", "$.entities.hashtags"), lambda tag: F.lower(text_at(tag, "$.text")))
    month = F.trunc(parse_post_date(text_at("doc", "$.created_at")), "month")
    used = posts.select(month.alias("month"), F.explode(F.array_distinct(tags)).alias("hashtag")).filter("month IS NOT NULL AND hashtag IS NOT NULL")
    counts = used.groupBy("month", "hashtag").agg(F.count("*").alias("posts"))
    # Ranks follow from how many hashtags have each number of posts, which is a short list even in a busy month.
    more = Window.partitionBy("month").orderBy(F.desc("posts")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("month", "posts").agg(F.count("*").alias("tags"))
    ranks = ranks.select("month", "posts", (1 + F.coalesce(F.sum("tags").over(more), F.lit(0))).alias("rank"))
    before = counts.select(F.add_months("month", 1).alias("month"), "hashtag", F.col("posts").alias("before"))
    joined = counts.join(ranks, ["month", "posts"]).join(before, ["month", "hashtag"], "left")
    return joined.select("month", "hashtag", "posts", "rank", F.coalesce("before", F.lit(0)).alias("previous_posts"))


def posts_by_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts with a first hashtag, their creation date and that tag, sorted by date."""
    posts = _posts(spark, table_dir)
    first_tag = text_at("doc", "$.entities.hashtags[0].text")
    return (
        posts.filter(first_tag.isNotNull())
        .select(
            integer_at("doc", "$.id").alias("post_id"),
            parse_post_date(text_at("doc", "$.created_at")).alias("created_date"),
            first_tag.alias("first_hashtag"),
        )
        .orderBy(F.asc_nulls_last("created_date"))
    )


def posts_shredded(spark: SparkSession, table_dir: str) -> DataFrame:
    """Post documents as a typed table of their main fields."""
    return _posts(spark, table_dir).select(
        integer_at("doc", "$.id").alias("post_id"),
        text_at("doc", "$.id_str").alias("id_str"),
        text_at("doc", "$.created_at").alias("created_at"),
        text_at("doc", "$.text").alias("body_text"),
        text_at("doc", "$.user.name").alias("user_name"),
        text_at("doc", "$.user.screen_name").alias("screen_name"),
        array_length("doc", "$.entities.hashtags").cast("int").alias("hashtag_count"),
        array_length("doc", "$.entities.urls").cast("int").alias("url_count"),
    )


POST_HASHTAGS_SQL = """
SELECT json_extract_string(raw_status, '$.user.name') AS user_name,
       CAST(json_extract(raw_status, '$.id') AS BIGINT) AS post_id,
       json_extract_string(h, '$.text') AS hashtag
FROM (SELECT raw_status, unnest(json_extract(raw_status, '$.entities.hashtags[*]')) AS h FROM post_docs)"""

POST_URLS_SQL = """
SELECT json_extract_string(raw_status, '$.user.name') AS user_name,
       CAST(json_extract(raw_status, '$.id') AS BIGINT) AS post_id,
       json_extract_string(u, '$.display_url') AS url_used
FROM (SELECT raw_status, unnest(json_extract(raw_status, '$.entities.urls[*]')) AS u FROM post_docs)"""

POSTS_SHREDDED_SQL = """
SELECT CASE WHEN json_type(json_extract(raw_status, '$.id')) IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(raw_status, '$.id') AS BIGINT) END AS post_id,
       json_extract_string(raw_status, '$.id_str') AS id_str,
       json_extract_string(raw_status, '$.created_at') AS created_at,
       json_extract_string(raw_status, '$.text') AS body_text,
       json_extract_string(raw_status, '$.user.name') AS user_name,
       json_extract_string(raw_status, '$.user.screen_name') AS screen_name,
       CAST(coalesce(json_array_length(json_extract(raw_status, '$.entities.hashtags')), 0) AS INTEGER) AS hashtag_count,
       CAST(coalesce(json_array_length(json_extract(raw_status, '$.entities.urls')), 0) AS INTEGER) AS url_count
FROM post_docs"""

POSTS_BY_DATE_SQL = """
SELECT CAST(json_extract(raw_status, '$.id') AS BIGINT) AS post_id,
       CAST(try_strptime(regexp_replace(json_extract_string(raw_status, '$.created_at'),
            '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) [0-9:]{8} [+-][0-9]{4} ([0-9]{4})$', '\\3 \\1 \\2'),
            '%Y %b %d') AS DATE) AS created_date,
       json_extract_string(raw_status, '$.entities.hashtags[0].text') AS first_hashtag
FROM post_docs
WHERE json_extract_string(raw_status, '$.entities.hashtags[0].text') IS NOT NULL
ORDER BY created_date NULLS LAST"""
