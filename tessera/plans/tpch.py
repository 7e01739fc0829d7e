"""Relational lookups and summaries over an order-entry (TPC-H style) schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def calendar_date(df: DataFrame, col: str):
    """The calendar date of a date or timestamp column, independent of the session time zone.

    An instant (TIMESTAMP) is read on the UTC calendar; zone-less values and
    dates keep their own calendar date.
    """
    if isinstance(df.schema[col].dataType, T.TimestampType):
        days = F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int")
        return F.date_from_unix_date(days)
    return F.col(col).cast("date")


def order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: first and latest order date and number of orders.

    Orders are aggregated per customer before the join, so the join is
    customer-sized; customers without orders keep NULL dates and 0.
    """
    per_customer = orders.groupBy(F.col("o_custkey").alias("customer_id")).agg(
        F.min(calendar_date(orders, "o_orderdate")).alias("first_order_date"),
        F.max(calendar_date(orders, "o_orderdate")).alias("most_recent_order_date"),
        F.count(F.lit(1)).alias("number_of_orders"),
    )
    return customers.select(F.col("c_custkey").alias("customer_id"), F.col("c_name").alias("customer_name")).join(
        per_customer, "customer_id", "left"
    ).select(
        "customer_id",
        "customer_name",
        "first_order_date",
        "most_recent_order_date",
        F.coalesce("number_of_orders", F.lit(0)).alias("number_of_orders"),
    )


def customer_order_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order summary of every customer."""
    return order_summary(_table(spark, table_dir, "customer"), _table(spark, table_dir, "orders"))


def nation_region_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nations with their region names, sorted by region then nation (NULLs last)."""
    nation = _table(spark, table_dir, "nation")
    region = _table(spark, table_dir, "region")
    return (
        nation.join(region, nation.n_regionkey == region.r_regionkey, "inner")
        .select("n_nationkey", "n_name", "r_name")
        .orderBy(F.asc_nulls_last("r_name"), F.asc_nulls_last("n_name"))
    )


def market_segment_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Customers per market segment, largest first (NULL is its own segment)."""
    return (
        _table(spark, table_dir, "customer")
        .groupBy("c_mktsegment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc_nulls_last("c_mktsegment"))
    )


def customers_per_nation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Customers per nation, nations without customers included with 0."""
    counts = (
        _table(spark, table_dir, "customer")
        .groupBy(F.col("c_nationkey").alias("n_nationkey"))
        .agg(F.count("c_custkey").alias("customers"))
    )
    nation = _table(spark, table_dir, "nation").select("n_nationkey", "n_name")
    return nation.join(counts, "n_nationkey", "left").select(
        "n_nationkey", "n_name", F.coalesce("customers", F.lit(0)).alias("customers")
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT o_custkey, min(CAST(o_orderdate AS DATE)) AS f, max(CAST(o_orderdate AS DATE)) AS l, count(*) AS n
           FROM orders GROUP BY o_custkey)
SELECT c_custkey AS customer_id, c_name AS customer_name, o.f AS first_order_date, o.l AS most_recent_order_date,
       coalesce(o.n, 0) AS number_of_orders
FROM customer LEFT JOIN o ON o.o_custkey = customer.c_custkey"""

NATION_REGION_LOOKUP_SQL = """
SELECT n_nationkey, n_name, r_name FROM nation JOIN region ON n_regionkey = r_regionkey
ORDER BY r_name NULLS LAST, n_name NULLS LAST"""

MARKET_SEGMENT_COUNTS_SQL = """
SELECT c_mktsegment, count(*) AS customers FROM customer GROUP BY c_mktsegment
ORDER BY customers DESC, c_mktsegment NULLS LAST"""

CUSTOMERS_PER_NATION_SQL = """
WITH c AS (SELECT c_nationkey, count(c_custkey) AS n FROM customer GROUP BY c_nationkey)
SELECT n_nationkey, n_name, coalesce(c.n, 0) AS customers FROM nation LEFT JOIN c ON n_nationkey = c.c_nationkey"""
