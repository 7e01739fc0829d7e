"""Connected components of a graph given as links, without holding it in one place.

Alternates two steps until nothing changes: every node tells its larger
neighbours, then its smaller ones, about the smallest node it knows. Each step
is a grouped minimum and a join, so a node with very many links is reduced
before it is shuffled and its join can be split.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_dir


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links (node, smallest known node) for each node's larger or smaller neighbours."""
    if larger:
        sided = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sided = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sided.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    told = sided.join(smallest, "a")
    if larger:
        return told.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return told.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest).filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``: bigint).

    Nodes linked only to themselves may be left out. No links give no rows.
    """
    spark = links.sparkSession
    folder = scratch_dir(spark, "components")
    current = links.select("a", "b").filter("a != b").distinct()
    seen = None
    for step in count():
        current.write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        current = _toward_smallest(_toward_smallest(current, larger=True), larger=False)
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())
