"""tessera: warehouse and lake ELT on Apache Spark.

Loads delimited and JSON files (or queries them where they landed), flattens
nested documents, refines raw landing tables through bronze, silver and gold
layers with safe casts, keyed upserts and type-2 history, builds star schemas
and wide tables from declared joins, checks data quality and computes
dashboard measures. Everything is expressed with the DataFrame API and Spark
SQL so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
