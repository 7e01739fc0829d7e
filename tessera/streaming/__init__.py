"""Structured Streaming jobs: incremental merges and counts over landing folders."""

#: Without this, Spark's file source passes over files a week older than the newest it has seen.
ANY_AGE = "36500d"
