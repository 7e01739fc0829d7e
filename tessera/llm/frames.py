"""Small helpers for DataFrames whose other columns are not known, and for their batches in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def unused_name(df: DataFrame, base: str) -> str:
    """``base`` with as many leading underscores as no column of ``df`` has, in any case."""
    taken = {c.lower() for c in df.columns}
    name = f"_{base}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def read_through(batches: Iterator) -> Iterator:
    """The batches of a task; after the last, memory that Arrow keeps for later ones is given back, as idle workers live on."""
    yield from batches
    pa.default_memory_pool().release_unused()
