"""One row per key, chosen by an ordering.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering columns and whose trailing fields are the rest of the row. Unlike a
``row_number`` window, this aggregates partially on the map side, so a key
that holds a large share of all rows is reduced to one row per map task before
the shuffle, and no task ever holds a whole key group.
Struct ordering puts NULL below any value, which gives "NULL lowest".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[Column | str],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` values.

    ``order_by`` lists columns (or expressions) compared in turn, greatest
    wins, NULL lowest. Rows still tied are broken by the remaining columns,
    so the result is deterministic. Rows with a NULL key are dropped, or all
    kept unchanged when ``keep_null_keys`` is true. Column order is preserved.
    """
    keys = _as_list(key)
    columns = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    rest = [c for c in columns if c not in keys]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    packed = F.struct(ordering.alias("_order"), *[F.col(c) for c in rest]).alias("_best")

    any_null_key = F.lit(False)
    for k in keys:
        any_null_key = any_null_key | F.col(k).isNull()

    keyed = df.filter(~any_null_key)
    best = keyed.groupBy(*keys).agg(F.max(packed).alias("_best"))
    result = best.select(*keys, *[F.col("_best")[c].alias(c) for c in rest]).select(*columns)
    if keep_null_keys:
        result = result.unionByName(df.filter(any_null_key))
    return result


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows collapsed to one (a hash aggregate with map-side combine)."""
    return df.dropDuplicates()
