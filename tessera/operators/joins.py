"""Joins declared as data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinSpec:
    """One left join of a declared join list.

    ``on`` maps a base (left) column to the right side's column. ``columns``
    maps right-side columns to output names; it may be empty, in which case
    the join still multiplies rows on repeated right keys but adds no column.
    """

    right: DataFrame
    alias: str
    on: dict[str, str]
    columns: dict[str, str] = field(default_factory=dict)


def join_from_config(base: DataFrame, specs: Sequence[JoinSpec], base_columns: Sequence[Column | str]) -> DataFrame:
    """Left-join ``base`` to each declared side in turn and select the outputs.

    NULL keys match nothing; an unmatched side contributes NULLs; a repeated
    right key repeats the base row. The output is ``base_columns`` followed
    by the declared right-side columns in declaration order.
    """
    b = base.alias("_base")
    selected: list[Column] = [
        (F.col(f"_base.{c}") if isinstance(c, str) else c) for c in base_columns
    ]

    def step(acc: DataFrame, spec: JoinSpec) -> DataFrame:
        needed = list(dict.fromkeys([*spec.on.values(), *spec.columns.keys()]))
        right = spec.right.select(*needed).alias(spec.alias)
        cond = reduce(
            lambda x, y: x & y,
            [F.col(f"_base.{left}") == F.col(f"{spec.alias}.{r}") for left, r in spec.on.items()],
        )
        return acc.join(right, cond, "left")

    joined = reduce(step, specs, b)
    for spec in specs:
        selected.extend(F.col(f"{spec.alias}.{src}").alias(dst) for src, dst in spec.columns.items())
    return joined.select(*selected)
