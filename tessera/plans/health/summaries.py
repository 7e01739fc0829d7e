"""Dashboard summaries: small stored rows that answer the headline measures under any slicers.

There is one row per month, payor and encounter class, with exact sums and a
sketch of the distinct patients. Sums add up and sketches merge, so any choice
of months, payors and classes is answered without reading an encounter again,
and a patient seen in several of them counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICERS = ("month", "payor_id", "encounter_class")
SUMS = ("total_claim_cost", "payer_coverage", "patient_responsibility")
#: Size of a sketch as a power of two; its estimates have a standard error of 0.8 %.
SKETCH_SIZE = 14


def summarise_encounters(encounters: DataFrame) -> DataFrame:
    """The summaries of silver encounters; NULL is a month, payor or class like any other."""
    month = F.trunc("start_time", "month").alias("month")
    # Numbers, as sketches pass over empty text.
    patients = F.hll_sketch_agg(F.when(F.col("patient_id").isNotNull(), F.xxhash64("patient_id")), F.lit(SKETCH_SIZE))
    return encounters.groupBy(month, *SLICERS[1:]).agg(F.count("*").alias("encounters"), patients.alias("patients"), *[F.sum(c).alias(c) for c in SUMS])


def _measures(summaries: DataFrame) -> list:
    kinds = dict(summaries.dtypes)
    sums = [F.sum(c).cast(kinds[c]).alias(c) for c in SUMS]
    patients = F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("patients")
    return [F.coalesce(F.sum("encounters"), F.lit(0)).alias("encounters"), patients, *sums]


def measures_for(
    summaries: DataFrame,
    months: Sequence | None = None,
    payors: Sequence[str | None] | None = None,
    classes: Sequence[str | None] | None = None,
) -> DataFrame:
    """The measures over all rows that fit every slicer: a list of values (None being one), or None for all."""
    for name, chosen in zip(SLICERS, (months, payors, classes)):
        if chosen is not None:
            fits = F.col(name).isin([v for v in chosen if v is not None])
            summaries = summaries.filter(F.when(F.col(name).isNull(), None in chosen).otherwise(fits))
    return summaries.agg(*_measures(summaries))


def dashboard_cube(summaries: DataFrame) -> DataFrame:
    """The measures for each combination of one value per slicer, or all its values (``any_…`` is true and the slicer NULL)."""
    opened = [F.grouping(c).cast("boolean").alias(name) for c, name in zip(SLICERS, ("any_month", "any_payor", "any_class"))]
    whole = summaries.cube(*SLICERS).agg(*opened, *_measures(summaries))
    # Without any encounter there is nothing to report, not even in all.
    return whole.filter("encounters > 0").select("any_month", "any_payor", "any_class", *SLICERS, "encounters", "patients", *SUMS)
