"""Dashboard measures over the star schema.

Each measure is one aggregate over fact rows, sometimes after a join to a
dimension. Aggregates combine partially on the map side, so a dominant
group (a large hospital, a common class) does not land whole in one task.
Ratios are ratios of exact decimal sums, computed after the sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def _with_total_share(grouped: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add ``count / sum(count)`` using a one-row total joined on a constant key."""
    total = grouped.agg(F.sum(count_col).alias("_total")).withColumn("_k", F.lit(1))
    return (
        grouped.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .withColumn(share_col, _ratio(F.col(count_col), F.col("_total")))
        .drop("_k", "_total")
    )


def kpi_overview(fact: DataFrame) -> DataFrame:
    """Encounters, distinct patients, total claim cost and average cost per encounter."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_distinct("patient_id").alias("total_patients"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
    )
    return agg.select(
        "total_encounters",
        "total_patients",
        "total_claim_cost",
        F.when(F.col("total_encounters") > 0, _ratio(F.col("total_claim_cost"), F.col("total_encounters"))).alias(
            "avg_cost_per_encounter"
        ),
    )


def encounters_by_class(fact: DataFrame) -> DataFrame:
    """Encounter count and share of all encounters per class (NULL is a class)."""
    grouped = fact.groupBy("encounter_class").agg(F.count(F.lit(1)).alias("encounter_count"))
    return _with_total_share(grouped, "encounter_count", "share")


def encounters_over_time(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Encounters per calendar year and month; unmatched date keys form the NULL row."""
    calendar = dim_date.select("date_key", "year", "month_number")
    return (
        fact.select("date_key")
        .join(calendar, "date_key", "left")
        .groupBy("year", "month_number")
        .agg(F.count(F.lit(1)).alias("encounter_count"))
    )


def _by_payor(fact: DataFrame, payors: DataFrame) -> DataFrame:
    return fact.join(payors.select("payor_id", "payor_name"), "payor_id", "left")


def cost_by_payor(fact: DataFrame, payors: DataFrame) -> DataFrame:
    """Total claim cost per (payor_id, payor_name)."""
    return _by_payor(fact, payors).groupBy("payor_id", "payor_name").agg(
        F.sum("total_claim_cost").alias("total_claim_cost")
    )


def coverage_by_class(fact: DataFrame) -> DataFrame:
    """Payer coverage and patient responsibility per encounter class."""
    return fact.groupBy("encounter_class").agg(
        F.sum("payer_coverage").alias("total_payer_coverage"),
        F.sum("patient_responsibility").alias("total_patient_responsibility"),
    )


def coverage_by_payor(fact: DataFrame, payors: DataFrame) -> DataFrame:
    """Payer coverage and patient responsibility per (payor_id, payor_name)."""
    return _by_payor(fact, payors).groupBy("payor_id", "payor_name").agg(
        F.sum("payer_coverage").alias("total_payer_coverage"),
        F.sum("patient_responsibility").alias("total_patient_responsibility"),
    )


def kpi_cost(fact: DataFrame) -> DataFrame:
    """Total cost, coverage and responsibility, and responsibility as a ratio of sums."""
    agg = fact.agg(
        F.sum("total_claim_cost").alias("total_claim_cost"),
        F.sum("payer_coverage").alias("total_payer_coverage"),
        F.sum("patient_responsibility").alias("total_patient_responsibility"),
    )
    return agg.withColumn(
        "responsibility_pct",
        F.when(F.col("total_claim_cost") != 0, _ratio(F.col("total_patient_responsibility"), F.col("total_claim_cost"))),
    )


def patients_by_age_band(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients and their summed responsibility per age band.

    The fact is reduced to one cost per patient before it meets the
    patient dimension, so the join is patient-sized rather than fact-sized.
    """
    cost = fact.groupBy("patient_id").agg(F.sum("patient_responsibility").alias("cost"))
    pairs = patients.select("patient_id", "age_band").distinct()
    return (
        pairs.join(cost, "patient_id", "left")
        .groupBy("age_band")
        .agg(F.count_distinct("patient_id").alias("patient_count"), F.sum("cost").alias("patient_cost"))
    )


def revenue_by_hospital(organizations: DataFrame) -> DataFrame:
    """Average revenue per hospital name over dimension rows (not weighted by encounters)."""
    return organizations.groupBy("hospital_name").agg(
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"),
        F.count(F.lit(1)).alias("organization_count"),
    )


def sliced_measures(
    fact: DataFrame,
    dim_date: DataFrame,
    payors: DataFrame,
    year: int,
    month_number: int,
    payor_names: Sequence[str],
) -> DataFrame:
    """Headline measures with a month slicer and a payor slicer applied through the dimensions.

    Slicers become semi-joins against filtered dimensions, so a fact row is
    counted at most once however many dimension rows match it.
    """
    days = dim_date.filter((F.col("year") == year) & (F.col("month_number") == month_number)).select("date_key")
    chosen = payors.filter(F.col("payor_name").isin(list(payor_names))).select("payor_id")
    if "month_key" in fact.columns:
        # A fact stored by month: the month slicer reads only that month's folder.
        fact = fact.filter(F.col("month_key") == year * 100 + month_number)
    sliced = fact.join(days, "date_key", "left_semi").join(chosen, "payor_id", "left_semi")
    return sliced.agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
        F.sum("payer_coverage").alias("total_payer_coverage"),
    )


def approx_patients_by_month(encounters: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct patients per calendar month of encounter start (HyperLogLog++)."""
    return (
        encounters.filter(F.col("start_time").isNotNull())
        .groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"))
        .agg(F.approx_count_distinct("patient_id", relative_error).cast("double").alias("distinct_patients"))
    )


def encounters_by_hospital(fact: DataFrame, organizations: DataFrame) -> DataFrame:
    """Encounters, claim cost and average duration per hospital.

    The fact is aggregated per organization_id first (map-side combine, so a
    hospital with a large share of encounters is reduced before the shuffle);
    only then are the small per-organization rows joined to the dimension.
    """
    per_org = fact.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
        F.avg(F.col("duration_minutes").cast("double")).alias("avg_duration_minutes"),
    )
    names = organizations.select("organization_id", "hospital_name")
    return per_org.join(names, "organization_id", "left").select(
        "organization_id", "hospital_name", "encounters", "total_claim_cost", "avg_duration_minutes"
    )


def outstanding_claims_by_status(claims: DataFrame) -> DataFrame:
    """Claims, outstanding claims and the outstanding share per claim status (as stored)."""
    return claims.groupBy("claim_status").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if("is_outstanding").cast("bigint").alias("outstanding"),
    ).withColumn("outstanding_share", _ratio(F.col("outstanding"), F.col("claims")))
