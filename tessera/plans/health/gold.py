"""Gold layer: star schema (fact and dimensions) and the one wide table.

Dimensions are selections of silver; nothing is deduplicated, so a repeated
source key gives repeated dimension rows (and the data tests report it).
The fact and the wide table are left joins declared as configuration: a
missing dimension row keeps the encounter, and a repeated dimension key
repeats it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.calendar import date_key, day_abbrev, day_of_week_sunday0, month_abbrev
from tessera.operators.joins import JoinSpec, join_from_config
from tessera.plans.health.silver import AS_OF, age_at, age_band

#: The date dimension stops after this many days from the first date.
DATE_DIMENSION_MAX_DAYS = 3660


def month_key(date_key):
    """yyyymm of a yyyymmdd date key (NULL stays NULL)."""
    return (date_key / 100).cast("int")


def dim_patients(silver_patients: DataFrame) -> DataFrame:
    """All patients, active or not, without names, dates or personal identifiers."""
    return silver_patients.select("patient_id", "gender", "race", "ethnicity", "age", "age_band", "city", "state")


def dim_providers(silver_providers: DataFrame) -> DataFrame:
    """All providers, without organization."""
    return silver_providers.select("provider_id", "doctor_name", "specialty", "city", "state")


def dim_organizations(silver_organizations: DataFrame) -> DataFrame:
    """All hospitals, with revenue."""
    return silver_organizations.select("organization_id", "hospital_name", "city", "state", "revenue")


def dim_payors(silver_payors: DataFrame) -> DataFrame:
    """All payors."""
    return silver_payors.select("payor_id", "payor_name", "city", "state")


def date_dimension(df: DataFrame, col: str, max_days: int | None = DATE_DIMENSION_MAX_DAYS) -> DataFrame:
    """One row per day from the first to the last date of ``col``, without gaps.

    At most ``max_days`` rows (``None`` lifts the cap); no rows when every
    value is NULL. The bounds are one aggregate row; the days are generated
    from it with ``sequence``, so no data is collected to the driver.
    """
    bounds = df.agg(F.min(F.col(col)).cast("date").alias("lo"), F.max(F.col(col)).cast("date").alias("hi"))
    hi = F.col("hi")
    if max_days is not None:
        hi = F.least(hi, F.date_add(F.col("lo"), max_days - 1))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence(F.col("lo"), hi)).alias("d"))
    d = F.col("d")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        month_abbrev(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        day_of_week_sunday0(d).alias("day_of_week"),
        day_abbrev(d).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def fact_encounters(
    encounters: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    organizations: DataFrame,
    payors: DataFrame,
) -> DataFrame:
    """Encounter fact: four dimension keys, a date key and five measures.

    Each dimension is left-joined on its key without adding a column, so an
    orphan key stays and a repeated dimension key repeats the encounter.
    """
    specs = [
        JoinSpec(patients, "p", {"patient_id": "patient_id"}),
        JoinSpec(providers, "pr", {"provider_id": "provider_id"}),
        JoinSpec(organizations, "o", {"organization_id": "organization_id"}),
        JoinSpec(payors, "py", {"payor_id": "payor_id"}),
    ]
    base_cols = [
        "encounter_id",
        "patient_id",
        "provider_id",
        "organization_id",
        "payor_id",
        date_key(F.col("_base.start_time")).alias("date_key"),
        "encounter_class",
        "base_encounter_cost",
        "total_claim_cost",
        "payer_coverage",
        "patient_responsibility",
        "duration_minutes",
    ]
    return join_from_config(encounters, specs, base_cols)


def obt_encounters(
    encounters: DataFrame,
    silver_patients: DataFrame,
    silver_providers: DataFrame,
    silver_organizations: DataFrame,
    silver_payors: DataFrame,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """One wide row per encounter and matching patient, provider, hospital and payor rows."""
    patients = silver_patients.select(
        "patient_id", "gender", "race", "ethnicity", "city", "state", "birth_date", "death_date"
    ).withColumn("age", age_at(F.col("birth_date"), F.col("death_date"), as_of))
    patients = patients.withColumn("age_band", age_band(F.col("age")))
    specs = [
        JoinSpec(
            patients,
            "p",
            {"patient_id": "patient_id"},
            {
                "gender": "patient_gender",
                "race": "patient_race",
                "ethnicity": "patient_ethnicity",
                "age": "age",
                "age_band": "age_band",
                "city": "patient_city",
                "state": "patient_state",
            },
        ),
        JoinSpec(silver_providers, "pr", {"provider_id": "provider_id"}, {"doctor_name": "doctor_name", "specialty": "specialty"}),
        JoinSpec(
            silver_organizations,
            "o",
            {"organization_id": "organization_id"},
            {"hospital_name": "hospital_name", "city": "org_city", "state": "org_state"},
        ),
        JoinSpec(silver_payors, "py", {"payor_id": "payor_id"}, {"payor_name": "payor_name"}),
    ]
    base_cols = [
        "encounter_id",
        "start_time",
        "stop_time",
        "encounter_class",
        "base_encounter_cost",
        "total_claim_cost",
        "payer_coverage",
        "patient_responsibility",
        "duration_minutes",
        "patient_id",
        "provider_id",
        "organization_id",
        "payor_id",
    ]
    return join_from_config(encounters, specs, base_cols)
