"""Silver layer: conformed healthcare entities.

Silver drops personal and free-text columns, builds composite keys, derives
age, patient responsibility and duration, and keeps encounters and
medications current by keyed upsert (one row per key, the latest version
winning). The other silver tables are rebuilt in full each run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.calendar import minutes_crossed, years_crossed
from tessera.functions.text import composite_key
from tessera.operators.dedup import latest_by_key

AS_OF = dt.date(2025, 1, 1)

AGE_BANDS = [(18, "0-17"), (35, "18-34"), (50, "35-49"), (65, "50-64")]
AGE_BAND_OTHER = "65+"


def age_at(birth: Column, death: Column, as_of: dt.date) -> Column:
    """Calendar years crossed from birth to death, or to ``as_of`` while alive."""
    return years_crossed(birth, F.coalesce(death, F.lit(as_of)))


def age_band(age: Column) -> Column:
    """First band whose upper bound exceeds the age; NULL falls through to '65+'."""
    expr = None
    for bound, label in AGE_BANDS:
        expr = F.when(age < bound, label) if expr is None else expr.when(age < bound, label)
    return expr.otherwise(AGE_BAND_OTHER)


def silver_patients(bronze: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Patients without ssn, address, zip and insurer, with age and age band.

    Every bronze row is kept (versions and repeats included).
    """
    with_age = bronze.withColumn("age", age_at(F.col("birth_date"), F.col("death_date"), as_of))
    return with_age.select(
        "patient_id",
        "birth_date",
        "death_date",
        "first_name",
        "last_name",
        "gender",
        "race",
        "ethnicity",
        "city",
        "state",
        "updated_at",
        "age",
        age_band(F.col("age")).alias("age_band"),
    )


#: Which encounter record wins when an id repeats: latest stop, then the
#: highest claim cost, then the highest coverage (NULL lowest throughout).
ENCOUNTER_ORDER = ["stop_time", "total_claim_cost", "payer_coverage"]
ENCOUNTER_COLUMNS = [
    "encounter_id",
    "start_time",
    "stop_time",
    "patient_id",
    "organization_id",
    "provider_id",
    "payor_id",
    "encounter_class",
    "base_encounter_cost",
    "total_claim_cost",
    "payer_coverage",
]


def conform_encounters(bronze: DataFrame) -> DataFrame:
    """Encounter rows in silver shape (before deduplication)."""
    return bronze.select(*ENCOUNTER_COLUMNS).select(
        "*",
        (F.col("total_claim_cost") - F.col("payer_coverage")).alias("patient_responsibility"),
        minutes_crossed("start_time", "stop_time").alias("duration_minutes"),
    )


def latest_encounters(bronze: DataFrame) -> DataFrame:
    """One silver row per non-null encounter_id: the winning record."""
    return latest_by_key(conform_encounters(bronze), "encounter_id", ENCOUNTER_ORDER)


#: Which medication row wins for a repeated key: latest start, latest stop, highest total.
MEDICATION_ORDER = ["start_time", "stop_time", "total_cost"]


def conform_medications(bronze: DataFrame) -> DataFrame:
    """Medication rows with the built key patient-encounter-code (before deduplication)."""
    return bronze.select(
        composite_key("patient_id", "encounter_id", "medication_code").alias("medication_id"),
        "patient_id",
        "encounter_id",
        "medication_code",
        "medication_description",
        "start_time",
        "stop_time",
        "base_cost",
        "payer_coverage",
        "dispenses",
        "total_cost",
    )


def latest_medications(bronze: DataFrame) -> DataFrame:
    """One row per non-null medication_id; rows with a NULL key are all kept."""
    return latest_by_key(conform_medications(bronze), "medication_id", MEDICATION_ORDER, keep_null_keys=True)


def silver_conditions(bronze: DataFrame) -> DataFrame:
    """Conditions with the built key patient-encounter-code; repeats kept."""
    return bronze.select(
        composite_key("patient_id", "encounter_id", "condition_code").alias("condition_id"),
        "patient_id",
        "encounter_id",
        "condition_code",
        "condition_description",
        "onset_date",
        "resolution_date",
    )


def silver_procedures(bronze: DataFrame) -> DataFrame:
    """Procedures with the built key patient-encounter-code; repeats kept."""
    return bronze.select(
        composite_key("patient_id", "encounter_id", "procedure_code").alias("procedure_id"),
        "patient_id",
        "encounter_id",
        "procedure_code",
        "procedure_description",
        "start_time",
        "stop_time",
        "base_cost",
    )


def silver_claims(bronze: DataFrame) -> DataFrame:
    """Claims with ``is_outstanding`` = an outstanding date exists, whatever the status."""
    return bronze.select(
        "claim_id",
        "patient_id",
        "provider_id",
        "claim_status",
        "service_date",
        "outstanding_date",
        F.col("outstanding_date").isNotNull().alias("is_outstanding"),
    )


def silver_providers(bronze: DataFrame) -> DataFrame:
    """Providers without gender, address and zip."""
    return bronze.select("provider_id", "organization_id", "doctor_name", "specialty", "city", "state")


def silver_organizations(bronze: DataFrame) -> DataFrame:
    """Organizations without address, zip and phone."""
    return bronze.select("organization_id", "hospital_name", "city", "state", "revenue")


def silver_payors(bronze: DataFrame) -> DataFrame:
    """Payors without address, zip and phone."""
    return bronze.select("payor_id", "payor_name", "city", "state")
