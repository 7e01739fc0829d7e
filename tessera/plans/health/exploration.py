"""Ad hoc analyses over the healthcare models: lists, bridges, distinct counts, text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import sum_of_three
from tessera.functions.text import split_terms, title_case
from tessera.operators.dedup import latest_by_key
from tessera.plans.health.duckdb_sql import ALL_BRONZE, SILVER_CTES
from tessera.plans.health.bronze import bronze_view
from tessera.plans.health.models import HealthModels


def ordered_code_list(df: DataFrame, key: str, code: str, sep: str = ", ") -> DataFrame:
    """Per key, its non-null codes (repeats kept) sorted by code point and joined.

    Codes are first counted per (key, code), so each key's group holds one
    entry per distinct code rather than one per row; the list is rebuilt from
    the counts. A key with only NULL codes gets a NULL list and count 0.
    """
    counted = df.groupBy(key, code).agg(F.count(F.lit(1)).alias("_n"))
    per_key = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col(code).isNotNull(), F.struct(F.col(code).alias("c"), F.col("_n").alias("n"))))).alias("_codes")
    )
    expanded = F.flatten(F.transform("_codes", lambda s: F.array_repeat(s["c"], s["n"].cast("int"))))
    return per_key.select(
        key,
        F.when(F.size("_codes") > 0, F.array_join(expanded, sep)).alias("condition_codes"),
        F.aggregate("_codes", F.lit(0).cast("bigint"), lambda acc, s: acc + s["n"]).alias("condition_count"),
    )


def patient_condition_list(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per patient, the sorted list of condition codes as one text value."""
    conditions = HealthModels(spark, raw_dir).silver_conditions.filter(F.col("patient_id").isNotNull())
    return ordered_code_list(conditions, "patient_id", "condition_code")


def patient_provider_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Many-to-many link of patients and providers through encounters, with both names.

    A patient with very many encounters is dealt over several tasks by adaptive execution, which splits skewed joins.
    """
    m = HealthModels(spark, raw_dir)
    latest = latest_by_key(m.bronze("bronze_patients"), "patient_id", ["updated_at"]).select(
        "patient_id", "first_name", "last_name"
    )
    providers = m.silver_providers.select("provider_id", "doctor_name")
    return (
        m.silver_encounters.select("encounter_id", "patient_id", "provider_id")
        .join(latest, "patient_id")
        .join(providers, "provider_id")
        .select("encounter_id", "patient_id", "first_name", "last_name", "provider_id", "doctor_name")
    )


def condition_resolution_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct resolution dates, counted with and without NULL as a group."""
    conditions = HealthModels(spark, raw_dir).silver_conditions
    agg = conditions.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("resolution_date").alias("distinct_dates"),
        F.count_if(F.col("resolution_date").isNull()).cast("bigint").alias("unresolved"),
    )
    return agg.select(
        "row_count",
        (F.col("distinct_dates") + F.when(F.col("unresolved") > 0, 1).otherwise(0)).cast("bigint").alias("groups_with_null"),
        "distinct_dates",
        "unresolved",
    )


def name_title_case(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patient first and last names in title case."""
    patients = HealthModels(spark, raw_dir).bronze("bronze_patients")
    return patients.select(
        "patient_id", title_case("first_name").alias("first_name_tc"), title_case("last_name").alias("last_name_tc")
    )


def three_value_sum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The named three-number sum over each encounter's money columns."""
    enc = HealthModels(spark, raw_dir).bronze("bronze_encounters")
    return enc.select(
        "encounter_id",
        sum_of_three("base_encounter_cost", "total_claim_cost", "payer_coverage").alias("cost_sum"),
    )


def description_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Terms of encounter descriptions with their number of occurrences."""
    m = HealthModels(spark, raw_dir)
    # Filter on the landed column so the scan skips NULL descriptions (trimming keeps NULLs NULL).
    enc = bronze_view(m.raw("raw_encounters").filter(F.col("description").isNotNull()), "bronze_encounters")
    terms = enc.select(
        F.explode(split_terms("encounter_description", " ")).alias("term")
    )
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))


def location_union(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (city, state) pairs of patients, providers and hospitals."""
    m = HealthModels(spark, raw_dir)
    pairs = (
        m.silver_patients.select("city", "state")
        .unionByName(m.silver_providers.select("city", "state"))
        .unionByName(m.silver_organizations.select("city", "state"))
    )
    return pairs.distinct()


PATIENT_CONDITION_LIST_SQL = f"""WITH {SILVER_CTES}
SELECT patient_id,
       CASE WHEN count(condition_code) > 0
            THEN string_agg(condition_code, ', ' ORDER BY condition_code COLLATE "binary") END AS condition_codes,
       count(condition_code) AS condition_count
FROM silver_conditions WHERE patient_id IS NOT NULL GROUP BY patient_id"""

CONDITION_RESOLUTION_GROUPS_SQL = f"""WITH {SILVER_CTES}
SELECT count(*) AS row_count,
       count(DISTINCT resolution_date) + CASE WHEN count(*) FILTER (WHERE resolution_date IS NULL) > 0 THEN 1 ELSE 0 END
         AS groups_with_null,
       count(DISTINCT resolution_date) AS distinct_dates,
       count(*) FILTER (WHERE resolution_date IS NULL) AS unresolved
FROM silver_conditions"""

THREE_VALUE_SUM_SQL = f"""WITH {ALL_BRONZE}
SELECT encounter_id, base_encounter_cost + total_claim_cost + payer_coverage AS cost_sum FROM bronze_encounters"""

DESCRIPTION_TERMS_SQL = f"""WITH {ALL_BRONZE},
pieces AS (SELECT unnest(string_split(encounter_description, ' ')) AS p FROM bronze_encounters
           WHERE encounter_description IS NOT NULL),
cleaned AS (SELECT trim(regexp_replace(p, '[\\r\\n]', '', 'g'), ' ') AS term FROM pieces)
SELECT term, count(*) AS occurrences FROM cleaned WHERE term <> '' GROUP BY term"""

LOCATION_UNION_SQL = f"""WITH {SILVER_CTES}
SELECT city, state FROM silver_patients
UNION SELECT city, state FROM silver_providers
UNION SELECT city, state FROM silver_organizations"""

PATIENT_PROVIDER_BRIDGE_SQL = f"""WITH {SILVER_CTES},
latest AS (SELECT patient_id, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC NULLS LAST) AS rn
  FROM bronze_patients WHERE patient_id IS NOT NULL) WHERE rn = 1)
SELECT e.encounter_id, e.patient_id, l.first_name, l.last_name, e.provider_id, p.doctor_name
FROM silver_encounters e JOIN latest l ON e.patient_id = l.patient_id
JOIN silver_providers p ON e.provider_id = p.provider_id"""

NAME_TITLE_CASE_SQL = f"""WITH {ALL_BRONZE}
SELECT patient_id,
       array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name_tc,
       array_to_string(list_transform(string_split(last_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name_tc
FROM bronze_patients"""
