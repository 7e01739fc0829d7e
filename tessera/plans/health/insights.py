"""Analyses of the conformed tables for care teams, staffing and billing.

Each job has the form ``job(spark, raw_dir) -> DataFrame``. The SQL statement
beside a job states the same result and serves as its check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.asof import join_latest
from tessera.plans.health.bronze import BRONZE_PATIENTS_SQL
from tessera.plans.health.duckdb_sql import (
    SILVER_CLAIMS_SQL,
    SILVER_CONDITIONS_SQL,
    SILVER_ENCOUNTERS_SQL,
    SILVER_MEDICATIONS_SQL,
    SILVER_ORGANIZATIONS_SQL,
    SILVER_PROCEDURES_SQL,
    SILVER_PROVIDERS_SQL,
)
from tessera.plans.health.models import HealthModels

#: A new inpatient stay within this time of a discharge is a readmission.
READMISSION_HOURS = 720


def claims_aging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outstanding claims per status, by days from service to the outstanding date; equal rows count once."""
    days = F.date_diff("outstanding_date", "service_date")
    bucket = (
        F.when(days.isNull(), "unknown")
        .when(days < 0, "negative")
        .when(days <= 30, "0-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("91+")
    )
    claims = HealthModels(spark, raw_dir).silver_claims.distinct().filter("is_outstanding")
    return claims.groupBy("claim_status", bucket.alias("age_bucket")).agg(F.count("*").alias("claims"))


CLAIMS_AGING_SQL = f"""WITH silver_claims AS ({SILVER_CLAIMS_SQL}),
aged AS (SELECT claim_status, outstanding_date - service_date AS days FROM (SELECT DISTINCT * FROM silver_claims) WHERE is_outstanding)
SELECT claim_status, CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'negative' WHEN days <= 30 THEN '0-30'
  WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE '91+' END AS age_bucket, count(*) AS claims
FROM aged GROUP BY ALL"""


def provider_workload(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Encounters, distinct patients and mean duration per provider and month of start."""
    m = HealthModels(spark, raw_dir)
    month = m.silver_encounters.select(
        "provider_id", F.year("start_time").alias("year"), F.month("start_time").alias("month_number"), "patient_id", "duration_minutes"
    )
    # One row per provider, month and patient first, so that the names join few rows.
    per_month = month.groupBy("provider_id", "year", "month_number").agg(
        F.count("*").alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )
    names = m.silver_providers.select("provider_id", "doctor_name", "specialty").distinct()
    return per_month.join(names, "provider_id", "left").select(
        "provider_id", "doctor_name", "specialty", "year", "month_number", "encounters", "patients", "avg_duration_minutes"
    )


PROVIDER_WORKLOAD_SQL = f"""WITH e AS ({SILVER_ENCOUNTERS_SQL}), p AS ({SILVER_PROVIDERS_SQL})
SELECT e.provider_id, p.doctor_name, p.specialty, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month_number,
  count(*) AS encounters, count(DISTINCT patient_id) AS patients, avg(duration_minutes) AS avg_duration_minutes
FROM e LEFT JOIN p ON e.provider_id = p.provider_id GROUP BY ALL"""


def chronic_patients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patients with a diagnosis whose wording contains 'chronic', in any letter case."""
    found = HealthModels(spark, raw_dir).silver_conditions.filter(F.col("condition_description").ilike("%chronic%") & F.col("patient_id").isNotNull())
    return found.groupBy("patient_id").agg(
        F.count_distinct("condition_code").alias("chronic_conditions"),
        F.min("onset_date").alias("first_onset_date"),
        F.bool_or(F.col("resolution_date").isNull()).alias("has_unresolved"),
    )


CHRONIC_PATIENTS_SQL = f"""WITH c AS ({SILVER_CONDITIONS_SQL})
SELECT patient_id, count(DISTINCT condition_code) AS chronic_conditions, min(onset_date) AS first_onset_date,
  bool_or(resolution_date IS NULL) AS has_unresolved
FROM c WHERE condition_description ILIKE '%chronic%' AND patient_id IS NOT NULL GROUP BY patient_id"""


def comorbidity_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every two condition codes that a patient has together: the patients with both, and with each."""
    has = HealthModels(spark, raw_dir).silver_conditions.select("patient_id", "condition_code").dropna().distinct()
    first = has.select("patient_id", F.col("condition_code").alias("code_a"))
    second = has.select("patient_id", F.col("condition_code").alias("code_b"))
    pairs = first.join(second, "patient_id").filter("code_a < code_b").groupBy("code_a", "code_b").agg(F.count("*").alias("patients"))
    alone = has.groupBy("condition_code").count()
    return (
        pairs.join(alone.toDF("code_a", "patients_a"), "code_a")
        .join(alone.toDF("code_b", "patients_b"), "code_b")
        .select("code_a", "code_b", "patients", "patients_a", "patients_b")
    )


COMORBIDITY_PAIRS_SQL = f"""WITH c AS ({SILVER_CONDITIONS_SQL}),
h AS (SELECT DISTINCT patient_id, condition_code FROM c WHERE patient_id IS NOT NULL AND condition_code IS NOT NULL),
n AS (SELECT condition_code, count(*) AS n FROM h GROUP BY 1)
SELECT a.condition_code AS code_a, b.condition_code AS code_b, count(*) AS patients, any_value(x.n) AS patients_a, any_value(y.n) AS patients_b
FROM h a JOIN h b ON a.patient_id = b.patient_id AND a.condition_code < b.condition_code
JOIN n x ON x.condition_code = a.condition_code JOIN n y ON y.condition_code = b.condition_code GROUP BY 1, 2"""


def readmissions_by_hospital(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of inpatient stays followed by another one of the patient within 30 days of discharge."""
    m = HealthModels(spark, raw_dir)
    whole = F.col("patient_id").isNotNull() & F.col("start_time").isNotNull() & F.col("stop_time").isNotNull()
    stays = m.silver_encounters.filter((F.lower("encounter_class") == "inpatient") & whole)
    start, stop = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("start_time", "stop_time"))
    span = READMISSION_HOURS * 3_600_000_000
    # Starts and discharges of a patient on one time line: each discharge counts the starts in the span after it.
    moments = stays.select(
        "patient_id",
        "organization_id",
        F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("starts")), F.struct(stop.alias("at"), F.lit(0).alias("starts")))).alias("m"),
        ((start > stop) & (start <= stop + span)).cast("int").alias("own"),
    ).select("patient_id", "organization_id", "m.at", "m.starts", "own")
    after = Window.partitionBy("patient_id").orderBy("at").rangeBetween(1, span)
    followed = F.coalesce(F.sum("starts").over(after), F.lit(0)) - F.col("own") > 0
    discharges = moments.withColumn("readmitted", followed).filter("starts = 0")
    counts = discharges.groupBy("organization_id").agg(F.count("*").alias("stays"), F.count_if("readmitted").alias("readmissions"))
    names = m.silver_organizations.select("organization_id", "hospital_name").distinct()
    return counts.join(names, "organization_id", "left").select(
        "organization_id", "hospital_name", "stays", "readmissions", (F.col("readmissions") / F.col("stays")).alias("readmission_rate")
    )


READMISSIONS_BY_HOSPITAL_SQL = f"""WITH e AS ({SILVER_ENCOUNTERS_SQL}), o AS ({SILVER_ORGANIZATIONS_SQL}),
s AS (SELECT * FROM e WHERE lower(encounter_class) = 'inpatient' AND patient_id IS NOT NULL AND start_time IS NOT NULL AND stop_time IS NOT NULL),
r AS (SELECT s.*, EXISTS (SELECT 1 FROM s n WHERE n.patient_id = s.patient_id AND n.encounter_id <> s.encounter_id
        AND n.start_time > s.stop_time AND n.start_time <= s.stop_time + INTERVAL 720 HOUR) AS again FROM s)
SELECT r.organization_id, o.hospital_name, count(*) AS stays, count(*) FILTER (WHERE again) AS readmissions,
  count(*) FILTER (WHERE again) / count(*) AS readmission_rate
FROM r LEFT JOIN o ON r.organization_id = o.organization_id GROUP BY 1, 2"""


def encounter_care_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per encounter: its distinct diagnoses, its prescriptions and procedures, and what these cost.

    Each table is summed per encounter before the join, so that none multiplies
    the figures of another. Procedures have no key; equal rows count once.
    """
    m = HealthModels(spark, raw_dir)
    found = m.silver_conditions.groupBy("encounter_id").agg(F.count_distinct("condition_code").alias("conditions"))
    given = m.silver_medications.groupBy("encounter_id").agg(F.count("*").alias("medications"), F.sum("total_cost").alias("medication_cost"))
    done = m.silver_procedures.distinct().groupBy("encounter_id").agg(F.count("*").alias("procedures"), F.sum("base_cost").alias("procedure_cost"))
    whole = m.silver_encounters.select("encounter_id", "patient_id", "total_claim_cost")
    for part in (found, given, done):
        whole = whole.join(part, "encounter_id", "left")
    return whole.fillna(0, ["conditions", "medications", "procedures"])


ENCOUNTER_CARE_SUMMARY_SQL = f"""WITH e AS ({SILVER_ENCOUNTERS_SQL}), c AS ({SILVER_CONDITIONS_SQL}), m AS ({SILVER_MEDICATIONS_SQL}),
p AS (SELECT DISTINCT * FROM ({SILVER_PROCEDURES_SQL})),
cs AS (SELECT encounter_id, count(DISTINCT condition_code) AS n FROM c GROUP BY 1),
ms AS (SELECT encounter_id, count(*) AS n, sum(total_cost) AS cost FROM m GROUP BY 1),
ps AS (SELECT encounter_id, count(*) AS n, sum(base_cost) AS cost FROM p GROUP BY 1)
SELECT e.encounter_id, e.patient_id, e.total_claim_cost, coalesce(cs.n, 0) AS conditions, coalesce(ms.n, 0) AS medications,
  CAST(ms.cost AS DECIMAL(22,2)) AS medication_cost, coalesce(ps.n, 0) AS procedures, CAST(ps.cost AS DECIMAL(22,2)) AS procedure_cost
FROM e LEFT JOIN cs ON cs.encounter_id = e.encounter_id LEFT JOIN ms ON ms.encounter_id = e.encounter_id
LEFT JOIN ps ON ps.encounter_id = e.encounter_id"""


def insurer_at_encounter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The insurer on file for the patient when each encounter began, beside the payor billed."""
    m = HealthModels(spark, raw_dir)
    encounters = m.silver_encounters.select("encounter_id", "patient_id", "start_time", F.col("payor_id").alias("billed_payor_id"))
    # The greatest insurer of a time counts, so it stands before the key.
    versions = m.bronze("bronze_patients").select("insurance_provider", "patient_id", "updated_at")
    found = join_latest(encounters, versions, "patient_id", "start_time", "updated_at", "on_file")
    return found.select(
        *encounters.columns,
        F.col("on_file.updated_at").alias("version_from"),
        F.col("on_file.insurance_provider").alias("insurer_id"),
        (F.col("billed_payor_id") == F.col("on_file.insurance_provider")).alias("payor_matches"),
    )


INSURER_AT_ENCOUNTER_SQL = f"""WITH e AS ({SILVER_ENCOUNTERS_SQL}), b AS ({BRONZE_PATIENTS_SQL}),
v AS (SELECT e.encounter_id, b.updated_at, b.insurance_provider,
  row_number() OVER (PARTITION BY e.encounter_id ORDER BY b.updated_at DESC, b.insurance_provider DESC NULLS LAST) AS rn
  FROM e JOIN b ON b.patient_id = e.patient_id AND b.updated_at <= e.start_time)
SELECT e.encounter_id, e.patient_id, e.start_time, e.payor_id AS billed_payor_id, v.updated_at AS version_from,
  v.insurance_provider AS insurer_id, e.payor_id = v.insurance_provider AS payor_matches
FROM e LEFT JOIN v ON v.encounter_id = e.encounter_id AND v.rn = 1"""
