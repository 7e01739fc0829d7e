"""Runnable healthcare jobs: each takes a session and the folder of landing tables.

Jobs that the pipeline stores (silver, gold, history) write versioned tables
under a fresh folder in the session's shared folder and return the table
read back; views and measures return lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.checks import expect, fingerprint, one_row_join, repeated_values, run_tests, union_all
from tessera.operators.dedup import latest_by_key
from tessera.operators.history import replay_snapshots, snapshot
from tessera.operators.merge import KeyedTable
from tessera.plans.health import gold, measures, silver, summaries
from tessera.plans.health.bronze import BRONZE_SPECS, DATE, MONEY, PARSERS, TEXT, TIMESTAMP, WHOLE
from tessera.plans.health.models import (
    PATIENT_HISTORY_COLUMNS,
    RAW_TABLES,
    HealthBuild,
    HealthModels,
    declared_tests,
)
from tessera.session import scratch_dir
from tessera.storage import TableStore


def _models(spark: SparkSession, raw_dir: str) -> HealthModels:
    return HealthModels(spark, raw_dir)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, scratch_dir(spark, purpose))


# bronze views ------------------------------------------------------------------


def bronze_patients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed view of patient versions."""
    return _models(spark, raw_dir).bronze("bronze_patients")


def bronze_encounters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed view of encounter records."""
    return _models(spark, raw_dir).bronze("bronze_encounters")


def bronze_providers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed view of providers."""
    return _models(spark, raw_dir).bronze("bronze_providers")


def bronze_organizations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed view of organizations."""
    return _models(spark, raw_dir).bronze("bronze_organizations")


def bronze_payors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed view of payors."""
    return _models(spark, raw_dir).bronze("bronze_payors")


def bronze_conditions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed view of conditions."""
    return _models(spark, raw_dir).bronze("bronze_conditions")


def bronze_medications(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed view of medications."""
    return _models(spark, raw_dir).bronze("bronze_medications")


def bronze_procedures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed view of procedures."""
    return _models(spark, raw_dir).bronze("bronze_procedures")


def bronze_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed view of claims."""
    return _models(spark, raw_dir).bronze("bronze_claims")


# silver tables -------------------------------------------------------------------


def _replace(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return _store(spark, "silver").replace(name, df)


def silver_patients_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the silver patients table (age and band derived) and read it back."""
    return _replace(spark, "silver_patients", _models(spark, raw_dir).silver_patients)


def silver_encounters_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert the deduplicated encounters into a new silver table by encounter_id."""
    m = _models(spark, raw_dir)
    table = KeyedTable(spark, scratch_dir(spark, "silver_encounters"), "encounter_id")
    return table.merge(m.silver_encounters)


def silver_medications_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert the deduplicated medications into a new silver table by medication_id."""
    m = _models(spark, raw_dir)
    table = KeyedTable(spark, scratch_dir(spark, "silver_medications"), "medication_id")
    return table.merge(m.silver_medications, keep_null_keys=True)


def silver_conditions_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver conditions table."""
    return _replace(spark, "silver_conditions", _models(spark, raw_dir).silver_conditions)


def silver_procedures_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver procedures table."""
    return _replace(spark, "silver_procedures", _models(spark, raw_dir).silver_procedures)


def silver_claims_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver claims table."""
    return _replace(spark, "silver_claims", _models(spark, raw_dir).silver_claims)


def silver_providers_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver providers table."""
    return _replace(spark, "silver_providers", _models(spark, raw_dir).silver_providers)


def silver_organizations_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver organizations table."""
    return _replace(spark, "silver_organizations", _models(spark, raw_dir).silver_organizations)


def silver_payors_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver payors table."""
    return _replace(spark, "silver_payors", _models(spark, raw_dir).silver_payors)


def patients_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per patient: the version with the greatest update time (NULL lowest)."""
    bronze = _models(spark, raw_dir).bronze("bronze_patients").drop("ssn", "address")
    return latest_by_key(bronze, "patient_id", ["updated_at"])


# gold tables ----------------------------------------------------------------------


def _gold(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return _store(spark, "gold").replace(name, df)


def dim_patients_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the patient dimension."""
    return _gold(spark, "dim_patients", _models(spark, raw_dir).dim_patients)


def dim_providers_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the provider dimension."""
    return _gold(spark, "dim_providers", _models(spark, raw_dir).dim_providers)


def dim_organizations_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the hospital dimension."""
    return _gold(spark, "dim_organizations", _models(spark, raw_dir).dim_organizations)


def dim_date_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the date dimension spanning encounter start dates."""
    return _gold(spark, "dim_date", _models(spark, raw_dir).dim_date)


def fact_encounters_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the encounter fact."""
    return _gold(spark, "fact", _models(spark, raw_dir).fact)


def obt_encounters_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the wide encounter table."""
    return _gold(spark, "obt", _models(spark, raw_dir).obt)


# history ----------------------------------------------------------------------------


def patients_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshot all bronze patient versions into a new type-2 history table."""
    bronze = _models(spark, raw_dir).bronze("bronze_patients")
    store = _store(spark, "snapshots")
    return snapshot(store, "patients_history", bronze, "patient_id", "updated_at", PATIENT_HISTORY_COLUMNS)


def health_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build every layer into a fresh warehouse folder and return the data test results."""
    return HealthBuild(spark, raw_dir, scratch_dir(spark, "warehouse")).run()


# measures ----------------------------------------------------------------------------


def kpi_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline cards over the fact."""
    return measures.kpi_overview(_models(spark, raw_dir).fact)


def encounters_by_class(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Encounter count and share per class."""
    return measures.encounters_by_class(_models(spark, raw_dir).fact)


def encounters_over_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Encounters per year and month through the date dimension."""
    m = _models(spark, raw_dir)
    return measures.encounters_over_time(m.fact, m.dim_date)


def cost_by_payor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claim cost per payor."""
    m = _models(spark, raw_dir)
    return measures.cost_by_payor(m.fact, m.dim_payors)


def coverage_by_class(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Coverage and responsibility per class."""
    return measures.coverage_by_class(_models(spark, raw_dir).fact)


def kpi_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cost cards over the fact."""
    return measures.kpi_cost(_models(spark, raw_dir).fact)


def coverage_by_payor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Coverage and responsibility per payor."""
    m = _models(spark, raw_dir)
    return measures.coverage_by_payor(m.fact, m.dim_payors)


def patients_by_age_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patients and patient-paid cost per age band."""
    m = _models(spark, raw_dir)
    return measures.patients_by_age_band(m.fact, m.dim_patients)


def revenue_by_hospital(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average revenue per hospital name."""
    return measures.revenue_by_hospital(_models(spark, raw_dir).dim_organizations)


#: Slicers of the sliced headline measures.
SLICE_YEAR, SLICE_MONTH = 2022, 6
SLICE_PAYORS = ["NO_INSURANCE", "Harbor Mutual Health"]


def sliced_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline measures for June 2022 and two payors."""
    m = _models(spark, raw_dir)
    return measures.sliced_measures(m.fact, m.dim_date, m.dim_payors, SLICE_YEAR, SLICE_MONTH, SLICE_PAYORS)


def dashboard_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The headline measures under every choice of month, payor and encounter class, from stored summaries."""
    rows = summaries.summarise_encounters(_models(spark, raw_dir).silver_encounters)
    return summaries.dashboard_cube(_replace(spark, "encounter_summaries", rows))


def approx_patients_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct patients per month of encounter start."""
    return measures.approx_patients_by_month(_models(spark, raw_dir).silver_encounters)


# checks --------------------------------------------------------------------------------


def health_check_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the 38 declared data tests over the lazily built silver and gold models."""
    return run_tests(_models(spark, raw_dir).tables(), declared_tests())


def check_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated built keys of conditions, procedures and (pre-upsert) medications."""
    m = _models(spark, raw_dir)
    parts = [
        ("silver_conditions", m.silver_conditions, "condition_id"),
        ("silver_procedures", m.silver_procedures, "procedure_id"),
        ("silver_medications", silver.conform_medications(m.bronze("bronze_medications")), "medication_id"),
    ]
    return union_all(
        [
            repeated_values(df, col).select(F.lit(model).alias("model"), F.col(col).alias("key_value"), "occurrences")
            for model, df, col in parts
        ]
    )


def check_not_null_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bronze event rows whose checked reference is NULL after parsing."""
    m = _models(spark, raw_dir)
    checks = [
        ("bronze_encounters", "payor_id", "encounter_id"),
        ("bronze_encounters", "provider_id", "encounter_id"),
        ("bronze_procedures", "encounter_id", "patient_id"),
        ("bronze_claims", "provider_id", "claim_id"),
    ]
    return union_all(
        [
            m.bronze(model)
            .filter(F.col(col).isNull())
            .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.col(row_id).alias("row_id"))
            for model, col, row_id in checks
        ]
    )


def check_fact_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact keys with no dimension row, with the number of fact rows carrying each."""
    m = _models(spark, raw_dir)
    fact = m.fact
    parts = []
    for col, dim in [
        ("patient_id", m.dim_patients),
        ("provider_id", m.dim_providers),
        ("organization_id", m.dim_organizations),
        ("payor_id", m.dim_payors),
    ]:
        keys = dim.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        counts = fact.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("fact_rows"))
        orphan = counts.join(keys, F.col(col) == F.col("_k"), "left_anti")
        parts.append(orphan.select(F.lit(col).alias("column_name"), F.col(col).alias("key_value"), "fact_rows"))
    return union_all(parts)


def check_expected_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Actual-versus-expected checks for the healthcare build."""
    m = _models(spark, raw_dir)
    raw_enc = m.raw("raw_encounters")
    n = F.count(F.lit(1))
    bounds = m.silver_encounters.agg(
        F.min(F.col("start_time").cast("date")).alias("lo"), F.max(F.col("start_time").cast("date")).alias("hi")
    )
    expected_days = bounds.select(
        F.coalesce(F.least(F.lit(gold.DATE_DIMENSION_MAX_DAYS), F.datediff("hi", "lo") + 1), F.lit(0)).alias("e")
    )
    rows = [
        expect("HC01", m.bronze("bronze_encounters").agg(n), None, "bronze encounters keep every landed row"),
        expect("HC02", m.silver_encounters.agg(n), None, "silver encounters hold one row per encounter id"),
        expect("HC03", m.dim_date.agg(n), None, "date dimension spans the encounter start dates"),
    ]
    expected = [
        raw_enc.agg(n.alias("e")),
        raw_enc.select(F.trim("id").alias("i")).filter(F.col("i").isNotNull()).agg(F.count_distinct("i").alias("e")),
        expected_days,
    ]
    out = []
    for row, exp in zip(rows, expected):
        joined = one_row_join(row.drop("expected"), exp.select(F.col("e").cast("decimal(38,0)").alias("expected")))
        out.append(
            joined.select(
                "step",
                F.col("actual").eqNullSafe(F.col("expected")).alias("passed"),
                "actual",
                "expected",
                "description",
            )
        )
    return union_all([o.select("step", "passed", "actual", "expected", "description") for o in out])


def check_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of each landing table and its bronze and silver forms."""
    m = _models(spark, raw_dir)
    n = F.count(F.lit(1))
    parts = []
    for raw_name in RAW_TABLES:
        entity = raw_name[len("raw_") :]
        raw_rows = m.raw(raw_name).agg(n.alias("raw_rows"))
        bronze_rows = m.bronze("bronze_" + entity).agg(n.alias("bronze_rows"))
        silver_rows = getattr(m, "silver_" + entity).agg(n.alias("silver_rows"))
        parts.append(
            one_row_join(raw_rows, bronze_rows, silver_rows)
            .select(
                F.lit(raw_name).alias("table_name"),
                "raw_rows",
                "bronze_rows",
                "silver_rows",
                (F.col("bronze_rows") == F.col("raw_rows")).alias("bronze_matches"),
            )
        )
    return union_all(parts)


_RULE_KINDS = {"padded": (TEXT,), "junk_number": (MONEY, WHOLE), "junk_time": (DATE, TIMESTAMP)}


def check_residue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows breaking clean-load rules, per table and rule, plus an overall total.

    Tallies are combined with a union that keeps equal counts.
    """
    m = _models(spark, raw_dir)
    parts = []
    for bronze_name, spec in BRONZE_SPECS.items():
        raw_name = "raw_" + bronze_name[len("bronze_") :]
        raw = m.raw(raw_name)
        aggs = []
        for rule, kinds in _RULE_KINDS.items():
            cols = [(src, kind) for _, src, kind in spec if kind in kinds]
            if not cols:
                aggs.append(F.lit(0).cast("bigint").alias(rule))
                continue
            if rule == "padded":
                broken = [F.col(src).rlike(r"^[ \t\r\n]|[ \t\r\n]$") for src, _ in cols]
            else:
                broken = [
                    (F.trim(F.col(src)) != "") & PARSERS[kind](F.col(src)).isNull() for src, kind in cols
                ]
            any_broken = broken[0]
            for b in broken[1:]:
                any_broken = any_broken | b
            aggs.append(F.count_if(F.coalesce(any_broken, F.lit(False))).cast("bigint").alias(rule))
        tallies = raw.agg(*aggs)
        parts.append(
            tallies.select(
                F.lit(raw_name).alias("table_name"),
                F.explode(
                    F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows")) for r in _RULE_KINDS])
                ).alias("t"),
            ).select("table_name", "t.rule", "t.rows")
        )
    per_rule = union_all(parts)
    total = per_rule.agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("ALL").alias("table_name"), F.lit("ALL").alias("rule"), "rows"
    )
    return per_rule.unionByName(total)


def check_fingerprint(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order-free fingerprint of each landing table."""
    m = _models(spark, raw_dir)
    return union_all([fingerprint(m.raw(name), name) for name in RAW_TABLES])


def patients_snapshot_replay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay bronze patients in daily batches of update date, one snapshot run per day.

    Each run is a few Spark jobs, so the replay costs one short pipeline per
    distinct day; the result equals :func:`patients_snapshot` over all rows.
    """
    bronze = _models(spark, raw_dir).bronze("bronze_patients")
    store = _store(spark, "snapshots")
    return replay_snapshots(
        store,
        "patients_history",
        bronze,
        "patient_id",
        "updated_at",
        PATIENT_HISTORY_COLUMNS,
        F.col("updated_at").cast("date"),
    )


def encounters_by_hospital(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Encounters, claim cost and average duration per hospital."""
    m = _models(spark, raw_dir)
    return measures.encounters_by_hospital(m.fact, m.dim_organizations)


def outstanding_claims_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outstanding claims per claim status."""
    return measures.outstanding_claims_by_status(_models(spark, raw_dir).silver_claims)
