"""The healthcare models wired together, lazily or materialized.

``HealthModels`` resolves every model of the pipeline from the landing
tables in one folder. Models are lazy DataFrames: asking for the fact builds
the plan from raw through bronze and silver, and Catalyst prunes and pushes
down across the whole chain. ``HealthBuild`` runs the same models in
dependency order and writes each stored layer, so later models read the
written tables instead of recomputing them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.checks import DataTest, run_tests
from tessera.operators.history import snapshot
from tessera.operators.merge import KeyedTable
from tessera.plans.health import gold, silver
from tessera.plans.health.bronze import BRONZE_SPECS, RAW_OF, bronze_view
from tessera.storage import TableStore

RAW_TABLES = [
    "raw_patients",
    "raw_encounters",
    "raw_providers",
    "raw_organizations",
    "raw_payors",
    "raw_conditions",
    "raw_medications",
    "raw_procedures",
    "raw_claims",
]

#: Tracked columns of the patient history (bronze names, insurer included).
PATIENT_HISTORY_COLUMNS = [
    "patient_id",
    "first_name",
    "last_name",
    "gender",
    "race",
    "ethnicity",
    "address",
    "city",
    "state",
    "zip",
    "insurance_provider",
    "updated_at",
]

_SILVER_KEYS = [
    ("silver_patients", "patient_id"),
    ("silver_providers", "provider_id"),
    ("silver_organizations", "organization_id"),
    ("silver_payors", "payor_id"),
    ("silver_encounters", "encounter_id"),
    ("silver_conditions", "condition_id"),
    ("silver_medications", "medication_id"),
    ("silver_procedures", "procedure_id"),
    ("silver_claims", "claim_id"),
]
_GOLD_KEYS = [
    ("obt", "encounter_id"),
    ("fact", "encounter_id"),
    ("dim_patients", "patient_id"),
    ("dim_providers", "provider_id"),
    ("dim_organizations", "organization_id"),
    ("dim_payors", "payor_id"),
    ("dim_date", "date_key"),
]


def declared_tests() -> list[DataTest]:
    """The 38 data tests of the healthcare models."""
    tests: list[DataTest] = []
    for model, col in _SILVER_KEYS:
        tests += [DataTest("silver", model, col, "unique"), DataTest("silver", model, col, "not_null")]
    tests.append(DataTest("silver", "silver_encounters", "patient_id", "not_null"))
    tests.append(DataTest("silver", "silver_encounters", "patient_id", "relationships", "silver_patients", "patient_id"))
    for model, col in _GOLD_KEYS:
        tests += [DataTest("gold", model, col, "unique"), DataTest("gold", model, col, "not_null")]
    for col, parent in [
        ("patient_id", "dim_patients"),
        ("provider_id", "dim_providers"),
        ("organization_id", "dim_organizations"),
        ("payor_id", "dim_payors"),
    ]:
        tests.append(DataTest("gold", "fact", col, "relationships", parent, col))
    return tests


class HealthModels:
    """Every healthcare model as a lazy DataFrame over landing tables in ``raw_dir``."""

    def __init__(self, spark: SparkSession, raw_dir: str, as_of: dt.date = silver.AS_OF):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.raw_dir}/{name}.parquet")

    def bronze(self, name: str) -> DataFrame:
        return bronze_view(self.raw(RAW_OF[name]), name)

    # silver -----------------------------------------------------------------
    @cached_property
    def silver_patients(self) -> DataFrame:
        return silver.silver_patients(self.bronze("bronze_patients"), self.as_of)

    @cached_property
    def silver_encounters(self) -> DataFrame:
        return silver.latest_encounters(self.bronze("bronze_encounters"))

    @cached_property
    def silver_medications(self) -> DataFrame:
        return silver.latest_medications(self.bronze("bronze_medications"))

    @cached_property
    def silver_conditions(self) -> DataFrame:
        return silver.silver_conditions(self.bronze("bronze_conditions"))

    @cached_property
    def silver_procedures(self) -> DataFrame:
        return silver.silver_procedures(self.bronze("bronze_procedures"))

    @cached_property
    def silver_claims(self) -> DataFrame:
        return silver.silver_claims(self.bronze("bronze_claims"))

    @cached_property
    def silver_providers(self) -> DataFrame:
        return silver.silver_providers(self.bronze("bronze_providers"))

    @cached_property
    def silver_organizations(self) -> DataFrame:
        return silver.silver_organizations(self.bronze("bronze_organizations"))

    @cached_property
    def silver_payors(self) -> DataFrame:
        return silver.silver_payors(self.bronze("bronze_payors"))

    # gold -------------------------------------------------------------------
    @cached_property
    def dim_patients(self) -> DataFrame:
        return gold.dim_patients(self.silver_patients)

    @cached_property
    def dim_providers(self) -> DataFrame:
        return gold.dim_providers(self.silver_providers)

    @cached_property
    def dim_organizations(self) -> DataFrame:
        return gold.dim_organizations(self.silver_organizations)

    @cached_property
    def dim_payors(self) -> DataFrame:
        return gold.dim_payors(self.silver_payors)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.date_dimension(self.silver_encounters, "start_time")

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_encounters(
            self.silver_encounters, self.dim_patients, self.dim_providers, self.dim_organizations, self.dim_payors
        )

    @cached_property
    def obt(self) -> DataFrame:
        return gold.obt_encounters(
            self.silver_encounters,
            self.silver_patients,
            self.silver_providers,
            self.silver_organizations,
            self.silver_payors,
            self.as_of,
        )

    def tables(self) -> dict[str, DataFrame]:
        """The tested silver and gold tables by model name."""
        return {
            **{name: getattr(self, name) for name, _ in _SILVER_KEYS},
            "obt": self.obt,
            "fact": self.fact,
            "dim_patients": self.dim_patients,
            "dim_providers": self.dim_providers,
            "dim_organizations": self.dim_organizations,
            "dim_payors": self.dim_payors,
            "dim_date": self.dim_date,
        }


class HealthBuild:
    """Build raw → bronze → silver → gold into versioned tables under ``warehouse``.

    Layers are folders (``bronze``, ``silver``, ``gold``, ``snapshots``).
    Encounters and medications are upserted by key into bucketed tables; the
    other silver tables and the gold tables are replaced. Each write is a new table version, so
    an interrupted build leaves the previous tables current, and running the
    build again over the same input gives the same tables.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, warehouse: str, as_of: dt.date = silver.AS_OF):
        self.models = HealthModels(spark, raw_dir, as_of)
        self.spark = spark
        self.layers = {layer: TableStore(spark, f"{warehouse.rstrip('/')}/{layer}") for layer in ("bronze", "silver", "gold", "snapshots")}

    def run(self) -> DataFrame:
        """Write every layer, then run the data tests; returns the test results."""
        m = self.models
        bronze = {name: self.layers["bronze"].replace(name, m.bronze(name)) for name in BRONZE_SPECS}
        s = self.layers["silver"]
        stored: dict[str, DataFrame] = {}
        stored["silver_patients"] = s.replace("silver_patients", silver.silver_patients(bronze["bronze_patients"], m.as_of))
        # A later incremental run writes only its own rows to these.
        stored["silver_encounters"] = KeyedTable(self.spark, s.path("silver_encounters"), "encounter_id").merge(
            silver.latest_encounters(bronze["bronze_encounters"])
        )
        stored["silver_medications"] = KeyedTable(self.spark, s.path("silver_medications"), "medication_id").merge(
            silver.latest_medications(bronze["bronze_medications"]), keep_null_keys=True
        )
        for name, fn in [
            ("silver_conditions", silver.silver_conditions),
            ("silver_procedures", silver.silver_procedures),
            ("silver_claims", silver.silver_claims),
            ("silver_providers", silver.silver_providers),
            ("silver_organizations", silver.silver_organizations),
            ("silver_payors", silver.silver_payors),
        ]:
            stored[name] = s.replace(name, fn(bronze["bronze_" + name[len("silver_") :]]))

        snapshot(
            self.layers["snapshots"],
            "patients_history",
            bronze["bronze_patients"],
            "patient_id",
            "updated_at",
            PATIENT_HISTORY_COLUMNS,
        )

        g = self.layers["gold"]
        dims = {
            "dim_patients": g.replace("dim_patients", gold.dim_patients(stored["silver_patients"])),
            "dim_providers": g.replace("dim_providers", gold.dim_providers(stored["silver_providers"])),
            "dim_organizations": g.replace("dim_organizations", gold.dim_organizations(stored["silver_organizations"])),
            "dim_payors": g.replace("dim_payors", gold.dim_payors(stored["silver_payors"])),
            "dim_date": g.replace("dim_date", gold.date_dimension(stored["silver_encounters"], "start_time")),
        }
        fact_rows = gold.fact_encounters(
            stored["silver_encounters"],
            dims["dim_patients"],
            dims["dim_providers"],
            dims["dim_organizations"],
            dims["dim_payors"],
        )
        # The stored fact is partitioned by month, so month slicers prune whole folders.
        # Range-partitioning on (month, encounter) before the write keeps each task's
        # files within few months, while a very busy month is still spread over many tasks.
        fact = g.replace(
            "fact",
            fact_rows.withColumn("month_key", gold.month_key(F.col("date_key"))).repartitionByRange(
                "month_key", "encounter_id"
            ),
            partition_by=["month_key"],
        )
        obt = g.replace(
            "obt",
            gold.obt_encounters(
                stored["silver_encounters"],
                stored["silver_patients"],
                stored["silver_providers"],
                stored["silver_organizations"],
                stored["silver_payors"],
                m.as_of,
            ),
        )
        tables = {**stored, **dims, "fact": fact, "obt": obt}
        return run_tests(tables, declared_tests())


class StoredHealthModels:
    """The gold tables written by :class:`HealthBuild`, read back for measures.

    Exposes the same names as :class:`HealthModels` (``fact``, ``dim_date``,
    ``dim_payors``, ...), so every measure runs unchanged over the stored star
    schema. The stored fact carries its partition column ``month_key``.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.gold = TableStore(spark, f"{warehouse.rstrip('/')}/gold")

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("fact", "obt", "dim_patients", "dim_providers", "dim_organizations", "dim_payors", "dim_date"):
            return self.gold.read(name)
        raise AttributeError(name)
