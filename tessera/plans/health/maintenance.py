"""Table maintenance on the healthcare tables: keys, sequences, deletes, inserts and typed writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.checks import repeated_values
from tessera.operators.keys import StoredSequence, dense_keys, with_row_numbers
from tessera.operators.mutate import append_query_results, delete_where, insert_rows, write_declared
from tessera.plans.health.models import HealthModels
from tessera.session import scratch_dir
from tessera.storage import AppendTable, TableStore


def patient_surrogate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dense integer keys 1, 2, 3... for patient ids in code-point order."""
    patients = HealthModels(spark, raw_dir).bronze("bronze_patients")
    return dense_keys(patients, "patient_key", "patient_id")


#: Claims served before this date (or with no date) form the first batch.
CLAIM_BATCH_CUTOFF = dt.date(2020, 1, 1)


def claims_sequence_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number distinct claims from a sequence (start 1, step 2) continued across two batches."""
    claims = HealthModels(spark, raw_dir).silver_claims.distinct()
    first = F.col("service_date").isNull() | (F.col("service_date") < F.lit(CLAIM_BATCH_CUTOFF))
    order = [F.col("claim_id").asc(), F.col("service_date").asc_nulls_first()]
    seq = StoredSequence(TableStore(spark, scratch_dir(spark, "sequences")), "claim_seq", start=1, step=2)
    out = []
    for batch_no, cond in [(1, first), (2, ~first)]:
        numbered = seq.assign(claims.filter(cond), "claim_seq", order_by=order)
        out.append(numbered.select("claim_seq", "claim_id", F.lit(batch_no).alias("batch")))
    return out[0].unionByName(out[1])


def claims_add_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rewrite silver claims with a defaulted ``reviewed`` flag and a unique ``claim_no`` key."""
    claims = HealthModels(spark, raw_dir).silver_claims
    store = TableStore(spark, scratch_dir(spark, "silver"))
    store.replace("silver_claims", claims)
    widened = with_row_numbers(store.read("silver_claims").withColumn("reviewed", F.lit(False)), "claim_no")
    written = store.replace("silver_claims", widened)
    if repeated_values(written, "claim_no").limit(1).count():
        raise ValueError("claim_no is not unique")
    return written


#: Closed claims served before this date are deleted.
CLOSED_CLAIM_CUTOFF = dt.date(2018, 1, 1)


def delete_closed_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delete closed claims served before the cutoff; unknown conditions keep the row."""
    claims = HealthModels(spark, raw_dir).silver_claims
    store = TableStore(spark, scratch_dir(spark, "silver"))
    store.replace("silver_claims", claims)
    old = (F.col("claim_status") == "CLOSED") & (F.col("service_date") < F.lit(CLOSED_CLAIM_CUTOFF))
    return store.replace("silver_claims", delete_where(store.read("silver_claims"), old))


#: Payor rows added by column list (payor_id, payor_name).
LOCAL_PAYORS = [("PAYOR-LOCAL-01", "Coastal Test Plan"), ("PAYOR-LOCAL-02", None)]


def payors_insert_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append the local payor rows to silver payors; city and state stay NULL on them."""
    payors = HealthModels(spark, raw_dir).silver_payors
    return insert_rows(payors, ["payor_id", "payor_name"], LOCAL_PAYORS)


ENCOUNTERS_BY_CLASS_SINCE = """
SELECT encounter_id, encounter_class, start_time
FROM silver_encounters_view
WHERE encounter_class = :encounter_class AND start_time >= CAST(:since AS TIMESTAMP_NTZ)
"""

#: Parameter sets of the appending runs: (run_no, class, since); the date is text, so that no time zone shifts it.
APPEND_RUNS = [(1, "emergency", "2023-01-01"), (2, "inpatient", "2024-01-01")]


def encounters_param_append(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append a parameterized encounter query to a target table once per parameter set."""
    HealthModels(spark, raw_dir).silver_encounters.createOrReplaceTempView("silver_encounters_view")
    target = AppendTable(spark, scratch_dir(spark, "encounter_extracts"))
    for run_no, cls, since in APPEND_RUNS:
        rows = append_query_results(
            spark,
            ENCOUNTERS_BY_CLASS_SINCE,
            {"encounter_class": cls, "since": since},
            {"run_no": F.lit(run_no).cast("int")},
        )
        target.write_batch(run_no, rows.select("run_no", "encounter_id", "encounter_class", "start_time"))
    return target.read()


#: Declared organization table: column types and text lengths (in characters).
ORGANIZATION_SCHEMA = T.StructType(
    [
        T.StructField("organization_id", T.StringType(), metadata={"comment": "varchar(36)"}),
        T.StructField("hospital_name", T.StringType(), metadata={"comment": "varchar(100)"}),
        T.StructField("address", T.StringType(), metadata={"comment": "varchar(100)"}),
        T.StructField("city", T.StringType(), metadata={"comment": "varchar(50)"}),
        T.StructField("state", T.StringType(), metadata={"comment": "varchar(2)"}),
        T.StructField("zip", T.StringType(), metadata={"comment": "varchar(10)"}),
        T.StructField("phone", T.StringType(), metadata={"comment": "varchar(20)"}),
        T.StructField("revenue", T.DecimalType(12, 2)),
    ]
)
ORGANIZATION_LENGTHS = {
    "organization_id": 36,
    "hospital_name": 100,
    "address": 100,
    "city": 50,
    "state": 2,
    "zip": 10,
    "phone": 20,
}


def organizations_typed_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write bronze organizations to a declared, length-checked table with a comment."""
    orgs = HealthModels(spark, raw_dir).bronze("bronze_organizations")
    store = TableStore(spark, scratch_dir(spark, "typed"))
    return write_declared(
        store, "organizations", orgs, ORGANIZATION_SCHEMA, ORGANIZATION_LENGTHS, "Hospitals and clinics, typed"
    )
