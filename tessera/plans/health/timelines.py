"""Analyses along the time line of each patient.

Each job has the form ``job(spark, raw_dir) -> DataFrame``. The SQL statement
beside a job states the same result and serves as its check. Patients may have
any number of records: none of the steps needs all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.checks import union_all
from tessera.operators.keys import with_row_numbers
from tessera.operators.running import running_total
from tessera.plans.health.duckdb_sql import SILVER_CTES
from tessera.plans.health.models import HealthModels

#: (type of record, its key, its code, when it happened), in the order in which records of one moment are listed.
RECORDS = (
    ("encounter", "encounter_id", None, "start_time"),
    ("condition", "condition_id", "condition_code", "onset_date"),
    ("medication", "medication_id", "medication_code", "start_time"),
    ("procedure", "procedure_id", "procedure_code", "start_time"),
    ("claim", "claim_id", None, "service_date"),
)


def patient_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Everything recorded for each patient as one history, numbered from 1 in order of time; equal rows count once."""
    models = HealthModels(spark, raw_dir)
    parts = [
        getattr(models, f"silver_{kind}s").distinct().filter("patient_id IS NOT NULL").select(
            "patient_id",
            F.lit(place).alias("place"),
            F.col(at).cast("timestamp_ntz").alias("event_time"),
            F.lit(kind).alias("record_type"),
            F.col(key).alias("record_id"),
            (F.col(code) if code else F.lit(None).cast("string")).alias("code"),
        )
        for place, (kind, key, code, at) in enumerate(RECORDS)
    ]
    order = [F.col("patient_id"), *[F.asc_nulls_last(c) for c in ("event_time", "place", "record_id", "code")]]
    numbered = with_row_numbers(union_all(parts), "number", order_by=order)
    first = numbered.groupBy("patient_id").agg(F.min("number").alias("first"))
    position = (F.col("number") - F.col("first") + 1).alias("position")
    return numbered.join(first, "patient_id").select("patient_id", position, "event_time", "record_type", "record_id", "code")


_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT patient_id, {place} AS place, CAST({at} AS TIMESTAMP) AS event_time, '{kind}' AS record_type, {key} AS record_id, {code or 'NULL'} AS code"
    f" FROM (SELECT DISTINCT * FROM silver_{kind}s) WHERE patient_id IS NOT NULL"
    for place, (kind, key, code, at) in enumerate(RECORDS)
)
PATIENT_TIMELINE_SQL = f"""WITH {SILVER_CTES}, r AS ({_RECORDS_SQL})
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY event_time NULLS LAST, place, record_id NULLS LAST, code NULLS LAST) AS position,
  event_time, record_type, record_id, code FROM r"""


def concurrent_medications(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The most different medications that each patient was on at one moment, the first such moment, and which they were.

    A prescription counts from its start up to its end, without an end for good.
    """
    known = "patient_id IS NOT NULL AND medication_code IS NOT NULL AND start_time IS NOT NULL AND (stop_time IS NULL OR stop_time > start_time)"
    active = HealthModels(spark, raw_dir).silver_medications.filter(known)
    begin = F.struct(F.col("start_time").alias("at"), F.lit(1).alias("step"))
    end = F.struct(F.col("stop_time").alias("at"), F.lit(-1).alias("step"))
    steps = active.select("patient_id", "medication_code", F.explode(F.array(begin, end)).alias("s")).select("patient_id", "medication_code", "s.*")
    # Prescriptions of one medication at a time: it is on while any of them is.
    drug = ["patient_id", "medication_code"]
    net = steps.filter("at IS NOT NULL").groupBy(*drug, "at").agg(F.sum("step").alias("step"))
    taken = running_total(net, drug, "at", "step", "open")
    turns = taken.withColumn("turn", (F.col("open") > 0).cast("int") - (F.col("open") - F.col("step") > 0).cast("int")).filter("turn <> 0").select(*drug, "at", "turn")
    # All medications of a patient together.
    moments = turns.groupBy("patient_id", "at").agg(F.sum("turn").alias("turn"))
    counted = running_total(moments, ["patient_id"], "at", "turn", "most_at_once")
    peak = counted.groupBy("patient_id").agg(F.max("most_at_once").alias("most_at_once"))
    first = counted.join(peak, ["patient_id", "most_at_once"]).groupBy("patient_id", "most_at_once").agg(F.min("at").alias("first_reached"))
    # A medication is on at that moment if its last turn until then was a start.
    last = turns.join(first, "patient_id").filter(F.col("at") <= F.col("first_reached")).groupBy(*drug).agg(F.max_by("turn", "at").alias("turn"))
    names = last.filter("turn = 1").groupBy("patient_id").agg(F.array_sort(F.collect_list("medication_code")).alias("medications"))
    return first.join(names, "patient_id").select("patient_id", F.col("most_at_once"), "first_reached", "medications")


CONCURRENT_MEDICATIONS_SQL = f"""WITH {SILVER_CTES},
a AS (SELECT DISTINCT patient_id, medication_code, start_time, stop_time FROM silver_medications
  WHERE patient_id IS NOT NULL AND medication_code IS NOT NULL AND start_time IS NOT NULL AND (stop_time IS NULL OR stop_time > start_time)),
m AS (SELECT s.patient_id, s.start_time AS moment, list_sort(list(DISTINCT a.medication_code)) AS medications
  FROM (SELECT DISTINCT patient_id, start_time FROM a) s
  JOIN a ON a.patient_id = s.patient_id AND a.start_time <= s.start_time AND (a.stop_time IS NULL OR a.stop_time > s.start_time) GROUP BY 1, 2)
SELECT patient_id, len(medications) AS most_at_once, moment AS first_reached, medications
FROM m QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY len(medications) DESC, moment) = 1"""
