"""Bronze layer: typed views over the all-text landing tables.

Every landing column is text so a malformed value can never fail a load.
Each bronze view keeps every landing row (repeats included), renames columns
to business names, trims surrounding spaces from text and parses dates,
timestamps, money and counts with the safe parsers, which give NULL instead
of failing. The views are declared as column specs; the same specs generate
the DuckDB SQL used to test them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import (
    DECIMAL_TEXT,
    ISO_TIMESTAMP,
    ISO_ZONE,
    clean_text,
    parse_iso_date,
    parse_iso_timestamp,
    parse_money,
    parse_whole_number,
)

TEXT, DATE, TIMESTAMP, MONEY, WHOLE = "text", "date", "timestamp", "money", "whole"

#: (output column, landing column, kind) per bronze view, in output order.
BRONZE_SPECS: dict[str, list[tuple[str, str, str]]] = {
    "bronze_patients": [
        ("patient_id", "id", TEXT),
        ("birth_date", "birthdate", DATE),
        ("death_date", "deathdate", DATE),
        ("ssn", "ssn", TEXT),
        ("first_name", "first", TEXT),
        ("last_name", "last", TEXT),
        ("gender", "gender", TEXT),
        ("race", "race", TEXT),
        ("ethnicity", "ethnicity", TEXT),
        ("address", "address", TEXT),
        ("city", "city", TEXT),
        ("state", "state", TEXT),
        ("zip", "zip", TEXT),
        ("insurance_provider", "insurance_provider", TEXT),
        ("updated_at", "updated_at", TIMESTAMP),
    ],
    "bronze_encounters": [
        ("encounter_id", "id", TEXT),
        ("start_time", "start_ts", TIMESTAMP),
        ("stop_time", "stop_ts", TIMESTAMP),
        ("patient_id", "patient", TEXT),
        ("organization_id", "organization", TEXT),
        ("provider_id", "provider", TEXT),
        ("payor_id", "payor", TEXT),
        ("encounter_class", "encounterclass", TEXT),
        ("encounter_code", "code", TEXT),
        ("encounter_description", "description", TEXT),
        ("base_encounter_cost", "base_encounter_cost", MONEY),
        ("total_claim_cost", "total_claim_cost", MONEY),
        ("payer_coverage", "payer_coverage", MONEY),
        ("reason_code", "reasoncode", TEXT),
        ("reason_description", "reasondescription", TEXT),
    ],
    "bronze_providers": [
        ("provider_id", "id", TEXT),
        ("organization_id", "organization", TEXT),
        ("doctor_name", "name", TEXT),
        ("gender", "gender", TEXT),
        ("specialty", "speciality", TEXT),
        ("address", "address", TEXT),
        ("city", "city", TEXT),
        ("state", "state", TEXT),
        ("zip", "zip", TEXT),
    ],
    "bronze_organizations": [
        ("organization_id", "id", TEXT),
        ("hospital_name", "name", TEXT),
        ("address", "address", TEXT),
        ("city", "city", TEXT),
        ("state", "state", TEXT),
        ("zip", "zip", TEXT),
        ("phone", "phone", TEXT),
        ("revenue", "revenue", MONEY),
    ],
    "bronze_payors": [
        ("payor_id", "id", TEXT),
        ("payor_name", "name", TEXT),
        ("address", "address", TEXT),
        ("city", "city", TEXT),
        ("state", "state", TEXT),
        ("zip", "zip", TEXT),
        ("phone", "phone", TEXT),
    ],
    "bronze_conditions": [
        ("onset_date", "start_ts", DATE),
        ("resolution_date", "stop_ts", DATE),
        ("patient_id", "patient", TEXT),
        ("encounter_id", "encounter", TEXT),
        ("condition_code", "code", TEXT),
        ("condition_description", "description", TEXT),
    ],
    "bronze_medications": [
        ("start_time", "start_ts", TIMESTAMP),
        ("stop_time", "stop_ts", TIMESTAMP),
        ("patient_id", "patient", TEXT),
        ("encounter_id", "encounter", TEXT),
        ("medication_code", "code", TEXT),
        ("medication_description", "description", TEXT),
        ("base_cost", "base_cost", MONEY),
        ("payer_coverage", "payer_coverage", MONEY),
        ("dispenses", "dispenses", WHOLE),
        ("total_cost", "totalcost", MONEY),
    ],
    "bronze_procedures": [
        ("start_time", "start_ts", TIMESTAMP),
        ("stop_time", "stop_ts", TIMESTAMP),
        ("patient_id", "patient", TEXT),
        ("encounter_id", "encounter", TEXT),
        ("procedure_code", "code", TEXT),
        ("procedure_description", "description", TEXT),
        ("base_cost", "base_cost", MONEY),
    ],
    "bronze_claims": [
        ("claim_id", "id", TEXT),
        ("patient_id", "patient", TEXT),
        ("provider_id", "provider", TEXT),
        ("claim_status", "status", TEXT),
        ("outstanding_date", "outstandingdate", DATE),
        ("service_date", "servicedate", DATE),
    ],
}

#: Landing table read by each bronze view.
RAW_OF = {name: "raw_" + name[len("bronze_") :] for name in BRONZE_SPECS}

PARSERS = {
    TEXT: clean_text,
    DATE: parse_iso_date,
    TIMESTAMP: parse_iso_timestamp,
    MONEY: parse_money,
    WHOLE: parse_whole_number,
}


def bronze_view(raw: DataFrame, name: str) -> DataFrame:
    """The bronze view ``name`` over its landing table ``raw`` (one output row per input row)."""
    return raw.select(*[PARSERS[kind](F.col(src)).alias(out) for out, src, kind in BRONZE_SPECS[name]])


# ---------------------------------------------------------------------------
# The same parse rules in DuckDB SQL, for testing the views.

_DUCK_TRIM = "trim({c}, ' ')"
_DUCK_TS_SHAPE = ISO_TIMESTAMP


def _duck_timestamp(c: str) -> str:
    t = _DUCK_TRIM.format(c=c)
    wall = f"replace(regexp_replace({t}, '{ISO_ZONE}$', ''), 'T', ' ')"
    return f"CASE WHEN regexp_matches({t}, '{_DUCK_TS_SHAPE}') THEN TRY_CAST({wall} AS TIMESTAMP) END"


def _duck_date(c: str) -> str:
    t = _DUCK_TRIM.format(c=c)
    return f"CASE WHEN ({_duck_timestamp(c)}) IS NOT NULL THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END"


def _duck_decimal(c: str, precision: int, scale: int) -> str:
    t = _DUCK_TRIM.format(c=c)
    return f"CASE WHEN regexp_matches({t}, '{DECIMAL_TEXT}') THEN TRY_CAST({t} AS DECIMAL({precision},{scale})) END"


DUCKDB_PARSERS = {
    TEXT: lambda c: _DUCK_TRIM.format(c=c),
    DATE: _duck_date,
    TIMESTAMP: _duck_timestamp,
    MONEY: lambda c: _duck_decimal(c, 12, 2),
    WHOLE: lambda c: _duck_decimal(c, 38, 0),
}


def bronze_select_sql(name: str) -> str:
    """DuckDB SELECT list of bronze view ``name``."""
    return ", ".join(f"{DUCKDB_PARSERS[kind](src)} AS {out}" for out, src, kind in BRONZE_SPECS[name])


def bronze_sql(name: str) -> str:
    """DuckDB query computing bronze view ``name`` from its landing table."""
    return f"SELECT {bronze_select_sql(name)} FROM {RAW_OF[name]}"


BRONZE_PATIENTS_SQL = bronze_sql("bronze_patients")
BRONZE_ENCOUNTERS_SQL = bronze_sql("bronze_encounters")
BRONZE_PROVIDERS_SQL = bronze_sql("bronze_providers")
BRONZE_ORGANIZATIONS_SQL = bronze_sql("bronze_organizations")
BRONZE_PAYORS_SQL = bronze_sql("bronze_payors")
BRONZE_CONDITIONS_SQL = bronze_sql("bronze_conditions")
BRONZE_MEDICATIONS_SQL = bronze_sql("bronze_medications")
BRONZE_PROCEDURES_SQL = bronze_sql("bronze_procedures")
BRONZE_CLAIMS_SQL = bronze_sql("bronze_claims")
