"""The healthcare models restated in DuckDB SQL over the landing tables.

These statements are independent restatements of what each model returns.
The tests run them in DuckDB over the same Parquet tables and compare the
results with the Spark jobs. Each constant is named for what it computes.
"""

from __future__ import annotations

from tessera.plans.health.bronze import (
    BRONZE_SPECS,
    DATE,
    DUCKDB_PARSERS,
    MONEY,
    RAW_OF,
    TEXT,
    TIMESTAMP,
    WHOLE,
    bronze_select_sql,
)


def _bronze_cte(name: str) -> str:
    return f"{name} AS (SELECT {bronze_select_sql(name)} FROM {RAW_OF[name]})"


ALL_BRONZE = ",\n".join(_bronze_cte(n) for n in BRONZE_SPECS)

_AGE = "(year(coalesce(death_date, DATE '2025-01-01')) - year(birth_date))"
_BAND = (
    "CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49' "
    "WHEN age < 65 THEN '50-64' ELSE '65+' END"
)

# Tie-breaks after the stated ordering: every remaining column, greatest first.
_ENCOUNTER_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["start_time", "stop_time", "patient_id", "organization_id", "provider_id", "payor_id",
              "encounter_class", "base_encounter_cost", "total_claim_cost", "payer_coverage"]
)
_MEDICATION_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["patient_id", "encounter_id", "medication_code", "medication_description", "start_time", "stop_time",
              "base_cost", "payer_coverage", "dispenses", "total_cost"]
)

SILVER_CTES = f"""
{ALL_BRONZE},
silver_patients AS (
  SELECT patient_id, birth_date, death_date, first_name, last_name, gender, race, ethnicity, city, state,
         updated_at, age, {_BAND} AS age_band
  FROM (SELECT *, {_AGE} AS age FROM bronze_patients)
),
silver_encounters AS (
  SELECT encounter_id, start_time, stop_time, patient_id, organization_id, provider_id, payor_id, encounter_class,
         base_encounter_cost, total_claim_cost, payer_coverage,
         total_claim_cost - payer_coverage AS patient_responsibility,
         date_diff('minute', start_time, stop_time) AS duration_minutes
  FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY stop_time DESC NULLS LAST,
           total_claim_cost DESC NULLS LAST, payer_coverage DESC NULLS LAST, {_ENCOUNTER_TIES}) AS rn
    FROM bronze_encounters WHERE encounter_id IS NOT NULL)
  WHERE rn = 1
),
medications_keyed AS (
  SELECT patient_id || '-' || encounter_id || '-' || medication_code AS medication_id, patient_id, encounter_id,
         medication_code, medication_description, start_time, stop_time, base_cost, payer_coverage, dispenses, total_cost
  FROM bronze_medications
),
silver_medications AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY medication_id ORDER BY start_time DESC NULLS LAST,
           stop_time DESC NULLS LAST, total_cost DESC NULLS LAST, {_MEDICATION_TIES}) AS rn
    FROM medications_keyed WHERE medication_id IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM medications_keyed WHERE medication_id IS NULL
),
silver_conditions AS (
  SELECT patient_id || '-' || encounter_id || '-' || condition_code AS condition_id, patient_id, encounter_id,
         condition_code, condition_description, onset_date, resolution_date
  FROM bronze_conditions
),
silver_procedures AS (
  SELECT patient_id || '-' || encounter_id || '-' || procedure_code AS procedure_id, patient_id, encounter_id,
         procedure_code, procedure_description, start_time, stop_time, base_cost
  FROM bronze_procedures
),
silver_claims AS (
  SELECT claim_id, patient_id, provider_id, claim_status, service_date, outstanding_date,
         outstanding_date IS NOT NULL AS is_outstanding
  FROM bronze_claims
),
silver_providers AS (SELECT provider_id, organization_id, doctor_name, specialty, city, state FROM bronze_providers),
silver_organizations AS (SELECT organization_id, hospital_name, city, state, revenue FROM bronze_organizations),
silver_payors AS (SELECT payor_id, payor_name, city, state FROM bronze_payors)"""

GOLD_CTES = f"""{SILVER_CTES},
dim_patients AS (SELECT patient_id, gender, race, ethnicity, age, age_band, city, state FROM silver_patients),
dim_providers AS (SELECT provider_id, doctor_name, specialty, city, state FROM silver_providers),
dim_organizations AS (SELECT organization_id, hospital_name, city, state, revenue FROM silver_organizations),
dim_payors AS (SELECT payor_id, payor_name, city, state FROM silver_payors),
date_bounds AS (SELECT min(CAST(start_time AS DATE)) AS lo, max(CAST(start_time AS DATE)) AS hi FROM silver_encounters),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month_number,
         strftime(d, '%b') AS month_name, CAST(day(d) AS INTEGER) AS day_of_month,
         CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (
    SELECT CAST(lo + CAST(i AS INTEGER) AS DATE) AS d
    FROM date_bounds, range(0, 3660) AS r(i)
    WHERE lo IS NOT NULL AND lo + CAST(i AS INTEGER) <= hi)
),
fact AS (
  SELECT e.encounter_id, e.patient_id, e.provider_id, e.organization_id, e.payor_id,
         CAST(strftime(e.start_time, '%Y%m%d') AS INTEGER) AS date_key, e.encounter_class, e.base_encounter_cost,
         e.total_claim_cost, e.payer_coverage, e.patient_responsibility, e.duration_minutes
  FROM silver_encounters e
  LEFT JOIN dim_patients p ON e.patient_id = p.patient_id
  LEFT JOIN dim_providers pr ON e.provider_id = pr.provider_id
  LEFT JOIN dim_organizations o ON e.organization_id = o.organization_id
  LEFT JOIN dim_payors py ON e.payor_id = py.payor_id
),
obt AS (
  SELECT e.encounter_id, e.start_time, e.stop_time, e.encounter_class, e.base_encounter_cost, e.total_claim_cost,
         e.payer_coverage, e.patient_responsibility, e.duration_minutes, e.patient_id, e.provider_id,
         e.organization_id, e.payor_id, p.gender AS patient_gender, p.race AS patient_race,
         p.ethnicity AS patient_ethnicity, p.age, p.age_band, p.city AS patient_city, p.state AS patient_state,
         pr.doctor_name, pr.specialty, o.hospital_name, o.city AS org_city, o.state AS org_state, py.payor_name
  FROM silver_encounters e
  LEFT JOIN silver_patients p ON e.patient_id = p.patient_id
  LEFT JOIN silver_providers pr ON e.provider_id = pr.provider_id
  LEFT JOIN silver_organizations o ON e.organization_id = o.organization_id
  LEFT JOIN silver_payors py ON e.payor_id = py.payor_id
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


SILVER_PATIENTS_SQL = _with(SILVER_CTES, "SELECT * FROM silver_patients")
SILVER_ENCOUNTERS_SQL = _with(SILVER_CTES, "SELECT * FROM silver_encounters")
SILVER_MEDICATIONS_SQL = _with(SILVER_CTES, "SELECT * FROM silver_medications")
SILVER_CONDITIONS_SQL = _with(SILVER_CTES, "SELECT * FROM silver_conditions")
SILVER_PROCEDURES_SQL = _with(SILVER_CTES, "SELECT * FROM silver_procedures")
SILVER_CLAIMS_SQL = _with(SILVER_CTES, "SELECT * FROM silver_claims")
SILVER_PROVIDERS_SQL = _with(SILVER_CTES, "SELECT * FROM silver_providers")
SILVER_ORGANIZATIONS_SQL = _with(SILVER_CTES, "SELECT * FROM silver_organizations")
SILVER_PAYORS_SQL = _with(SILVER_CTES, "SELECT * FROM silver_payors")

LATEST_PATIENT_VERSION_SQL = _with(
    ALL_BRONZE,
    """SELECT patient_id, birth_date, death_date, first_name, last_name, gender, race, ethnicity, city, state, zip,
       insurance_provider, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC NULLS LAST) AS rn
      FROM bronze_patients WHERE patient_id IS NOT NULL)
WHERE rn = 1""",
)

DIM_PATIENTS_SQL = _with(GOLD_CTES, "SELECT * FROM dim_patients")
DIM_PROVIDERS_SQL = _with(GOLD_CTES, "SELECT * FROM dim_providers")
DIM_ORGANIZATIONS_SQL = _with(GOLD_CTES, "SELECT * FROM dim_organizations")
DIM_DATE_SQL = _with(GOLD_CTES, "SELECT * FROM dim_date")
FACT_ENCOUNTERS_SQL = _with(GOLD_CTES, "SELECT * FROM fact")
OBT_ENCOUNTERS_SQL = _with(GOLD_CTES, "SELECT * FROM obt")

PATIENT_HISTORY_SQL = _with(
    ALL_BRONZE,
    """SELECT patient_id, first_name, last_name, gender, race, ethnicity, address, city, state, zip,
       insurance_provider, updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY patient_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY patient_id ORDER BY updated_at) IS NULL AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, updated_at) AS rn
      FROM bronze_patients WHERE patient_id IS NOT NULL AND updated_at IS NOT NULL)
WHERE rn = 1""",
)

KPI_OVERVIEW_SQL = _with(
    GOLD_CTES,
    """SELECT count(*) AS total_encounters, count(DISTINCT patient_id) AS total_patients,
       sum(total_claim_cost) AS total_claim_cost,
       CASE WHEN count(*) > 0 THEN CAST(sum(total_claim_cost) AS DOUBLE) / count(*) END AS avg_cost_per_encounter
FROM fact""",
)
ENCOUNTERS_BY_CLASS_SQL = _with(
    GOLD_CTES,
    """SELECT encounter_class, count(*) AS encounter_count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM fact GROUP BY encounter_class""",
)
ENCOUNTERS_OVER_TIME_SQL = _with(
    GOLD_CTES,
    """SELECT d.year, d.month_number, count(*) AS encounter_count
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month_number""",
)
COST_BY_PAYOR_SQL = _with(
    GOLD_CTES,
    """SELECT f.payor_id, p.payor_name, sum(f.total_claim_cost) AS total_claim_cost
FROM fact f LEFT JOIN dim_payors p ON f.payor_id = p.payor_id GROUP BY f.payor_id, p.payor_name""",
)
COVERAGE_BY_CLASS_SQL = _with(
    GOLD_CTES,
    """SELECT encounter_class, sum(payer_coverage) AS total_payer_coverage,
       sum(patient_responsibility) AS total_patient_responsibility
FROM fact GROUP BY encounter_class""",
)
KPI_COST_SQL = _with(
    GOLD_CTES,
    """SELECT sum(total_claim_cost) AS total_claim_cost, sum(payer_coverage) AS total_payer_coverage,
       sum(patient_responsibility) AS total_patient_responsibility,
       CASE WHEN sum(total_claim_cost) <> 0
            THEN CAST(sum(patient_responsibility) AS DOUBLE) / CAST(sum(total_claim_cost) AS DOUBLE) END
         AS responsibility_pct
FROM fact""",
)
COVERAGE_BY_PAYOR_SQL = _with(
    GOLD_CTES,
    """SELECT f.payor_id, p.payor_name, sum(f.payer_coverage) AS total_payer_coverage,
       sum(f.patient_responsibility) AS total_patient_responsibility
FROM fact f LEFT JOIN dim_payors p ON f.payor_id = p.payor_id GROUP BY f.payor_id, p.payor_name""",
)
PATIENTS_BY_AGE_BAND_SQL = _with(
    GOLD_CTES,
    """, cost AS (SELECT patient_id, sum(patient_responsibility) AS cost FROM fact GROUP BY patient_id),
pairs AS (SELECT DISTINCT patient_id, age_band FROM dim_patients)
SELECT pairs.age_band, count(DISTINCT pairs.patient_id) AS patient_count, sum(cost.cost) AS patient_cost
FROM pairs LEFT JOIN cost ON pairs.patient_id = cost.patient_id GROUP BY pairs.age_band""",
)
REVENUE_BY_HOSPITAL_SQL = _with(
    GOLD_CTES,
    """SELECT hospital_name, avg(CAST(revenue AS DOUBLE)) AS avg_revenue, count(*) AS organization_count
FROM dim_organizations GROUP BY hospital_name""",
)
SLICED_MEASURES_SQL = _with(
    GOLD_CTES,
    """SELECT count(*) AS encounters, count(DISTINCT patient_id) AS patients, sum(total_claim_cost) AS total_claim_cost,
       sum(payer_coverage) AS total_payer_coverage
FROM fact
WHERE date_key IN (SELECT date_key FROM dim_date WHERE year = 2022 AND month_number = 6)
  AND payor_id IN (SELECT payor_id FROM dim_payors WHERE payor_name IN ('NO_INSURANCE', 'Harbor Mutual Health'))""",
)

_TEST_ROWS = []
for _model, _col in [
    ("silver_patients", "patient_id"),
    ("silver_providers", "provider_id"),
    ("silver_organizations", "organization_id"),
    ("silver_payors", "payor_id"),
    ("silver_encounters", "encounter_id"),
    ("silver_conditions", "condition_id"),
    ("silver_medications", "medication_id"),
    ("silver_procedures", "procedure_id"),
    ("silver_claims", "claim_id"),
]:
    _TEST_ROWS.append(
        f"SELECT 'silver', '{_model}', '{_col}', 'unique', (SELECT count(*) FROM (SELECT {_col} FROM {_model} "
        f"WHERE {_col} IS NOT NULL GROUP BY {_col} HAVING count(*) > 1))"
    )
    _TEST_ROWS.append(f"SELECT 'silver', '{_model}', '{_col}', 'not_null', (SELECT count(*) FROM {_model} WHERE {_col} IS NULL)")
_TEST_ROWS.append("SELECT 'silver', 'silver_encounters', 'patient_id', 'not_null', (SELECT count(*) FROM silver_encounters WHERE patient_id IS NULL)")
_TEST_ROWS.append(
    "SELECT 'silver', 'silver_encounters', 'patient_id', 'relationships', (SELECT count(*) FROM silver_encounters c "
    "WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM silver_patients WHERE patient_id IS NOT NULL))"
)
for _model, _col in [
    ("obt", "encounter_id"),
    ("fact", "encounter_id"),
    ("dim_patients", "patient_id"),
    ("dim_providers", "provider_id"),
    ("dim_organizations", "organization_id"),
    ("dim_payors", "payor_id"),
    ("dim_date", "date_key"),
]:
    _TEST_ROWS.append(
        f"SELECT 'gold', '{_model}', '{_col}', 'unique', (SELECT count(*) FROM (SELECT {_col} FROM {_model} "
        f"WHERE {_col} IS NOT NULL GROUP BY {_col} HAVING count(*) > 1))"
    )
    _TEST_ROWS.append(f"SELECT 'gold', '{_model}', '{_col}', 'not_null', (SELECT count(*) FROM {_model} WHERE {_col} IS NULL)")
for _col, _parent in [
    ("patient_id", "dim_patients"),
    ("provider_id", "dim_providers"),
    ("organization_id", "dim_organizations"),
    ("payor_id", "dim_payors"),
]:
    _TEST_ROWS.append(
        f"SELECT 'gold', 'fact', '{_col}', 'relationships', (SELECT count(*) FROM fact c WHERE c.{_col} IS NOT NULL "
        f"AND c.{_col} NOT IN (SELECT {_col} FROM {_parent} WHERE {_col} IS NOT NULL))"
    )

DATA_TEST_RESULTS_SQL = _with(
    GOLD_CTES,
    ", tests(layer, model, column_name, test, failures) AS (\n"
    + "\nUNION ALL ".join(_TEST_ROWS)
    + ")\nSELECT layer, model, column_name, test, failures, failures = 0 AS passed FROM tests",
)

CHECK_UNIQUE_KEYS_SQL = _with(
    SILVER_CTES,
    """SELECT 'silver_conditions' AS model, condition_id AS key_value, count(*) AS occurrences
FROM silver_conditions WHERE condition_id IS NOT NULL GROUP BY condition_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_procedures', procedure_id, count(*) FROM silver_procedures
WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_medications', medication_id, count(*) FROM medications_keyed
WHERE medication_id IS NOT NULL GROUP BY medication_id HAVING count(*) > 1""",
)

CHECK_NOT_NULL_KEYS_SQL = _with(
    ALL_BRONZE,
    """SELECT 'bronze_encounters' AS model, 'payor_id' AS column_name, encounter_id AS row_id FROM bronze_encounters WHERE payor_id IS NULL
UNION ALL SELECT 'bronze_encounters', 'provider_id', encounter_id FROM bronze_encounters WHERE provider_id IS NULL
UNION ALL SELECT 'bronze_procedures', 'encounter_id', patient_id FROM bronze_procedures WHERE encounter_id IS NULL
UNION ALL SELECT 'bronze_claims', 'provider_id', claim_id FROM bronze_claims WHERE provider_id IS NULL""",
)

CHECK_FACT_RELATIONSHIPS_SQL = _with(
    GOLD_CTES,
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, {c} AS key_value, count(*) AS fact_rows FROM fact
WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {d} WHERE {c} IS NOT NULL) GROUP BY {c}"""
        for c, d in [
            ("patient_id", "dim_patients"),
            ("provider_id", "dim_providers"),
            ("organization_id", "dim_organizations"),
            ("payor_id", "dim_payors"),
        ]
    ),
)

CHECK_EXPECTED_COUNTS_SQL = _with(
    GOLD_CTES,
    """, checks AS (
  SELECT 'HC01' AS step, CAST((SELECT count(*) FROM bronze_encounters) AS DECIMAL(38,0)) AS actual,
         CAST((SELECT count(*) FROM raw_encounters) AS DECIMAL(38,0)) AS expected,
         'bronze encounters keep every landed row' AS description
  UNION ALL
  SELECT 'HC02', CAST((SELECT count(*) FROM silver_encounters) AS DECIMAL(38,0)),
         CAST((SELECT count(DISTINCT trim(id, ' ')) FROM raw_encounters) AS DECIMAL(38,0)),
         'silver encounters hold one row per encounter id'
  UNION ALL
  SELECT 'HC03', CAST((SELECT count(*) FROM dim_date) AS DECIMAL(38,0)),
         CAST((SELECT coalesce(least(3660, hi - lo + 1), 0) FROM date_bounds) AS DECIMAL(38,0)),
         'date dimension spans the encounter start dates')
SELECT step, actual IS NOT DISTINCT FROM expected AS passed, actual, expected, description FROM checks""",
)

_RAW_COLUMNS = {RAW_OF[name]: [src for _, src, _ in spec] for name, spec in BRONZE_SPECS.items()}

CHECK_ROW_COUNTS_SQL = _with(
    SILVER_CTES,
    "\nUNION ALL\n".join(
        f"""SELECT '{raw}' AS table_name, (SELECT count(*) FROM {raw}) AS raw_rows,
       (SELECT count(*) FROM bronze_{raw[4:]}) AS bronze_rows, (SELECT count(*) FROM silver_{raw[4:]}) AS silver_rows,
       (SELECT count(*) FROM {raw}) = (SELECT count(*) FROM bronze_{raw[4:]}) AS bronze_matches"""
        for raw in _RAW_COLUMNS
    ),
)

CHECK_FINGERPRINT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{raw}' AS table_name, count(*) AS row_count,
       CAST(coalesce(sum(CAST(('0x' || substr(md5(concat_ws('|', {", ".join(f"coalesce({c}, '\\N')" for c in cols)})), 1, 15)) AS UBIGINT)), 0) AS DECIMAL(38,0)) AS fingerprint
FROM {raw}"""
    for raw, cols in _RAW_COLUMNS.items()
)


def _residue_sql() -> str:
    parts = []
    for name, spec in BRONZE_SPECS.items():
        raw = RAW_OF[name]
        for rule, kinds in [("padded", (TEXT,)), ("junk_number", (MONEY, WHOLE)), ("junk_time", (DATE, TIMESTAMP))]:
            cols = [(src, kind) for _, src, kind in spec if kind in kinds]
            if not cols:
                parts.append(f"SELECT '{raw}' AS table_name, '{rule}' AS rule, CAST(0 AS BIGINT) AS rows")
                continue
            if rule == "padded":
                conds = [f"regexp_matches({c}, '^[ \\t\\r\\n]|[ \\t\\r\\n]$')" for c, _ in cols]
            else:
                conds = [f"(trim({c}, ' ') <> '' AND ({DUCKDB_PARSERS[k](c)}) IS NULL)" for c, k in cols]
            cond = " OR ".join(f"coalesce({x}, false)" for x in conds)
            parts.append(f"SELECT '{raw}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS rows FROM {raw}")
    body = "\nUNION ALL\n".join(parts)
    return f"WITH r AS ({body})\nSELECT * FROM r UNION ALL SELECT 'ALL', 'ALL', CAST(sum(rows) AS BIGINT) FROM r"


CHECK_RESIDUE_SQL = _residue_sql()

PATIENT_SURROGATE_KEYS_SQL = _with(
    ALL_BRONZE,
    """SELECT row_number() OVER (ORDER BY patient_id) AS patient_key, patient_id
FROM (SELECT DISTINCT patient_id FROM bronze_patients WHERE patient_id IS NOT NULL)""",
)

CLAIMS_SEQUENCE_BATCHES_SQL = _with(
    SILVER_CTES,
    """, d AS (SELECT DISTINCT * FROM silver_claims),
b AS (SELECT *, CASE WHEN service_date IS NULL OR service_date < DATE '2020-01-01' THEN 1 ELSE 2 END AS batch FROM d),
n AS (SELECT claim_id, batch,
             row_number() OVER (ORDER BY batch, claim_id, service_date NULLS FIRST) AS overall FROM b)
SELECT 1 + 2 * (overall - 1) AS claim_seq, claim_id, batch FROM n""",
)

DELETE_CLOSED_CLAIMS_SQL = _with(
    SILVER_CTES,
    """SELECT * FROM silver_claims
WHERE NOT coalesce(claim_status = 'CLOSED' AND service_date < DATE '2018-01-01', false)""",
)

PAYORS_INSERT_ROWS_SQL = _with(
    SILVER_CTES,
    """SELECT * FROM silver_payors
UNION ALL SELECT 'PAYOR-LOCAL-01', 'Coastal Test Plan', NULL, NULL
UNION ALL SELECT 'PAYOR-LOCAL-02', NULL, NULL, NULL""",
)

ENCOUNTERS_PARAM_APPEND_SQL = _with(
    SILVER_CTES,
    """SELECT 1 AS run_no, encounter_id, encounter_class, start_time FROM silver_encounters
WHERE encounter_class = 'emergency' AND start_time >= TIMESTAMP '2023-01-01 00:00:00'
UNION ALL
SELECT 2, encounter_id, encounter_class, start_time FROM silver_encounters
WHERE encounter_class = 'inpatient' AND start_time >= TIMESTAMP '2024-01-01 00:00:00'""",
)

TYPED_ORGANIZATIONS_SQL = _with(ALL_BRONZE, "SELECT * FROM bronze_organizations")

ENCOUNTERS_BY_HOSPITAL_SQL = _with(
    GOLD_CTES,
    """, per_org AS (SELECT organization_id, count(*) AS encounters, sum(total_claim_cost) AS total_claim_cost,
                       avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration_minutes FROM fact GROUP BY organization_id)
SELECT p.organization_id, o.hospital_name, p.encounters, p.total_claim_cost, p.avg_duration_minutes
FROM per_org p LEFT JOIN dim_organizations o ON p.organization_id = o.organization_id""",
)

OUTSTANDING_CLAIMS_BY_STATUS_SQL = _with(
    SILVER_CTES,
    """SELECT claim_status, count(*) AS claims, count(*) FILTER (WHERE is_outstanding) AS outstanding,
       CAST(count(*) FILTER (WHERE is_outstanding) AS DOUBLE) / count(*) AS outstanding_share
FROM silver_claims GROUP BY claim_status""",
)
