"""Healthcare jobs against their DuckDB restatements over the test tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_rows, normalized

from tessera.plans.health import bronze as bronze_sql
from tessera.plans.health import duckdb_sql as q
from tessera.plans.health import jobs

CASES = [
    (jobs.bronze_patients, bronze_sql.BRONZE_PATIENTS_SQL),
    (jobs.bronze_encounters, bronze_sql.BRONZE_ENCOUNTERS_SQL),
    (jobs.bronze_providers, bronze_sql.BRONZE_PROVIDERS_SQL),
    (jobs.bronze_organizations, bronze_sql.BRONZE_ORGANIZATIONS_SQL),
    (jobs.bronze_payors, bronze_sql.BRONZE_PAYORS_SQL),
    (jobs.bronze_conditions, bronze_sql.BRONZE_CONDITIONS_SQL),
    (jobs.bronze_medications, bronze_sql.BRONZE_MEDICATIONS_SQL),
    (jobs.bronze_procedures, bronze_sql.BRONZE_PROCEDURES_SQL),
    (jobs.bronze_claims, bronze_sql.BRONZE_CLAIMS_SQL),
    (jobs.silver_patients_table, q.SILVER_PATIENTS_SQL),
    (jobs.silver_encounters_table, q.SILVER_ENCOUNTERS_SQL),
    (jobs.silver_medications_table, q.SILVER_MEDICATIONS_SQL),
    (jobs.silver_conditions_table, q.SILVER_CONDITIONS_SQL),
    (jobs.silver_procedures_table, q.SILVER_PROCEDURES_SQL),
    (jobs.silver_claims_table, q.SILVER_CLAIMS_SQL),
    (jobs.silver_providers_table, q.SILVER_PROVIDERS_SQL),
    (jobs.silver_organizations_table, q.SILVER_ORGANIZATIONS_SQL),
    (jobs.silver_payors_table, q.SILVER_PAYORS_SQL),
    (jobs.dim_patients_table, q.DIM_PATIENTS_SQL),
    (jobs.dim_providers_table, q.DIM_PROVIDERS_SQL),
    (jobs.dim_organizations_table, q.DIM_ORGANIZATIONS_SQL),
    (jobs.dim_date_table, q.DIM_DATE_SQL),
    (jobs.fact_encounters_table, q.FACT_ENCOUNTERS_SQL),
    (jobs.obt_encounters_table, q.OBT_ENCOUNTERS_SQL),
    (jobs.kpi_overview, q.KPI_OVERVIEW_SQL),
    (jobs.encounters_by_class, q.ENCOUNTERS_BY_CLASS_SQL),
    (jobs.encounters_over_time, q.ENCOUNTERS_OVER_TIME_SQL),
    (jobs.cost_by_payor, q.COST_BY_PAYOR_SQL),
    (jobs.coverage_by_class, q.COVERAGE_BY_CLASS_SQL),
    (jobs.kpi_cost, q.KPI_COST_SQL),
    (jobs.coverage_by_payor, q.COVERAGE_BY_PAYOR_SQL),
    (jobs.patients_by_age_band, q.PATIENTS_BY_AGE_BAND_SQL),
    (jobs.revenue_by_hospital, q.REVENUE_BY_HOSPITAL_SQL),
    (jobs.sliced_measures, q.SLICED_MEASURES_SQL),
    (jobs.health_check_suite, q.DATA_TEST_RESULTS_SQL),
    (jobs.check_unique_keys, q.CHECK_UNIQUE_KEYS_SQL),
    (jobs.check_not_null_keys, q.CHECK_NOT_NULL_KEYS_SQL),
    (jobs.check_fact_relationships, q.CHECK_FACT_RELATIONSHIPS_SQL),
    (jobs.check_expected_counts, q.CHECK_EXPECTED_COUNTS_SQL),
    (jobs.check_row_counts, q.CHECK_ROW_COUNTS_SQL),
    (jobs.check_residue, q.CHECK_RESIDUE_SQL),
    (jobs.check_fingerprint, q.CHECK_FINGERPRINT_SQL),
    (jobs.encounters_by_hospital, q.ENCOUNTERS_BY_HOSPITAL_SQL),
    (jobs.outstanding_claims_by_status, q.OUTSTANDING_CLAIMS_BY_STATUS_SQL),
]


@pytest.mark.parametrize("table_dir_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, data_root, table_dir_name, job, sql):
    table_dir = f"{data_root}/{table_dir_name}"
    assert_same_rows(job(spark, table_dir), table_dir, sql)


@pytest.mark.parametrize("table_dir_name", ["sf0.01", "odd"])
def test_latest_patient_version(spark, data_root, table_dir_name):
    """Ties on update time may keep any row, so compare the deterministic part."""
    table_dir = f"{data_root}/{table_dir_name}"
    got = jobs.patients_latest(spark, table_dir)
    assert got.columns == duckdb_rows(table_dir, q.LATEST_PATIENT_VERSION_SQL)[0]
    cols, rows = duckdb_rows(table_dir, q.LATEST_PATIENT_VERSION_SQL)
    pick = [cols.index("patient_id"), cols.index("updated_at")]
    expected = normalized([tuple(r[i] for i in pick) for r in rows])
    actual = normalized([tuple(r) for r in got.select("patient_id", "updated_at").collect()])
    assert actual == expected


@pytest.mark.parametrize("table_dir_name", ["sf0.01", "odd"])
def test_patient_history(spark, data_root, table_dir_name):
    table_dir = f"{data_root}/{table_dir_name}"
    got = jobs.patients_snapshot(spark, table_dir)
    cols, rows = duckdb_rows(table_dir, q.PATIENT_HISTORY_SQL)
    assert got.columns == cols
    keep = ["patient_id", "updated_at", "valid_from", "valid_to", "is_current"]
    idx = [cols.index(c) for c in keep]
    expected = normalized([tuple(r[i] for i in idx) for r in rows])
    actual = normalized([tuple(r) for r in got.select(*keep).collect()])
    assert actual == expected


def test_build_twice_gives_same_results(spark, data_root):
    import tempfile

    from tessera.plans.health.models import HealthBuild

    table_dir = f"{data_root}/odd"
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    first = normalized([tuple(r) for r in HealthBuild(spark, table_dir, warehouse).run().collect()])
    second = normalized([tuple(r) for r in HealthBuild(spark, table_dir, warehouse).run().collect()])
    assert first == second
    cols, expected = duckdb_rows(table_dir, q.DATA_TEST_RESULTS_SQL)
    assert first == normalized(expected)


def test_claim_numbers_cover_one_to_n(spark, data_root):
    from tessera.plans.health import maintenance

    table_dir = f"{data_root}/odd"
    got = maintenance.claims_add_columns(spark, table_dir)
    numbers = sorted(r[0] for r in got.select("claim_no").collect())
    assert numbers == list(range(1, len(numbers) + 1))
    assert got.filter("reviewed").count() == 0
    assert got.columns[-2:] == ["reviewed", "claim_no"]


def test_measures_over_the_stored_star_prune_months(spark, data_root):
    import contextlib
    import io
    import tempfile

    from tessera.plans.health import measures
    from tessera.plans.health.models import HealthBuild, HealthModels, StoredHealthModels

    table_dir = f"{data_root}/sf0.01"
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    HealthBuild(spark, table_dir, warehouse).run().collect()
    stored, lazy = StoredHealthModels(spark, warehouse), HealthModels(spark, table_dir)
    args = (2022, 6, ["NO_INSURANCE", "Harbor Mutual Health"])
    got = measures.sliced_measures(stored.fact, stored.dim_date, stored.dim_payors, *args)
    expected = measures.sliced_measures(lazy.fact, lazy.dim_date, lazy.dim_payors, *args)
    assert tuple(got.first()) == tuple(expected.first())
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(month_key" in buf.getvalue() and "(month_key#" in buf.getvalue()
    assert measures.kpi_overview(stored.fact.drop("month_key")).first() == measures.kpi_overview(lazy.fact).first()


def test_approximate_patients_per_month_within_tolerance(spark, data_root):
    table_dir = f"{data_root}/sf0.01"
    approx = {(r["year"], r["month"]): r["distinct_patients"] for r in jobs.approx_patients_by_month(spark, table_dir).collect()}
    cols, rows = duckdb_rows(
        table_dir,
        q.SILVER_ENCOUNTERS_SQL.replace(
            "SELECT * FROM silver_encounters",
            "SELECT year(start_time), month(start_time), count(DISTINCT patient_id) FROM silver_encounters "
            "WHERE start_time IS NOT NULL GROUP BY 1, 2",
        ),
    )
    exact = {(y, m): n for y, m, n in rows}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 5 if n < 100 else 0)
