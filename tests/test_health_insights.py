"""Health analyses against the SQL statements beside them."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from tessera.plans.health import insights, timelines


@pytest.mark.parametrize("d", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name",
    [
        "claims_aging",
        "provider_workload",
        "chronic_patients",
        "comorbidity_pairs",
        "readmissions_by_hospital",
        "encounter_care_summary",
        "insurer_at_encounter",
    ],
)
def test_insight(spark, data_root, d, name):
    assert_same_rows(getattr(insights, name)(spark, f"{data_root}/{d}"), f"{data_root}/{d}", getattr(insights, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("d", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["patient_timeline", "concurrent_medications"])
def test_timeline(spark, data_root, d, name):
    assert_same_rows(getattr(timelines, name)(spark, f"{data_root}/{d}"), f"{data_root}/{d}", getattr(timelines, f"{name.upper()}_SQL"))
