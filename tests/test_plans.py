"""Physical plans: no Python in the hot path, pruned scans, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.plans import social, tpch
from tessera.plans.health import exploration, jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        jobs.bronze_encounters,
        jobs.kpi_overview,
        jobs.coverage_by_payor,
        jobs.sliced_measures,
        jobs.health_check_suite,
        jobs.check_residue,
        exploration.patient_condition_list,
        exploration.description_terms,
        social.post_hashtags,
        tpch.customer_order_summary,
    ],
)
def test_no_python_in_plans(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(jobs.revenue_by_hospital(spark, sf_dir))
    assert "ReadSchema: struct<name:string,revenue:string>" in text


def test_filters_reach_the_scan(spark, sf_dir):
    summary = plan_text(tpch.nation_region_lookup(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(n_regionkey)]" in summary
    assert "PushedFilters: [IsNotNull(r_regionkey)]" in summary


def test_dimensions_are_broadcast_not_shuffled(spark, sf_dir):
    text = plan_text(jobs.kpi_overview(spark, sf_dir))
    assert "BroadcastHashJoin" in text
