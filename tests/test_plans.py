"""Physical plans stay the ones wanted at scale: pruned scans, pushed
filters, no Cartesian products, no Python in the cleaning path."""

import os

import pytest

from quipu import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cleaning_scan_is_pruned_and_filtered(spark, data):
    plan = _plan(jobs.star_schema(spark, data).staged_rows)
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "IsNotNull(project_code)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", [
    "zone_concentration", "sector_share", "overrun_by_sector", "peak_year_geography",
    "per_capita_investment", "capital_gap_by_year", "basic_services_share", "days_to_approval",
    "investment_cube", "level_by_department", "dashboard_kpis", "dashboard_charts",
    "dashboard_filter_options", "flag_amount_outliers", "top_overrun_projects",
    "pareto_projects", "category_distribution", "mart_integrity_report", "profile_columns"])
def test_no_cartesian_product(spark, data, name):
    plan = _plan(getattr(jobs, name)(spark, data))
    assert "CartesianProduct" not in plan


def test_top_k_is_a_per_task_top_k(spark, data):
    plan = _plan(jobs.top_overrun_projects(spark, data))
    assert "TakeOrderedAndProject" in plan


def test_outlier_statistics_are_broadcast(spark, data):
    plan = _plan(jobs.flag_amount_outliers(spark, data))
    assert "BroadcastHashJoin" in plan
