"""Every model and report equals its independently written DuckDB statement."""

import pytest

from tests.compare import assert_same
from ticketlens import jobs
from ticketlens.operators import reports
from ticketlens.plans.models import MODEL_NAMES, over_models

REPORT_SQL = {
    "sla_rate_monthly": reports.SLA_RATE_MONTHLY_SQL,
    "sla_rate_by_category": reports.SLA_RATE_BY_CATEGORY_SQL,
    "sla_rate_by_severity": reports.SLA_RATE_BY_SEVERITY_SQL,
    "sla_rate_overall": reports.SLA_RATE_OVERALL_SQL,
    "first_week_rate_monthly": reports.FIRST_WEEK_RATE_MONTHLY_SQL,
    "first_week_rate_by_severity": reports.FIRST_WEEK_RATE_BY_SEVERITY_SQL,
    "first_week_rate_by_category": reports.FIRST_WEEK_RATE_BY_CATEGORY_SQL,
    "kpi_filtered_slice": reports.KPI_FILTERED_SLICE_SQL,
    "agent_ranking": reports.AGENT_RANKING_SQL,
    "csat_overall": reports.CSAT_OVERALL_SQL,
    "slowest_categories": reports.SLOWEST_CATEGORIES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", MODEL_NAMES)
def test_model(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(jobs, name)(spark, folder), folder, over_models(f"SELECT * FROM {name}"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(jobs, name)(spark, folder), folder, over_models(REPORT_SQL[name]))
