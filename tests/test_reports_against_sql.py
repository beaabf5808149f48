"""Checks, profiles, agent and analysis reports equal their DuckDB statements."""

import pytest

from tests.compare import assert_same
from ticketlens import jobs
from ticketlens.operators import analysis, drivers, history, outcomes, profiling, quality, reports, workload
from ticketlens.plans.models import over_models

QUERY_SQL = {
    "check_ticket_id_not_null": quality.CHECK_TICKET_ID_NOT_NULL_SQL,
    "check_ticket_id_unique": quality.CHECK_TICKET_ID_UNIQUE_SQL,
    "check_ticket_accepted_values": quality.CHECK_TICKET_ACCEPTED_VALUES_SQL,
    "check_ticket_agent_relationship": quality.CHECK_TICKET_AGENT_RELATIONSHIP_SQL,
    "check_resolution_non_negative": quality.CHECK_RESOLUTION_NON_NEGATIVE_SQL,
    "check_ticket_date_not_in_future": quality.CHECK_TICKET_DATE_NOT_IN_FUTURE_SQL,
    "check_sla_counts_within_total": quality.CHECK_SLA_COUNTS_WITHIN_TOTAL_SQL,
    "check_level_label_pairs": quality.CHECK_LEVEL_LABEL_PAIRS_SQL,
    "check_agent_email_format": quality.CHECK_AGENT_EMAIL_FORMAT_SQL,
    "check_agent_date_of_birth": quality.CHECK_AGENT_DATE_OF_BIRTH_SQL,
    "check_sla_grain_unique": quality.CHECK_SLA_GRAIN_UNIQUE_SQL,
    "check_dim_sort_key_unique": quality.CHECK_DIM_SORT_KEY_UNIQUE_SQL,
    "source_freshness": profiling.SOURCE_FRESHNESS_SQL,
    "source_row_counts": profiling.SOURCE_ROW_COUNTS_SQL,
    "sync_batch_summary": profiling.SYNC_BATCH_SUMMARY_SQL,
    "duplicate_sync_rows": profiling.DUPLICATE_SYNC_ROWS_SQL,
    "late_arrival_profile": profiling.LATE_ARRIVAL_PROFILE_SQL,
    "reopened_tickets": profiling.REOPENED_TICKETS_SQL,
    "monthly_kpi_summary": analysis.MONTHLY_KPI_SUMMARY_SQL,
    "csat_monthly_trend": analysis.CSAT_MONTHLY_TREND_SQL,
    "resolution_time_by_month": analysis.RESOLUTION_TIME_BY_MONTH_SQL,
    "csat_by_resolution_days": analysis.CSAT_BY_RESOLUTION_DAYS_SQL,
    "csat_speed_correlation": analysis.CSAT_SPEED_CORRELATION_SQL,
    "unassigned_unclassified_profile": analysis.UNASSIGNED_UNCLASSIFIED_PROFILE_SQL,
    "ticket_intake_weekly": analysis.TICKET_INTAKE_WEEKLY_SQL,
    "open_ticket_aging": analysis.OPEN_TICKET_AGING_SQL,
    "sla_breach_list": analysis.SLA_BREACH_LIST_SQL,
    "backlog_weekly": analysis.BACKLOG_WEEKLY_SQL,
    "sla_compliance_by_severity_target": analysis.SLA_COMPLIANCE_BY_SEVERITY_TARGET_SQL,
    "ticket_facts": analysis.TICKET_FACTS_SQL,
    "mart_reconciliation": analysis.MART_RECONCILIATION_SQL,
    "ticket_history": history.TICKET_HISTORY_SQL,
    "sla_revision_history": history.SLA_REVISION_HISTORY_SQL,
    "repeat_requests": outcomes.REPEAT_REQUESTS_SQL,
    "time_to_resolve_curve": outcomes.TIME_TO_RESOLVE_CURVE_SQL,
    "outcome_drivers": drivers.OUTCOME_DRIVERS_SQL,
    "sla_change_drivers": drivers.SLA_CHANGE_DRIVERS_SQL,
    "agent_peak_workload": workload.AGENT_PEAK_WORKLOAD_SQL,
    "publish_dashboard": reports.DASHBOARD_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(jobs, name)(spark, folder), folder, over_models(QUERY_SQL[name]))
