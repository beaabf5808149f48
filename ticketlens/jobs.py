"""Runnable jobs: each takes a session and the folder of raw sources.

A job reads the raw Parquet sources of one installation (``tickets``,
``agents``, ``sheet_export_lines``, ``sla_targets``) from ``folder`` and
returns the DataFrame of one model, report or check, without collecting it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import (
    agents, analysis, current, drivers, history, outcomes, preview, profiling, quality, reports, staging, workload
)
from ticketlens.plans import changes, incremental, refresh, staging_views
from ticketlens.plans.models import MODEL_NAMES, Models
from ticketlens.session import home, lasting_dir, new_work_dir, stored
from ticketlens.sources import catalog, sheet_export
from ticketlens.streaming import alerts, maintain
from ticketlens.sources.raw import raw_agents, raw_tickets, sheet_export_lines, sla_targets, source_path


def _models(spark: SparkSession, folder: str) -> Models:
    return Models.from_folder(spark, folder)


def _shared(spark: SparkSession, folder: str) -> Models:
    """Models for a job that reads the current tables more than once.

    The current tables are checkpointed once, so the staging and merge plans
    run a single time instead of once per branch (fact counts, dimensions,
    spine), and lost executors recompute from the checkpoint.
    """
    return Models.from_folder(spark, folder).materialize_current()


def _layout(spark: SparkSession) -> refresh.Layout:
    """Where tables are published: below the session's home, else in a folder and databases of this run."""
    folder = home(spark)
    if folder:
        return refresh.Layout(folder)
    base = new_work_dir(spark, "published")
    run = base.rsplit("-", 1)[-1]
    return refresh.Layout(base, stage_db=f"helpdesk_stage_{run}", marts_db=f"helpdesk_marts_{run}")


def _published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Model ``name``, written as a table in place of the previous one."""
    return refresh.publish_model(name, _models(spark, folder).model(name), _layout(spark))


# ------------------------------------------------------------------ models
def stg_tickets(spark: SparkSession, folder: str) -> DataFrame:
    staged = _models(spark, folder).stg_tickets
    catalog.publish_view(staged, "stg_tickets")
    return staged


def stg_agents(spark: SparkSession, folder: str) -> DataFrame:
    staged = _models(spark, folder).stg_agents
    catalog.publish_view(staged, "stg_agents")
    return staged


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "staging_rejects")


def current_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "current_tickets")


def current_agents(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).current_agents


def dim_severity(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "dim_severity")


def dim_priority(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "dim_priority")


def int_date_spine(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).int_date_spine


def mart_ticket_mix(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "mart_ticket_mix")


def mart_agent_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "mart_agent_throughput")


def mart_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "mart_resolution_time")


def mart_sla_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "mart_sla_compliance")


def mart_csat_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "mart_csat_by_category")


def mart_first_week_resolution_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "mart_first_week_resolution_rate")


# ----------------------------------------------------------------- reports
def sla_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sla_rate_monthly(_models(spark, folder).mart_sla_compliance)


def sla_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sla_rate(_models(spark, folder).mart_sla_compliance, ["month_start", "request_category"])


def sla_rate_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sla_rate(_models(spark, folder).mart_sla_compliance, ["month_start", "severity_tier"])


def sla_rate_overall(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sla_rate_overall(_models(spark, folder).mart_sla_compliance)


def first_week_rate_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_week_rate(
        _models(spark, folder).mart_first_week_resolution_rate, ["month_start", "severity_tier"]
    )


def first_week_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_week_rate(_models(spark, folder).mart_first_week_resolution_rate, ["month_start"]).orderBy(
        F.asc_nulls_first("month_start")
    )


def first_week_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_week_rate(
        _models(spark, folder).mart_first_week_resolution_rate, ["month_start", "request_category"]
    )


def ticket_mix_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_mix_share(_models(spark, folder).mart_ticket_mix, is_resolved=True)


def ticket_mix_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_mix_matrix(_models(spark, folder).mart_ticket_mix)


def agent_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agent_ranking(_models(spark, folder).mart_agent_throughput)


def csat_overall(spark: SparkSession, folder: str) -> DataFrame:
    return reports.csat_overall(_models(spark, folder).mart_csat_by_category)


def kpi_filtered_slice(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_filtered_slice(_models(spark, folder).mart_sla_compliance)


def slowest_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.slowest_categories(_models(spark, folder).mart_resolution_time)


# ------------------------------------------------------------------ checks
def check_ticket_id_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ticket_id_not_null(_models(spark, folder).stg_tickets)


def check_ticket_id_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ticket_id_unique(_models(spark, folder).stg_tickets)


def check_ticket_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ticket_accepted_values(_models(spark, folder).current_tickets)


def check_ticket_agent_relationship(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return quality.check_ticket_agent_relationship(m.current_tickets, m.current_agents)


def check_resolution_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_resolution_non_negative(_models(spark, folder).current_tickets)


def check_ticket_date_not_in_future(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ticket_date_not_in_future(_models(spark, folder).current_tickets)


def check_sla_counts_within_total(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sla_counts_within_total(_models(spark, folder).mart_sla_compliance)


def check_level_label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_level_label_pairs(_models(spark, folder).current_tickets)


def check_agent_email_format(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_agent_email_format(_models(spark, folder).current_agents)


def check_agent_date_of_birth(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_agent_date_of_birth(_models(spark, folder).current_agents)


def check_sla_grain_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sla_grain_unique(_models(spark, folder).mart_sla_compliance)


def check_dim_sort_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return quality.check_dim_sort_key_unique(m.dim_severity, m.dim_priority)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check over the models, one report row per check."""
    m = _models(spark, folder).materialize_current()
    models = {name: m.model(name) for name in MODEL_NAMES}
    return quality.run_checks(models, quality.declared_checks())


# --------------------------------------------------------------- profiling
def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.source_freshness({"tickets": raw_tickets(spark, folder), "agents": raw_agents(spark, folder)})


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.source_row_counts(
        {"tickets": (raw_tickets(spark, folder), "id_ticket"), "agents": (raw_agents(spark, folder), "agent_id")}
    )


def sync_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.sync_batch_summary(raw_tickets(spark, folder))


def duplicate_sync_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_sync_rows(raw_tickets(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return profiling.late_arrival_profile(m.stg_tickets, m.current_tickets)


def reopened_tickets(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return profiling.reopened_tickets(m.stg_tickets, m.current_tickets)


# ------------------------------------------------------------------ agents
def agent_sla_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return agents.agent_sla_leaderboard(m.current_tickets, m.current_agents)


def agent_csat_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return agents.agent_csat_leaderboard(m.current_tickets, m.current_agents)


def agent_rolling_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return agents.agent_rolling_throughput(_models(spark, folder).mart_agent_throughput)


def agent_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return agents.agent_activity_span(m.current_tickets, m.current_agents)


def agents_without_tickets(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return agents.agents_without_tickets(m.current_tickets, m.current_agents)


def top_requesters(spark: SparkSession, folder: str) -> DataFrame:
    return agents.top_requesters(_models(spark, folder).current_tickets)


# ---------------------------------------------------------------- analysis
def monthly_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.monthly_kpi_summary(_models(spark, folder).current_tickets)


def csat_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.csat_monthly_trend(_models(spark, folder).current_tickets)


def resolution_time_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.resolution_time_by_month(_models(spark, folder).current_tickets)


def csat_by_resolution_days(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.csat_by_resolution_days(_models(spark, folder).current_tickets)


def csat_speed_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.csat_speed_correlation(_models(spark, folder).current_tickets)


def unassigned_unclassified_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.unassigned_unclassified_profile(_models(spark, folder).current_tickets)


def ticket_intake_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.ticket_intake_weekly(_models(spark, folder).current_tickets)


def open_ticket_aging(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.open_ticket_aging(_models(spark, folder).current_tickets)


def sla_breach_list(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sla_breach_list(_models(spark, folder).current_tickets)


def backlog_weekly(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder)
    return analysis.backlog_weekly(m.current_tickets, m.int_date_spine)


def sla_compliance_by_severity_target(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sla_compliance_by_severity_target(
        _models(spark, folder).current_tickets, sla_targets(spark, folder)
    )


def approx_resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_resolution_percentiles(_models(spark, folder).current_tickets)


def approx_distinct_requesters(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_distinct_requesters(_models(spark, folder).current_tickets)


def ticket_facts(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return analysis.ticket_facts(m.current_tickets, m.current_agents)


def ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket version with the period in which it was current, written as a table."""
    return refresh.publish_model("ticket_history", history.ticket_history(_models(spark, folder).stg_tickets), _layout(spark))


def sla_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.sla_revision_history(_models(spark, folder).stg_tickets)


def repeat_requests(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.repeat_requests(
        _models(spark, folder).tickets_with("employee_id", "request_category", "ticket_date", "resolution_days")
    )


def time_to_resolve_curve(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.time_to_resolve_curve(
        _models(spark, folder).tickets_with("request_category", "ticket_date", "resolution_days")
    )


def outcome_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.outcome_drivers(
        _models(spark, folder).tickets_with(
            "issue_type", "request_category", "priority_level", "severity_level", "agent_id", "employee_id", "ticket_date",
            "resolution_days", "satisfaction_rate",
        )
    )


def sla_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.sla_change_drivers(
        _models(spark, folder).tickets_with("request_category", "ticket_date", "resolution_days")
    )


def sla_breach_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Breach probability of every ticket opened in 2024, learned from the years before."""
    columns = ["ticket_id", "ticket_date", "resolution_days", *drivers.RISK_KEYS]
    return drivers.sla_breach_risk(stored(_models(spark, folder).tickets_with(*columns), "breach-risk"))


def agent_peak_workload(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return workload.agent_peak_workload(m.tickets_with("agent_id", "ticket_date", "resolution_days"), m.current_agents)


def intake_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected intake of the third quarter of 2024, from the rows that had been loaded when it began."""
    known = raw_tickets(spark, folder).filter(F.col("_fivetran_synced") < F.lit(workload.FORECAST_START))
    return workload.intake_forecast(Models(known, raw_agents(spark, folder)).tickets_with("request_category", "ticket_date"))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder)
    return analysis.mart_reconciliation(
        m.current_tickets,
        m.current_agents,
        m.int_date_spine,
        m.mart_ticket_mix,
        m.mart_agent_throughput,
        m.mart_resolution_time,
        m.mart_sla_compliance,
        m.mart_csat_by_category,
        m.mart_first_week_resolution_rate,
    )


# ---------------------------------------------------- publishing and refresh
def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish all models in place of earlier ones; returns (model, row_count)."""
    return refresh.full_refresh(raw_tickets(spark, folder), raw_agents(spark, folder), _layout(spark))


def table_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all models, then list the stored description of every table and column."""
    layout = _layout(spark)
    refresh.publish_models(Models.from_folder(spark, folder), layout)
    return catalog.list_docs(spark, [layout.stage_db, layout.marts_db])


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all models and read the dashboard's headline figures from the published marts."""
    return reports.dashboard(refresh.publish_models(_models(spark, folder), _layout(spark)))


def publish_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staged tickets, staged agents and the week spine as views that later sessions find by name."""
    return staging_views.publish_staging_views(spark, source_path(folder, "tickets"), source_path(folder, "agents"))


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Five rows of each mart by grain and both dimensions in full."""
    m = _models(spark, folder).materialize_current()
    return preview.preview({name: m.model(name) for name in MODEL_NAMES})


# ----------------------------------------------------- spreadsheet exports
def ingest_sheet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Land export lines as raw-ticket text rows and quarantine malformed lines; returns the landed rows."""
    return _land(spark, folder, lasting_dir(spark, "sheet-exports"))


def _land(spark: SparkSession, folder: str, base: str, landing: str | None = None) -> DataFrame:
    return sheet_export.land_exports(sheet_export_lines(spark, folder), f"{base}/landed", f"{base}/malformed", landing)


def merge_sheet_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Land the spreadsheet exports and upsert them into the current tickets, newest version winning.

    The result has a table of its own, ``current_tickets_with_exports``, so that the next
    merge of the synced rows alone doesn't drop the exports. Malformed and non-numeric
    lines are quarantined beside the landed rows.
    """
    base, landing = lasting_dir(spark, "sheet-exports"), uuid.uuid4().hex
    typed, refused = sheet_export.typed_exports(_land(spark, folder, base, landing))
    sheet_export.replace_files(refused, f"{base}/non_numeric", landing)
    staged_exports = staging.stage_tickets(typed, extra=("export_file", "line_no"))
    merged = current.current_with_exports(_models(spark, folder).stg_tickets, staged_exports)
    return refresh.publish_model("current_tickets_with_exports", merged, _layout(spark))


# ------------------------------------------------------ incremental refresh
INCREMENTAL_WATERMARK = dt.datetime(2024, 7, 1, 0, 0, 0)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build from rows loaded up to the watermark, then apply later loads batch by batch.

    Below a home folder, the next run continues after the last committed batch.
    """
    store = incremental.StateStore(lasting_dir(spark, "incremental"))
    return incremental.incremental_refresh(
        raw_tickets(spark, folder), raw_agents(spark, folder), store, INCREMENTAL_WATERMARK
    )


CHANGES_SINCE = dt.datetime(2024, 12, 27, 0, 0, 0)


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the loads of the last week of 2024 and later to the marts as they stood before, and count the changes.

    Every run starts from the same earlier state, so it also works in tables of its own.
    """
    base = new_work_dir(spark, "changes")
    run = base.rsplit("-", 1)[-1]
    layout = refresh.Layout(f"{base}/tables", stage_db=f"helpdesk_stage_{run}", marts_db=f"helpdesk_marts_{run}")
    return changes.refresh_changes(
        raw_tickets(spark, folder), raw_agents(spark, folder), incremental.StateStore(f"{base}/state"), CHANGES_SINCE, layout
    )


# --------------------------------------------------------------- streaming
def _stream_layout(spark: SparkSession, purpose: str) -> maintain.StreamLayout:
    return maintain.StreamLayout(lasting_dir(spark, purpose))


def stream_current_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Current tickets maintained by a stream over the raw sync rows (all available rows)."""
    layout = _stream_layout(spark, "stream-current-tickets")
    maintain.run_available(maintain.start_ticket_stream(spark, maintain.read_source_stream(spark, folder, "tickets"), layout))
    return maintain.current_tickets_now(spark, layout)


def stream_sla_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """The SLA mart maintained by a stream over the raw sync rows and published after each batch."""
    layout, tables = _stream_layout(spark, "stream-sla"), _layout(spark)

    def publish(session: SparkSession) -> None:
        mart = maintain.models_now(session, layout)["mart_sla_compliance"]
        refresh.publish_model("mart_sla_compliance", mart, tables)

    source = maintain.read_source_stream(spark, folder, "tickets")
    maintain.run_available(maintain.start_ticket_stream(spark, source, layout, after_batch=publish))
    return maintain.models_now(spark, layout)["mart_sla_compliance"]


def stream_ticket_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Refused ticket rows, quarantined by a stream over the raw sync rows."""
    layout = _stream_layout(spark, "stream-rejects")
    source = maintain.read_source_stream(spark, folder, "tickets")
    maintain.run_available([maintain.start_ticket_quarantine(source, layout)])
    return maintain.quarantine(spark, layout, "tickets")


def stream_agent_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """The dense agent x week throughput mart maintained from ticket and agent streams."""
    layout = _stream_layout(spark, "stream-throughput")
    queries = maintain.start_ticket_stream(spark, maintain.read_source_stream(spark, folder, "tickets"), layout)
    queries += maintain.start_agent_stream(spark, maintain.read_source_stream(spark, folder, "agents"), layout)
    maintain.run_available(queries)
    return maintain.models_now(spark, layout)["mart_agent_throughput"]


def stream_overdue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets that passed the SLA target while open, kept up to date by a stream over the raw sync rows."""
    table = alerts.AlertTable(lasting_dir(spark, "stream-overdue-alerts"))
    maintain.run_available([alerts.start_alert_stream(maintain.read_source_stream(spark, folder, "tickets"), table)])
    return table.due(spark)
