"""Table and column descriptions stored with every published model."""

TABLE_DOCS = {
    "stg_tickets": "Typed raw ticket sync rows: every accepted row, all versions and repeats.",
    "stg_agents": "Typed raw agent sync rows with names derived from the email address.",
    "staging_rejects": "Raw ticket and agent rows refused by the staging type and length rules, with reasons.",
    "current_tickets": "One row per ticket: the newest staged version by load stamp.",
    "current_tickets_with_exports": "One row per ticket: the newest version among synced rows and spreadsheet exports.",
    "current_agents": "One row per agent: the newest staged version by load stamp.",
    "int_date_spine": "Every Monday from the first ticket open week to the last closure week.",
    "dim_severity": "Observed severity level and label pairs with display label and business tier.",
    "dim_priority": "Observed priority level and label pairs with display label, P-code and business tier.",
    "mart_ticket_mix": "Current tickets counted by severity, priority and resolution status.",
    "mart_agent_throughput": "Resolved tickets per agent and closure week, zero-filled over agents and weeks.",
    "mart_resolution_time": "Median, p75 and p95 resolution days of resolved tickets by issue type and category.",
    "mart_sla_compliance": "Resolved tickets within and beyond the SLA target by open month, type, category and severity.",
    "mart_csat_by_category": "Satisfaction responses, points, mean, promoters and detractors per category.",
    "mart_first_week_resolution_rate": "Resolved tickets and those resolved within 7 days by open month, category, severity.",
}

COLUMN_DOCS = {
    "ticket_id": "Ticket number as synced.",
    "agent_id": "Assigned agent.",
    "employee_id": "Requesting employee.",
    "ticket_date": "Open date; NULL when the source text is not a month/day/year date.",
    "issue_type": "IT Request or IT Error, as synced.",
    "request_category": "Request category, as synced.",
    "priority_level": "Numeric priority level.",
    "priority_label": "Priority label as synced, trimmed.",
    "severity_level": "Numeric severity level.",
    "severity_label": "Severity label as synced, trimmed.",
    "satisfaction_rate": "Customer score; NULL when unrated.",
    "resolution_days": "Calendar days from open to closure; NULL while open.",
    "source_load_timestamp": "Load stamp of the sync that wrote the row.",
    "is_resolved": "True when resolution days are known.",
    "version_count": "Number of distinct load stamps seen for the ticket.",
    "first_name": "First name from the email address.",
    "last_name": "Last name from the email address; empty when there is none.",
    "full_name": "First and last name joined by a space.",
    "email": "Email address as synced.",
    "year_of_birth": "Birth year.",
    "month_of_birth": "Birth month.",
    "day_of_birth": "Birth day.",
    "source": "Source table of a refused row.",
    "record_id": "Key of the refused row.",
    "reasons": "Sorted names of the rules the row broke.",
    "week_start": "Monday starting the week.",
    "month_start": "First day of the month.",
    "sort_key": "Level used to join tickets and to sort.",
    "raw_label": "Label as synced.",
    "display_label": "Corrected label for display.",
    "business_tier": "Business tier of the level.",
    "p_code": "Priority code, P1 highest.",
    "severity": "Severity display label.",
    "severity_tier": "Severity business tier.",
    "severity_sort": "Severity level.",
    "priority": "Priority display label.",
    "priority_code": "Priority code.",
    "priority_tier": "Priority business tier.",
    "priority_sort": "Priority level.",
    "ticket_count": "Tickets in the group.",
    "agent_name": "Agent full name.",
    "tickets_resolved": "Resolved tickets in the group.",
    "median_resolution_days": "Interpolated median of resolution days.",
    "p75_resolution_days": "Interpolated 75th percentile of resolution days, 2 decimals.",
    "p95_resolution_days": "Interpolated 95th percentile of resolution days, 2 decimals.",
    "sla_target_days": "SLA target in days.",
    "resolved_ticket_count": "Resolved tickets in the group.",
    "tickets_within_sla": "Resolved within the SLA target.",
    "tickets_breached_sla": "Resolved beyond the SLA target.",
    "responses": "Rated tickets.",
    "csat_points_sum": "Sum of scores.",
    "avg_csat": "Mean score, 2 decimals.",
    "promoters": "Scores of 4 or more.",
    "detractors": "Scores of 2 or less.",
    "total_resolved": "Resolved tickets in the group.",
    "resolved_within_7_days": "Resolved within 7 days.",
}
