"""Declared schemas of the raw sources and of the staged models.

Raw sources are always read with these schemas, never inferred, so a loader
that changes a column type fails loudly instead of silently re-typing a KPI.
"""

from pyspark.sql import types as T

RAW_TICKETS = T.StructType(
    [
        T.StructField("id_ticket", T.StringType()),
        T.StructField("agent_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("request_category", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("satisfaction_rate", T.LongType()),
        T.StructField("resolution_time_days_", T.LongType()),
        T.StructField("_fivetran_synced", T.TimestampNTZType()),
    ]
)

RAW_AGENTS = T.StructType(
    [
        T.StructField("agent_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("year_of_birth", T.LongType()),
        T.StructField("month_of_birth", T.LongType()),
        T.StructField("day_of_birth", T.LongType()),
        T.StructField("_fivetran_synced", T.TimestampNTZType()),
    ]
)

SHEET_EXPORT_LINES = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SLA_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("severity_level", T.IntegerType()),
        T.StructField("target_days", T.IntegerType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

RAW_SCHEMAS = {
    "tickets": RAW_TICKETS,
    "agents": RAW_AGENTS,
    "sheet_export_lines": SHEET_EXPORT_LINES,
    "sla_targets": SLA_TARGETS,
}

# Raw ticket columns as text, the shape in which spreadsheet exports land.
RAW_TICKET_TEXT_COLUMNS = [
    "id_ticket",
    "agent_id",
    "employee_id",
    "date",
    "issue_type",
    "request_category",
    "priority",
    "severity",
    "satisfaction_rate",
    "resolution_time_days_",
]

STAGED_TICKET_COLUMNS = [
    "ticket_id",
    "agent_id",
    "employee_id",
    "ticket_date",
    "issue_type",
    "request_category",
    "priority_level",
    "priority_label",
    "severity_level",
    "severity_label",
    "satisfaction_rate",
    "resolution_days",
    "source_load_timestamp",
]

CURRENT_TICKET_COLUMNS = STAGED_TICKET_COLUMNS + ["is_resolved", "version_count"]

STAGED_AGENT_COLUMNS = [
    "agent_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "year_of_birth",
    "month_of_birth",
    "day_of_birth",
    "source_load_timestamp",
]
