"""Current state: merge synced versions into one row per ticket and per agent.

The newest row by load stamp wins; arrival order never matters. Rows sharing a
key and a stamp are copies. Where only the newest row is asked for, each task first
keeps its own newest row per key, so that one shuffle moves no copies and no old
versions. To count versions as well, one shuffle brings all rows of a key together,
copies included. Columns that a query does not use, ``version_count`` among them,
are neither shuffled nor computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.schemas import CURRENT_TICKET_COLUMNS, STAGED_AGENT_COLUMNS, STAGED_TICKET_COLUMNS


def latest_by_key(
    staged: DataFrame, key: str, columns: list[str], count_versions: bool, order: tuple[str, ...] = ("source_load_timestamp",)
) -> DataFrame:
    """One row per non-NULL ``key``: the row that is greatest in ``order``, the load stamp unless given.

    With ``count_versions`` a ``version_count`` column holds the number of
    distinct versions of the key in that order.
    """
    versions = staged.select(*columns).filter(F.col(key).isNotNull())
    newest_first = Window.partitionBy(key).orderBy(*map(F.desc, order))
    ranked = versions.withColumn("_rn", F.row_number().over(newest_first))
    out = list(columns)
    if count_versions:
        ranked = ranked.withColumn("_stamp_rank", F.dense_rank().over(newest_first)).withColumn(
            "version_count", F.max("_stamp_rank").over(Window.partitionBy(key)).cast("long")
        )
        out.append("version_count")
    return ranked.filter(F.col("_rn") == 1).select(*out)


def current_tickets(stg_tickets: DataFrame) -> DataFrame:
    """One current row per ticket id, with ``is_resolved`` and ``version_count``."""
    latest = latest_by_key(stg_tickets, "ticket_id", STAGED_TICKET_COLUMNS, count_versions=True)
    return latest.withColumn("is_resolved", F.col("resolution_days").isNotNull()).select(*CURRENT_TICKET_COLUMNS)


def current_ticket_columns(stg_tickets: DataFrame, columns: list[str]) -> DataFrame:
    """Some staged columns of every current ticket; only these, the id and the stamp are shuffled."""
    keys = ["ticket_id", "source_load_timestamp"]
    rest = [c for c in columns if c not in keys]
    return latest_by_key(stg_tickets, "ticket_id", keys + rest, count_versions=False).select(*columns)


def current_agents(stg_agents: DataFrame) -> DataFrame:
    """One current row per agent id."""
    return latest_by_key(stg_agents, "agent_id", STAGED_AGENT_COLUMNS, count_versions=False).select(
        *STAGED_AGENT_COLUMNS
    )


# Reference SQL (DuckDB), over the staged models.
CURRENT_TICKETS_SQL = """
SELECT s.ticket_id, s.agent_id, s.employee_id, s.ticket_date, s.issue_type, s.request_category,
       s.priority_level, s.priority_label, s.severity_level, s.severity_label,
       s.satisfaction_rate, s.resolution_days, s.source_load_timestamp,
       s.resolution_days IS NOT NULL AS is_resolved, v.version_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY source_load_timestamp DESC) AS rn
  FROM stg_tickets WHERE ticket_id IS NOT NULL
) s
JOIN (
  SELECT ticket_id, count(DISTINCT source_load_timestamp) AS version_count
  FROM stg_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id
) v USING (ticket_id)
WHERE s.rn = 1
"""

CURRENT_AGENTS_SQL = """
SELECT agent_id, first_name, last_name, full_name, email, year_of_birth, month_of_birth,
       day_of_birth, source_load_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY source_load_timestamp DESC) AS rn
  FROM stg_agents WHERE agent_id IS NOT NULL
)
WHERE rn = 1
"""


def current_with_exports(stg_tickets: DataFrame, staged_exports: DataFrame) -> DataFrame:
    """Current tickets over synced rows and staged spreadsheet export rows together.

    The newest stamp wins; on equal stamps an export row beats a synced row, a
    later export file beats an earlier one, and a larger line number wins within
    a file. ``version_count`` counts distinct (stamp, file, line) versions;
    synced rows sharing a stamp are copies and count once.
    """
    synced = stg_tickets.select(
        *STAGED_TICKET_COLUMNS, F.lit(0).alias("_src"), F.lit("").alias("_file"), F.lit(0).alias("_line")
    )
    exported = staged_exports.select(
        *STAGED_TICKET_COLUMNS, F.lit(1).alias("_src"), F.col("export_file").alias("_file"), F.col("line_no").alias("_line")
    )
    rows = synced.unionByName(exported).filter(F.col("ticket_id").isNotNull())
    order = ["source_load_timestamp", "_src", "_file", "_line"]
    out = latest_by_key(rows, "ticket_id", rows.columns, count_versions=True, order=order)
    return out.withColumn("is_resolved", F.col("resolution_days").isNotNull()).select(*CURRENT_TICKET_COLUMNS)


def merge_sheet_exports_sql() -> str:
    """Reference SQL (DuckDB): current tickets over synced rows and landed exports."""
    from ticketlens.operators.staging import TICKET_REASONS_SQL, TICKET_TYPED_SQL_TEMPLATE
    from ticketlens.sources.sheet_export import INGEST_SHEET_EXPORT_SQL

    num = r"' *([+-]?[0-9]+)(\.0+)? *'"

    def as_number(c: str) -> str:
        return f"CAST(regexp_extract({c}, '^ *([+-]?[0-9]+)', 1) AS BIGINT) AS {c}"

    numeric = ["agent_id", "employee_id", "satisfaction_rate", "resolution_time_days_"]
    ok = " AND ".join(f"({c} IS NULL OR regexp_full_match({c}, {num}))" for c in numeric)
    typed_exports = f"""
SELECT export_file, line_no, id_ticket, {as_number('agent_id')}, {as_number('employee_id')}, date, issue_type,
       request_category, priority, severity, {as_number('satisfaction_rate')},
       {as_number('resolution_time_days_')}, _fivetran_synced
FROM landed_exports WHERE {ok}
"""
    export_typed = TICKET_TYPED_SQL_TEMPLATE.replace("{extra}", "export_file, line_no,").replace("{source}", "typed_exports")
    export_reasons = TICKET_REASONS_SQL.replace("FROM ticket_typed", "FROM export_typed")
    body = """
WITH landed_exports AS (""" + INGEST_SHEET_EXPORT_SQL + """),
typed_exports AS (""" + typed_exports + """),
export_typed AS (""" + export_typed + """),
export_reasons AS (""" + export_reasons + """),
versions AS (
  SELECT ticket_id, agent_id, employee_id, ticket_date, issue_type, request_category, priority_level,
         priority_label, severity_level, severity_label, satisfaction_rate, resolution_days, source_load_timestamp,
         0 AS src, '' AS file, 0 AS line
  FROM stg_tickets WHERE ticket_id IS NOT NULL
  UNION ALL
  SELECT ticket_id, agent_id, employee_id, ticket_date, issue_type, request_category, priority_level,
         priority_label, severity_level, severity_label, satisfaction_rate, resolution_days, source_load_timestamp,
         1, export_file, line_no
  FROM export_reasons WHERE len(reasons) = 0 AND ticket_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id
                               ORDER BY source_load_timestamp DESC, src DESC, file DESC, line DESC) AS rn
  FROM versions
),
counts AS (
  SELECT ticket_id, count(*) AS version_count
  FROM (SELECT DISTINCT ticket_id, source_load_timestamp, src, file, line FROM versions) GROUP BY ticket_id
)
SELECT r.ticket_id, r.agent_id, r.employee_id, r.ticket_date, r.issue_type, r.request_category,
       r.priority_level, r.priority_label, r.severity_level, r.severity_label, r.satisfaction_rate,
       r.resolution_days, r.source_load_timestamp, r.resolution_days IS NOT NULL AS is_resolved, c.version_count
FROM ranked r JOIN counts c USING (ticket_id) WHERE r.rn = 1
"""
    return body
