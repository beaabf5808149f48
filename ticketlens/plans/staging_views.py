"""Lasting views of the staged tickets, the staged agents and the week spine.

The views store no rows: each read stages the raw files as they are then. Any
session on the same catalog finds them by name; a catalog that is kept in a
metastore keeps them after the application has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.parsing import LEVEL_LABEL_SEPARATOR, MONTH_DAY_YEAR, WORD_BREAK_AFTER
from ticketlens.operators.staging import (
    DAYS_RANGE, EMAIL_MAX, FULL_NAME_MAX, LABEL_MAX, MONTH_DAY_RANGE, NAME_MAX, SCORE_RANGE, TEXT_MAX, TICKET_ID_MAX,
    YEAR_RANGE,
)

VIEW_NAMES = ["stg_tickets", "stg_agents", "int_date_spine"]


def _within(column: str, bounds: tuple[int, int]) -> str:
    return f"coalesce({column} BETWEEN {bounds[0]} AND {bounds[1]}, true)"


def _at_most(column: str, length: int) -> str:
    return f"coalesce(length({column}) <= {length}, true)"


def _level(column: str) -> str:
    return f"try_cast(split_part({column}, '{LEVEL_LABEL_SEPARATOR}', 1) AS INT)"


def _label(column: str) -> str:
    return f"trim(split_part({column}, '{LEVEL_LABEL_SEPARATOR}', 2))"


def _name(part: int) -> str:
    words = f"split(lower(split_part(split_part(email, '@', 1), '.', {part})), '{WORD_BREAK_AFTER}', -1)"
    return f"array_join(transform({words}, w -> concat(upper(substring(w, 1, 1)), substring(w, 2))), '')"


def staged_tickets_sql(source: str) -> str:
    """Spark SQL of the accepted, typed rows of the raw ticket relation ``source``."""
    return f"""
WITH split AS (
  SELECT *, {_level('priority')} AS priority_level, {_label('priority')} AS priority_label,
         {_level('severity')} AS severity_level, {_label('severity')} AS severity_label
  FROM {source}
)
SELECT id_ticket AS ticket_id, agent_id, employee_id,
       CASE WHEN date RLIKE '{MONTH_DAY_YEAR}' THEN try_to_date(date, 'M/d/yyyy') END AS ticket_date,
       issue_type, request_category, priority_level, priority_label, severity_level, severity_label,
       try_cast(satisfaction_rate AS INT) AS satisfaction_rate,
       try_cast(resolution_time_days_ AS INT) AS resolution_days, _fivetran_synced AS source_load_timestamp
FROM split
WHERE {_at_most('id_ticket', TICKET_ID_MAX)}
  AND (priority IS NULL OR coalesce(priority_level BETWEEN -9 AND 9, false))
  AND (severity IS NULL OR coalesce(severity_level BETWEEN -9 AND 9, false))
  AND {_at_most('priority_label', LABEL_MAX)} AND {_at_most('severity_label', LABEL_MAX)}
  AND {_at_most('issue_type', TEXT_MAX)} AND {_at_most('request_category', TEXT_MAX)}
  AND {_within('satisfaction_rate', SCORE_RANGE)} AND {_within('resolution_time_days_', DAYS_RANGE)}
"""


def staged_agents_sql(source: str) -> str:
    """Spark SQL of the accepted, typed rows of the raw agent relation ``source``."""
    return f"""
WITH named AS (SELECT *, {_name(1)} AS first_name, {_name(2)} AS last_name FROM {source})
SELECT agent_id, first_name, last_name, concat(first_name, ' ', last_name) AS full_name, email,
       try_cast(year_of_birth AS INT) AS year_of_birth, try_cast(month_of_birth AS INT) AS month_of_birth,
       try_cast(day_of_birth AS INT) AS day_of_birth, _fivetran_synced AS source_load_timestamp
FROM named
WHERE {_at_most('first_name', NAME_MAX)} AND {_at_most('last_name', NAME_MAX)}
  AND {_at_most("concat(first_name, ' ', last_name)", FULL_NAME_MAX)} AND {_at_most('email', EMAIL_MAX)}
  AND {_within('year_of_birth', YEAR_RANGE)}
  AND {_within('month_of_birth', MONTH_DAY_RANGE)} AND {_within('day_of_birth', MONTH_DAY_RANGE)}
"""


def week_spine_sql(staged_tickets: str) -> str:
    """Spark SQL of every week from the first opening to the last closure of the current tickets."""
    return f"""
WITH newest AS (
  SELECT ticket_date, resolution_days,
         row_number() OVER (PARTITION BY ticket_id ORDER BY source_load_timestamp DESC) AS age
  FROM {staged_tickets} WHERE ticket_id IS NOT NULL
),
bounds AS (
  SELECT trunc(min(ticket_date), 'week') AS first_week,
         trunc(max(date_add(ticket_date, resolution_days)), 'week') AS last_week
  FROM newest WHERE age = 1
),
weeks AS (
  SELECT explode(CASE WHEN first_week <= last_week
                      THEN sequence(first_week, last_week, INTERVAL 7 DAYS) END) AS week_start
  FROM bounds
)
SELECT week_start, trunc(week_start, 'month') AS month_start FROM weeks
"""


def publish_staging_views(spark: SparkSession, tickets_path: str, agents_path: str, database: str = "default") -> DataFrame:
    """Create or replace the three views in ``database`` and describe what they show.

    The paths are those of the raw Parquet files or folders. Returns model,
    column_name, position, row_count and filled_count (rows where the column is
    not NULL), read through the published names; empty sources give zeros.
    """
    statements = {
        "stg_tickets": staged_tickets_sql(f"parquet.`{tickets_path.replace('`', '``')}`"),
        "stg_agents": staged_agents_sql(f"parquet.`{agents_path.replace('`', '``')}`"),
        "int_date_spine": week_spine_sql(f"{database}.stg_tickets"),
    }
    described = []
    for name in VIEW_NAMES:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {statements[name]}")
        described.append(_filled_columns(spark.table(f"{database}.{name}"), name))
    return described[0].unionByName(described[1]).unionByName(described[2])


def _filled_columns(view: DataFrame, name: str) -> DataFrame:
    counts = view.agg(F.count("*").alias("rows"), F.struct(*[F.count(c).alias(c) for c in view.columns]).alias("filled"))
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col("rows").alias("row_count"),
                 F.col("filled")[c].alias("filled_count"))
        for i, c in enumerate(view.columns, 1)
    ]
    return counts.select(F.lit(name).alias("model"), F.inline(F.array(*columns)))


# Reference SQL (DuckDB), over the staged models.
STAGING_VIEWS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{name}' AS model, column_name, position, row_count, filled_count
FROM (SELECT count(*) AS row_count, {', '.join(f'count({c}) AS n{i}' for i, c in enumerate(columns, 1))} FROM {name}),
     LATERAL (VALUES {', '.join(f"('{c}', {i}, n{i})" for i, c in enumerate(columns, 1))})
     AS v(column_name, position, filled_count)"""
    for name, columns in {
        "stg_tickets": [
            "ticket_id", "agent_id", "employee_id", "ticket_date", "issue_type", "request_category", "priority_level",
            "priority_label", "severity_level", "severity_label", "satisfaction_rate", "resolution_days",
            "source_load_timestamp",
        ],
        "stg_agents": [
            "agent_id", "first_name", "last_name", "full_name", "email", "year_of_birth", "month_of_birth",
            "day_of_birth", "source_load_timestamp",
        ],
        "int_date_spine": ["week_start", "month_start"],
    }.items()
)
