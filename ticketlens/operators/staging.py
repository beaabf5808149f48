"""Staging: type and rename raw rows, and quarantine rows the type rules refuse.

Every raw row yields either one staged row or one reject row; nothing is
deduplicated here, so all versions and exact repeats stay visible downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.parsing import (
    label_value,
    level_is_valid,
    level_value,
    names_from_email,
    parse_month_day_year,
)
from ticketlens.schemas import STAGED_AGENT_COLUMNS, STAGED_TICKET_COLUMNS

# Length and range limits of the staged types.
TICKET_ID_MAX = 20
LABEL_MAX = 20
TEXT_MAX = 50
SCORE_RANGE = (-9, 9)
DAYS_RANGE = (-9999, 9999)
NAME_MAX = 20
FULL_NAME_MAX = 50
EMAIL_MAX = 256
YEAR_RANGE = (-9999, 9999)
MONTH_DAY_RANGE = (-99, 99)

REJECT_COLUMNS = ["source", "record_id", "source_load_timestamp", "reasons"]


def _reasons(*checks: tuple[str, Column]) -> Column:
    """Sorted distinct names of the checks whose condition is true (NULL is not).

    Checks are given in name order, so the array is already sorted.
    """
    ordered = sorted(checks, key=lambda c: c[0])
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in ordered])
    return F.array_compact(flagged)


def _refused(*checks: tuple[str, Column]) -> Column:
    """True when any check's condition is true; cheap and fully code-generated."""
    out = F.lit(False)
    for _, cond in checks:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def _outside(c: Column, bounds: tuple[int, int]) -> Column:
    return (c < bounds[0]) | (c > bounds[1])


def _ticket_checks(raw: DataFrame) -> list[tuple[str, Column]]:
    p, s = raw["priority"], raw["severity"]
    return [
        ("id_too_long", F.length(raw["id_ticket"]) > TICKET_ID_MAX),
        ("bad_level", (p.isNotNull() & ~level_is_valid(p)) | (s.isNotNull() & ~level_is_valid(s))),
        ("label_too_long", (F.length(label_value(p)) > LABEL_MAX) | (F.length(label_value(s)) > LABEL_MAX)),
        ("text_too_long", (F.length(raw["issue_type"]) > TEXT_MAX) | (F.length(raw["request_category"]) > TEXT_MAX)),
        (
            "number_out_of_range",
            _outside(raw["satisfaction_rate"], SCORE_RANGE) | _outside(raw["resolution_time_days_"], DAYS_RANGE),
        ),
    ]


def ticket_reject_reasons(raw: DataFrame) -> Column:
    """Reasons why a raw ticket row cannot be typed into the staged schema."""
    return _reasons(*_ticket_checks(raw))


def ticket_refused(raw: DataFrame) -> Column:
    """True when a raw ticket row cannot be typed into the staged schema."""
    return _refused(*_ticket_checks(raw))


def _typed_tickets(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged columns plus the reject reasons of each raw row (and ``extra`` raw columns)."""
    p, s = raw["priority"], raw["severity"]
    return raw.select(
        *[raw[c] for c in extra],
        raw["id_ticket"].alias("ticket_id"),
        raw["agent_id"],
        raw["employee_id"],
        parse_month_day_year(raw["date"]).alias("ticket_date"),
        raw["issue_type"],
        raw["request_category"],
        level_value(p).alias("priority_level"),
        label_value(p).alias("priority_label"),
        level_value(s).alias("severity_level"),
        label_value(s).alias("severity_label"),
        F.when(~_outside(raw["satisfaction_rate"], SCORE_RANGE), raw["satisfaction_rate"].cast("int")).alias(
            "satisfaction_rate"
        ),
        F.when(~_outside(raw["resolution_time_days_"], DAYS_RANGE), raw["resolution_time_days_"].cast("int")).alias(
            "resolution_days"
        ),
        raw["_fivetran_synced"].alias("source_load_timestamp"),
        ticket_refused(raw).alias("_refused"),
        F.when(ticket_refused(raw), ticket_reject_reasons(raw)).alias("_reasons"),
    )


def stage_tickets(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Type every accepted raw ticket row into the staged ticket schema.

    Dates parse as month/day/year (other text is NULL and the row kept);
    priority and severity split into an int level and a trimmed label.
    ``extra`` raw columns (for example an export file name) are carried along.
    """
    typed = _typed_tickets(raw, extra)
    return typed.filter(~F.col("_refused")).select(*STAGED_TICKET_COLUMNS, *extra)


def ticket_rejects(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw ticket rows refused by staging, with the reasons."""
    typed = _typed_tickets(raw, extra)
    return typed.filter(F.col("_refused")).select(
        *extra,
        F.lit("tickets").alias("source"),
        F.col("ticket_id").alias("record_id"),
        "source_load_timestamp",
        F.col("_reasons").alias("reasons"),
    )


def _typed_agents(raw: DataFrame) -> DataFrame:
    names = names_from_email(raw["email"])
    typed = raw.select(
        raw["agent_id"],
        names["first_name"].alias("first_name"),
        names["last_name"].alias("last_name"),
        names["full_name"].alias("full_name"),
        raw["email"],
        raw["year_of_birth"],
        raw["month_of_birth"],
        raw["day_of_birth"],
        raw["_fivetran_synced"].alias("source_load_timestamp"),
    )
    checks = [
        (
            "name_too_long",
            (F.length("first_name") > NAME_MAX)
            | (F.length("last_name") > NAME_MAX)
            | (F.length("full_name") > FULL_NAME_MAX),
        ),
        ("email_too_long", F.length("email") > EMAIL_MAX),
        (
            "number_out_of_range",
            _outside(F.col("year_of_birth"), YEAR_RANGE)
            | _outside(F.col("month_of_birth"), MONTH_DAY_RANGE)
            | _outside(F.col("day_of_birth"), MONTH_DAY_RANGE),
        ),
    ]
    refused = _refused(*checks)
    return typed.withColumn("_refused", refused).withColumn("_reasons", F.when(refused, _reasons(*checks)))


def stage_agents(raw: DataFrame) -> DataFrame:
    """Type every accepted raw agent row; names come from the email address."""
    typed = _typed_agents(raw).filter(~F.col("_refused"))
    return typed.select(
        "agent_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        F.col("year_of_birth").cast("int").alias("year_of_birth"),
        F.col("month_of_birth").cast("int").alias("month_of_birth"),
        F.col("day_of_birth").cast("int").alias("day_of_birth"),
        "source_load_timestamp",
    ).select(*STAGED_AGENT_COLUMNS)


def agent_rejects(raw: DataFrame) -> DataFrame:
    """Raw agent rows refused by staging, with the reasons."""
    typed = _typed_agents(raw)
    return typed.filter(F.col("_refused")).select(
        F.lit("agents").alias("source"),
        F.col("agent_id").cast("string").alias("record_id"),
        "source_load_timestamp",
        F.col("_reasons").alias("reasons"),
    )


def staging_rejects(raw_tickets: DataFrame, raw_agents: DataFrame) -> DataFrame:
    """Quarantine: one row per refused raw ticket or agent row."""
    return ticket_rejects(raw_tickets).unionByName(agent_rejects(raw_agents))


# Reference SQL (DuckDB) over the raw tables: typed ticket rows with reasons.
TICKET_TYPED_SQL_TEMPLATE = r"""
SELECT {extra}
  id_ticket AS ticket_id,
  agent_id,
  employee_id,
  CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_strptime(date, '%m/%d/%Y')::DATE END AS ticket_date,
  issue_type,
  request_category,
  CASE WHEN regexp_full_match(trim(split_part(priority, ' - ', 1)), '[+-]?[0-9]+')
       THEN TRY_CAST(split_part(priority, ' - ', 1) AS INTEGER) END AS priority_level,
  trim(split_part(priority, ' - ', 2)) AS priority_label,
  CASE WHEN regexp_full_match(trim(split_part(severity, ' - ', 1)), '[+-]?[0-9]+')
       THEN TRY_CAST(split_part(severity, ' - ', 1) AS INTEGER) END AS severity_level,
  trim(split_part(severity, ' - ', 2)) AS severity_label,
  CASE WHEN satisfaction_rate BETWEEN -9 AND 9 THEN satisfaction_rate::INTEGER END AS satisfaction_rate,
  CASE WHEN resolution_time_days_ BETWEEN -9999 AND 9999 THEN resolution_time_days_::INTEGER END AS resolution_days,
  _fivetran_synced AS source_load_timestamp,
  priority AS _priority,
  severity AS _severity,
  satisfaction_rate AS _score,
  resolution_time_days_ AS _days
FROM {source}
"""

TICKET_TYPED_SQL = TICKET_TYPED_SQL_TEMPLATE.replace("{extra}", "").replace("{source}", "tickets")

TICKET_REASONS_SQL = r"""
SELECT *,
  list_sort(list_distinct(list_filter([
    CASE WHEN length(ticket_id) > 20 THEN 'id_too_long' END,
    CASE WHEN (_priority IS NOT NULL AND (priority_level IS NULL OR priority_level NOT BETWEEN -9 AND 9))
           OR (_severity IS NOT NULL AND (severity_level IS NULL OR severity_level NOT BETWEEN -9 AND 9))
         THEN 'bad_level' END,
    CASE WHEN length(priority_label) > 20 OR length(severity_label) > 20 THEN 'label_too_long' END,
    CASE WHEN length(issue_type) > 50 OR length(request_category) > 50 THEN 'text_too_long' END,
    CASE WHEN _score NOT BETWEEN -9 AND 9 OR _days NOT BETWEEN -9999 AND 9999 THEN 'number_out_of_range' END
  ], lambda x: x IS NOT NULL))) AS reasons
FROM ticket_typed
"""

STG_TICKETS_SQL = """
SELECT ticket_id, agent_id, employee_id, ticket_date, issue_type, request_category,
       priority_level, priority_label, severity_level, severity_label,
       satisfaction_rate, resolution_days, source_load_timestamp
FROM ticket_reasons
WHERE len(reasons) = 0
"""

AGENT_TYPED_SQL = r"""
SELECT *,
  list_sort(list_distinct(list_filter([
    CASE WHEN length(first_name) > 20 OR length(last_name) > 20 OR length(full_name) > 50 THEN 'name_too_long' END,
    CASE WHEN length(email) > 256 THEN 'email_too_long' END,
    CASE WHEN year_of_birth NOT BETWEEN -9999 AND 9999 OR month_of_birth NOT BETWEEN -99 AND 99
           OR day_of_birth NOT BETWEEN -99 AND 99 THEN 'number_out_of_range' END
  ], lambda x: x IS NOT NULL))) AS reasons
FROM (
  SELECT agent_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email,
         year_of_birth, month_of_birth, day_of_birth, source_load_timestamp
  FROM (
    SELECT agent_id, email, year_of_birth, month_of_birth, day_of_birth,
           _fivetran_synced AS source_load_timestamp,
           array_to_string(list_transform(range(1, length(t1) + 1), lambda i:
             CASE WHEN i = 1 OR substr(t1, i - 1, 1) IN ('-', '_', ' ')
                  THEN upper(substr(t1, i, 1)) ELSE substr(t1, i, 1) END), '') AS first_name,
           array_to_string(list_transform(range(1, length(t2) + 1), lambda i:
             CASE WHEN i = 1 OR substr(t2, i - 1, 1) IN ('-', '_', ' ')
                  THEN upper(substr(t2, i, 1)) ELSE substr(t2, i, 1) END), '') AS last_name
    FROM (
      SELECT *, lower(split_part(split_part(email, '@', 1), '.', 1)) AS t1,
                lower(split_part(split_part(email, '@', 1), '.', 2)) AS t2
      FROM agents
    )
  )
)
"""

STG_AGENTS_SQL = """
SELECT agent_id, first_name, last_name, full_name, email,
       year_of_birth::INTEGER AS year_of_birth, month_of_birth::INTEGER AS month_of_birth,
       day_of_birth::INTEGER AS day_of_birth, source_load_timestamp
FROM agent_typed
WHERE len(reasons) = 0
"""

STAGING_REJECTS_SQL = """
SELECT 'tickets' AS source, ticket_id AS record_id, source_load_timestamp, reasons
FROM ticket_reasons WHERE len(reasons) > 0
UNION ALL
SELECT 'agents', CAST(agent_id AS VARCHAR), source_load_timestamp, reasons
FROM agent_typed WHERE len(reasons) > 0
"""

STAGING_CTES = [
    ("ticket_typed", TICKET_TYPED_SQL),
    ("ticket_reasons", TICKET_REASONS_SQL),
    ("stg_tickets", STG_TICKETS_SQL),
    ("agent_typed", AGENT_TYPED_SQL),
    ("stg_agents", STG_AGENTS_SQL),
]
