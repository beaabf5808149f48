"""Dimensions derived from the labels seen in current tickets, and the week spine.

The dimensions are distinct (level, label) pairs, so a level seen with two
labels yields two rows with the same sort key; marts join on the level alone
and then count such tickets once per label. That is the modelled behaviour and
the sort-key uniqueness check reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.calendar import closure_date, month_start, week_start, weeks_between
from ticketlens.functions.labels import (
    priority_code,
    priority_display,
    priority_tier,
    severity_display,
    severity_tier,
)


def severity_dim(current: DataFrame) -> DataFrame:
    """sort_key, raw_label, display_label, business_tier for each observed pair."""
    pairs = current.select(
        F.col("severity_level").alias("sort_key"), F.col("severity_label").alias("raw_label")
    ).distinct()
    return pairs.select(
        "sort_key",
        "raw_label",
        severity_display(F.col("raw_label")).alias("display_label"),
        severity_tier(F.col("sort_key")).alias("business_tier"),
    )


def priority_dim(current: DataFrame) -> DataFrame:
    """sort_key, raw_label, display_label, p_code, business_tier for each observed pair."""
    pairs = current.select(
        F.col("priority_level").alias("sort_key"), F.col("priority_label").alias("raw_label")
    ).distinct()
    return pairs.select(
        "sort_key",
        "raw_label",
        priority_display(F.col("raw_label")).alias("display_label"),
        priority_code(F.col("sort_key")).alias("p_code"),
        priority_tier(F.col("sort_key")).alias("business_tier"),
    )


def spine_bounds(current: DataFrame) -> DataFrame:
    """One row: the first week (earliest open date) and last week (latest closure)."""
    closure = F.when(
        F.col("ticket_date").isNotNull() & F.col("resolution_days").isNotNull(),
        closure_date(F.col("ticket_date"), F.col("resolution_days")),
    )
    return current.agg(
        week_start(F.min("ticket_date")).alias("first_week"),
        week_start(F.max(closure)).alias("last_week"),
    )


def spine_from_bounds(bounds: DataFrame) -> DataFrame:
    """Weeks from a one-row (first_week, last_week) DataFrame, with their months."""
    weeks = bounds.select(F.explode(weeks_between(F.col("first_week"), F.col("last_week"))).alias("week_start"))
    return weeks.select("week_start", month_start(F.col("week_start")).alias("month_start"))


def week_spine(current: DataFrame) -> DataFrame:
    """Every Monday from the first open week to the last closure week, with its month.

    Empty when there is no closure or the bounds are inverted. The spine is
    bounded by the calendar (four-digit years), never by the ticket count.
    """
    return spine_from_bounds(spine_bounds(current))


# Reference SQL (DuckDB), over current_tickets.
DIM_SEVERITY_SQL = """
SELECT sort_key, raw_label,
       CASE raw_label WHEN 'Unclasified' THEN 'Unclassified' WHEN 'Mayor' THEN 'Major' ELSE raw_label END
         AS display_label,
       CASE sort_key WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High'
                     WHEN 4 THEN 'Critical' END AS business_tier
FROM (SELECT DISTINCT severity_level AS sort_key, severity_label AS raw_label FROM current_tickets)
"""

DIM_PRIORITY_SQL = """
SELECT sort_key, raw_label,
       CASE raw_label WHEN 'Unassiged' THEN 'Unassigned' WHEN 'Mid' THEN 'Medium' ELSE raw_label END
         AS display_label,
       CASE sort_key WHEN 0 THEN 'P4' WHEN 1 THEN 'P3' WHEN 2 THEN 'P2' WHEN 3 THEN 'P1' END AS p_code,
       CASE sort_key WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' END
         AS business_tier
FROM (SELECT DISTINCT priority_level AS sort_key, priority_label AS raw_label FROM current_tickets)
"""

INT_DATE_SPINE_SQL = """
SELECT CAST(w AS DATE) AS week_start, CAST(date_trunc('month', CAST(w AS DATE)) AS DATE) AS month_start
FROM (
  SELECT CAST(date_trunc('week', min(ticket_date)) AS DATE) AS lo,
         CAST(date_trunc('week', max(CASE WHEN ticket_date IS NOT NULL AND resolution_days IS NOT NULL
                                          THEN ticket_date + resolution_days END)) AS DATE) AS hi
  FROM current_tickets
) b, unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 7 DAY)) AS g(w)
WHERE b.lo <= b.hi
"""
