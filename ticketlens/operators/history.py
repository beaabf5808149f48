"""Every version of each ticket with the period in which it was current, and what past reports showed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.calendar import month_start
from ticketlens.functions.rates import pct
from ticketlens.schemas import STAGED_TICKET_COLUMNS

SLA_TARGET_DAYS = 3


def ticket_history(stg_tickets: DataFrame) -> DataFrame:
    """One row per ticket and load stamp; a version ends when the next one by stamp begins."""
    stamp = F.col("source_load_timestamp")
    versions = stg_tickets.select(*STAGED_TICKET_COLUMNS).filter("ticket_id IS NOT NULL")
    following = F.lead(stamp).over(Window.partitionBy("ticket_id").orderBy(stamp))
    fields = [c for c in STAGED_TICKET_COLUMNS if c != "source_load_timestamp"]
    # Of copies, which share a stamp, only the last one is followed by another stamp or by none.
    return (
        versions.select(*fields, stamp.alias("valid_from"), following.alias("valid_to"))
        .filter("valid_to IS NULL OR valid_to > valid_from").withColumn("is_current", F.col("valid_to").isNull())
    )


def sla_revision_history(stg_tickets: DataFrame) -> DataFrame:
    """The SLA rate of each open month as it stood at every later month start.

    Versions are first counted by open month and by the first and last month start
    that saw them, so that only these few counts are spread over report dates.
    """
    newest = stg_tickets.agg(F.max("source_load_timestamp")).scalar()
    opened = month_start(F.col("ticket_date"))

    def month(stamp):
        return F.trunc(stamp.cast("date"), "month")

    begins = F.col("valid_from")
    at_midnight = month(begins).cast("timestamp_ntz") == begins
    seen_from = F.when(at_midnight, month(begins)).otherwise(F.add_months(month(begins), 1))
    seen_to = month(F.coalesce(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"), newest))
    spans = (
        ticket_history(stg_tickets).filter("resolution_days IS NOT NULL AND ticket_date IS NOT NULL")
        .groupBy(
            opened.alias("month_start"),
            F.greatest(seen_from, F.add_months(opened, 1)).alias("first"), seen_to.alias("last"),
        )
        .agg(F.count("*").alias("n"), F.count_if(F.col("resolution_days") <= SLA_TARGET_DAYS).alias("within"))
        .filter("first <= last")
    )
    dates = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("report_date")
    return (
        spans.select("month_start", dates, "n", "within").groupBy("month_start", "report_date")
        .agg(F.sum("n").alias("resolved_tickets"), F.sum("within").alias("within_sla"))
        .withColumn("sla_pct", pct(F.col("within_sla"), F.col("resolved_tickets")))
    )


# Reference SQL (DuckDB), over the staged models.
TICKET_HISTORY_SQL = """
SELECT ticket_id, agent_id, employee_id, ticket_date, issue_type, request_category, priority_level, priority_label,
       severity_level, severity_label, satisfaction_rate, resolution_days, source_load_timestamp AS valid_from,
       lead(source_load_timestamp) OVER w AS valid_to, lead(source_load_timestamp) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM stg_tickets WHERE ticket_id IS NOT NULL)
WINDOW w AS (PARTITION BY ticket_id ORDER BY source_load_timestamp)
"""

SLA_REVISION_HISTORY_SQL = f"""
WITH history AS ({TICKET_HISTORY_SQL}),
report_dates AS (
  SELECT unnest(generate_series(date_trunc('month', min(source_load_timestamp)),
                                max(source_load_timestamp), INTERVAL 1 MONTH))::TIMESTAMP AS t
  FROM stg_tickets
)
SELECT date_trunc('month', ticket_date)::DATE AS month_start, t::DATE AS report_date,
       count(*) AS resolved_tickets, count(*) FILTER (WHERE resolution_days <= 3) AS within_sla,
       100.0 * count(*) FILTER (WHERE resolution_days <= 3) / count(*) AS sla_pct
FROM history JOIN report_dates ON valid_from <= t AND (valid_to IS NULL OR valid_to > t)
WHERE resolution_days IS NOT NULL AND date_trunc('month', ticket_date) < t
GROUP BY ALL
"""
