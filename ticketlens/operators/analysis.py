"""Analysis reports computed straight from current tickets.

Unlike the marts these count each ticket once (no dimension join). Every
report aggregates before it joins, and the only whole-set windows run over the
week spine, whose length is bounded by the calendar rather than the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import labels
from ticketlens.functions.calendar import closure_date, month_start, week_start
from ticketlens.functions.rates import pct, ratio

SLA_TARGET_DAYS = 3
FIRST_WEEK_DAYS = 7
PROMOTER_MIN = 4
DETRACTOR_MAX = 2
# Reference date for open-ticket aging.
DEFAULT_AGING_AS_OF = dt.date(2025, 1, 3)
# Age buckets in days, bounds inclusive; the last is open-ended.
AGE_BUCKETS = [("0-2", 0, 2), ("3-7", 3, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None)]



def _days():
    return F.col("resolution_days")


def _score():
    return F.col("satisfaction_rate")


def _month():
    return month_start(F.col("ticket_date")).alias("month_start")


def monthly_kpi_summary(current: DataFrame) -> DataFrame:
    """Per open month: intake, resolutions, SLA and first-week rates and satisfaction."""
    agg = current.groupBy(_month()).agg(
        F.count(F.lit(1)).alias("tickets_opened"),
        F.count(_days()).alias("tickets_resolved"),
        F.count_if(_days() <= SLA_TARGET_DAYS).alias("within_sla"),
        F.count_if(_days() <= FIRST_WEEK_DAYS).alias("within_7_days"),
        F.count(_score()).alias("csat_responses"),
        F.sum(_score()).alias("_points"),
    )
    return agg.select(
        "month_start",
        "tickets_opened",
        "tickets_resolved",
        "within_sla",
        "within_7_days",
        pct(F.col("within_sla"), F.col("tickets_resolved")).alias("sla_pct"),
        pct(F.col("within_7_days"), F.col("tickets_resolved")).alias("first_week_pct"),
        "csat_responses",
        ratio(F.col("_points"), F.col("csat_responses")).alias("avg_csat"),
    )


def csat_monthly_trend(current: DataFrame) -> DataFrame:
    """Satisfaction by open month and category with net promoter percentage."""
    agg = (
        current.filter(_score().isNotNull())
        .groupBy(_month(), "request_category")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.sum(_score()).cast("long").alias("csat_points_sum"),
            F.count_if(_score() >= PROMOTER_MIN).alias("promoters"),
            F.count_if(_score() <= DETRACTOR_MAX).alias("detractors"),
        )
    )
    return agg.select(
        "month_start",
        "request_category",
        "responses",
        "csat_points_sum",
        ratio(F.col("csat_points_sum"), F.col("responses")).alias("avg_csat"),
        "promoters",
        "detractors",
        pct(F.col("promoters") - F.col("detractors"), F.col("responses")).alias("net_promoter_pct"),
    )


def resolution_time_by_month(current: DataFrame) -> DataFrame:
    """Exact median and p95 resolution days per open month and category, unrounded."""
    agg = (
        current.filter(_days().isNotNull())
        .groupBy(_month(), "request_category")
        .agg(
            F.count(F.lit(1)).alias("tickets_resolved"),
            F.percentile("resolution_days", F.array(F.lit(0.5), F.lit(0.95))).alias("_p"),
        )
    )
    return agg.select(
        "month_start",
        "request_category",
        "tickets_resolved",
        F.col("_p")[0].alias("median_resolution_days"),
        F.col("_p")[1].alias("p95_resolution_days"),
    )


def csat_by_resolution_days(current: DataFrame) -> DataFrame:
    """Satisfaction per exact resolution time in days."""
    agg = (
        current.filter(_days().isNotNull() & _score().isNotNull())
        .groupBy("resolution_days")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.sum(_score()).alias("_points"),
            F.count_if(_score() >= PROMOTER_MIN).alias("promoters"),
            F.count_if(_score() <= DETRACTOR_MAX).alias("detractors"),
        )
    )
    return agg.select(
        "resolution_days",
        "responses",
        ratio(F.col("_points"), F.col("responses")).alias("avg_csat"),
        "promoters",
        "detractors",
    )


def csat_speed_correlation(current: DataFrame) -> DataFrame:
    """One row: n, mean days, mean score and the Pearson correlation of days and score."""
    rows = current.filter(_days().isNotNull() & _score().isNotNull())
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(_days()).alias("mean_days"),
        F.avg(_score()).alias("mean_score"),
        F.corr(_days().cast("double"), _score().cast("double")).alias("_r"),
        F.var_pop(_days()).alias("_vd"),
        F.var_pop(_score()).alias("_vs"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vd") > 0) & (F.col("_vs") > 0)
    return agg.select("n", "mean_days", "mean_score", F.when(defined, F.col("_r")).alias("pearson_r"))


def unassigned_unclassified_profile(current: DataFrame) -> DataFrame:
    """Share of tickets with priority level 0 or severity level 0 by open month and category."""
    agg = (
        current.filter(F.col("ticket_date").isNotNull())
        .groupBy(_month(), "request_category")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(F.col("priority_level") == 0).alias("unassigned"),
            F.count_if(F.col("severity_level") == 0).alias("unclassified"),
        )
    )
    return agg.select(
        "month_start",
        "request_category",
        "tickets",
        "unassigned",
        "unclassified",
        pct(F.col("unassigned"), F.col("tickets")).alias("unassigned_pct"),
        pct(F.col("unclassified"), F.col("tickets")).alias("unclassified_pct"),
    )


def ticket_intake_weekly(current: DataFrame) -> DataFrame:
    """Tickets opened per week and category and how many of them are still open."""
    return (
        current.filter(F.col("ticket_date").isNotNull())
        .groupBy(week_start(F.col("ticket_date")).alias("week_start"), "request_category")
        .agg(F.count(F.lit(1)).alias("tickets_opened"), F.count_if(_days().isNull()).alias("still_open"))
    )


def open_ticket_aging(current: DataFrame, as_of: dt.date = DEFAULT_AGING_AS_OF) -> DataFrame:
    """Open tickets by age bucket and category as of ``as_of``."""
    ref = F.lit(as_of)
    rows = current.filter(_days().isNull() & F.col("ticket_date").isNotNull() & (F.col("ticket_date") <= ref))
    age = F.datediff(ref, F.col("ticket_date"))
    bucket = None
    for name, low, high in AGE_BUCKETS:
        cond = age >= low if high is None else age.between(low, high)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return (
        rows.select("request_category", age.alias("age_days"), bucket.alias("age_bucket"))
        .groupBy("request_category", "age_bucket")
        .agg(F.count(F.lit(1)).alias("open_tickets"), F.max("age_days").cast("int").alias("oldest_age_days"))
    )


def sla_breach_list(current: DataFrame, target_days: int = SLA_TARGET_DAYS) -> DataFrame:
    """Resolved tickets that missed the SLA target, for follow-up."""
    return current.filter(_days() > target_days).select(
        "ticket_id",
        "agent_id",
        "ticket_date",
        "issue_type",
        "request_category",
        "severity_level",
        "resolution_days",
        (_days() - F.lit(target_days)).cast("int").alias("days_over_target"),
    )


def backlog_weekly(current: DataFrame, spine: DataFrame) -> DataFrame:
    """Per spine week: tickets opened, closed and still open at the week's end.

    A ticket is open at the end of week w if it was opened by then and is not
    both opened and closed by then, so the backlog is the running total of
    openings minus the running total of weeks in which tickets became done.
    The running totals are windows over the spine, which the calendar bounds.
    """
    dated = current.filter(F.col("ticket_date").isNotNull())
    closed_on = closure_date(F.col("ticket_date"), _days())
    opened = dated.groupBy(week_start(F.col("ticket_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("opened_in_week")
    )
    resolved = dated.filter(_days().isNotNull())
    closed = resolved.groupBy(week_start(closed_on).alias("week_start")).agg(F.count(F.lit(1)).alias("closed_in_week"))
    done = resolved.groupBy(week_start(F.greatest(F.col("ticket_date"), closed_on)).alias("week_start")).agg(
        F.count(F.lit(1)).alias("_done")
    )
    weeks = spine.select("week_start")
    joined = weeks.join(opened, "week_start", "left").join(closed, "week_start", "left").join(done, "week_start", "left")
    joined = joined.fillna(0, ["opened_in_week", "closed_in_week", "_done"])
    running = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "week_start",
        F.col("opened_in_week").cast("long").alias("opened_in_week"),
        F.col("closed_in_week").cast("long").alias("closed_in_week"),
        (F.sum("opened_in_week").over(running) - F.sum("_done").over(running)).cast("long").alias("open_at_week_end"),
    )


def sla_compliance_by_severity_target(current: DataFrame, targets: DataFrame) -> DataFrame:
    """SLA compliance against targets that vary by severity level and open date.

    Tickets are first counted per (open date, level, days); each (date, level)
    is matched once to its winning target (latest valid_from, then largest
    target_id), so the ticket table is never joined row by row with ranges.
    """
    counts = (
        current.filter(_days().isNotNull() & F.col("ticket_date").isNotNull() & F.col("severity_level").isNotNull())
        .groupBy("ticket_date", "severity_level", "resolution_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = counts.select("ticket_date", "severity_level").distinct()
    t = targets.select(
        F.col("severity_level").alias("t_level"), "valid_from", "valid_to", "target_id", "target_days"
    )
    matched = keys.join(
        t,
        (keys["severity_level"] == t["t_level"])
        & (t["valid_from"] <= keys["ticket_date"])
        & (t["valid_to"].isNull() | (keys["ticket_date"] <= t["valid_to"])),
    )
    winners = matched.groupBy("ticket_date", "severity_level").agg(
        F.max(F.struct("valid_from", "target_id", "target_days"))["target_days"].alias("target_days")
    )
    joined = counts.join(winners, ["ticket_date", "severity_level"])
    return joined.groupBy(_month(), "severity_level", "target_days").agg(
        F.sum("n").cast("long").alias("resolved_ticket_count"),
        F.sum(F.when(_days() <= F.col("target_days"), F.col("n")).otherwise(0)).cast("long").alias("tickets_within_target"),
        F.sum(F.when(_days() > F.col("target_days"), F.col("n")).otherwise(0)).cast("long").alias("tickets_breached_target"),
    )


def approx_resolution_percentiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p75 and p95 days per type and category (rank error 1/accuracy)."""
    agg = (
        current.filter(_days().isNotNull())
        .groupBy("issue_type", "request_category")
        .agg(
            F.count(F.lit(1)).alias("tickets_resolved"),
            F.percentile_approx("resolution_days", [0.5, 0.75, 0.95], accuracy).alias("_p"),
        )
    )
    return agg.select(
        "issue_type",
        "request_category",
        "tickets_resolved",
        F.col("_p")[0].cast("int").alias("approx_median"),
        F.col("_p")[1].cast("int").alias("approx_p75"),
        F.col("_p")[2].cast("int").alias("approx_p95"),
    )


def approx_distinct_requesters(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Tickets and an approximate distinct count of requesters per open month (HyperLogLog++)."""
    return (
        current.filter(F.col("ticket_date").isNotNull())
        .groupBy(_month())
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.approx_count_distinct("employee_id", rsd).cast("long").alias("approx_requesters"),
        )
    )


def ticket_facts(current: DataFrame, agents: DataFrame) -> DataFrame:
    """Wide one-row-per-ticket table with labels, tiers, agent name, calendar keys and SLA flags."""
    names = agents.select("agent_id", F.col("full_name").alias("agent_name"))
    closed_on = closure_date(F.col("ticket_date"), _days())
    joined = current.join(names, "agent_id", "left")
    return joined.select(
        "ticket_id",
        "agent_id",
        "agent_name",
        "employee_id",
        "ticket_date",
        _month(),
        week_start(F.col("ticket_date")).alias("week_start"),
        closed_on.alias("closure_date"),
        week_start(closed_on).alias("closure_week"),
        "issue_type",
        "request_category",
        labels.severity_display(F.col("severity_label")).alias("severity"),
        labels.severity_tier(F.col("severity_level")).alias("severity_tier"),
        labels.priority_display(F.col("priority_label")).alias("priority"),
        labels.priority_code(F.col("priority_level")).alias("priority_code"),
        labels.priority_tier(F.col("priority_level")).alias("priority_tier"),
        "satisfaction_rate",
        "resolution_days",
        "is_resolved",
        (_days() <= SLA_TARGET_DAYS).alias("within_sla"),
        (_days() <= FIRST_WEEK_DAYS).alias("within_7_days"),
    )


def mart_reconciliation(
    current: DataFrame,
    agents: DataFrame,
    spine: DataFrame,
    mix: DataFrame,
    throughput: DataFrame,
    resolution: DataFrame,
    sla: DataFrame,
    csat: DataFrame,
    first_week: DataFrame,
) -> DataFrame:
    """Control totals tying each mart back to current tickets and agents, pass or fail."""

    def total(df: DataFrame, col: str):
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("long")).scalar()

    def rows(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    resolved = current.filter(_days().isNotNull())
    first_week_start = spine.agg(F.min("week_start")).scalar()
    last_week_start = spine.agg(F.max("week_start")).scalar()
    closures = resolved.filter(F.col("ticket_date").isNotNull() & F.col("agent_id").isNotNull()).select(
        "agent_id", week_start(closure_date(F.col("ticket_date"), _days())).alias("wk")
    )
    countable = closures.join(agents.select("agent_id"), "agent_id", "left_semi").filter(
        F.col("wk").between(first_week_start, last_week_start)
    )
    r = rows(resolved)
    checks = [
        ("mix_total", rows(current), total(mix, "ticket_count")),
        ("sla_total", r, total(sla, "resolved_ticket_count")),
        ("sla_split", total(sla, "resolved_ticket_count"), total(sla, "tickets_within_sla") + total(sla, "tickets_breached_sla")),
        ("first_week_total", r, total(first_week, "total_resolved")),
        ("resolution_time_total", r, total(resolution, "tickets_resolved")),
        ("throughput_total", rows(countable), total(throughput, "tickets_resolved")),
        ("throughput_rows", rows(agents) * rows(spine), rows(throughput)),
        ("csat_total", rows(current.filter(_score().isNotNull())), total(csat, "responses")),
    ]
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("check_name"), e.cast("long").alias("expected"), a.cast("long").alias("actual"))
                for name, e, a in checks
            ]
        )
    )
    one_row = current.agg(F.count(F.lit(1)).alias("_one")).select(stacked)
    return one_row.withColumn("passed", F.col("expected") == F.col("actual"))


# Reference SQL (DuckDB), over current_tickets and the models.
MONTHLY_KPI_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', ticket_date) AS DATE) AS month_start, count(*) AS tickets_opened,
       count(resolution_days) AS tickets_resolved,
       count(*) FILTER (WHERE resolution_days <= 3) AS within_sla,
       count(*) FILTER (WHERE resolution_days <= 7) AS within_7_days,
       CASE WHEN count(resolution_days) <> 0
            THEN 100.0 * count(*) FILTER (WHERE resolution_days <= 3) / count(resolution_days) END AS sla_pct,
       CASE WHEN count(resolution_days) <> 0
            THEN 100.0 * count(*) FILTER (WHERE resolution_days <= 7) / count(resolution_days) END AS first_week_pct,
       count(satisfaction_rate) AS csat_responses, avg(satisfaction_rate) AS avg_csat
FROM current_tickets GROUP BY 1
"""

CSAT_MONTHLY_TREND_SQL = """
SELECT CAST(date_trunc('month', ticket_date) AS DATE) AS month_start, request_category,
       count(*) AS responses, sum(satisfaction_rate)::BIGINT AS csat_points_sum, avg(satisfaction_rate) AS avg_csat,
       count(*) FILTER (WHERE satisfaction_rate >= 4) AS promoters,
       count(*) FILTER (WHERE satisfaction_rate <= 2) AS detractors,
       100.0 * (count(*) FILTER (WHERE satisfaction_rate >= 4) - count(*) FILTER (WHERE satisfaction_rate <= 2))
         / count(*) AS net_promoter_pct
FROM current_tickets WHERE satisfaction_rate IS NOT NULL GROUP BY 1, 2
"""

RESOLUTION_TIME_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', ticket_date) AS DATE) AS month_start, request_category,
       count(*) AS tickets_resolved, quantile_cont(resolution_days, 0.5) AS median_resolution_days,
       quantile_cont(resolution_days, 0.95) AS p95_resolution_days
FROM current_tickets WHERE resolution_days IS NOT NULL GROUP BY 1, 2
"""

CSAT_BY_RESOLUTION_DAYS_SQL = """
SELECT resolution_days, count(*) AS responses, avg(satisfaction_rate) AS avg_csat,
       count(*) FILTER (WHERE satisfaction_rate >= 4) AS promoters,
       count(*) FILTER (WHERE satisfaction_rate <= 2) AS detractors
FROM current_tickets WHERE resolution_days IS NOT NULL AND satisfaction_rate IS NOT NULL GROUP BY 1
"""

CSAT_SPEED_CORRELATION_SQL = """
SELECT count(*) AS n, avg(resolution_days) AS mean_days, avg(satisfaction_rate) AS mean_score,
       CASE WHEN count(*) >= 2 AND var_pop(resolution_days) > 0 AND var_pop(satisfaction_rate) > 0
            THEN corr(resolution_days, satisfaction_rate) END AS pearson_r
FROM current_tickets WHERE resolution_days IS NOT NULL AND satisfaction_rate IS NOT NULL
"""

UNASSIGNED_UNCLASSIFIED_PROFILE_SQL = """
SELECT CAST(date_trunc('month', ticket_date) AS DATE) AS month_start, request_category, count(*) AS tickets,
       count(*) FILTER (WHERE priority_level = 0) AS unassigned,
       count(*) FILTER (WHERE severity_level = 0) AS unclassified,
       100.0 * count(*) FILTER (WHERE priority_level = 0) / count(*) AS unassigned_pct,
       100.0 * count(*) FILTER (WHERE severity_level = 0) / count(*) AS unclassified_pct
FROM current_tickets WHERE ticket_date IS NOT NULL GROUP BY 1, 2
"""

TICKET_INTAKE_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', ticket_date) AS DATE) AS week_start, request_category,
       count(*) AS tickets_opened, count(*) FILTER (WHERE resolution_days IS NULL) AS still_open
FROM current_tickets WHERE ticket_date IS NOT NULL GROUP BY 1, 2
"""

OPEN_TICKET_AGING_SQL = """
SELECT request_category,
       CASE WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_bucket,
       count(*) AS open_tickets, CAST(max(age) AS INTEGER) AS oldest_age_days
FROM (SELECT request_category, date_diff('day', ticket_date, DATE '2025-01-03') AS age FROM current_tickets
      WHERE resolution_days IS NULL AND ticket_date IS NOT NULL AND ticket_date <= DATE '2025-01-03')
GROUP BY 1, 2
"""

SLA_BREACH_LIST_SQL = """
SELECT ticket_id, agent_id, ticket_date, issue_type, request_category, severity_level, resolution_days,
       resolution_days - 3 AS days_over_target
FROM current_tickets WHERE resolution_days > 3
"""

BACKLOG_WEEKLY_SQL = """
SELECT w.week_start,
       (SELECT count(*) FROM current_tickets t WHERE t.ticket_date BETWEEN w.week_start AND w.week_start + 6)
         AS opened_in_week,
       (SELECT count(*) FROM current_tickets t WHERE t.resolution_days IS NOT NULL AND t.ticket_date IS NOT NULL
          AND t.ticket_date + t.resolution_days BETWEEN w.week_start AND w.week_start + 6) AS closed_in_week,
       (SELECT count(*) FROM current_tickets t WHERE t.ticket_date IS NOT NULL AND t.ticket_date <= w.week_start + 6
          AND (t.resolution_days IS NULL OR t.ticket_date + t.resolution_days > w.week_start + 6)) AS open_at_week_end
FROM int_date_spine w
"""

SLA_COMPLIANCE_BY_SEVERITY_TARGET_SQL = """
SELECT CAST(date_trunc('month', ticket_date) AS DATE) AS month_start, severity_level, target_days,
       count(*) AS resolved_ticket_count,
       count(*) FILTER (WHERE resolution_days <= target_days) AS tickets_within_target,
       count(*) FILTER (WHERE resolution_days > target_days) AS tickets_breached_target
FROM (
  SELECT t.ticket_date, t.severity_level, t.resolution_days, s.target_days,
         row_number() OVER (PARTITION BY t.ticket_id ORDER BY s.valid_from DESC, s.target_id DESC) AS rn
  FROM current_tickets t JOIN sla_targets s
    ON s.severity_level = t.severity_level AND s.valid_from <= t.ticket_date
   AND (s.valid_to IS NULL OR t.ticket_date <= s.valid_to)
  WHERE t.resolution_days IS NOT NULL AND t.ticket_date IS NOT NULL AND t.severity_level IS NOT NULL
) WHERE rn = 1
GROUP BY 1, 2, 3
"""

TICKET_FACTS_SQL = """
SELECT t.ticket_id, t.agent_id, a.full_name AS agent_name, t.employee_id, t.ticket_date,
       CAST(date_trunc('month', t.ticket_date) AS DATE) AS month_start,
       CAST(date_trunc('week', t.ticket_date) AS DATE) AS week_start,
       t.ticket_date + t.resolution_days AS closure_date,
       CAST(date_trunc('week', t.ticket_date + t.resolution_days) AS DATE) AS closure_week,
       t.issue_type, t.request_category,
       CASE t.severity_label WHEN 'Unclasified' THEN 'Unclassified' WHEN 'Mayor' THEN 'Major'
            ELSE t.severity_label END AS severity,
       CASE t.severity_level WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High'
            WHEN 4 THEN 'Critical' END AS severity_tier,
       CASE t.priority_label WHEN 'Unassiged' THEN 'Unassigned' WHEN 'Mid' THEN 'Medium'
            ELSE t.priority_label END AS priority,
       CASE t.priority_level WHEN 0 THEN 'P4' WHEN 1 THEN 'P3' WHEN 2 THEN 'P2' WHEN 3 THEN 'P1' END AS priority_code,
       CASE t.priority_level WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium'
            WHEN 3 THEN 'High' END AS priority_tier,
       t.satisfaction_rate, t.resolution_days, t.is_resolved,
       t.resolution_days <= 3 AS within_sla, t.resolution_days <= 7 AS within_7_days
FROM current_tickets t LEFT JOIN current_agents a ON a.agent_id = t.agent_id
"""

MART_RECONCILIATION_SQL = """
WITH r AS (SELECT * FROM current_tickets WHERE resolution_days IS NOT NULL),
bounds AS (SELECT min(week_start) AS lo, max(week_start) AS hi FROM int_date_spine),
countable AS (
  SELECT count(*) AS n FROM r, bounds
  WHERE r.ticket_date IS NOT NULL AND r.agent_id IN (SELECT agent_id FROM current_agents)
    AND CAST(date_trunc('week', r.ticket_date + r.resolution_days) AS DATE) BETWEEN bounds.lo AND bounds.hi
)
SELECT check_name, expected, actual, expected = actual AS passed FROM (
  SELECT 'mix_total' AS check_name, (SELECT count(*) FROM current_tickets)::BIGINT AS expected,
         (SELECT coalesce(sum(ticket_count), 0) FROM mart_ticket_mix)::BIGINT AS actual
  UNION ALL SELECT 'sla_total', (SELECT count(*) FROM r),
         (SELECT coalesce(sum(resolved_ticket_count), 0) FROM mart_sla_compliance)
  UNION ALL SELECT 'sla_split', (SELECT coalesce(sum(resolved_ticket_count), 0) FROM mart_sla_compliance),
         (SELECT coalesce(sum(tickets_within_sla), 0) + coalesce(sum(tickets_breached_sla), 0) FROM mart_sla_compliance)
  UNION ALL SELECT 'first_week_total', (SELECT count(*) FROM r),
         (SELECT coalesce(sum(total_resolved), 0) FROM mart_first_week_resolution_rate)
  UNION ALL SELECT 'resolution_time_total', (SELECT count(*) FROM r),
         (SELECT coalesce(sum(tickets_resolved), 0) FROM mart_resolution_time)
  UNION ALL SELECT 'throughput_total', (SELECT n FROM countable),
         (SELECT coalesce(sum(tickets_resolved), 0) FROM mart_agent_throughput)
  UNION ALL SELECT 'throughput_rows', (SELECT count(*) FROM current_agents) * (SELECT count(*) FROM int_date_spine),
         (SELECT count(*) FROM mart_agent_throughput)
  UNION ALL SELECT 'csat_total', (SELECT count(*) FROM current_tickets WHERE satisfaction_rate IS NOT NULL),
         (SELECT coalesce(sum(responses), 0) FROM mart_csat_by_category)
)
"""
