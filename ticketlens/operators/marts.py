"""KPI marts.

Each mart first aggregates current tickets down to the dimension level it
joins on (a few thousand rows at most), then joins the small dimensions and
re-aggregates. Joined-row counts are preserved exactly (a level with two labels
still counts twice) while the large fact table is never shuffled on a skewed,
low-cardinality key such as severity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.calendar import closure_date, month_start, week_start, weeks_between
from ticketlens.functions.labels import (
    priority_code,
    priority_display,
    priority_tier,
    severity_display,
    severity_tier,
)
from ticketlens.functions.rates import rounded_mean
from ticketlens.operators.dims import spine_from_bounds

SLA_TARGET_DAYS = 3
FIRST_WEEK_DAYS = 7
PROMOTER_MIN = 4
DETRACTOR_MAX = 2


def _resolved(current: DataFrame) -> DataFrame:
    return current.filter(F.col("resolution_days").isNotNull())


def _with_severity(counts: DataFrame, sev: DataFrame) -> DataFrame:
    """Left-join level-grain counts to the severity dimension on the level."""
    return counts.join(sev, counts["severity_level"] == sev["sort_key"], "left")


def _each_label(counts: DataFrame, level: str, label: str) -> DataFrame:
    """Repeat each count for every label seen with its level, as a join to the dimension would.

    ``counts`` is grouped by level and label and covers all current tickets, so
    the dimension's pairs are in it. A count without a level has no label.
    """
    labels = F.collect_set(F.struct(label)).over(Window.partitionBy(level))
    none = F.array(F.struct(F.lit(None).cast("string").alias(label)))
    every = counts.withColumn("_labels", labels)
    each = every.withColumn("_of", F.explode(F.when(F.col(level).isNotNull(), F.col("_labels")).otherwise(none)))
    return each.withColumn(label, F.col(f"_of.{label}")).drop("_of", "_labels")


# ---------------------------------------------------------------- ticket mix
def ticket_mix_alone(current: DataFrame) -> DataFrame:
    """The same rows as ``ticket_mix``, from the tickets alone in one pass."""
    counts = current.groupBy(
        "severity_level", "severity_label", "priority_level", "priority_label",
        F.col("resolution_days").isNotNull().alias("is_resolved"),
    ).agg(F.count(F.lit(1)).alias("n"))
    each = _each_label(_each_label(counts, "severity_level", "severity_label"), "priority_level", "priority_label")
    return each.groupBy(
        severity_display(F.col("severity_label")).alias("severity"),
        severity_tier(F.col("severity_level")).alias("severity_tier"),
        F.col("severity_level").alias("severity_sort"),
        priority_display(F.col("priority_label")).alias("priority"),
        priority_code(F.col("priority_level")).alias("priority_code"),
        priority_tier(F.col("priority_level")).alias("priority_tier"),
        F.col("priority_level").alias("priority_sort"),
        "is_resolved",
    ).agg(F.sum("n").cast("long").alias("ticket_count"))


def ticket_mix_level_counts(current: DataFrame) -> DataFrame:
    """Ticket counts by severity level and label, priority level and label, resolved flag."""
    return current.groupBy(
        "severity_level", "priority_level", F.col("resolution_days").isNotNull().alias("is_resolved")
    ).agg(F.count(F.lit(1)).alias("n"))


def ticket_mix_from_counts(counts: DataFrame, sev: DataFrame, pri: DataFrame) -> DataFrame:
    s = sev.select(
        F.col("sort_key").alias("s_key"),
        F.col("display_label").alias("severity"),
        F.col("business_tier").alias("severity_tier"),
    )
    p = pri.select(
        F.col("sort_key").alias("p_key"),
        F.col("display_label").alias("priority"),
        F.col("p_code").alias("priority_code"),
        F.col("business_tier").alias("priority_tier"),
    )
    joined = counts.join(s, counts["severity_level"] == s["s_key"], "left").join(
        p, counts["priority_level"] == p["p_key"], "left"
    )
    return joined.groupBy(
        "severity",
        "severity_tier",
        F.col("s_key").alias("severity_sort"),
        "priority",
        "priority_code",
        "priority_tier",
        F.col("p_key").alias("priority_sort"),
        "is_resolved",
    ).agg(F.sum("n").cast("long").alias("ticket_count"))


def ticket_mix(current: DataFrame, sev: DataFrame, pri: DataFrame) -> DataFrame:
    """Counts of all current tickets by severity, priority and resolution status."""
    return ticket_mix_from_counts(ticket_mix_level_counts(current), sev, pri)


# ---------------------------------------------------------- agent throughput
def closure_week_counts(current: DataFrame) -> DataFrame:
    """Resolved tickets per agent and closure week (agent and date known)."""
    dated = _resolved(current).filter(F.col("ticket_date").isNotNull() & F.col("agent_id").isNotNull())
    return dated.groupBy(
        "agent_id", week_start(closure_date(F.col("ticket_date"), F.col("resolution_days"))).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("n"))


def agent_weeks(current: DataFrame) -> DataFrame:
    """Tickets by agent and closure week (NULL: none), with their earliest open date.

    The rows that both the week spine and the throughput need, from one pass over the tickets.
    """
    closed = closure_date(F.col("ticket_date"), F.col("resolution_days"))
    return current.groupBy("agent_id", week_start(closed).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ticket_date").alias("first_opened")
    )


def agent_throughput_from_weeks(weeks: DataFrame, agents: DataFrame) -> DataFrame:
    """The same rows as ``agent_throughput``, from ``agent_weeks``."""
    bounds = weeks.agg(week_start(F.min("first_opened")).alias("first_week"), F.max("week_start").alias("last_week"))
    counts = weeks.filter("agent_id IS NOT NULL AND week_start IS NOT NULL").select("agent_id", "week_start", "n")
    return agent_throughput_from_counts(counts, agents, spine_from_bounds(bounds))


def agent_week_grid(agents: DataFrame, spine: DataFrame) -> DataFrame:
    """Every current agent for every spine week.

    Each agent row generates its own weeks from the spine bounds (a scalar
    subquery), so the grid is built without a join.
    Agents are few, but not their weeks, so they are dealt to as many tasks as a shuffle has.
    """
    tasks = int(agents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = spine.agg(F.struct(F.min("week_start").alias("first"), F.max("week_start").alias("last"))).scalar()
    return agents.select("agent_id", "full_name").repartition(tasks).select(
        "agent_id",
        F.col("full_name").alias("agent_name"),
        F.explode(weeks_between(ends["first"], ends["last"])).alias("week_start"),
    )


def agent_throughput_from_counts(counts: DataFrame, agents: DataFrame, spine: DataFrame) -> DataFrame:
    grid = agent_week_grid(agents, spine)
    joined = grid.join(counts, ["agent_id", "week_start"], "left")
    return joined.select(
        "agent_id", "agent_name", "week_start", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("tickets_resolved")
    )


def agent_throughput(current: DataFrame, agents: DataFrame, spine: DataFrame) -> DataFrame:
    """Resolved tickets per agent and closure week, zero-filled over agents x spine weeks."""
    return agent_throughput_from_counts(closure_week_counts(current), agents, spine)


# ----------------------------------------------------------- resolution time
def resolution_histogram(current: DataFrame) -> DataFrame:
    """Resolved tickets per issue type, category and exact resolution days."""
    return _resolved(current).groupBy("issue_type", "request_category", "resolution_days").agg(
        F.count(F.lit(1)).alias("n")
    )


def resolution_time_from_histogram(hist: DataFrame) -> DataFrame:
    """Exact percentiles from (value, count) rows: ``percentile`` weighted by the count.

    A group holds at most one row per distinct day value (19,999 for the staged
    range), so the exact percentile never needs the ticket rows themselves.
    """
    agg = hist.groupBy("issue_type", "request_category").agg(
        F.sum("n").cast("long").alias("tickets_resolved"),
        F.percentile("resolution_days", F.array(F.lit(0.5), F.lit(0.75), F.lit(0.95)), F.col("n")).alias("_p"),
    )
    return agg.select(
        "issue_type",
        "request_category",
        "tickets_resolved",
        F.col("_p")[0].alias("median_resolution_days"),
        F.round(F.col("_p")[1], 2).cast("decimal(10,2)").alias("p75_resolution_days"),
        F.round(F.col("_p")[2], 2).cast("decimal(10,2)").alias("p95_resolution_days"),
    )


def resolution_time(current: DataFrame) -> DataFrame:
    """Exact interpolated median, p75 and p95 resolution days by issue type and category."""
    return resolution_time_from_histogram(resolution_histogram(current))


# ------------------------------------------------------------ SLA compliance
def sla_level_counts(current: DataFrame, target_days: int = SLA_TARGET_DAYS) -> DataFrame:
    """Resolved, within and breached counts by open month, type, category and severity level."""
    days = F.col("resolution_days")
    return (
        _resolved(current)
        .groupBy(
            month_start(F.col("ticket_date")).alias("month_start"), "issue_type", "request_category", "severity_level"
        )
        .agg(
            F.count(F.lit(1)).alias("resolved"),
            F.count_if(days <= target_days).alias("within"),
            F.count_if(days > target_days).alias("breached"),
        )
    )


def sla_compliance_from_counts(counts: DataFrame, sev: DataFrame, target_days: int = SLA_TARGET_DAYS) -> DataFrame:
    joined = _with_severity(counts, sev)
    return joined.groupBy(
        "month_start",
        "issue_type",
        "request_category",
        F.col("display_label").alias("severity"),
        F.col("business_tier").alias("severity_tier"),
        F.col("sort_key").alias("severity_sort"),
    ).agg(
        F.lit(target_days).cast("int").alias("sla_target_days"),
        F.sum("resolved").cast("long").alias("resolved_ticket_count"),
        F.sum("within").cast("long").alias("tickets_within_sla"),
        F.sum("breached").cast("long").alias("tickets_breached_sla"),
    )


def sla_compliance(current: DataFrame, sev: DataFrame, target_days: int = SLA_TARGET_DAYS) -> DataFrame:
    """Resolved tickets within and beyond the SLA target by open month, type, category, severity."""
    return sla_compliance_from_counts(sla_level_counts(current, target_days), sev, target_days)


def _resolved_by_severity(current: DataFrame, keys: list, measures: dict) -> DataFrame:
    """Sums over resolved tickets by ``keys`` and severity, with the labels of all current tickets."""
    counts = current.groupBy(*keys, "severity_level", "severity_label").agg(
        F.count("resolution_days").alias("_resolved"), *(F.count_if(test).alias(name) for name, test in measures.items())
    )
    each = _each_label(counts, "severity_level", "severity_label").filter("_resolved > 0")
    names = [c for c in counts.columns if c not in {"severity_level", "severity_label", "_resolved", *measures}]
    return each.groupBy(
        *names,
        severity_display(F.col("severity_label")).alias("severity"),
        severity_tier(F.col("severity_level")).alias("severity_tier"),
        F.col("severity_level").alias("severity_sort"),
    ).agg(*(F.sum(name).cast("long").alias(name) for name in measures))


def sla_compliance_alone(current: DataFrame, target_days: int = SLA_TARGET_DAYS) -> DataFrame:
    """The same rows as ``sla_compliance``, from the tickets alone in one pass."""
    days = F.col("resolution_days")
    sums = _resolved_by_severity(
        current,
        [month_start(F.col("ticket_date")).alias("month_start"), "issue_type", "request_category"],
        {
            "resolved_ticket_count": days.isNotNull(),
            "tickets_within_sla": days <= target_days,
            "tickets_breached_sla": days > target_days,
        },
    )
    return sums.select(
        "month_start", "issue_type", "request_category", "severity", "severity_tier", "severity_sort",
        F.lit(target_days).cast("int").alias("sla_target_days"),
        "resolved_ticket_count", "tickets_within_sla", "tickets_breached_sla",
    )


def first_week_resolution_alone(current: DataFrame, window_days: int = FIRST_WEEK_DAYS) -> DataFrame:
    """The same rows as ``first_week_resolution``, from the tickets alone in one pass."""
    days = F.col("resolution_days")
    return _resolved_by_severity(
        current,
        [month_start(F.col("ticket_date")).alias("month_start"), "request_category"],
        {"total_resolved": days.isNotNull(), "resolved_within_7_days": days <= window_days},
    )


# -------------------------------------------------------------------- CSAT
def csat_counts(current: DataFrame, promoter_min: int = PROMOTER_MIN, detractor_max: int = DETRACTOR_MAX) -> DataFrame:
    """Responses, points, promoters and detractors per category (open or resolved)."""
    score = F.col("satisfaction_rate")
    return (
        current.filter(score.isNotNull())
        .groupBy("request_category")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.sum(score).cast("long").alias("csat_points_sum"),
            F.count_if(score >= promoter_min).alias("promoters"),
            F.count_if(score <= detractor_max).alias("detractors"),
        )
    )


def csat_from_counts(agg: DataFrame) -> DataFrame:
    return agg.select(
        "request_category",
        "responses",
        "csat_points_sum",
        rounded_mean(F.col("csat_points_sum"), F.col("responses")).alias("avg_csat"),
        "promoters",
        "detractors",
    )


def csat_by_category(
    current: DataFrame, promoter_min: int = PROMOTER_MIN, detractor_max: int = DETRACTOR_MAX
) -> DataFrame:
    """Responses, points, rounded mean, promoters and detractors per category (open or resolved)."""
    return csat_from_counts(csat_counts(current, promoter_min, detractor_max))


# ---------------------------------------------------- first-week resolution
def first_week_level_counts(current: DataFrame, window_days: int = FIRST_WEEK_DAYS) -> DataFrame:
    return (
        _resolved(current)
        .groupBy(month_start(F.col("ticket_date")).alias("month_start"), "request_category", "severity_level")
        .agg(
            F.count(F.lit(1)).alias("resolved"),
            F.count_if(F.col("resolution_days") <= window_days).alias("within"),
        )
    )


def first_week_from_counts(counts: DataFrame, sev: DataFrame) -> DataFrame:
    joined = _with_severity(counts, sev)
    return joined.groupBy(
        "month_start",
        "request_category",
        F.col("display_label").alias("severity"),
        F.col("business_tier").alias("severity_tier"),
        F.col("sort_key").alias("severity_sort"),
    ).agg(
        F.sum("resolved").cast("long").alias("total_resolved"),
        F.sum("within").cast("long").alias("resolved_within_7_days"),
    )


def first_week_resolution(current: DataFrame, sev: DataFrame, window_days: int = FIRST_WEEK_DAYS) -> DataFrame:
    """Resolved tickets and those resolved within ``window_days`` by open month, category, severity."""
    return first_week_from_counts(first_week_level_counts(current, window_days), sev)


# Reference SQL (DuckDB), over current_tickets, current_agents and the dimensions.
MART_TICKET_MIX_SQL = """
SELECT s.display_label AS severity, s.business_tier AS severity_tier, s.sort_key AS severity_sort,
       p.display_label AS priority, p.p_code AS priority_code, p.business_tier AS priority_tier,
       p.sort_key AS priority_sort, t.resolution_days IS NOT NULL AS is_resolved,
       count(*) AS ticket_count
FROM current_tickets t
LEFT JOIN dim_severity s ON t.severity_level = s.sort_key
LEFT JOIN dim_priority p ON t.priority_level = p.sort_key
GROUP BY ALL
"""

MART_AGENT_THROUGHPUT_SQL = """
SELECT a.agent_id, a.full_name AS agent_name, w.week_start, coalesce(c.n, 0) AS tickets_resolved
FROM current_agents a
CROSS JOIN int_date_spine w
LEFT JOIN (
  SELECT agent_id, CAST(date_trunc('week', ticket_date + resolution_days) AS DATE) AS week_start, count(*) AS n
  FROM current_tickets
  WHERE resolution_days IS NOT NULL AND ticket_date IS NOT NULL AND agent_id IS NOT NULL
  GROUP BY ALL
) c ON c.agent_id = a.agent_id AND c.week_start = w.week_start
"""

MART_RESOLUTION_TIME_SQL = """
SELECT issue_type, request_category, count(*) AS tickets_resolved,
       quantile_cont(resolution_days, 0.5) AS median_resolution_days,
       round(quantile_cont(resolution_days, 0.75), 2) AS p75_resolution_days,
       round(quantile_cont(resolution_days, 0.95), 2) AS p95_resolution_days
FROM current_tickets WHERE resolution_days IS NOT NULL
GROUP BY ALL
"""

MART_SLA_COMPLIANCE_SQL = """
SELECT CAST(date_trunc('month', t.ticket_date) AS DATE) AS month_start, t.issue_type, t.request_category,
       s.display_label AS severity, s.business_tier AS severity_tier, s.sort_key AS severity_sort,
       3 AS sla_target_days, count(*) AS resolved_ticket_count,
       count(*) FILTER (WHERE t.resolution_days <= 3) AS tickets_within_sla,
       count(*) FILTER (WHERE t.resolution_days > 3) AS tickets_breached_sla
FROM current_tickets t LEFT JOIN dim_severity s ON t.severity_level = s.sort_key
WHERE t.resolution_days IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
"""

MART_CSAT_BY_CATEGORY_SQL = """
SELECT request_category, count(*) AS responses, sum(satisfaction_rate) AS csat_points_sum,
       CAST(sign(sum(satisfaction_rate)) * ((200 * abs(sum(satisfaction_rate)) + count(*)) // (2 * count(*)))
            / 100 AS DECIMAL(10,2)) AS avg_csat,
       count(*) FILTER (WHERE satisfaction_rate >= 4) AS promoters,
       count(*) FILTER (WHERE satisfaction_rate <= 2) AS detractors
FROM current_tickets WHERE satisfaction_rate IS NOT NULL
GROUP BY request_category
"""

MART_FIRST_WEEK_RESOLUTION_RATE_SQL = """
SELECT CAST(date_trunc('month', t.ticket_date) AS DATE) AS month_start, t.request_category,
       s.display_label AS severity, s.business_tier AS severity_tier, s.sort_key AS severity_sort,
       count(*) AS total_resolved, count(*) FILTER (WHERE t.resolution_days <= 7) AS resolved_within_7_days
FROM current_tickets t LEFT JOIN dim_severity s ON t.severity_level = s.sort_key
WHERE t.resolution_days IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""
