"""Dashboard reports over the marts: rates, shares, rankings and filtered slices.

Every rate is a ratio of sums of the mart's additive counts, never a mean of
stored rates, so a report stays correct under any grouping or filter. Reports
read only marts, which are small, but are still written without whole-data
windows so they keep working when a mart grows (for example many agents).
"""

from __future__ import annotations

from functools import reduce

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.rates import pct, ratio
from ticketlens.functions.ranking import rank_by
from ticketlens.session import stored


def rate(
    mart: DataFrame,
    numerator: str,
    denominator: str,
    by: list[str],
    pct_name: str,
    where: Column | None = None,
) -> DataFrame:
    """Sum ``numerator`` and ``denominator`` per ``by`` (after ``where``) and add their percentage."""
    rows = mart if where is None else mart.filter(where)
    sums = rows.groupBy(*by).agg(
        F.sum(denominator).cast("long").alias(denominator), F.sum(numerator).cast("long").alias(numerator)
    )
    return sums.withColumn(pct_name, pct(F.col(numerator), F.col(denominator)))


def sla_rate(sla_mart: DataFrame, by: list[str], where: Column | None = None) -> DataFrame:
    """SLA compliance rate per ``by``: sums of resolved and within-SLA counts and ``sla_pct``."""
    return rate(sla_mart, "tickets_within_sla", "resolved_ticket_count", by, "sla_pct", where)


def sla_rate_monthly(sla_mart: DataFrame) -> DataFrame:
    return sla_rate(sla_mart, ["month_start"]).orderBy(F.asc_nulls_first("month_start"))


def sla_rate_overall(sla_mart: DataFrame) -> DataFrame:
    """One row: total resolved, within, breached and the overall SLA percentage."""
    sums = sla_mart.agg(
        F.coalesce(F.sum("resolved_ticket_count"), F.lit(0)).cast("long").alias("resolved_ticket_count"),
        F.coalesce(F.sum("tickets_within_sla"), F.lit(0)).cast("long").alias("tickets_within_sla"),
        F.coalesce(F.sum("tickets_breached_sla"), F.lit(0)).cast("long").alias("tickets_breached_sla"),
    )
    return sums.withColumn("sla_pct", pct(F.col("tickets_within_sla"), F.col("resolved_ticket_count")))


def first_week_rate(fw_mart: DataFrame, by: list[str], where: Column | None = None) -> DataFrame:
    """First-week resolution rate per ``by``."""
    return rate(fw_mart, "resolved_within_7_days", "total_resolved", by, "first_week_pct", where)


def kpi_filtered_slice(
    sla_mart: DataFrame,
    month_from: dt.date = dt.date(2022, 1, 1),
    month_to: dt.date = dt.date(2022, 12, 1),
    severity_tiers: tuple[str, ...] = ("High", "Critical"),
    categories: tuple[str, ...] = ("Hardware", "Software"),
) -> DataFrame:
    """SLA rate per category under dashboard filters; filters apply before summing."""
    where = (
        F.col("month_start").between(F.lit(month_from), F.lit(month_to))
        & F.col("severity_tier").isin(list(severity_tiers))
        & F.col("request_category").isin(list(categories))
    )
    return sla_rate(sla_mart, ["request_category"], where)


def ticket_mix_share(mix_mart: DataFrame, is_resolved: bool = True) -> DataFrame:
    """Each mart row of the filtered status with its share of their tickets.

    The status filter is applied before the total; the total is a scalar
    subquery, so no window or join over the mart is needed.
    """
    rows = mix_mart.filter(F.col("is_resolved") == F.lit(is_resolved))
    total = rows.agg(F.sum("ticket_count")).scalar()
    return rows.select(
        "severity", "severity_sort", "priority", "priority_sort", "ticket_count",
        pct(F.col("ticket_count"), total).alias("pct_of_total"),
    )


def ticket_mix_matrix(mix_mart: DataFrame) -> DataFrame:
    """Heatmap cells per status (all, open, resolved): count and share of the status total.

    Ordered by status, then Critical to Unknown and P1 to P4.
    """
    status = F.explode(
        F.array(F.lit("all"), F.when(F.col("is_resolved"), F.lit("resolved")).otherwise(F.lit("open")))
    ).alias("status")
    tagged = mix_mart.select(
        status, "severity", "severity_sort", "priority", "priority_sort", "ticket_count"
    )
    cells = tagged.groupBy("status", "severity", "severity_sort", "priority", "priority_sort").agg(
        F.sum("ticket_count").cast("long").alias("ticket_count")
    )
    # At most three rows, one per status.
    totals = tagged.groupBy("status").agg(F.sum("ticket_count").alias("_status_total"))
    out = cells.join(F.broadcast(totals), "status").withColumn(
        "pct_of_total", pct(F.col("ticket_count"), F.col("_status_total"))
    )
    return out.drop("_status_total").orderBy(
        "status", F.desc_nulls_last("severity_sort"), F.desc_nulls_last("priority_sort"), "severity", "priority"
    )


def agent_totals(throughput_mart: DataFrame) -> DataFrame:
    """Per agent: total resolved and mean per spine week (zero weeks count)."""
    per_agent = throughput_mart.groupBy("agent_id", "agent_name").agg(
        F.sum("tickets_resolved").cast("long").alias("tickets_resolved"),
        F.count(F.lit(1)).alias("_weeks"),
    )
    return per_agent.withColumn("avg_per_week", ratio(F.col("tickets_resolved"), F.col("_weeks"))).drop("_weeks")


def agent_ranking(throughput_mart: DataFrame) -> DataFrame:
    """Agents ranked by total resolved tickets; the totals are stored once, since ranking reads them several times."""
    totals = stored(agent_totals(throughput_mart), "agent-totals")
    ranked = rank_by(totals, [F.desc("tickets_resolved")], ["tickets_resolved"])
    return ranked.select("agent_id", "agent_name", "tickets_resolved", "avg_per_week", "rank")


def csat_overall(csat_mart: DataFrame) -> DataFrame:
    """One row of headline satisfaction from the category sums (never a mean of means)."""
    sums = csat_mart.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
            for c in ("responses", "csat_points_sum", "promoters", "detractors")
        ]
    )
    return sums.select(
        "responses",
        "csat_points_sum",
        ratio(F.col("csat_points_sum"), F.col("responses")).alias("avg_csat"),
        "promoters",
        "detractors",
        pct(F.col("promoters"), F.col("responses")).alias("promoter_pct"),
        pct(F.col("detractors"), F.col("responses")).alias("detractor_pct"),
    )


def slowest_categories(resolution_mart: DataFrame) -> DataFrame:
    """Resolution-time rows numbered from the slowest median down, never re-aggregated."""
    keys = ["median_resolution_days", "issue_type", "request_category"]
    ranked = rank_by(
        resolution_mart,
        [F.desc_nulls_last("median_resolution_days"), F.asc_nulls_last("issue_type"), F.asc_nulls_last("request_category")],
        keys,
        name="position",
    )
    return ranked.select(
        "position",
        "issue_type",
        "request_category",
        "median_resolution_days",
        "p75_resolution_days",
        "p95_resolution_days",
    ).orderBy("position")


# Reference SQL (DuckDB), over the marts.
def _rate_sql(mart: str, num: str, den: str, by: list[str], pct_name: str, where: str = "TRUE") -> str:
    cols = ", ".join(by)
    group = f"GROUP BY {cols}" if by else ""
    lead = f"{cols}, " if by else ""
    return f"""
SELECT {lead}sum({den})::BIGINT AS {den}, sum({num})::BIGINT AS {num},
       CASE WHEN sum({den}) <> 0 THEN 100.0 * sum({num}) / sum({den}) END AS {pct_name}
FROM {mart} WHERE {where} {group}
"""


SLA_RATE_MONTHLY_SQL = _rate_sql(
    "mart_sla_compliance", "tickets_within_sla", "resolved_ticket_count", ["month_start"], "sla_pct"
)
SLA_RATE_BY_CATEGORY_SQL = _rate_sql(
    "mart_sla_compliance", "tickets_within_sla", "resolved_ticket_count", ["month_start", "request_category"], "sla_pct"
)
SLA_RATE_BY_SEVERITY_SQL = _rate_sql(
    "mart_sla_compliance", "tickets_within_sla", "resolved_ticket_count", ["month_start", "severity_tier"], "sla_pct"
)
FIRST_WEEK_RATE_MONTHLY_SQL = _rate_sql(
    "mart_first_week_resolution_rate", "resolved_within_7_days", "total_resolved", ["month_start"], "first_week_pct"
)
FIRST_WEEK_RATE_BY_SEVERITY_SQL = _rate_sql(
    "mart_first_week_resolution_rate",
    "resolved_within_7_days",
    "total_resolved",
    ["month_start", "severity_tier"],
    "first_week_pct",
)
FIRST_WEEK_RATE_BY_CATEGORY_SQL = _rate_sql(
    "mart_first_week_resolution_rate",
    "resolved_within_7_days",
    "total_resolved",
    ["month_start", "request_category"],
    "first_week_pct",
)
KPI_FILTERED_SLICE_SQL = _rate_sql(
    "mart_sla_compliance",
    "tickets_within_sla",
    "resolved_ticket_count",
    ["request_category"],
    "sla_pct",
    "month_start BETWEEN DATE '2022-01-01' AND DATE '2022-12-01' AND severity_tier IN ('High', 'Critical') "
    "AND request_category IN ('Hardware', 'Software')",
)

SLA_RATE_OVERALL_SQL = """
SELECT coalesce(sum(resolved_ticket_count), 0)::BIGINT AS resolved_ticket_count,
       coalesce(sum(tickets_within_sla), 0)::BIGINT AS tickets_within_sla,
       coalesce(sum(tickets_breached_sla), 0)::BIGINT AS tickets_breached_sla,
       CASE WHEN sum(resolved_ticket_count) <> 0
            THEN 100.0 * sum(tickets_within_sla) / sum(resolved_ticket_count) END AS sla_pct
FROM mart_sla_compliance
"""

AGENT_RANKING_SQL = """
SELECT agent_id, agent_name, tickets_resolved, avg_per_week,
       CAST(rank() OVER (ORDER BY tickets_resolved DESC) AS INTEGER) AS rank
FROM (
  SELECT agent_id, agent_name, sum(tickets_resolved)::BIGINT AS tickets_resolved,
         sum(tickets_resolved) / count(*) AS avg_per_week
  FROM mart_agent_throughput GROUP BY agent_id, agent_name
)
"""

CSAT_OVERALL_SQL = """
SELECT coalesce(sum(responses), 0)::BIGINT AS responses,
       coalesce(sum(csat_points_sum), 0)::BIGINT AS csat_points_sum,
       CASE WHEN sum(responses) <> 0 THEN sum(csat_points_sum) / sum(responses) END AS avg_csat,
       coalesce(sum(promoters), 0)::BIGINT AS promoters,
       coalesce(sum(detractors), 0)::BIGINT AS detractors,
       CASE WHEN sum(responses) <> 0 THEN 100.0 * sum(promoters) / sum(responses) END AS promoter_pct,
       CASE WHEN sum(responses) <> 0 THEN 100.0 * sum(detractors) / sum(responses) END AS detractor_pct
FROM mart_csat_by_category
"""

SLOWEST_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY median_resolution_days DESC, issue_type ASC NULLS LAST,
                               request_category ASC NULLS LAST) AS INTEGER) AS position,
       issue_type, request_category, median_resolution_days, p75_resolution_days, p95_resolution_days
FROM mart_resolution_time
"""


def dashboard(marts: dict[str, DataFrame]) -> DataFrame:
    """The headline figures of the published marts, one row per metric."""

    def share(part: str, whole: str, scale: float = 1.0) -> Column:
        return F.try_divide(scale * F.sum(part), F.sum(whole))

    def figures(df: DataFrame, **metrics: Column) -> DataFrame:
        rows = df.agg(*(value.cast("double").alias(name) for name, value in metrics.items()))
        return rows.unpivot([], list(metrics), "metric", "value")

    throughput = marts["mart_agent_throughput"]
    weeks = throughput.agg(F.count_distinct("week_start")).scalar()
    totals = throughput.groupBy("agent_id").agg(F.sum("tickets_resolved").alias("n"))
    times = marts["mart_resolution_time"]
    parts = [
        figures(
            times, resolved_tickets=F.coalesce(F.sum("tickets_resolved"), F.lit(0)),
            slowest_median_days=F.max("median_resolution_days"),
        ),
        figures(
            totals, agents=F.count("agent_id"), top_agent_weekly_avg=F.try_divide(F.max("n"), F.first(weeks)),
            lowest_agent_weekly_avg=F.try_divide(F.min("n"), F.first(weeks)),
        ),
        figures(marts["mart_sla_compliance"], sla_pct=share("tickets_within_sla", "resolved_ticket_count", 100.0)),
        figures(
            marts["mart_first_week_resolution_rate"],
            first_week_pct=share("resolved_within_7_days", "total_resolved", 100.0),
        ),
        figures(marts["mart_csat_by_category"], avg_csat=share("csat_points_sum", "responses")),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB), over the marts.
DASHBOARD_SQL = """
WITH agent_totals AS (SELECT agent_id, sum(tickets_resolved) AS n FROM mart_agent_throughput GROUP BY agent_id),
weeks AS (SELECT count(DISTINCT week_start) AS weeks FROM mart_agent_throughput)
SELECT 'resolved_tickets' AS metric, coalesce(sum(tickets_resolved), 0)::DOUBLE AS value FROM mart_resolution_time
UNION ALL SELECT 'slowest_median_days', max(median_resolution_days)::DOUBLE FROM mart_resolution_time
UNION ALL SELECT 'agents', count(agent_id)::DOUBLE FROM agent_totals
UNION ALL SELECT 'top_agent_weekly_avg', max(n)::DOUBLE / any_value(weeks) FROM agent_totals, weeks
UNION ALL SELECT 'lowest_agent_weekly_avg', min(n)::DOUBLE / any_value(weeks) FROM agent_totals, weeks
UNION ALL SELECT 'sla_pct', 100.0 * sum(tickets_within_sla) / sum(resolved_ticket_count) FROM mart_sla_compliance
UNION ALL SELECT 'first_week_pct', 100.0 * sum(resolved_within_7_days) / sum(total_resolved)
FROM mart_first_week_resolution_rate
UNION ALL SELECT 'avg_csat', sum(csat_points_sum)::DOUBLE / sum(responses) FROM mart_csat_by_category
"""
