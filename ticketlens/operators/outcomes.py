"""What became of tickets: closures that did not last, and how long tickets stay open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.calendar import closure_date, month_start
from ticketlens.functions.rates import pct

REPEAT_DAYS = 7
DEFAULT_CURVE_AS_OF = dt.date(2025, 1, 3)


def repeat_requests(current: DataFrame) -> DataFrame:
    """Resolved tickets by closure month and category, and those whose employee asked for the same within a week.

    Openings and closures are counted by employee, category and day, and a window over
    these days adds up the openings of the week after each: tickets of a busy employee
    are never paired.
    """
    who = ["employee_id", "request_category"]
    known = current.filter("employee_id IS NOT NULL AND request_category IS NOT NULL AND ticket_date IS NOT NULL")
    # A ticket with negative days may itself open in the week after its closure.
    itself = F.coalesce(F.col("resolution_days").between(-REPEAT_DAYS, -1), F.lit(False)).cast("int")
    closed_on = closure_date(F.col("ticket_date"), F.col("resolution_days"))

    def event(day: Column, itself: Column, opened: int, closed: int) -> Column:
        return F.struct(
            day.alias("day"), itself.alias("itself"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed")
        )

    events = F.array(event(F.col("ticket_date"), F.lit(0), 1, 0), event(closed_on, itself, 0, 1))
    per_day = known.select(*who, F.inline(events)).filter("day IS NOT NULL").groupBy(*who, "day", "itself").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    week_after = Window.partitionBy(*who).orderBy(F.unix_date("day")).rangeBetween(1, REPEAT_DAYS)
    followed = per_day.select(
        "request_category", F.col("day").alias("closed_on"), "itself", "closed",
        F.coalesce(F.sum("opened").over(week_after), F.lit(0)).alias("opened"),
    ).filter("closed > 0")
    return (
        followed.groupBy(month_start(F.col("closed_on")).alias("closure_month"), "request_category")
        .agg(
            F.sum("closed").alias("closed_tickets"),
            F.sum(F.when(F.col("opened") > F.col("itself"), F.col("closed")).otherwise(0)).alias("repeated_tickets"),
        )
        .withColumn("repeat_pct", pct(F.col("repeated_tickets"), F.col("closed_tickets")))
    )


def time_to_resolve_curve(current: DataFrame, as_of: dt.date = DEFAULT_CURVE_AS_OF) -> DataFrame:
    """Product-limit estimate of the share of tickets still open after each number of days, by category.

    Tickets open at ``as_of`` count as at risk up to their age. Windows run over
    counts by category and day, not over tickets.
    """
    days = F.coalesce("resolution_days", F.datediff(F.lit(as_of), "ticket_date"))
    counts = current.filter(F.col("ticket_date") <= F.lit(as_of)).groupBy("request_category", days.alias("day")).agg(
        F.count("*").alias("n"), F.count("resolution_days").alias("resolved")
    )
    by_category = Window.partitionBy("request_category")
    at_risk = F.sum("n").over(by_category.orderBy(F.desc("day")))
    return counts.withColumn("at_risk", at_risk).filter("resolved > 0").select(
        "request_category", "day", "at_risk", "resolved",
        F.product(1 - F.col("resolved") / F.col("at_risk")).over(by_category.orderBy("day")).alias("open_share"),
    )


# Reference SQL (DuckDB), over the current tickets.
REPEAT_REQUESTS_SQL = """
SELECT date_trunc('month', closed_on)::DATE AS closure_month, request_category, count(*) AS closed_tickets,
       count(*) FILTER (WHERE repeated) AS repeated_tickets,
       100.0 * count(*) FILTER (WHERE repeated) / count(*) AS repeat_pct
FROM (
  SELECT c.request_category, c.ticket_date + c.resolution_days AS closed_on,
         EXISTS (SELECT 1 FROM current_tickets o
                 WHERE o.employee_id = c.employee_id AND o.request_category = c.request_category
                   AND o.ticket_id <> c.ticket_id
                   AND o.ticket_date - (c.ticket_date + c.resolution_days) BETWEEN 1 AND 7) AS repeated
  FROM current_tickets c
  WHERE c.resolution_days IS NOT NULL AND c.employee_id IS NOT NULL AND c.ticket_date IS NOT NULL
    AND c.request_category IS NOT NULL
)
GROUP BY ALL
"""

TIME_TO_RESOLVE_CURVE_SQL = """
WITH durations AS (
  SELECT request_category, resolution_days, coalesce(resolution_days, DATE '2025-01-03' - ticket_date) AS duration
  FROM current_tickets WHERE ticket_date <= DATE '2025-01-03'
),
steps AS (
  SELECT r.request_category, r.day, r.resolved,
         (SELECT count(*) FROM durations d
          WHERE d.request_category IS NOT DISTINCT FROM r.request_category AND d.duration >= r.day) AS at_risk
  FROM (SELECT request_category, resolution_days AS day, count(*) AS resolved
        FROM durations WHERE resolution_days IS NOT NULL GROUP BY ALL) r
)
SELECT request_category, day, at_risk, resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY request_category ORDER BY day) AS open_share
FROM steps
"""
