"""What outcomes depend on: the attributes behind them, the categories behind a change, and the risk of a new ticket."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.calendar import month_start
from ticketlens.functions.rates import pct, ratio

SLA_TARGET_DAYS = 3
ATTRIBUTES = [
    "issue_type", "request_category", "priority_level", "severity_level", "agent_id", "employee_id", "month_start",
    "resolution_days",
]
# Attributes that an outcome is made of, or that are only known after it.
NOT_EXPLAINING = {
    "satisfaction": [],
    "sla_breach": ["resolution_days"],
    "no_priority": ["priority_level", "resolution_days"],
    "no_severity": ["severity_level", "resolution_days"],
}


def outcome_drivers(current: DataFrame) -> DataFrame:
    """How much of each outcome every ticket attribute leaves unexplained: about 1 for nothing explained, 0 for all.

    The variance within an attribute's groups over the whole variance, both by degrees of
    freedom. Each ticket yields one row per attribute, and its counts, sums and squares of
    all outcomes are combined map-side; employees with many tickets are one row per task.
    """
    days = F.col("resolution_days")
    outcomes = {
        "satisfaction": F.col("satisfaction_rate"),
        "sla_breach": F.when(days.isNotNull(), (days > SLA_TARGET_DAYS).cast("int")),
        "no_priority": (F.col("priority_level") == 0).cast("int"),
        "no_severity": (F.col("severity_level") == 0).cast("int"),
    }
    dated = current.withColumn("month_start", month_start(F.col("ticket_date")))
    pairs = F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in ATTRIBUTES))
    each = dated.select(*(c.cast("long").alias(o) for o, c in outcomes.items()), F.inline(pairs)).filter("value IS NOT NULL")
    by_value = each.groupBy("attribute", "value").agg(
        *(F.struct(F.count(o).alias("n"), F.sum(o).alias("s"), F.sum(F.col(o) * F.col(o)).alias("q")).alias(o) for o in outcomes)
    )
    stacked = by_value.select(
        "attribute", F.inline(F.array(*(F.struct(F.lit(o).alias("outcome"), F.col(o).alias("g")) for o in outcomes)))
    ).select("attribute", "outcome", "g.*").filter("n > 0")

    def deviations(n: Column, s: Column, q: Column) -> Column:
        """Sum of squared deviations from the mean, exactly 0 for equal values."""
        whole = lambda c: c.cast("decimal(19,0)")
        return (whole(n) * whole(q) - whole(s) * whole(s)).cast("double") / n

    sums = stacked.groupBy("outcome", "attribute").agg(
        F.sum("n").alias("tickets"), F.count("*").alias("groups"), F.sum("s").alias("s"), F.sum("q").alias("q"),
        F.sum(deviations(F.col("n"), F.col("s"), F.col("q"))).alias("within"),
    )
    listed = [(o, a) for o, without in NOT_EXPLAINING.items() for a in ATTRIBUTES if a not in without]
    total = deviations(F.col("tickets"), F.col("s"), F.col("q"))
    share = (F.col("within") / (F.col("tickets") - F.col("groups"))) / (total / (F.col("tickets") - 1))
    return current.sparkSession.createDataFrame(listed, "outcome string, attribute string").join(
        sums, ["outcome", "attribute"], "left"
    ).select(
        "outcome", "attribute",
        F.coalesce("tickets", F.lit(0)).alias("tickets"), F.coalesce("groups", F.lit(0)).alias("groups"),
        F.when((F.col("tickets") > F.col("groups")) & (total > 0), share).alias("unexplained_share"),
    )


def sla_change_drivers(current: DataFrame, target_days: int = SLA_TARGET_DAYS) -> DataFrame:
    """Each month's change of the SLA rate by category: by a shifted mix of work, and by faster or slower work.

    Both effects of all categories together are the change from the month before. A
    category absent from one month has no share there and the rate of the other month.
    """
    counts = current.filter("resolution_days IS NOT NULL AND ticket_date IS NOT NULL").groupBy(
        month_start(F.col("ticket_date")).alias("month"), "request_category"
    ).agg(F.count("*").alias("n"), F.count_if(F.col("resolution_days") <= target_days).alias("w"))
    # Every count serves its own month (1) and the next one (0).
    zero, n, w = F.lit(0).cast("long"), F.col("n"), F.col("w")
    sides = ["n0", "w0", "n1", "w1"]
    now, then = (
        F.struct(month.alias("month_start"), *(c.alias(name) for c, name in zip(values, sides)))
        for month, values in ((F.col("month"), (zero, zero, n, w)), (F.add_months("month", 1), (n, w, zero, zero)))
    )
    both = counts.select("request_category", F.inline(F.array(now, then))).groupBy("month_start", "request_category").agg(
        *(F.sum(c).alias(c) for c in sides)
    )
    month = Window.partitionBy("month_start")  # one row per category
    both = both.select("*", *(F.sum(c).over(month).alias(f"all_{c}") for c in sides)).filter("all_n0 > 0 AND all_n1 > 0")
    share0, share1 = (ratio(F.col(f"n{i}"), F.col(f"all_n{i}")) for i in (0, 1))
    own0, own1 = (pct(F.col(f"w{i}"), F.col(f"n{i}")) for i in (0, 1))
    rate0, rate1 = F.coalesce(own0, own1), F.coalesce(own1, own0)
    all0, all1 = (pct(F.col(f"all_w{i}"), F.col(f"all_n{i}")) for i in (0, 1))
    return both.select(
        "month_start", "request_category", F.col("n1").alias("resolved_tickets"),
        ((share1 - share0) * ((rate0 + rate1) / 2 - (all0 + all1) / 2)).alias("mix_effect"),
        ((rate1 - rate0) * (share0 + share1) / 2).alias("speed_effect"),
    )


# From general to special: a ticket's risk is learned from the tickets that share the first of these, the first two, ...
RISK_KEYS = ["request_category", "issue_type", "severity_level", "priority_level"]


def sla_breach_risk(
    current: DataFrame,
    learn_before: dt.date = dt.date(2024, 1, 1),
    score_until: dt.date = dt.date(2024, 12, 31),
    target_days: int = SLA_TARGET_DAYS,
    prior: int = 200,
) -> DataFrame:
    """Probability that a ticket opened from ``learn_before`` to ``score_until`` misses the SLA, from what is known when it opens.

    Breach shares of past tickets are refined key by key (``RISK_KEYS``). At each step the
    broader share counts as ``prior`` further tickets, so that rare or new combinations
    stay close to it. Only counts by combination are learned; tickets look them up in one join.
    """
    past = (F.col("ticket_date") < F.lit(learn_before)) & F.col("resolution_days").isNotNull()
    scored = F.col("ticket_date").between(F.lit(learn_before), F.lit(score_until))
    cells = current.filter(past | scored).groupBy(*RISK_KEYS).agg(
        F.count_if(past).alias("n"), F.count_if(past & (F.col("resolution_days") > target_days)).alias("breaches")
    )
    totals = cells.agg(F.sum("n").alias("all_n"), F.sum("breaches").alias("all_breaches"))  # one row
    risk = ratio(F.col("all_breaches"), F.col("all_n"))
    for i in range(len(RISK_KEYS)):
        alike = Window.partitionBy(*RISK_KEYS[: i + 1])
        risk = (F.sum("breaches").over(alike) + prior * risk) / (F.sum("n").over(alike) + prior)
    learned = cells.join(F.broadcast(totals)).select(*(F.col(k).alias(f"of_{k}") for k in RISK_KEYS), risk.alias("breach_probability"))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in RISK_KEYS))
    return current.filter(scored).join(learned, same, "left").select("ticket_id", "breach_probability")


# Reference SQL (DuckDB), over the current tickets.
SLA_CHANGE_DRIVERS_SQL = """
WITH t AS (
  SELECT date_trunc('month', ticket_date)::DATE AS m, request_category AS c, resolution_days <= 3 AS ok
  FROM current_tickets WHERE resolution_days IS NOT NULL AND ticket_date IS NOT NULL
),
months AS (SELECT m, count(*) AS n, 100.0 * count(*) FILTER (WHERE ok) / count(*) AS r FROM t GROUP BY m),
cats AS (SELECT m, c, count(*) AS n, 100.0 * count(*) FILTER (WHERE ok) / count(*) AS r FROM t GROUP BY m, c),
keys AS (
  SELECT DISTINCT a.m, k.c, a.n AS n1, a.r AS r1, b.n AS n0, b.r AS r0, b.m AS m0
  FROM months a JOIN months b ON b.m = a.m - INTERVAL 1 MONTH JOIN cats k ON k.m IN (a.m, b.m)
),
sides AS (
  SELECT k.m, k.c, coalesce(x.n, 0) AS resolved, coalesce(x.n, 0) / k.n1 AS s1, coalesce(y.n, 0) / k.n0 AS s0,
         coalesce(x.r, y.r) AS p1, coalesce(y.r, x.r) AS p0, k.r1, k.r0
  FROM keys k
  LEFT JOIN cats x ON x.m = k.m AND x.c IS NOT DISTINCT FROM k.c
  LEFT JOIN cats y ON y.m = k.m0 AND y.c IS NOT DISTINCT FROM k.c
)
SELECT m AS month_start, c AS request_category, resolved::BIGINT AS resolved_tickets,
       (s1 - s0) * ((p0 + p1) / 2 - (r0 + r1) / 2) AS mix_effect, (p1 - p0) * (s0 + s1) / 2 AS speed_effect
FROM sides
"""


def _outcome_drivers_sql() -> str:
    values = {
        "satisfaction": "satisfaction_rate",
        "sla_breach": "CASE WHEN resolution_days IS NOT NULL THEN (resolution_days > 3)::INT END",
        "no_priority": "(priority_level = 0)::INT",
        "no_severity": "(severity_level = 0)::INT",
    }
    parts = [
        f"""
SELECT '{outcome}' AS outcome, '{attribute}' AS attribute, count(*) AS tickets, count(DISTINCT a) AS groups,
       CASE WHEN count(*) > count(DISTINCT a) AND sum((y - whole) ** 2) > 0
            THEN (sum((y - own) ** 2) / (count(*) - count(DISTINCT a))) / (sum((y - whole) ** 2) / (count(*) - 1)) END
         AS unexplained_share
FROM (
  SELECT y, a, avg(y) OVER () AS whole, avg(y) OVER (PARTITION BY a) AS own
  FROM (SELECT {values[outcome]} AS y, {"date_trunc('month', ticket_date)" if attribute == "month_start" else attribute} AS a
        FROM current_tickets)
  WHERE y IS NOT NULL AND a IS NOT NULL
)"""
        for outcome, without in NOT_EXPLAINING.items() for attribute in ATTRIBUTES if attribute not in without
    ]
    return "SELECT * FROM (" + "\nUNION ALL".join(parts) + ")"


OUTCOME_DRIVERS_SQL = _outcome_drivers_sql()
